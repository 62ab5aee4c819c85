"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a Python worker keeps, which takes up to about 140 MB. Fewer take less memory and more time.
KEPT_WORDS = 500_000


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """Ids of words as little-endian 32-bit integers, filled on first use."""

    def __init__(self, tokenizer, limit: int):
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        stem = word.rstrip(b".,;:!?")
        if stem != word and stem[-1:].isalpha():
            # Letters and the marks behind them are encoded apart, so marks make no new words.
            return self[stem] + self[word[len(stem) :]]
        if word.isalpha():
            small = word.lower()
            if small != word:
                # Only the small form is kept, so capitals make no new words.
                return self[small]
            # Small ASCII letters alone need no normalising or splitting, which take most of the time.
            ids = [t.id for t in self.model.tokenize(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class Encoder:
    """Encodes texts to the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

    Some vocabularies lower-case the text, drop white space and never join
    letters to punctuation, so the ids of a text are those of its words in a
    row. Most words of a corpus are repeats, so their ids are then kept, for
    ``limit`` words at most.
    """

    def __init__(self, path: str, limit: int = KEPT_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        whole = self._whole("In the  ABC\n\tend. A")
        self.by_word = whole == b"".join(map(self._whole, ("in", "the", "abc", "end", ".", "a")))
        self.words = _Words(self.tokenizer, limit)
        self.by_word = self.by_word and all(self.words[w.encode()] == self._whole(w) for w in ("in", "abc", "nevertheless"))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        # bytes.split knows ASCII white space only; the tokenizer itself treats all other,
        # inside the words. They stay as written: special tokens and letters with combining
        # marks have other ids in small letters.
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def encoder(path: str, kept_words: int = KEPT_WORDS) -> Encoder:
    """One encoder for each Python worker, kept between its tasks."""
    return Encoder(path, kept_words)


def forget_encoders() -> None:
    """Free the encoders of this worker and the words they keep."""
    encoder.cache_clear()
