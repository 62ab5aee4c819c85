"""Removes passages that an earlier document has too, byte for byte.

A rolling hash parses every text into phrases, as in prefix-free parsing: each
string of the match length belongs to one phrase, and the key of that phrase
depends on the string alone. Equal strings therefore meet under one key
wherever they stand. Keys that one document has alone are sorted out first;
the phrases under the others form a dictionary, whose suffixes are sorted by
their first bytes to find the earliest document of every string. Where a
frequent passage ends, each document has a phrase of its own under one key;
the strings of such phrases are dealt out one by one instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.llm.common import one_row_each, read_documents, task_count
from tsfleet.llm.workers import lean, lean_group
from tsfleet.session import ship_package

#: Bytes that the rolling hash looks at. Shorter windows make fewer phrases, longer ones fewer chance meetings.
WINDOW = 16
#: Parts by key in which a group of phrases is sorted, one after the other, to save memory.
SLICES = 8
#: Share of the documents in which keys with many phrases are looked for, and the phrases there that count as many.
SAMPLE, MANY_PHRASES = 0.01, 50
#: Phrases that are compared before they are dealt out. More leave less to deal, and need more memory.
BATCH_PHRASES = 300_000
_FACTOR = 0x9E3779B97F4A7C15
#: Phrases overlap and most of them go through a shuffle, so they are pressed harder than Spark would.
_CODEC = pa.Codec("zstd", compression_level=6)


def pressed(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def unpressed(data: bytes) -> bytes:
    return _CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def pressed_numbers(values: np.ndarray) -> bytes:
    """Whole numbers as differences of neighbours, equal bytes of each side by side: little is left of ids in order."""
    steps = np.diff(np.asarray(values, "<i8"), prepend=np.int64(0))
    return pressed(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpressed_numbers(parts: Iterable[bytes]) -> np.ndarray:
    """The numbers of all ``parts`` in a row."""
    steps = (np.frombuffer(unpressed(part), np.uint8).reshape(8, -1).T.copy().view("<i8")[:, 0] for part in parts)
    return np.concatenate([np.zeros(0, np.int64), *map(np.cumsum, steps)])


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``WINDOW`` bytes from each place on."""
    value, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_FACTOR), 1
    value ^= value >> np.uint64(32)
    while size < WINDOW:
        value = value[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + value[size:]
        size *= 2
    value ^= value >> np.uint64(31)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the text's phrases, and where the strings of ``length`` bytes in each begin: from, and up to.

    A string's key is the smallest rolling hash inside it, and neighbours with
    one key form a phrase. A text shorter than ``length`` has none.
    """
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, span, size = _rolling(np.frombuffer(text, np.uint8)), length - WINDOW + 1, 1
    while 2 * size <= span:
        key = np.minimum(key[:-size], key[size:])
        size *= 2
    if size < span:
        key = np.minimum(key[: size - span], key[span - size :])
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[start], start, np.append(start[1:], len(key))


def _grouped(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The value and place of each run in sorted ``values``."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    for a, z in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True):
        if z > a:
            yield int(values[a]), slice(a, z)


def _shared(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether another document has the key too, for each pair; the pairs are distinct."""
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[at] > 1


def _ask_keys(length: int, groups: int):
    """Deals the documents' keys into groups. Keys that documents of one batch share need no asking."""

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            each = [np.unique(phrases(t, length)[0]) for t in frame["text"]]
            docs = np.repeat(frame["doc_id"].to_numpy(np.int64), [len(k) for k in each])
            keys = np.concatenate([*each, np.zeros(0, np.uint64)])
            order = np.lexsort((docs, keys))
            docs, keys = docs[order], keys[order]
            known = _shared(docs, keys)
            asks = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else known
            rows = []
            for is_known, part in ((False, asks), (True, known)):
                # What is known may go to any group, so a frequent key doesn't burden its own.
                group = (docs[part] if is_known else keys[part]) % (np.int64(groups) if is_known else np.uint64(groups))
                order = np.lexsort((docs[part], group))
                d, k, g = docs[part][order], (keys[part][order] >> np.uint64(32)).astype("<u4"), group[order]
                rows += [(number, is_known, pressed_numbers(d[at]), k[at].tobytes()) for number, at in _grouped(g)]
            yield pd.DataFrame(rows, columns=["group", "known", "docs", "keys"])

    return ask


def _shared_keys(frame: pd.DataFrame) -> pd.DataFrame:
    """Documents and the halves of those of their keys that other documents have too."""
    out = []
    for known in (False, True):
        part = frame[frame["known"] == known]
        docs, keys = unpressed_numbers(part["docs"]), np.frombuffer(b"".join(part["keys"]), "<u4")
        if not known:
            distinct = np.unique(np.stack([docs, keys.astype(np.int64)]), axis=1)
            docs, keys = distinct[0], distinct[1].astype("<u4")
            meet = _shared(docs, keys)
            docs, keys = docs[meet], keys[meet]
        out.append(pd.DataFrame({"doc_id": docs, "key": keys.view("<i4")}))
    return pd.concat(out)


def crowded_keys(docs: DataFrame, length: int, sample: float = SAMPLE, many: int = MANY_PHRASES) -> np.ndarray:
    """Keys under which a sample of the documents has ``many`` different phrases or more.

    They decide how phrases are dealt out and not what is found, so a sample
    will do. Its size grows with the corpus, so what a key left out can bring
    to one group doesn't.
    """

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [np.zeros((2, 0), np.int64)]
            for text in frame["text"]:
                keys, start, stop = phrases(text, length)
                if len(keys):
                    # The sum of its rolling hashes tells a phrase from others.
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_rolling(np.frombuffer(text, np.uint8)))])
                    pairs.append(np.stack([keys, sums[stop + length - WINDOW] - sums[start]]).view(np.int64))
            key, phrase = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pd.DataFrame({"key": key, "phrase": phrase})

    pairs = docs.sample(sample, seed=0).mapInPandas(found, "key long, phrase long").distinct()
    keys = pairs.groupBy("key").count().where(F.col("count") >= many).select("key").toPandas()["key"]
    return np.sort(keys.to_numpy(np.int64).view(np.uint64))


def _ask_phrases(length: int, groups: int, crowded: np.ndarray):
    """Deals the phrases under shared keys into groups, and settles those that documents of one batch share.

    Phrases under ``crowded`` keys are cut into their single strings, dealt by what they hold.
    """

    def dealt(key: int, is_crowded: bool, text: bytes, start: int, stop: int) -> Iterator[tuple[int, int, int, bytes]]:
        if not is_crowded:
            yield key, start, stop, text[start : stop + length - 1]
            return
        for a in range(start, stop):
            string = text[a : a + length]
            yield zlib.crc32(string), a, a + 1, string

    def grouped(found: list[tuple[int, int, int, int, int, bytes]]) -> pd.DataFrame:
        first: dict[bytes, int] = {}
        for _, _, doc, _, _, phrase in found:
            first[phrase] = min(doc, first.get(phrase, doc))
        rows: dict[tuple[int, bool], list] = {}
        for g, s, doc, a, z, phrase in found:
            # A phrase of a smaller document in this batch is a repeat already.
            known = first[phrase] < doc
            rows.setdefault((doc % groups if known else g, known), []).append((s, doc, a, z, b"" if known else phrase))
        out = []
        for (group, known), entries in rows.items():
            *numbers, texts = zip(*entries, strict=True)
            out.append((group, known, *(np.array(x, "<i8").tobytes() for x in numbers), pressed(b"".join(texts))))
        return pd.DataFrame(out, columns=["group", "known", "slice", "docs", "start", "stop", "text"])

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc, text, shared in zip(frame["doc_id"].tolist(), frame["text"], frame["keys"], strict=True):
                keys, start, stop = phrases(text, length)
                halves = np.asarray(shared, "<i4").view("<u4")
                at = np.flatnonzero(np.isin((keys >> np.uint64(32)).astype("<u4"), halves))
                of_many = np.isin(keys[at], crowded)
                for entry in zip(keys[at].tolist(), of_many.tolist(), start[at].tolist(), stop[at].tolist(), strict=True):
                    for by, a, z, phrase in dealt(*entry[:2], text, *entry[2:]):
                        found.append((by % groups, by // groups % SLICES, doc, a, z, phrase))
                if len(found) >= BATCH_PHRASES:
                    yield grouped(found)
                    found = []
            yield grouped(found)

    return ask


def _with_pressed_numbers(step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The phrases that ``step`` deals out, with their numbers pressed and ``size`` in place of ``stop``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in step(frames):
            numbers = {c: [np.frombuffer(x, "<i8") for x in frame[c]] for c in ("slice", "docs", "start", "stop")}
            numbers["size"] = [z - a for a, z in zip(numbers["start"], numbers.pop("stop"), strict=True)]
            yield frame.drop(columns="stop").assign(**{c: list(map(pressed_numbers, x)) for c, x in numbers.items()})

    return run


def earliest(text: bytes, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """The smallest document that has the string of ``length`` bytes at each start, from the sorted order of all of them."""
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    steps = [*range(0, length - 8, 8), length - 8]
    by_step = [words[starts + s].astype(np.uint64) for s in steps]
    order = np.lexsort((docs, *by_step[::-1]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for w in by_step:
        ordered = w[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    out = np.empty_like(docs)
    out[order] = docs[order][new][np.cumsum(new) - 1]
    return out


def _repeated(length: int):
    def spans(frame: pd.DataFrame) -> pd.DataFrame:
        """The strings that an earlier document has too, as runs of their starts."""
        known = frame[frame["known"]]
        docs, start, size = (unpressed_numbers(known[c]) for c in ("docs", "start", "size"))
        out = [(docs, start, start + size)]
        asked = frame[~frame["known"]]
        slices, docs, start, size = (unpressed_numbers(asked[c]) for c in ("slice", "docs", "start", "size"))
        text = np.frombuffer(b"".join(map(unpressed, asked["text"])), np.uint8)
        of_byte = np.repeat(slices.astype(np.uint8), size + length - 1)
        for s in np.unique(slices):
            pick = slices == s
            out.append(_repeated_runs(text[of_byte == s].tobytes(), docs[pick], start[pick], start[pick] + size[pick], length))
        docs, start, stop = map(np.concatenate, zip(*out, strict=True))
        # Both ends share a number, which takes a quarter of the room in a list.
        return pd.DataFrame({"doc_id": docs, "span": (start << 32) | (stop + length - 1)})

    return spans


def _repeated_runs(text: bytes, docs: np.ndarray, start: np.ndarray, stop: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and ranges of starts whose strings an earlier document has too; ``text`` holds the phrases in a row."""
    n = stop - start
    ends = np.cumsum(n + length - 1)
    # Equal phrases are one entry of the dictionary, with their smallest document.
    dictionary: dict[bytes, int] = {}
    code = np.array([dictionary.setdefault(text[a:z], len(dictionary)) for a, z in zip((ends - n - length + 1).tolist(), ends.tolist(), strict=True)], np.int64)
    first = np.full(len(dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first, code, docs)
    sizes = np.array([len(p) - length + 1 for p in dictionary], np.int64)
    strings, begins = np.cumsum(sizes) - sizes, np.cumsum(sizes + length - 1) - (sizes + length - 1)
    word = np.repeat(np.arange(len(dictionary)), sizes)
    low = earliest(b"".join(dictionary), begins[word] + np.arange(len(word)) - strings[word], first[word], length)
    entry = np.repeat(np.arange(len(docs)), n)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
    seen = np.flatnonzero(low[strings[code[entry]] + step] < docs[entry])
    entry, at = entry[seen], start[entry[seen]] + step[seen]
    fresh = np.ones(len(at) + 1, bool)
    fresh[1:-1] = (entry[1:] != entry[:-1]) | (at[1:] != at[:-1] + 1)
    return docs[entry[fresh[:-1]]], at[fresh[:-1]], at[fresh[1:]] + 1


def _without(text: bytes, start: np.ndarray, stop: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of ``text`` without the ranges, the number of bytes removed and of separate runs."""
    kept, upto, runs = [], 0, 0
    for a, z in sorted(zip(start.tolist(), stop.tolist(), strict=True)):
        if a > upto or not runs:
            runs += 1
            kept.append(text[upto:a])
        upto = max(upto, z)
    kept.append(text[upto:])
    left = b"".join(kept)
    return left, len(text) - len(left), runs


def whole_copies(docs: DataFrame, length: int) -> DataFrame:
    """Documents (``doc_id``, ``size`` in bytes) whose text of ``length`` bytes or more is also that of a smaller id.

    ``docs`` has texts as bytes. Ids that come with several texts are left out, on both sides.
    """
    texts = docs.where(F.octet_length("text") >= length).select("doc_id", F.octet_length("text").cast("long").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest"))
    mixed = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    texts = texts.join(mixed, "doc_id", "left_anti")
    copies = texts.groupBy("digest", "size").agg(F.min("doc_id").alias("first"), F.collect_list("doc_id").alias("docs")).where(F.size("docs") > 1)
    return copies.select("first", "size", F.explode("docs").alias("doc_id")).where("doc_id > first").select("doc_id", "size")


def _cut_passages(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with ``_cut``: the columns that ``repeated_passages`` adds, and ``left``, the changed text, else null."""
    if length < 2 * WINDOW:
        raise ValueError(f"length must be {2 * WINDOW} at least")
    spark = docs.sparkSession
    ship_package(spark)
    groups = task_count(spark)
    data = F.coalesce("text", F.lit("")).cast("binary")
    named = docs.where("doc_id is not null")
    copies = whole_copies(named.select("doc_id", data.alias("text")), length)

    # All joins read one shuffle of the documents by id. Rows without an id take no part in
    # it: the first join would leave them out and the last not, which takes two shuffles. So
    # would texts without the other columns, hence their hash, which nothing else needs.
    each = one_row_each(named)
    others = [F.col(f"`{f.name}`") for f in named.schema if f.name not in ("doc_id", "text") and "map<" not in f.dataType.simpleString()]
    texts = each.select("doc_id", data.alias("text"), F.hash(*others, F.lit(0)).alias("others"))

    # A copy of a whole text goes as one passage. What it shares is its first document's to tell.
    asked = texts.join(copies, "doc_id", "left_anti").mapInPandas(lean(_ask_keys(length, groups)), "group long, known boolean, docs binary, keys binary")
    shared = asked.groupBy("group").applyInPandas(lean_group(_shared_keys), "doc_id long, key int").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    asked = texts.join(shared, "doc_id")
    crowded = crowded_keys(named.select(data.alias("text")), length)
    asked = asked.mapInPandas(lean(_with_pressed_numbers(_ask_phrases(length, groups, crowded))), "group long, known boolean, slice binary, docs binary, start binary, size binary, text binary")
    spans = asked.groupBy("group").applyInPandas(lean_group(_repeated(length)), "doc_id long, span long")
    spans = spans.unionByName(copies.withColumnRenamed("size", "span"))
    spans = spans.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("span").alias("_spans"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long, left string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(t, 0, 0) if s is None else _without(t, s >> 32, s & 0xFFFFFFFF) for t, s in zip(texts, spans, strict=True)]
        found = pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])
        return found.assign(left=[kept.decode("utf-8", "ignore") if n else None for kept, n, _ in rows])

    # A filter on the result would otherwise work it out a second time, in Python workers of its own.
    cut = cut.asNondeterministic()

    found = each.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    found = found.unionByName(docs.where("doc_id is null").withColumn("_spans", F.lit(None).cast(found.schema["_spans"].dataType)))
    return found.withColumn("_cut", cut(data, F.col("_spans"))).drop("_spans")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``kept``, the bytes that remain, ``n_removed`` and ``n_spans``, the number of removed runs.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller id; all strings are those of the texts as given. Of
    repeated ids one row stays, a null text is empty, and rows with a null id
    stay whole and match nothing.
    """
    found = _cut_passages(docs.drop("kept", "n_removed", "n_spans"), length)
    return found.select(*[F.col(f"`{c}`") for c in found.columns if c != "_cut"], "_cut.kept", "_cut.n_removed", "_cut.n_spans")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents without passages that an earlier one has, with their own columns.

    Characters that lose some of their bytes go whole. ``n_chars`` follows the
    new text, and documents of which nothing but white space is left go.
    """
    found = _cut_passages(docs, length).where("_cut.left is null or trim(_cut.left) != ''")
    columns = {c: F.col(f"`{c}`") for c in docs.columns}
    columns["text"] = F.coalesce("_cut.left", "text").alias("text")
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length("_cut.left").cast(docs.schema["n_chars"].dataType), F.col("n_chars")).alias("n_chars")
    return found.select(*columns.values())


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What earlier documents of the corpus leave of each document."""
    found = repeated_passages(read_documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
