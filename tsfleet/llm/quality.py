"""Rules that reject poor documents, applied in the order that rejects most for the least work."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.llm.common import read_documents
from tsfleet.llm.workers import lean
from tsfleet.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")


class Measured:
    """A text and what the rules measure of it; each value is worked out on first use."""

    def __init__(self, text: str | None):
        self.text = text or ""

    def __getattr__(self, name: str):
        value = getattr(type(self), f"_{name}")(self)
        setattr(self, name, value)
        return value

    def _words(self) -> list[str]:
        return WORD.findall(self.text)

    def _n_words(self) -> int:
        return len(self.words)

    def _word_chars(self) -> int:
        return sum(map(len, self.words))

    def _n_symbols(self) -> int:
        return len(SYMBOL.findall(self.text))

    def _lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if WORD.search(x)]

    def _n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    def _n_repeat_words(self) -> int:
        """Words inside any three-word window that the text has twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:], strict=False))
        count = Counter(windows)
        if len(count) == len(windows):
            return 0
        n, upto = 0, 0
        for i, window in enumerate(windows):
            if count[window] > 1:
                n += i + 3 - max(i, upto)
                upto = i + 3
        return n


def _few_words(t: Measured) -> bool:
    return t.n_words < 50


def _repeated_windows(t: Measured) -> bool:
    return 100 * t.n_repeat_words > 50 * t.n_words


def _symbols(t: Measured) -> bool:
    return 10 * t.n_symbols > t.n_words


def _repeated_lines(t: Measured) -> bool:
    return 2 * t.n_dup_lines > len(t.lines)


def _odd_word_length(t: Measured) -> bool:
    return not 3 * t.n_words <= t.word_chars <= 12 * t.n_words


def _few_letters(t: Measured) -> bool:
    """Under four fifths of the words have a letter."""
    return 5 * sum(any(map(str.isalpha, w)) for w in t.words) < 4 * t.n_words


#: Rules every document is measured for, whatever the others say.
BASE_RULES = {"few_words": _few_words, "repeated_windows": _repeated_windows}
RULES = {"odd_word_length": _odd_word_length, "few_letters": _few_letters, "repeated_lines": _repeated_lines, "symbols": _symbols}
Rules = Mapping[str, Callable[[Measured], bool]]


def rule_order(docs: DataFrame, rules: Rules, fraction: float = 0.02, seed: int = 0) -> list[str]:
    """The rules' names by documents rejected per second of work, measured on a random share of ``docs``.

    Every rule runs on every sampled text. The order changes the work and not
    the verdict: a document is kept only if no rule rejects it. An empty sample
    leaves the order as it is.
    """
    ship_package(docs.sparkSession)

    def trial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spent, rejected = Counter(), Counter()
            for text in frame["text"]:
                for name, rule in rules.items():
                    fresh = Measured(text)
                    fresh.words  # every rule needs them, so no rule pays for them
                    began = time.perf_counter()
                    rejected[name] += rule(fresh)
                    spent[name] += time.perf_counter() - began
            yield pd.DataFrame({"name": list(rules), "rejected": [rejected[n] for n in rules], "seconds": [float(spent[n]) for n in rules]})

    sample = docs.select("text").sample(fraction=fraction, seed=seed).mapInPandas(lean(trial), "name string, rejected long, seconds double")
    found = {r["name"]: (r["rejected"], r["seconds"]) for r in sample.groupBy("name").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()}
    rate = {n: found[n][0] / max(found[n][1], 1e-9) if n in found else 0.0 for n in rules}
    return sorted(rules, key=lambda n: (-rate[n], list(rules).index(n)))


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def with_verdict(docs: DataFrame, rules: Rules = RULES, base: Rules = BASE_RULES, order: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the struct ``verdict``: the measures, ``base_failed`` and ``kept``.

    The base rules come first; the others follow in ``order`` (measured when not
    given), and the first that rejects a document ends its check. A null or
    empty text has no words and fails the base rules. Repeated rows get equal verdicts.
    """
    ship_package(docs.sparkSession)
    ordered = [rules[n] for n in order or rule_order(docs, rules)]
    names = [x.split()[0] for x in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    @lean
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                t = Measured(text)
                failed = any(rule(t) for rule in base.values())
                kept = not failed and not any(rule(t) for rule in ordered)
                rows.append((t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, kept))
            yield pd.DataFrame(rows, columns=names)

    return docs.withColumn("verdict", judge("text"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    judged = with_verdict(docs.withColumnRenamed("verdict", "_verdict"))
    return judged.where("verdict.kept").drop("verdict").withColumnRenamed("_verdict", "verdict")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    judged = with_verdict(read_documents(spark, root).select("doc_id", "text"))
    return judged.select("doc_id", "verdict.*")
