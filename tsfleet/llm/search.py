"""Ranked search for words over whole texts, with upper bounds from hashed max-sketches.

Each document's terms fold into two small arrays: a term's hash names places in
both, and each place keeps the largest value. In the first that is 1 for a term
that occurs, in the second its count. What a query can score at most follows from
a few look-ups there, as scores grow with the count. So only documents
whose bound reaches the scores found so far are scored exactly, highest bounds
first, and the ranking is the one that scoring every document would give.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsfleet.llm.common import read_documents, written
from tsfleet.llm.workers import lean
from tsfleet.session import ship_package

#: Share of the score that follows a document's length, in percent.
LENGTH_SHARE = 75
#: Terms of the queries that are looked up in one go; the driver and every task hold them.
BATCH_TERMS = 200_000
#: Distinct terms whose counts a task sums up before it hands them on.
COUNTED_TERMS = 300_000
#: The highest count that a sketch tells apart.
_TOP = 255
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII digits and letters, in small letters, and of any characters beyond ASCII."""
    return (text or "").encode().translate(_LETTERS).split()


def _places(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    """Three places for each term among ``width``, a power of two."""
    spread = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [(spread >> np.uint64(shift) & np.uint64(width - 1)).astype(np.int64) for shift in (7, 15, 23)]


def sketch(counts: Counter) -> bytes:
    """Largest values at each place, in two halves: bits for terms that occur, and bytes for their counts.

    There are at least 16 bits and 2 bytes for every term, so few terms share all their places.
    """
    width = 1 << max(6, (16 * len(counts) - 1).bit_length())
    hashes = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts))
    occurs, largest = np.zeros(width, np.uint8), np.zeros(width // 8, np.uint8)
    for at in _places(hashes, width):
        occurs[at] = 1
    np.maximum.at(largest, hashes & (width // 8 - 1), np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), _TOP).astype(np.uint8))
    return np.packbits(occurs).tobytes() + largest.tobytes()


def build_index(docs: DataFrame) -> DataFrame:
    """A written table to search ``docs`` with any queries.

    It has two kinds of rows. A document has ``doc_id``, ``text``, ``n_terms``, its
    terms with repeats, and ``sketch``. The others have a ``term`` and ``n_docs``,
    the documents of one part of the corpus that hold it; sums over the parts give
    the whole. Texts without terms, null ones included, are left out. Repeated
    rows are documents of their own, and those without an id count but aren't listed.
    """
    ship_package(docs.sparkSession)

    def counted(held: Counter) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": None, "text": None, "n_terms": None, "sketch": None, "term": list(held), "n_docs": list(held.values())})

    @lean
    def indexed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        # Results leave in small parts, as a batch of long texts takes much memory already.
        for frame in (f.iloc[k : k + 1000] for f in frames for k in range(0, len(f), 1000)):
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"], strict=True):
                counts = Counter(terms(text))
                if counts:
                    held.update(counts.keys())
                    rows.append((doc, text, counts.total(), sketch(counts), None, None))
                if len(held) > COUNTED_TERMS:
                    yield counted(held)
                    held = Counter()
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_terms", "sketch", "term", "n_docs"])
        yield counted(held)

    # As text, ids keep all their digits also in batches that hold a null.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return written(rows.mapInPandas(indexed, "doc_id string, text string, n_terms long, sketch binary, term binary, n_docs long"), "search-index")


class Queries:
    """A batch of queries over one corpus, as arrays: every distinct term of each query, with its weight times its repeats."""

    def __init__(self, queries: Sequence[Counter], n_docs_with: dict[bytes, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms
        known = [[(t, n) for t, n in q.items() if t in n_docs_with] for q in queries]
        self.terms = {t: k for k, t in enumerate(dict.fromkeys(t for q in known for t, _ in q))}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_docs_with[t] + 1))) for t in self.terms}
        self.hashes = np.fromiter(map(zlib.crc32, self.terms), np.int64, len(self.terms))
        #: Queries with a known term, whose places in the batch these are.
        self.of = np.array([k for k, q in enumerate(known) if q], np.int64)
        filled = [q for q in known if q]
        self.starts = np.cumsum([0, *map(len, filled)])[:-1]
        self.at = np.array([self.terms[t] for q in filled for t, _ in q], np.int64)
        self.weights = np.array([weight[t] * n for q in filled for t, n in q], np.int64)

    def _sums(self, impacts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights * impacts[self.at], self.starts)

    def _length(self, n_terms: int) -> int:
        return 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * self.n_docs // self.n_terms

    def bounds(self, folded: bytes, n_terms: int) -> np.ndarray:
        """What the document with this sketch scores at most, for each query."""
        occurs, largest = np.frombuffer(folded, np.uint8).reshape(2, -1)
        occurs = np.unpackbits(occurs)
        most = largest[self.hashes & (len(largest) - 1)]
        for at in _places(self.hashes, len(occurs)):
            most = most * occurs[at]
        count = np.arange(_TOP + 1)
        impact = 1_000_000_000 * count // (1000 * count + 8 * self._length(n_terms))
        impact[_TOP] = 1_000_000
        return self._sums(impact[most])

    def scores(self, text: str, n_terms: int) -> np.ndarray:
        """The document's exact score for each query."""
        impacts, length = np.zeros(len(self.terms), np.int64), 8 * self._length(n_terms)
        for term, n in Counter(terms(text)).items():
            if (k := self.terms.get(term)) is not None:
                impacts[k] = 1_000_000_000 * n // (1000 * n + length)
        return self._sums(impacts)


class Best:
    """The ``k`` highest values above 0 of each query, equal ones by the smaller id, and the value that a new one must reach."""

    def __init__(self, least: np.ndarray, k: int):
        self.least, self.k = np.maximum(least, 1), k
        self.found: list[list[tuple[int, int]]] = [[] for _ in least]

    def add(self, doc: int, values: np.ndarray) -> None:
        for q in np.flatnonzero(values >= self.least).tolist():
            best = self.found[q]
            best.append((-int(values[q]), doc))
            if len(best) >= self.k:
                best.sort()
                del best[self.k :]
                self.least[q] = max(self.least[q], -best[-1][0])

    def rows(self, of: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame([(q, doc, -value) for q, best in zip(of.tolist(), self.found, strict=True) for value, doc in best], columns=["query", "doc_id", "value"]).astype("int64")


def _highest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query; every task hands on ``k`` at most."""
    w = Window.partitionBy("query").orderBy(F.desc("value"), "doc_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _by_bound(queries: Queries, k: int):
    """Documents with the highest bounds of a task, for each query."""

    @lean
    def bounded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(np.zeros(len(queries.of), np.int64), k)
        for frame in frames:
            for doc, folded, n in zip(frame["doc_id"], frame["sketch"], frame["n_terms"], strict=True):
                best.add(doc, queries.bounds(folded, n))
        yield best.rows(queries.of)

    return bounded


def _by_score(queries: Queries, least: np.ndarray, k: int):
    """Documents with the highest scores of a task, among those whose bound reaches ``least`` and the scores found so far."""

    @lean
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(least, k)
        for frame in frames:
            docs, texts, lengths = (frame[c].tolist() for c in ("doc_id", "text", "n_terms"))
            bounds = [queries.bounds(s, n) for s, n in zip(frame["sketch"], lengths, strict=True)]
            # Batches are small, so their bounds fit in memory; what exceeds its threshold most comes first.
            excess = np.array([(b - best.least).max() for b in bounds])
            for at in np.argsort(-excess, kind="stable")[: int((excess >= 0).sum())].tolist():
                if (bounds[at] >= best.least).any():
                    best.add(docs[at], queries.scores(texts[at], lengths[at]))
        yield best.rows(queries.of)

    return scored


def _search(index: DataFrame, queries: Sequence[Counter], k: int) -> DataFrame:
    """``query``, the place in ``queries``, with ``rank``, ``doc_id`` and ``value`` of its best documents."""
    spark, schema = index.sparkSession, "query long, doc_id long, value long"
    docs = index.where("sketch is not null")
    n_docs, n_terms = docs.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    asked = spark.createDataFrame(pd.DataFrame({"term": list(set().union(*queries))}), "term binary")
    held = index.where("term is not null").join(asked, "term").groupBy("term").agg(F.sum("n_docs").alias("n"))
    batch = Queries(queries, {bytes(r["term"]): r["n"] for r in held.collect()}, n_docs, n_terms)
    if not len(batch.of):
        return spark.createDataFrame([], schema + ", rank int")
    listed = docs.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    # The k documents with the highest bounds are scored first: their scores are the thresholds of the whole corpus.
    likely = _highest(listed.select("doc_id", "n_terms", "sketch").mapInPandas(_by_bound(batch, k), schema), k).select("doc_id").distinct()
    # Read from files, this small table has a known size, by which Spark spares the texts a shuffle.
    likely = written(likely, "likely")
    none = np.zeros(len(batch.of), np.int64)
    first = _highest(listed.join(likely, "doc_id", "left_semi").select("doc_id", "text", "n_terms", "sketch").mapInPandas(_by_score(batch, none, k), schema), k)
    reached = {r["query"]: r["value"] for r in first.where(F.col("rank") == k).select("query", "value").collect()}
    least = np.array([reached.get(q, 0) for q in batch.of.tolist()], np.int64)
    return _highest(listed.select("doc_id", "text", "n_terms", "sketch").mapInPandas(_by_score(batch, least, k), schema), k)


def top_documents(index: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "item_id") -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for the ``text`` of each query, if above 0.

    Columns: the query's id, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    come by ascending ``doc_id``. A term's weight falls with the documents that
    hold it, and its part of the score rises with its count in the document,
    more slowly in longer ones. Queries are read in batches of ``BATCH_TERMS``
    terms, and each batch takes two passes over the sketches. Repeated rows count
    as one query, queries without terms have no rows, and neither does an empty table.
    """
    spark = index.sparkSession
    ship_package(spark)
    results: list[DataFrame] = []

    def search(ids: list, batch: list[Counter]) -> None:
        names = spark.createDataFrame([(k, i) for k, i in enumerate(ids)], f"query long, _id {queries.schema[id_column].dataType.simpleString()}")
        found = _search(index, batch, k).join(F.broadcast(names), "query")
        results.append(written(found.select(F.col("_id").alias(id_column), F.col("rank").cast("int").alias("rank"), "doc_id", F.col("value").alias("score")), "ranking"))

    ids, batch, size = [], [], 0
    for row in queries.select(F.col(f"`{id_column}`").alias("id"), "text").distinct().toLocalIterator():
        counts = Counter(terms(row["text"]))
        if counts:
            if size and size + len(counts) > BATCH_TERMS:
                search(ids, batch)
                ids, batch, size = [], [], 0
            ids.append(row["id"])
            batch.append(counts)
            size += len(counts)
    search(ids, batch)
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the corpus that share most with each benchmark item."""
    return top_documents(build_index(read_documents(spark, root)), read_documents(spark, root, "benchmark"))
