"""Groups near copies of documents by 64-bit SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.llm.common import one_row_each, read_documents, written
from tsfleet.llm.components import connected_components
from tsfleet.llm.workers import lean
from tsfleet.session import ship_package


def simhash(text: str | None, shingle_words: int) -> int:
    """The bits that over half of the text's word shingles have set in their XXH64 hash (seed 42).

    ASCII letters are lower-cased and words separated by ASCII white space.
    Repeated shingles count each time. A text with fewer words than a shingle is
    one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, shingle_words: int = 3, to: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a long with the same 64 bits."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    @lean
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(to, fingerprint("text"))


def near_fingerprints(prints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in column ``simhash`` that differ in at most ``max_distance`` bits.

    Multi-index hashing: two such fingerprints differ in at most
    ``max_distance // segments`` bits of one segment at least. So each segment's
    table is asked for the values in that small Hamming ball, and the whole
    distance is verified on what it returns. Of two values, only the one that
    lacks the flipped bits asks, which finds each pair once per segment.
    """
    radius, width = max_distance // segments, 64 // segments
    if segments * width != 64 or radius > 1:
        raise ValueError("segments must divide 64 and leave at most one differing bit each")
    mask = (1 << width) - 1
    own = [F.shiftrightunsigned("simhash", s * width).bitwiseAND(F.lit(mask)) for s in range(segments)]
    table = prints.select("simhash", F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), v.alias("value")) for s, v in enumerate(own)])).alias("k")).select("simhash", "k.*")
    ball = table.withColumn("bit", F.lit(-1))
    if radius:
        flips = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda bit: F.expr("value").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bit)) == 0)
        ball = table.withColumn("bit", F.explode(F.concat(F.array(F.lit(-1)), flips)))
        ball = ball.withColumn("value", F.when(F.col("bit") < 0, F.col("value")).otherwise(F.col("value").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest("bit", F.lit(0))))))
    asks, has = ball.alias("p"), table.alias("q")
    found = asks.join(
        has,
        (F.col("p.segment") == F.col("q.segment"))
        & (F.col("p.value") == F.col("q.value"))
        & ((F.col("p.bit") >= 0) | (F.col("p.simhash") < F.col("q.simhash")))
        & (F.bit_count(F.col("p.simhash").bitwiseXOR(F.col("q.simhash"))) <= max_distance),
    )
    return found.select(F.least("p.simhash", "q.simhash").alias("a"), F.greatest("p.simhash", "q.simhash").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``simhash`` and ``component_id``, the smallest id it reaches over near fingerprints.

    Documents with one fingerprint are summed up to it first, so a group of
    copies of any size is a single node. Null ids are left out of the minimum,
    and a group with null ids only has a null component.
    """
    prints = written(with_simhash(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash"), "simhash")
    groups = written(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")), "simhash-groups")
    pairs = near_fingerprints(groups.select("simhash"), max_distance)
    ids = groups.where("first is not null")
    links = pairs.join(ids.select(F.col("simhash").alias("a"), F.col("first").alias("first_a")), "a").join(ids.select(F.col("simhash").alias("b"), F.col("first").alias("first_b")), "b")
    linked = connected_components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    labels = groups.join(linked, groups["first"] == linked["node"], "left").select("simhash", F.coalesce("component", "first").alias("component_id"))
    return prints.join(labels, "simhash").select("doc_id", "simhash", "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with its own columns.

    Rows without an id stay only if no document with an id is near; of those with equal fingerprints one stays.
    """
    found = near_copies(docs, shingle_words, max_distance)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    named = one_row_each(docs.where("doc_id is not null").join(first, F.col("doc_id") == F.col("_first"), "left_semi"))
    alone = found.where("component_id is null").select(F.col("simhash").alias("_print")).distinct()
    unnamed = with_simhash(docs.where("doc_id is null"), shingle_words, to="_print").join(alone, "_print", "left_semi").dropDuplicates(["_print"])
    return named.unionByName(unnamed.drop("_print"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document of the corpus."""
    found = near_copies(read_documents(spark, root))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
