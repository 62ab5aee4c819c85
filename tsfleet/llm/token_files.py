"""Token ids in files of fixed-width packed blocks, written and read by Spark.

A folder of this format holds two Parquet tables. ``blocks`` has one row per
block: the shard and the place of its first id there, the width in bits, the
documents with their lengths, and the ids packed side by side in the fewest
bits that the vocabulary needs. ``shards`` has the place of each shard's first
id among all ids. Blocks are stored in order, so a reader of any stretch of ids
skips the rest by the file statistics, and unpacks a block with array
operations alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tsfleet.llm.common import read_documents, task_count
from tsfleet.llm.encoding import encoder, tokenizer_path
from tsfleet.session import run_folder, ship_package

BLOCKS = "shard int, block int, first long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, ids binary"
#: A block is closed once it holds this many ids; it always ends with a document.
BLOCK_IDS = 1 << 18


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (unsigned 32-bit) with ``bits`` bits each, lowest bit first, without gaps."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """The ids at ``start`` up to ``start + count`` of a packed block."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", count, 2 * start).astype("<u4")
    raw = np.frombuffer(packed + bytes(8), np.uint8)
    at = np.arange(start, start + count, dtype=np.int64) * bits
    first = at >> 3
    value = np.zeros(count, np.uint64)
    for k in range((bits + 7 + 7) // 8):
        value |= raw[first + k].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` and write their ids under the new folder ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document. A null or empty text gives the end id
    alone, null ids come first, and repeated rows are written each time.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(tokenizer)
        bits = bits_for(max(enc.vocabulary, end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        shard, block, first, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []

        def closed() -> pd.DataFrame:
            row = (shard, block, first, held, bits, doc_ids, [len(p) // 4 for p in parts], pack(np.frombuffer(b"".join(parts), "<u4"), bits))
            return pd.DataFrame([row], columns=["shard", "block", "first", "n_ids", "bits", "doc_ids", "lengths", "ids"])

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(enc.encode(text) + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield closed()
                    block, first, held, doc_ids, parts = block + 1, first + held, 0, [], []
        if parts:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange(task_count(spark), "doc_id").sortWithinPartitions("doc_id")
    # As text, ids keep all their digits also in batches that hold a null.
    ordered = ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(os.path.join(path, "blocks"))
    # One row per shard, so the running sum is over as many rows as the write had tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.read.parquet(os.path.join(path, "blocks")).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    sizes.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"), "n_ids").write.parquet(os.path.join(path, "shards"))


def open_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the place of their first id among all ids."""
    shards = spark.read.parquet(os.path.join(path, "shards")).select("shard", "shard_start")
    return spark.read.parquet(os.path.join(path, "blocks")).join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""
    ship_package(spark)

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                lengths = np.asarray(r.lengths, np.int64)
                ends = np.cumsum(lengths)
                raw = unpack(r.ids, r.bits, 0, r.n_ids).tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in r.doc_ids], "Int64"),
                    "start": r.start + ends - lengths,
                    "n_tokens": lengths,
                    "ids": [raw[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)],
                })

    blocks = open_blocks(spark, path).select("start", "n_ids", "bits", "doc_ids", "lengths", "ids")
    return blocks.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_stretch(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from place ``start`` on; only the blocks that hold them are read."""
    # The shard's range is a filter on the small table; within it, `first` skips row groups.
    shards = spark.read.parquet(os.path.join(path, "shards")).where((F.col("shard_start") < start + count) & (F.col("shard_start") + F.col("n_ids") > start))
    out = []
    for shard in sorted(shards.collect()):
        low, high = start - shard["shard_start"], start + count - shard["shard_start"]
        found = spark.read.parquet(os.path.join(path, "blocks")).where((F.col("shard") == shard["shard"]) & (F.col("first") < high) & (F.col("first") + F.col("n_ids") > low))
        for b in found.select("first", "n_ids", "bits", "ids").orderBy("first").collect():
            a, z = max(0, low - b["first"]), min(b["n_ids"], high - b["first"])
            out.append(unpack(bytes(b["ids"]), b["bits"], a, z - a))
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files in the shared folder and return each document's place and checksum, read from them."""
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, root), path, tokenizer_path(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
