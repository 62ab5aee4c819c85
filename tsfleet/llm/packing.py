"""Packs tokenized documents into as few fixed-length training sequences as it can."""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tsfleet.llm.common import own_columns, read_documents, set_aside, written
from tsfleet.llm.encoding import KEPT_WORDS, encoder, tokenizer_path
from tsfleet.llm.workers import lean_encoding, lean_group
from tsfleet.session import ship_package

#: Pieces that one task packs together. Larger groups leave less unused space, and need more memory.
GROUP_ITEMS = 50_000
#: Columns that packing adds for its own use.
ADDED = ("_item", "_group", "_filled", "_gap")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Encode each document, append ``end_id``, and cut it into pieces of at most ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` in its document,
    ``length``, and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit integers. A null or empty text is the end id alone.
    """
    ship_package(docs.sparkSession)
    step = 4 * capacity

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, kept_words).encode
        end = np.array([end_id], "<u4").tobytes()
        for frame in frames:
            rows = []
            for row, text in enumerate(frame["text"]):
                ids = encode(text) + end
                rows += [(row, k // step, k // 4, len(ids[k : k + step]) // 4, zlib.crc32(ids[k : k + step])) for k in range(0, len(ids), step)]
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy()[out.pop("row").to_numpy(dtype=np.int64)])
            yield out

    # As text, ids keep all their digits also in batches that hold a null.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = rows.mapInPandas(lean_encoding(pieces), "doc_id string, piece int, start long, length long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can stay below.

    The largest sum over two families of dual feasible functions. The first
    counts pieces above ``capacity - e`` as whole bins and drops those below
    ``e``; the second rounds each length down to a multiple of ``capacity / k``
    unless it divides evenly.
    """
    if not len(lengths):
        return 0
    sizes = np.arange(capacity + 1, dtype=np.int64)
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(count * sizes)])
    number = np.concatenate([[0], np.cumsum(count)])
    e = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - e + 1]
    best = int((whole * capacity + total[capacity - e + 1] - total[e]).max())
    bound = -(-best // capacity)
    for k in range(1, 60):
        scaled = sizes * (k + 1)
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        bound = max(bound, -(-int((count * value).sum()) // (k * capacity)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and offset of each length, longest first into the fullest bin that has room, and the number of bins."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms is set while a bin with room r is open
    for i, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets, n


def _packer(capacity: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy(np.int64)
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths, minlength=used).astype(np.int64)
        first = (turn << 48) + (int(frame["_group"].iloc[0]) << 20)
        return frame.drop(columns="_group").assign(sequence_id=first + bins, offset=offsets, _filled=filled[bins], _gap=used - fewest_bins(lengths, capacity))

    return packed


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence holds at most ``capacity`` ids without gaps.

    Pieces are dealt at random into groups of about ``GROUP_ITEMS`` and packed
    by best-fit decreasing, and a lower bound certifies each group's number of
    sequences. Groups above their bound pool the pieces of their unfilled
    sequences, deal them anew and pack again, as long as that saves sequences.
    ``length`` must lie between 1 and ``capacity``; other columns pass through,
    repeated rows are pieces of their own, and an empty table gives no rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    own = pieces.drop("sequence_id", "offset")
    kept = set_aside(own, *ADDED)
    columns = [F.col(f"`{c}`") for c in kept.columns]
    todo = written(kept.select(*columns, F.monotonically_increasing_id().alias("_item")), "pieces")
    added = [StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("_filled", LongType()), StructField("_gap", IntegerType())]
    schema = StructType([*todo.schema.fields, *added])
    n, sequences_before = todo.count(), None
    done: list[DataFrame] = []
    for turn in itertools.count():
        groups = max(1, math.ceil(n / GROUP_ITEMS))

        dealt = todo.withColumn("_group", F.pmod(F.xxhash64("_item", F.lit(turn)), F.lit(groups)))
        result = written(dealt.groupBy("_group").applyInPandas(lean_group(_packer(capacity, turn)), schema), "packed")
        # Every sequence has one piece at offset 0.
        sequences = result.where("offset = 0").count()
        if sequences_before is not None and sequences >= sequences_before:
            break
        if sequences_before is not None:
            done.pop()
        last = (F.col("_gap") == 0) | (F.col("_filled") == capacity)
        done += [result.where(last), result.where(~last)]
        todo = result.where(~last).select(*todo.columns)
        n, sequences_before = todo.count(), result.where(~last & (F.col("offset") == 0)).count()
        if groups == 1 or not n:
            break
    return reduce(DataFrame.unionAll, done).select(*own_columns(own, *ADDED).values(), "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str, capacity: int = 2048) -> DataFrame:
    """Every piece of the corpus with its place in the packed training sequences."""
    return pack_pieces(cut_pieces(read_documents(spark, root), tokenizer_path(), capacity, end_id=0), capacity)
