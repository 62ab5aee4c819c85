"""Links near-duplicate embeddings: an exact range join over cells around pivot vectors.

The angle between two vectors is a metric. Every vector has its home in a cell:
the ring, at some range of angles, around its nearest pivot. By the triangle
inequality, a vector within the angle ``r`` of a ring's member lies at most ``r``
outside that ring, so it visits just the rings where this can be, and each cell
then finds all links of its own members alone. Embeddings with clusters visit
few cells; where all vectors are about equally far apart, no pivot tells them
apart, and every vector visits nearly every cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.llm.common import read_documents, written
from tsfleet.llm.components import connected_components
from tsfleet.llm.workers import lean
from tsfleet.session import ship_package

#: Vectors whose home is one cell, which a task holds in memory. Larger cells get fewer visitors.
CELL_ROWS = 8192
#: Pivots at most, as every task holds them all.
MAX_PIVOTS = 4096
#: Steps in which a pivot's angles are counted to cut its rings.
ANGLE_STEPS = 512
#: Angles are widened by this much against rounding.
_SLACK = 1e-6


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long lists."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1. Scaling by a power of two first keeps squares of extreme values finite."""
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def _angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit(rows) @ pivots.T, -1, 1))


def _mixed(ids: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 that share no pattern with the ids."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts whose vectors have one length each."""
    sizes = np.diff(batch.column("vector").offsets.to_numpy())
    for size in np.unique(sizes):
        yield batch.take(pa.array(np.flatnonzero(sizes == size)))


def _distinct(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``node``, the smallest id of each distinct vector, ``copies``, and the ``vector``; unusable ones are left out."""
    value = F.col(f"`{column}`")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(usable & F.col(f"`{id_column}`").isNotNull())
    return rows.groupBy(value.alias("vector")).agg(F.min(f"`{id_column}`").alias("node"), F.count(F.lit(1)).alias("copies"))


def _rings(counts: pd.DataFrame) -> pd.DataFrame:
    """Cells as ranges of angle steps around each pivot, with the number of ``parts`` that a full step is cut into."""
    rings = []
    for pivot, of_pivot in counts.sort_values("step").groupby("pivot"):
        held = CELL_ROWS
        for step, n in zip(of_pivot["step"].tolist(), of_pivot["n"].tolist(), strict=True):
            if held + n > CELL_ROWS:
                rings.append([pivot, step, step, max(1, math.ceil(n / CELL_ROWS))])
                held = 0
            rings[-1][2], held = step, held + n
    found = pd.DataFrame(rings, columns=["pivot", "low", "high", "parts"])
    found["first"] = found["parts"].cumsum() - found["parts"]
    return found


class _Links:
    """Links between the members of one cell and the vectors that visit it."""

    def __init__(self, members: pa.RecordBatch, min_cosine: float):
        self.ids = members.column("node").to_numpy()
        self.rows = _unit(_matrix(members.column("vector")))
        self.short, self.least = self.rows.astype(np.float32), min_cosine
        self.unsure = 1e-6 + self.rows.shape[1] * 1.2e-7
        self.n_links = np.zeros(len(self.ids), np.int64)
        self.group = np.arange(len(self.ids))

    def _near(self, visitors: np.ndarray) -> np.ndarray:
        """Whether each member and visitor link: single precision decides all but the close cases."""
        cosine = self.short @ visitors.astype(np.float32).T
        near = cosine >= self.least
        a, b = np.nonzero(np.abs(cosine - np.float32(self.least)) <= self.unsure)
        near[a, b] = (self.rows[a] * visitors[b]).sum(axis=1) >= self.least
        return near

    def meet(self, visitors: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Count the links to the visitors; one link of each visitor that has any."""
        near = self._near(_unit(_matrix(visitors.column("vector"))))
        linked = np.flatnonzero(near.any(axis=0))
        at = np.flatnonzero(near.any(axis=1))
        near = near[np.ix_(at, linked)]
        self.n_links[at] += near @ visitors.column("copies").to_numpy()[linked]
        while len(linked):
            # Members that share a visitor belong to one group, named after its first member.
            group = self.group[at][:, None]
            low, high = np.where(near, group, len(self.group)).min(axis=0), np.where(near, group, -1).max(axis=0)
            if (low == high).all():
                ids, to = visitors.column("node").to_numpy()[linked], self.ids[low]
                return ids[ids != to], to[ids != to]
            to = np.arange(len(self.group))
            np.minimum.at(to, high, low)
            while (to[to] != to).any():
                to = to[to]
            self.group = to[self.group]
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


def _join(min_cosine: float, chunk: int = 1024):
    """Members of a cell come first, so a task holds one cell and a batch of visitors at a time."""

    def rows(a, b, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "n_links"])

    def finished(cell: _Links) -> pa.RecordBatch:
        return rows(cell.ids, cell.ids[cell.group], cell.n_links)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, cell = None, [], None
        for batch in batches:
            keys = batch.column("cell").to_numpy() * 2 + batch.column("visits").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, z in zip(cuts, cuts[1:], strict=False):
                if a == z:
                    continue
                part, number, visits = batch.slice(a, z - a), int(keys[a]) // 2, int(keys[a]) % 2
                if number != now:
                    if cell:
                        yield finished(cell)
                    now, members, cell = number, [], None
                if not visits:
                    members.append(part)
                    continue
                if cell is None:
                    cell = _Links(pa.Table.from_batches(members).combine_chunks().to_batches()[0], min_cosine)
                for k in range(0, len(part), chunk):
                    found = cell.meet(part.slice(k, chunk))
                    yield rows(*found, np.full(len(found[0]), None))
        if cell:
            yield finished(cell)

    return join


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vectors`` with ``n_links``, the other rows whose cosine is at least ``min_cosine``, and ``component_id``.

    ``component_id`` is the smallest id that a row reaches over links, its own
    included. Equal vectors are joined once, as one with ``copies``. Vectors that
    are null, empty or zero or hold null or non-finite values link with nothing,
    nor do rows without an id, whose component is null, or vectors of different
    lengths. Repeated rows are vectors of their own. Columns named like the two
    added ones are replaced, and an empty table gives no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    spark, radius = vectors.sparkSession, math.acos(min_cosine) + _SLACK
    ship_package(spark)
    distinct = written(_distinct(vectors, id_column, column), "distinct-vectors")
    sizes = distinct.groupBy(F.size("vector").alias("size")).count()
    pivots: dict[int, np.ndarray] = {}
    first: dict[int, int] = {}
    for size, n in sorted(map(tuple, sizes.collect())):
        wanted = min(MAX_PIVOTS, math.ceil(n / CELL_ROWS))
        # Dense regions get more pivots, as these are drawn at random, by a hash.
        drawn = distinct.where(F.size("vector") == size).select("vector").orderBy(F.xxhash64("vector"), "vector").limit(wanted).collect()
        first[size], pivots[size] = sum(map(len, pivots.values())), _unit(np.array([r["vector"] for r in drawn], float))

    @lean
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_size(batch):
                rows = _matrix(part.column("vector"))
                angle = _angles(rows, pivots[rows.shape[1]])
                pivot = angle.argmin(axis=1)
                step = (angle[np.arange(len(rows)), pivot] / math.pi * ANGLE_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pivot + first[rows.shape[1]], pa.int64()), pa.array(step, pa.int64())], names=[*part.schema.names, "pivot", "step"])

    fields = f"vector {distinct.schema['vector'].dataType.simpleString()}, node long, copies long"
    placed = written(distinct.mapInArrow(nearest, f"{fields}, pivot long, step long"), "placed-vectors")
    # At most MAX_PIVOTS * ANGLE_STEPS rows, whatever the number of vectors.
    rings = _rings(placed.groupBy("pivot", "step").agg(F.count(F.lit(1)).alias("n")).toPandas())
    of_size = {size: rings[rings["pivot"].between(first[size], first[size] + len(p) - 1)] for size, p in pivots.items()}

    @lean
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for its home and once for every cell it visits, the home included."""
        for batch in batches:
            for part in _by_size(batch):
                rows = _matrix(part.column("vector"))
                size = rows.shape[1]
                angle = _angles(rows, pivots[size])
                near = angle.min(axis=1)
                pivot, step, node = (part.column(c).to_numpy() for c in ("pivot", "step", "node"))
                for _, at, low, high, parts, start in of_size[size].itertuples():
                    from_pivot = angle[:, at - first[size]]
                    home = np.flatnonzero((pivot == at) & (step >= low) & (step <= high))
                    # A link's other end is no nearer to its own pivot than to any other one.
                    visits = np.flatnonzero((from_pivot + radius >= low * math.pi / ANGLE_STEPS) & (from_pivot - radius <= (high + 1) * math.pi / ANGLE_STEPS) & (from_pivot - near <= 2 * radius))
                    chosen = [(home, start + _mixed(node[home]) % parts, False), *((visits, np.full(len(visits), start + k), True) for k in range(parts))]
                    for index, cell, is_visit in chosen:
                        if len(index):
                            kept = part.select(["vector", "node", "copies"]).take(pa.array(index))
                            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cell, pa.int64()), pa.array(np.full(len(index), is_visit))], names=["vector", "node", "copies", "cell", "visits"])

    cells = int(rings["parts"].sum())
    by_cell = placed.mapInArrow(dealt, f"{fields}, cell long, visits boolean").repartitionById(max(1, cells), F.col("cell").cast("int")).sortWithinPartitions("cell", "visits")
    found = written(by_cell.mapInArrow(lean(_join(min_cosine)), "a long, b long, n_links long"), "vector-links")
    groups = connected_components(found.select("a", "b"))
    nodes = placed.select(F.col("vector").alias("_vector"), "node", "copies").join(found.where("n_links is not null").select(F.col("a").alias("node"), "n_links"), "node")
    nodes = nodes.join(groups, "node", "left").select("_vector", (F.col("n_links") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    own, value = F.col(f"`{id_column}`"), F.col(f"`{column}`")
    rows = vectors.drop("n_links", "component_id")
    joined = rows.join(nodes, (value == F.col("_vector")) & own.isNotNull(), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", own).alias("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, and whether it stays when one of each group does."""
    found = near_vectors(read_documents(spark, root, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
