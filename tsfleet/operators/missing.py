"""Missing values: counts, constant fill, sibling-sensor fallback, sentinels, interpolation, regular grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsfleet.functions.cleaning import coalesce_with_source, null_if_in


def series_window(keys, ts):
    return Window.partitionBy(*keys).orderBy(ts)


def null_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Missing and total row counts per series and column, in one aggregate, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("n_total")] + [F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*keys).agg(*aggs)
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"m_{i}").alias("n_missing")) for i, c in enumerate(cols)])
    ).alias("s")
    return wide.select(*keys, "n_total", stack).select(*keys, "s.measure", "s.n_missing", "n_total")


def fill_constant(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULL in ``cols`` with a constant; an explicit, opt-in step."""
    return df.fillna({c: value for c in cols})


def fallback_fill(df: DataFrame, cols: Sequence[str], out: str, source_col: str = "source") -> DataFrame:
    """First present value among sibling sensors in order of preference, and which one supplied it."""
    value, source = coalesce_with_source(list(cols))
    return df.withColumn(out, value).withColumn(source_col, source)


def zeros_to_null(df: DataFrame, cols: Sequence[str], sentinels=(0.0,)) -> DataFrame:
    """Treat sentinel values (zero by default) as missing, in those columns only."""
    return df.withColumns({c: null_if_in(c, sentinels) for c in cols})


def interpolate(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str], suffix: str = "", outputs=None) -> DataFrame:
    """Linear interpolation by row position within each series.

    A NULL between present rows at positions i and j takes
    ``v_i + (v_j - v_i)(k - i)/(j - i)``; leading NULLs stay NULL and
    trailing NULLs repeat the last value. The previous present point comes
    from a running ``last(ignorenulls)`` over the ascending window and the
    next one from the same over a descending window: two sorts inside one
    partitioning, O(n) per series, no extra shuffle.
    """
    outputs = outputs or [f"{c}{suffix}" for c in cols]
    asc = series_window(keys, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = "__pos"
    res = df.withColumn(pos, F.row_number().over(series_window(keys, ts)))
    prev_exprs = {}
    for i, c in enumerate(cols):
        present_pos = F.when(F.col(c).isNotNull(), F.col(pos))
        prev_exprs[f"__pv{i}"] = F.last(F.col(c), ignorenulls=True).over(asc)
        prev_exprs[f"__pp{i}"] = F.last(present_pos, ignorenulls=True).over(asc)
    res = res.withColumns(prev_exprs)
    next_exprs = {}
    for i, c in enumerate(cols):
        present_pos = F.when(F.col(c).isNotNull(), F.col(pos))
        next_exprs[f"__nv{i}"] = F.last(F.col(c), ignorenulls=True).over(desc)
        next_exprs[f"__np{i}"] = F.last(present_pos, ignorenulls=True).over(desc)
    res = res.withColumns(next_exprs)
    fills = {}
    for i, (c, o) in enumerate(zip(cols, outputs)):
        pv, pp, nv, np_ = (F.col(f"__pv{i}"), F.col(f"__pp{i}"), F.col(f"__nv{i}"), F.col(f"__np{i}"))
        line = pv + (nv - pv) * (F.col(pos) - pp) / (np_ - pp)
        fills[o] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pv.isNotNull() & nv.isNotNull(), line)
            .when(pv.isNotNull(), pv)
        )
    res = res.withColumns(fills)
    helper = [pos] + [f"__{p}{i}" for i in range(len(cols)) for p in ("pv", "pp", "nv", "np")]
    return res.drop(*helper)


def regularize_daily(df: DataFrame, keys: Sequence[str], date_col: str, cols: Sequence[str]) -> DataFrame:
    """Every calendar date from each series' first to last date; absent dates are flagged ``inserted``.

    The per-series date grid is generated with ``sequence`` from the series
    bounds and left-joined on (keys, date); both sides share that key, so one
    shuffle serves the join.
    """
    bounds = df.groupBy(*keys).agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("lo", "hi")).alias(date_col))
    present = df.select(*keys, date_col, *cols, F.lit(False).alias("inserted"))
    out = grid.join(present, [*keys, date_col], "left")
    return out.select(*keys, date_col, *cols, F.coalesce("inserted", F.lit(True)).alias("inserted"))
