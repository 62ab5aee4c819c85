"""Frame operators: align and attach series, append frames, slice rows per series,
filter by time, drop invalid rows, and split date text into parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsfleet.functions.cleaning import finite_or_null


def align(df: DataFrame, other: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows present in both frames, matched on series keys and time (actuals beside forecasts)."""
    return df.join(other, [*keys, ts], "inner")


def attach(df: DataFrame, other: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Add ``cols`` of ``other`` to every row of ``df`` matched on keys and time; unmatched rows get NULL."""
    return df.join(other.select(*keys, ts, *cols), [*keys, ts], "left")


def append(df: DataFrame, other: DataFrame) -> DataFrame:
    """Stack frames by column name; columns missing on one side are NULL (history with forecasts)."""
    return df.unionByName(other, allowMissingColumns=True)


def slice_rows(df: DataFrame, keys: Sequence[str], ts: str, head: int | None = None, tail: int | None = None, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Per series: the first ``head`` rows, the last ``tail`` rows, or positions ``start`` (inclusive) to ``stop`` (exclusive).

    A negative ``stop`` counts from the end, so ``stop=-5`` keeps all but the last five rows.
    """
    asc = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(ts))) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    res = df.withColumns({"__pos": asc, "__n": n})
    cond = F.lit(True)
    if head is not None:
        cond = cond & (F.col("__pos") < head)
    if tail is not None:
        cond = cond & (F.col("__pos") >= F.col("__n") - tail)
    if start is not None:
        cond = cond & (F.col("__pos") >= (start if start >= 0 else F.col("__n") + start))
    if stop is not None:
        cond = cond & (F.col("__pos") < (stop if stop >= 0 else F.col("__n") + stop))
    return res.where(cond).drop("__pos", "__n")


def time_filter(df: DataFrame, ts: str, start=None, end=None, closed: str = "both") -> DataFrame:
    """Rows with ``ts`` between ``start`` and ``end``; ``closed`` is 'both', 'left', 'right' or 'neither'.

    The predicate is a plain comparison on the column, so it reaches the scan.
    """
    c = F.col(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((c >= F.lit(start)) if closed in ("both", "left") else (c > F.lit(start)))
    if end is not None:
        cond = cond & ((c <= F.lit(end)) if closed in ("both", "right") else (c < F.lit(end)))
    return df.where(cond)


def drop_invalid(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn NaN and infinities into NULL in ``cols``, then drop rows missing any of them."""
    return df.withColumns({c: finite_or_null(c) for c in cols}).dropna(subset=list(cols))


def split_date_string(df: DataFrame, col: str, names=("year", "month", "day")) -> DataFrame:
    """Split 'yyyy-MM-dd...' text on '-' into year, month (an integer) and the rest of the text."""
    text = F.col(col).cast("string")
    parts = F.split(text, "-", 3)
    return df.withColumns(
        {
            names[0]: F.try_element_at(parts, F.lit(1)),
            names[1]: F.try_element_at(parts, F.lit(2)).try_cast("int"),
            names[2]: F.try_element_at(parts, F.lit(3)),
        }
    )
