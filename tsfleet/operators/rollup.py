"""Change of time grain: hourly to daily, ISO weekly and monthly; daily to Monday-closed weeks.

Each rollup is one grouped aggregate: partial aggregation in every task,
one shuffle on the group keys, final aggregation. Aggregates skip NULLs;
a sum over no values is 0 (``sum0``), every other aggregate over no values
is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsfleet.functions.calendar import iso_week, iso_week_end, iso_year, week_label_monday, year_month_key
from tsfleet.functions.cleaning import safe_log
from tsfleet.sources.schemas import DAILY_MEASURES, HOURLY_MEASURES

# Aggregate per measure used when hourly readings become daily, weekly or monthly rows:
# season is the minimum, readings are means, the running precipitation total its maximum.
HOURLY_ROLLUP_SPEC = {
    "SEASON": "min",
    **{c: "mean" for c in HOURLY_MEASURES if c not in ("PRECIPITAITON", "COMMULATIVE_PRECIPITATION")},
    "COMMULATIVE_PRECIPITATION": "max",
}

# Aggregate per measure for Tuesday-to-Monday weeks of daily readings: precipitation is summed.
DAILY_WEEKLY_SPEC = {
    "SEASON": "min",
    **{c: "mean" for c in DAILY_MEASURES if c not in ("PRECIPITAITON", "COMMULATIVE_PRECIPITATION")},
    "PRECIPITAITON": "sum0",
    "COMMULATIVE_PRECIPITATION": "max",
}

_AGGS = {
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "sum": F.sum,
    "sum0": lambda c: F.coalesce(F.sum(c), F.lit(0.0)),
    "first": F.first,
}


def aggregate_spec(spec: Mapping[str, str]) -> list[Column]:
    return [_AGGS[how](F.col(c)).alias(c) for c, how in spec.items()]


def rollup(df: DataFrame, group_cols: Sequence[Column], spec: Mapping[str, str]) -> DataFrame:
    """Group by ``group_cols`` (expressions) and aggregate each column by ``spec``."""
    return df.groupBy(*group_cols).agg(*aggregate_spec(spec))


def hourly_to_daily(clean: DataFrame, keys=("area_code",), ts: str = "ts", spec=HOURLY_ROLLUP_SPEC, date_col: str = "FECHA") -> DataFrame:
    """One row per series and calendar date of ``ts``."""
    out = rollup(clean, [*[F.col(k) for k in keys], F.to_date(F.col(ts)).alias(date_col)], spec)
    return out.select(*keys, date_col, *spec.keys())


def hourly_to_iso_weekly(clean: DataFrame, keys=("area_code",), ts: str = "ts", spec=HOURLY_ROLLUP_SPEC) -> DataFrame:
    """One row per series, ISO week-numbering year (YEAR) and ISO week (Week), with the closing Sunday."""
    d = F.to_date(F.col(ts))
    out = rollup(
        clean,
        [*[F.col(k) for k in keys], iso_year(d).alias("YEAR"), iso_week(d).alias("Week"), iso_week_end(d).alias("week_end")],
        spec,
    )
    return out.select(*keys, "YEAR", "Week", "week_end", *spec.keys())


def hourly_to_monthly(clean: DataFrame, keys=("area_code",), ts: str = "ts", spec=HOURLY_ROLLUP_SPEC, log_col: str = "PM_CENTRO") -> DataFrame:
    """One row per series and month ('yyyy-MM' in YM), plus ``log_<col>`` with the per-series zero switch."""
    out = rollup(clean, [*[F.col(k) for k in keys], year_month_key(F.col(ts)).alias("YM")], spec)
    out = out.select(*keys, "YM", *spec.keys())
    return log_auto(out, keys, log_col, f"log_{log_col}", offset_col=None)


def log_auto(df: DataFrame, keys, col: str, out: str, offset_col: str | None = "offset") -> DataFrame:
    """ln(x), or ln(1 + x) for the whole series when any value is 0; the offset can be kept.

    The switch is a per-series ``bool_or`` computed as a window aggregate, so
    it needs no extra shuffle beyond the series partitioning.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    offset = F.when(F.max(F.when(F.col(col) == 0, 1).otherwise(0)).over(w) == 1, F.lit(1.0)).otherwise(F.lit(0.0))
    tmp = "__offset"
    res = df.withColumn(tmp, offset).withColumn(out, safe_log(F.col(col), F.col(tmp)))
    if offset_col:
        return res.withColumnRenamed(tmp, offset_col)
    return res.drop(tmp)


def daily_to_weekly(daily: DataFrame, keys=("area_code",), date_col: str = "date", spec=DAILY_WEEKLY_SPEC) -> DataFrame:
    """Tuesday-to-Monday bins labelled by the closing Monday, empty bins included.

    Empty bins come from a per-series calendar of labels (first to last),
    generated with ``sequence`` and left-joined to the aggregates; both
    sides are keyed by series and label, so the join is co-partitioned.
    """
    label = week_label_monday(F.col(date_col)).alias(date_col)
    agg = rollup(daily, [*[F.col(k) for k in keys], label], spec)
    bounds = agg.groupBy(*keys).agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias(date_col))
    out = grid.join(agg, [*keys, date_col], "left")
    fill = {c: 0.0 for c, how in spec.items() if how == "sum0"}
    if fill:
        out = out.fillna(fill)
    return out.select(*keys, date_col, *spec.keys())


def daily_mean_all(clean: DataFrame, keys=("area_code",), ts: str = "ts", date_col: str = "date") -> DataFrame:
    """Mean of every numeric column per series and date (season included, as a double)."""
    numeric = ["SEASON", *HOURLY_MEASURES]
    out = clean.groupBy(*keys, F.to_date(F.col(ts)).alias(date_col)).agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]
    )
    return out.select(*keys, date_col, *numeric)
