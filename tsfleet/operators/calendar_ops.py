"""Calendar operators: series positions, calendar columns, holiday and intervention
regressors, future dates and trend changepoint candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsfleet.functions import calendar as cal
from tsfleet.operators.missing import series_window


def series_positions(df: DataFrame, keys: Sequence[str], ts: str, period: int = 365) -> DataFrame:
    """0-based row position t, cycle t div period and phase t mod period."""
    t = F.row_number().over(series_window(keys, ts)) - 1
    res = df.withColumn("t", t.cast("long"))
    return res.withColumns({"cycle": F.floor(F.col("t") / period).cast("long"), "phase": F.pmod(F.col("t"), F.lit(period)).cast("int")})


def calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Calendar parts, period keys, day-of-month bucket and sortable weekday label."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "iso_week": cal.iso_week(d),
            "weekday": F.weekday(d),
            "ym": cal.year_month_key(d),
            "yyyymm": cal.year_month_key(d, sep=""),
            "yyyyww": cal.year_week_key(d),
            "day_bucket": cal.day_bucket(d),
            "weekday_label": cal.weekday_label(d),
        }
    )


def holiday_features(daily: DataFrame, areas: DataFrame, networks: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """One indicator row per daily row that falls on a holiday of its area's calendar.

    Networks and holidays are small and fixed in size (tens of networks, a few
    hundred holidays), so they are broadcast. The area table grows with the
    data, so its join is left to the optimizer's runtime size check.
    """
    area_cal = areas.select("area_code", "network_code").join(F.broadcast(networks.select("network_code", "calendar_code")), "network_code")
    hol = holidays.select("calendar_code", F.col("holiday_date").alias(date_col), "holiday_name").dropDuplicates(["calendar_code", date_col, "holiday_name"])
    days = daily.select("area_code", date_col).join(area_cal.select("area_code", "calendar_code"), "area_code")
    hits = days.join(F.broadcast(hol), ["calendar_code", date_col])
    return hits.select("area_code", date_col, "holiday_name", F.lit(1.0).alias("indicator"))


def intervention_flags(daily: DataFrame, interventions: DataFrame, date_col: str = "date") -> DataFrame:
    """Step and impulse regressors: one row per daily row and intervention of the same area."""
    iv = interventions.select(
        "area_code", "intervention_id", F.lower(F.trim(F.col("kind"))).alias("kind"), "start_date", "end_date"
    ).where(F.col("kind").isin("step", "impulse"))
    joined = daily.select("area_code", date_col).join(iv, "area_code")
    d = F.col(date_col)
    step_on = (d >= F.col("start_date")) & (F.col("end_date").isNull() | (d <= F.col("end_date")))
    impulse_on = F.when(F.col("end_date").isNull(), d == F.col("start_date")).otherwise(d.between(F.col("start_date"), F.col("end_date")))
    on = F.when(F.col("kind") == "step", step_on).otherwise(impulse_on)
    return joined.select("area_code", date_col, "intervention_id", "kind", F.when(on, 1.0).otherwise(0.0).alias("flag"))


def future_frame(df: DataFrame, keys: Sequence[str], date_col: str, periods: int = 15, out: str = "ds") -> DataFrame:
    """Each series' present dates (is_future false), then the next ``periods`` calendar days."""
    keys = list(keys)
    hist = df.select(*keys, F.col(date_col).alias(out)).distinct().withColumn("is_future", F.lit(False))
    last = df.groupBy(*keys).agg(F.max(date_col).alias("__last"))
    fut = last.select(*keys, F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", periods))).alias(out)).withColumn("is_future", F.lit(True))
    return hist.unionByName(fut)


def changepoint_candidates(df: DataFrame, keys: Sequence[str], ts: str, n_changepoints: int = 30, changepoint_range: float = 0.95, given=None) -> DataFrame:
    """Evenly spaced candidate dates over the first ``changepoint_range`` of each history, or given dates before its end.

    Candidate j (1..k, k = min(n_changepoints, h - 1), h = floor(range·n)) is the
    date at position round(j·(h - 1)/k), halves to even.
    """
    keys = list(keys)
    if given is not None:
        dates = [str(d) for d in given]
        last = df.groupBy(*keys).agg(F.max(ts).alias("__last"))
        g = last.select(*keys, "__last", F.explode(F.array(*[F.lit(d).cast("date") for d in dates])).alias("changepoint"))
        g = g.where(F.col("changepoint") < F.col("__last"))
        return g.select(*keys, F.row_number().over(Window.partitionBy(*keys).orderBy("changepoint")).cast("int").alias("j"), "changepoint")
    w = series_window(keys, ts)
    rows = df.select(*keys, ts, (F.row_number().over(w) - 1).alias("__pos"), F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("__n"))
    h = F.floor(F.col("__n") * F.lit(changepoint_range))
    k = F.least(F.lit(n_changepoints), h - 1)
    per = rows.groupBy(*keys).agg(F.first("__n").alias("__n")).withColumn("__h", h).withColumn("__k", k).where(F.col("__k") > 0)
    js = per.select(*keys, "__h", "__k", F.explode(F.sequence(F.lit(1), F.col("__k").cast("int"))).alias("j"))
    pos = F.bround(F.col("j") * (F.col("__h") - 1) / F.col("__k"), 0).cast("long")
    js = js.withColumn("__pos", pos)
    return js.join(rows.select(*keys, "__pos", ts), [*keys, "__pos"]).select(*keys, F.col("j").cast("int").alias("j"), F.col(ts).alias("changepoint"))
