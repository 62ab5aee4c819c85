"""Jobs over the long daily history of every area, and the exchange of series as CSV files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsfleet.operators import calendar_ops, forecasting, frames
from tsfleet.operators.ingest import clean_daily, latest_per_key, valid_hourly
from tsfleet.operators.interventions import intervention_effects as estimate_effects
from tsfleet.plans import inputs, trend_jobs
from tsfleet.session import run_folder
from tsfleet.sources.schemas import DAILY_MEASURES
from tsfleet.sources.sinks import write_csv, write_parquet
from tsfleet.sources.tables import read_csv

KEYS = ["area_code"]


def daily_history(spark: SparkSession, root: str, measures=DAILY_MEASURES) -> DataFrame:
    """One row per area and date of the daily feed, the rolled-up hourly feed or the archive.

    The whole row comes from the first of these that has the date, and
    ``source`` names it. Measures that a source lacks are NULL.
    """
    archive = inputs.raw(spark, root, "air_archive")
    sources = {
        "daily": inputs.daily_readings(spark, root, measures),
        "hourly": inputs.daily_rollup(spark, root, measures).withColumnRenamed("FECHA", "date"),
        "archive": clean_daily(archive, [c for c in measures if c in archive.columns]),
    }
    rows = None
    for place, (name, part) in enumerate(sources.items()):
        values = [F.col(c) if c in part.columns else F.lit(None).cast("double").alias(c) for c in measures]
        part = part.select("area_code", "date", F.lit(-place).alias("_preference"), F.lit(name).alias("source"), "SEASON", *values)
        rows = part if rows is None else frames.append(rows, part)
    return latest_per_key(rows, ["area_code", "date"], order_cols=("_preference",)).drop("_preference")


def full_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Archive, daily feed and rolled-up hourly feed as one daily history of every area; written."""
    df = daily_history(spark, root)
    return write_parquet(df, os.path.join(run_folder(spark, "daily_history"), "daily")).select(*df.columns)


def recent_complete_readings(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """Each area's latest complete daily readings after 2010-01-01, numbered in date order, as forecast charts show them."""
    measures = ["PM_CENTRO", "DEW_POINT", "HUMIDITY", "TEMPERATURE", "WIND_SPEED"]
    complete = frames.drop_invalid(frames.time_filter(daily_history(spark, root, measures), "date", start="2010-01-01", closed="right"), measures)
    position = F.row_number().over(Window.partitionBy(*KEYS).orderBy("date"))
    return frames.slice_rows(complete, KEYS, "date", tail=days).select("area_code", "date", position.alias("position"), *measures)


def daily_value_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM_CENTRO as known at the end of the following day and as known now, with the number of hours that changed.

    Both states pick their latest record per hour in one grouped aggregate, so
    the feed is read and shuffled once.
    """
    rows = valid_hourly(inputs.raw(spark, root, "air_hourly"), ["PM_CENTRO"]).withColumn("date", F.to_date("ts"))
    arrival = F.struct("received_at", "row_no")
    in_time = F.col("received_at") < F.date_add("date", 2).cast("timestamp_ntz")
    hours = rows.groupBy("area_code", "date", "ts").agg(
        F.max_by("PM_CENTRO", F.when(in_time, arrival)).alias("first"), F.max_by("PM_CENTRO", arrival).alias("final")
    )
    return hours.groupBy("area_code", "date").agg(
        F.avg("first").alias("first_value"),
        F.avg("final").alias("final_value"),
        F.count("first").alias("first_hours"),
        F.count("final").alias("final_hours"),
        F.count_if(~F.col("first").eqNullSafe(F.col("final"))).alias("changed_hours"),
    )


def intervention_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much each dated intervention changed its area's daily PM_CENTRO, allowing for trend, month and weekday."""
    return estimate_effects(daily_history(spark, root, ["PM_CENTRO"]), inputs.raw(spark, root, "interventions"), "date", "PM_CENTRO")


def csv_series_exchange(spark: SparkSession, root: str) -> DataFrame:
    """The prepared daily series with area names, written as CSV files and read back from them."""
    measures = ["PM_CENTRO", "HUMIDITY", "COMMULATIVE_PRECIPITATION"]
    names = inputs.raw(spark, root, "areas").groupBy("area_code").agg(F.min("area_name").alias("area_name"))
    series = inputs.model_ready(spark, root, measures).join(names, "area_code", "left")
    series = series.select("area_code", "area_name", "Date", *measures, "log_pmcentro", "log_humidity")
    path = os.path.join(run_folder(spark, "csv_exchange"), "series")
    write_csv(series, path)
    return read_csv(spark, path, schema=series.schema, multiline=True)


def forecast_components_by_holiday(spark: SparkSession, root: str, periods: int = 15) -> DataFrame:
    """What every holiday of an area's calendar adds to the forecast of its logged PM_CENTRO, on each past date and the next 15 days.

    The forecast file has one row per area and date, with effect and bounds of
    each holiday in columns of their own. The effects are point estimates, so
    both bounds equal them.
    """
    folder = run_folder(spark, "holiday_effects")
    models = write_parquet(forecasting.fit_trend_seasonal_models(trend_jobs.trend_rows(spark, root), KEYS, "Date", trend_jobs.TARGET), os.path.join(folder, "models"))
    fitted = models.where("status = 'ok'").select("area_code", F.map_from_arrays("holiday_names", "holiday_effects").alias("_fitted"))
    dates = trend_jobs.calendar_dates(spark, root)
    named = dates.groupBy("calendar_code").agg(F.array_sort(F.collect_set("holiday_name")).alias("_names"))
    areas = fitted.join(trend_jobs.area_calendars(spark, root), "area_code").join(F.broadcast(named), "calendar_code")
    days = calendar_ops.future_frame(inputs.daily_readings(spark, root, []), KEYS, "date", periods).select("area_code", "ds")
    hits = dates.select("calendar_code", F.col("date").alias("ds"), F.col("holiday_name").alias("_hit"))
    days = days.join(areas, "area_code").join(F.broadcast(hits), ["calendar_code", "ds"], "left")
    # At most one holiday falls on a date, so a row per date says all; the others follow from it without a shuffle.
    on_day = F.when(F.col("_hit").isNotNull(), F.coalesce(F.col("_fitted")[F.col("_hit")], F.lit(0.0)))
    days = write_parquet(days.select("area_code", "ds", "_names", "_hit", on_day.alias("_effect")), os.path.join(folder, "days"))

    def effect(name: Column) -> Column:
        return F.when(F.col("_hit") == name, F.col("_effect")).otherwise(0.0)

    effects = days.select("*", F.explode("_names").alias("holiday_name")).select("area_code", "ds", "holiday_name", effect(F.col("holiday_name")).alias("effect"))
    effects = write_parquet(effects.withColumns({"effect_lower": F.col("effect"), "effect_upper": F.col("effect")}), os.path.join(folder, "effects"))
    # Calendars are a fixed table of a few hundred rows.
    names = sorted(r[0] for r in inputs.raw(spark, root, "holidays").select("holiday_name").distinct().collect() if r[0] is not None)
    wide = [F.when(F.array_contains("_names", n), effect(F.lit(n))).alias(f"{n}_{c}") for n in names for c in ("effect", "effect_lower", "effect_upper")]
    write_csv(days.select("area_code", "ds", *wide), os.path.join(folder, "forecast"))
    return effects
