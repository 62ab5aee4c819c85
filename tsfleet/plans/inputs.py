"""Shared inputs of the named jobs, each derived from the raw tables by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.operators.ingest import clean_daily, clean_hourly, quarantine_hourly
from tsfleet.operators.rollup import HOURLY_ROLLUP_SPEC, hourly_to_daily, hourly_to_iso_weekly
from tsfleet.sources.schemas import DAILY_MEASURES, HOURLY_MEASURES
from tsfleet.plans.model_ready import INTERPOLATED, model_ready_daily, series_s
from tsfleet.sources.tables import read_table

KEYS = ["area_code"]
#: Rows that a task takes of a table dealt out by area, on average.
ROWS_PER_TASK = 500_000


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean_hourly_rows(spark: SparkSession, root: str, measures=HOURLY_MEASURES) -> DataFrame:
    """Clean hourly readings: valid reading times, one row per area and hour (only ``measures`` carried)."""
    return clean_hourly(raw(spark, root, "air_hourly"), measures)


def clean_hourly_series(spark: SparkSession, root: str, measures) -> DataFrame:
    """Clean hourly readings with each area's rows in one task, for windows over whole areas.

    The number of tasks follows the number of records, so what one of them sorts doesn't grow with the feed.
    """
    records = raw(spark, root, "air_hourly")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), records.count() // ROWS_PER_TASK + 1)
    return clean_hourly(records.repartition(tasks, *KEYS), measures)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_hourly(raw(spark, root, "air_hourly"))


def daily_readings(spark: SparkSession, root: str, measures=DAILY_MEASURES) -> DataFrame:
    """Clean daily readings: one row per area and date (only ``measures`` carried)."""
    return clean_daily(raw(spark, root, "air_daily"), measures)


def _spec(columns):
    if columns is None:
        return HOURLY_ROLLUP_SPEC
    return {c: how for c, how in HOURLY_ROLLUP_SPEC.items() if c == "SEASON" or c in columns}


def daily_rollup(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Clean hourly readings rolled up to (area_code, FECHA); ``columns`` limits the measures."""
    spec = _spec(columns)
    measures = [c for c in spec if c != "SEASON"]
    return hourly_to_daily(clean_hourly_rows(spark, root, measures), spec=spec)


def weekly_rollup(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Clean hourly readings rolled up to ISO weeks; ``columns`` limits the measures."""
    spec = _spec(columns)
    measures = [c for c in spec if c != "SEASON"]
    return hourly_to_iso_weekly(clean_hourly_rows(spark, root, measures), spec=spec)


def weekly_pm(spark: SparkSession, root: str) -> DataFrame:
    """Weekly PM_CENTRO per area in week order (``week_end``), NULL weeks dropped."""
    return weekly_rollup(spark, root, ["PM_CENTRO"]).where(F.col("PM_CENTRO").isNotNull()).select("area_code", "week_end", "PM_CENTRO")


def model_ready(spark: SparkSession, root: str, measures=INTERPOLATED) -> DataFrame:
    """The model-ready daily table with ``measures`` and what derives from them."""
    return model_ready_daily(daily_readings(spark, root, measures), measures=measures)


def series(spark: SparkSession, root: str) -> DataFrame:
    """Series S: interpolated daily PM_CENTRO per area and Date, as ``y``."""
    measures = ["PM_CENTRO"]
    return series_s(model_ready_daily(daily_readings(spark, root, measures), measures=measures))
