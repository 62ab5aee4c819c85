"""Named jobs for a first look at the series: correlograms, frequent values, bootstrap bands and shares of variance."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.operators import correlation, describe
from tsfleet.operators.rollup import hourly_to_monthly
from tsfleet.plans import inputs
from tsfleet.session import run_folder
from tsfleet.sources.schemas import DAILY_MEASURES
from tsfleet.sources.sinks import write_parquet

EXPLORED = ["PM_CENTRO", "TEMPERATURE"]


def series_by_grain(spark: SparkSession, root: str, measures: list[str]) -> DataFrame:
    """Daily, weekly and monthly series of ``measures`` as rows of area, measure, grain, date and ``y``."""

    def long(df: DataFrame, grain: str, date) -> DataFrame:
        return df.select("area_code", F.lit(grain).alias("grain"), date.alias("date"), *measures).unpivot(["area_code", "grain", "date"], measures, "measure", "y").where("y is not null")

    hourly = inputs.clean_hourly_rows(spark, root, measures)
    spec = {"SEASON": "min"} | {m: "mean" for m in measures}
    daily = long(inputs.model_ready(spark, root, measures), "daily", F.col("Date"))
    weekly = long(inputs.weekly_rollup(spark, root, measures), "weekly", F.col("week_end"))
    monthly = long(hourly_to_monthly(hourly, spec=spec), "monthly", F.to_date(F.concat("YM", F.lit("-01"))))
    return daily.unionByName(weekly).unionByName(monthly)


def exploration_correlograms(spark: SparkSession, root: str) -> DataFrame:
    """Correlograms of daily, weekly and monthly PM_CENTRO and temperature of every area."""
    found = correlation.correlogram(series_by_grain(spark, root, EXPLORED), ["area_code", "measure", "grain"], "date", "y")
    return found.select("area_code", "measure", "grain", "lag", "acf", "pacf", "band")


def profile_top_values(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The most frequent values of every daily measure; days that repeat another day's readings are written beside them."""
    daily = inputs.daily_readings(spark, root)
    folder = run_folder(spark, "top_values")
    write_parquet(describe.repeated_rows(daily, ["area_code"], "date", DAILY_MEASURES), os.path.join(folder, "repeated_days"))
    found = describe.top_values(daily, ["area_code"], DAILY_MEASURES, top).withColumnRenamed("n", "n_days")
    return write_parquet(found, os.path.join(folder, "top_values")).select("area_code", "measure", "value_rank", "value", "n_days", "share")


def seasonal_profile_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM_CENTRO per area, year and month with a bootstrap 95% band."""
    ready = inputs.model_ready(spark, root, ["PM_CENTRO"])
    return describe.bootstrap_profile(ready, ["area_code", "year", "month"], "Date", "PM_CENTRO")
