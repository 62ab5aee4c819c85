"""Named jobs of the trend-seasonal model with holiday effects and weather regressors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.operators import evaluate, forecasting
from tsfleet.plans import inputs
from tsfleet.plans.jobs import TEST_START, latest_outlook
from tsfleet.session import run_folder
from tsfleet.sources.sinks import write_parquet

KEYS = ["area_code"]
TARGET = "log_pmcentro"
# Weather regressors that act multiplicatively on the trend (unstandardized, as the source adds them).
TREND_REGRESSORS = ["HUMIDITY", "TEMPERATURE", "WIND_SPEED", "COMMULATIVE_PRECIPITATION"]


def area_calendars(spark: SparkSession, root: str) -> DataFrame:
    """(area_code, calendar_code) of every area."""
    areas = inputs.raw(spark, root, "areas").select("area_code", "network_code")
    nets = inputs.raw(spark, root, "networks").select("network_code", "calendar_code")
    return areas.join(F.broadcast(nets), "network_code").select("area_code", "calendar_code")


def calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    """(calendar_code, date, holiday_name) of every holiday, a small table of fixed size."""
    hol = inputs.raw(spark, root, "holidays").select("calendar_code", F.col("holiday_date").alias("date"), "holiday_name")
    return hol.dropDuplicates(["calendar_code", "date"])


def area_holidays(spark: SparkSession, root: str) -> DataFrame:
    """(area_code, date, holiday_name) for every holiday of each area's calendar."""
    return area_calendars(spark, root).join(F.broadcast(calendar_dates(spark, root)), "calendar_code").select("area_code", "date", "holiday_name")


def _with_holidays(df: DataFrame, hol: DataFrame, date_col: str) -> DataFrame:
    return df.join(hol.withColumnRenamed("date", date_col), ["area_code", date_col], "left")


def trend_rows(spark: SparkSession, root: str, regressors=()) -> DataFrame:
    mr = inputs.model_ready(spark, root, ["PM_CENTRO", *regressors])
    cond = F.col(TARGET).isNotNull()
    for c in regressors:
        cond = cond & F.col(c).isNotNull()
    rows = mr.where(cond).select("area_code", "Date", TARGET, *regressors, "log_pmcentro_offset")
    return _with_holidays(rows, area_holidays(spark, root), "Date")


def fit_trend_seasonal(spark: SparkSession, root: str) -> DataFrame:
    """Trend-seasonal model with holidays per area on logged daily PM_CENTRO; the model table is written."""
    models = forecasting.fit_trend_seasonal_models(trend_rows(spark, root), KEYS, "Date", TARGET)
    return write_parquet(models, os.path.join(run_folder(spark, "trend_seasonal"), "models")).select(*models.columns)


def fit_with_regressors(spark: SparkSession, root: str) -> DataFrame:
    """The trend-seasonal model with weather regressors acting multiplicatively on the trend; written."""
    models = forecasting.fit_trend_seasonal_models(trend_rows(spark, root, TREND_REGRESSORS), KEYS, "Date", TARGET, TREND_REGRESSORS)
    return write_parquet(models, os.path.join(run_folder(spark, "trend_seasonal_x"), "models")).select(*models.columns)


def forecast_components(spark: SparkSession, root: str, horizon: int = 15, regressors=()) -> DataFrame:
    """15-day forecast of logged daily PM_CENTRO split into trend, yearly, weekly and holiday parts, 80% bounds.

    The model is that of ``fit_trend_seasonal``, or with ``regressors`` that of
    ``fit_with_regressors``. Their future values come from the latest issued
    weather outlook; dates without one get NULL regressors and NULL forecasts.
    """
    rows = trend_rows(spark, root, regressors)
    last = rows.groupBy("area_code").agg(F.max("Date").alias("__last"))
    days = last.select("area_code", F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", horizon))).alias("ds"))
    outlook = latest_outlook(inputs.raw(spark, root, "weather_outlook")).select("area_code", F.col("target_date").alias("ds"), *regressors)
    future = days.join(outlook, ["area_code", "ds"], "left")
    future = _with_holidays(future, area_holidays(spark, root), "ds")
    out = forecasting.forecast_trend_seasonal(rows, future, KEYS, "Date", TARGET, regressors)
    return write_parquet(out, os.path.join(run_folder(spark, "trend_components"), "forecasts")).select(*out.columns)


def backtest_trend_seasonal(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward backtest of the trend-seasonal model with holidays, scored on the original scale."""
    rows = trend_rows(spark, root).withColumnRenamed(TARGET, "y")
    offsets = rows.groupBy("area_code").agg(F.first("log_pmcentro_offset").alias("__off"))
    folds = evaluate.walk_forward_folds(rows.drop("log_pmcentro_offset"), KEYS, "Date", TEST_START, 15, 5)
    fc = forecasting.fold_forecasts(folds, KEYS, "Date", forecasting.trend_seasonal_fold_model("Date"), ["holiday_name"], 5)
    fc = fc.join(offsets, "area_code").withColumns({c: F.exp(F.col(c)) - F.col("__off") for c in ("y", "yhat", "yhat_lower", "yhat_upper")}).drop("__off")
    fc = fc.withColumn("model", F.lit("TREND_SEASONAL"))
    path = os.path.join(run_folder(spark, "trend_backtest"), "fold_forecasts")
    fc.write.mode("overwrite").partitionBy("model", "cutoff").parquet(path)
    fc = spark.read.parquet(path)
    return evaluate.backtest_metrics(fc, KEYS, "Date", TARGET, "TREND_SEASONAL", 5).select("area_code", *evaluate.BACKTEST_COLUMNS)

