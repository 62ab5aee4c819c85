"""Report jobs that combine several operators over one cached input, and the custom-model
backtest and sequence-window jobs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.operators import correlation, decompose, describe, evaluate, forecasting, transform, unitroot
from tsfleet.plans import inputs
from tsfleet.plans.jobs import LSTM_FEATURES, TEST_START
from tsfleet.session import run_folder
from tsfleet.sources.sinks import write_parquet, write_report

KEYS = ["area_code"]


def series_diagnostic_report(spark: SparkSession, root: str, measure: str = "PM_CENTRO") -> DataFrame:
    """Missing-value count, ADF summary per area; ACF, PACF, ADF and 4-row rolling statistics written per measure and area."""
    from tsfleet.plans.model_ready import model_ready_daily, series_s

    daily = inputs.daily_readings(spark, root, [measure]).cache()
    s = series_s(model_ready_daily(daily, measures=[measure]), value=measure).cache()
    folder = run_folder(spark, "diagnostic_report")
    tag = F.lit(measure).alias("measure")
    a = correlation.acf(s, KEYS, "Date", "y", 50).select(tag, "*")
    p = correlation.pacf(s, KEYS, "Date", "y", 50).select(tag, "*")
    adf = unitroot.adf(s, KEYS, "Date", "y").cache()
    rm = transform.rolling_mean(s, KEYS, "Date", "y", 4, out="rolling_mean")
    rs = transform.rolling_std(rm, KEYS, "Date", "y", 4, out="rolling_std").select(tag, "area_code", "Date", "y", "rolling_mean", "rolling_std")
    write_report(a, os.path.join(folder, "acf"), ["measure", "area_code"])
    write_report(p, os.path.join(folder, "pacf"), ["measure", "area_code"])
    write_report(adf.select(tag, "*"), os.path.join(folder, "adf"), ["measure", "area_code"])
    write_report(rs, os.path.join(folder, "rolling"), ["measure", "area_code"])
    counts = daily.groupBy("area_code").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(measure).isNull()).alias("n_missing"))
    out = counts.join(adf, "area_code", "left")
    return out.select(
        "area_code", "n_rows", "n_missing", (F.col("n_missing") > 0).alias("missing_warning"), "adf_stat", "pvalue", "usedlag", "nobs", "icbest"
    )


def seasonality_report(spark: SparkSession, root: str, period: int = 365, nlags: int = 110) -> DataFrame:
    """Status per area ('too_short', 'additive_only' or 'both'); profile, decompositions and 110-lag correlograms written."""
    mr = inputs.model_ready(spark, root, ["PM_CENTRO"]).cache()
    from tsfleet.plans.model_ready import series_s

    s = series_s(mr).cache()
    folder = run_folder(spark, "seasonality_report")
    write_parquet(describe.seasonal_profile(mr, ["area_code", "year", "month"], "PM_CENTRO"), os.path.join(folder, "seasonal_profile"))
    write_parquet(decompose.decompose_additive(s, KEYS, "Date", "y", period), os.path.join(folder, "decompose_additive"))
    write_parquet(decompose.decompose_multiplicative(s, KEYS, "Date", "y", period), os.path.join(folder, "decompose_multiplicative"))
    write_parquet(correlation.acf(s, KEYS, "Date", "y", nlags), os.path.join(folder, "acf"))
    write_parquet(correlation.pacf(s, KEYS, "Date", "y", nlags), os.path.join(folder, "pacf"))
    st = s.groupBy("area_code").agg(F.count(F.lit(1)).alias("n"), F.min("y").alias("__min"))
    status = F.when(F.col("n") < 2 * period, "too_short").when(F.col("__min") <= 0, "additive_only").otherwise("both")
    return st.select("area_code", "n", status.alias("status"))


def drift_forecaster(train: pd.DataFrame, test: pd.DataFrame, z: float = 1.959964) -> dict:
    """Example user forecaster: last value plus the average step, with a widening normal interval."""
    y = train["y"].to_numpy(dtype=float)
    if len(y) < 3:
        return None
    steps = np.diff(y)
    drift = steps.mean()
    sd = steps.std(ddof=1)
    h = np.arange(1, len(test) + 1)
    mean = y[-1] + drift * h
    width = z * sd * np.sqrt(h)
    return {"yhat": mean, "yhat_lower": mean - width, "yhat_upper": mean + width}


def backtest_custom_model(spark: SparkSession, root: str, forecaster=drift_forecaster, model_type: str = "CUSTOM_DRIFT") -> DataFrame:
    """Walk-forward backtest of a user forecaster ``fn(train, test) -> {yhat, yhat_lower, yhat_upper}`` on series S."""
    s = inputs.series(spark, root)
    folds = evaluate.walk_forward_folds(s, KEYS, "Date", TEST_START, 15, 5)
    fc = forecasting.fold_forecasts(folds, KEYS, "Date", forecaster, [], 5).withColumn("model", F.lit(model_type))
    path = os.path.join(run_folder(spark, "custom_backtest"), "fold_forecasts")
    fc.write.mode("overwrite").partitionBy("model", "cutoff").parquet(path)
    fc = spark.read.parquet(path)
    return evaluate.backtest_metrics(fc, KEYS, "Date", "PM_CENTRO", model_type, 5).select("area_code", *evaluate.BACKTEST_COLUMNS)


WINDOW_FEATURES = ["SEASON", "month", "HUMIDITY", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]


def sequence_windows(spark: SparkSession, root: str, past: int = 1000, step: int = 6, future: int = 100, train_split: int = 1031) -> DataFrame:
    """Strided input windows of the standardized features with a label ``past + future`` rows ahead.

    Each area's rows are gathered once, which the calendar bounds, and every
    window picks its rows from that array by position.
    """
    std = transform.standardize(
        inputs.model_ready(spark, root).select("area_code", "Date", *LSTM_FEATURES), KEYS, "Date", LSTM_FEATURES, train_split
    )
    span = (past // step - 1) * step
    row = F.array(*[F.col(c) for c in WINDOW_FEATURES])
    usable = F.when(F.forall(row, lambda v: v.isNotNull()), row)
    ordered = F.array_sort(F.collect_list(F.struct("Date", usable.alias("row"), F.col("PM_CENTRO").alias("y"))))
    series = std.groupBy("area_code").agg(ordered.alias("rows")).where(F.size("rows") > past + future)

    def window(i):
        picked = F.transform(F.sequence(i, i + span, F.lit(step)), lambda k: F.get("rows", k)["row"])
        return F.struct(i.alias("i"), picked.alias("x"), F.get("rows", i + past + future)["y"].alias("y"))

    windows = F.transform(F.sequence(F.lit(0), F.size("rows") - past - future - 1), window)
    found = series.select("area_code", F.explode(windows).alias("w")).select("area_code", "w.*")
    found = found.where(F.col("y").isNotNull() & F.forall("x", lambda r: r.isNotNull()))
    split = F.when(F.col("i") + span < train_split, "train").otherwise("validation")
    return found.select("area_code", "i", "x", "y", split.alias("split"))


def fit_lstm(spark: SparkSession, root: str) -> DataFrame:
    """One recurrent model (32 LSTM units, one dense output) per area on its sequence windows; written."""
    models = forecasting.lstm_per_series(sequence_windows(spark, root), KEYS, output="model")
    return write_parquet(models, os.path.join(run_folder(spark, "lstm"), "models")).select(*models.columns)


def predict_lstm(spark: SparkSession, root: str) -> DataFrame:
    """Each validation window's label beside the prediction of its area's recurrent model."""
    return forecasting.lstm_per_series(sequence_windows(spark, root), KEYS, output="predictions")


def stl_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """STL with a periodic seasonal shape of each area's daily (period 365), weekly (52) and monthly (12) PM_CENTRO.

    Long table: (area_code, grain, period, date, y, seasonal, trend, remainder);
    a series shorter than two periods gives no rows.
    """
    from tsfleet.operators.rollup import hourly_to_monthly

    daily = decompose.stl(inputs.series(spark, root), KEYS, "Date", "y", 365).select(
        "area_code", F.lit("daily").alias("grain"), F.lit(365).alias("period"), F.col("Date").alias("date"), "y", "seasonal", "trend", "remainder"
    )
    weekly = decompose.stl(inputs.weekly_pm(spark, root), KEYS, "week_end", "PM_CENTRO", 52).select(
        "area_code", F.lit("weekly").alias("grain"), F.lit(52).alias("period"), F.col("week_end").alias("date"), "y", "seasonal", "trend", "remainder"
    )
    monthly_rows = hourly_to_monthly(inputs.clean_hourly_rows(spark, root, ["PM_CENTRO"]), spec={"SEASON": "min", "PM_CENTRO": "mean"}).where(F.col("PM_CENTRO").isNotNull())
    monthly_rows = monthly_rows.select("area_code", F.to_date(F.concat("YM", F.lit("-01"))).alias("month"), "PM_CENTRO")
    monthly = decompose.stl(monthly_rows, KEYS, "month", "PM_CENTRO", 12).select(
        "area_code", F.lit("monthly").alias("grain"), F.lit(12).alias("period"), F.col("month").alias("date"), "y", "seasonal", "trend", "remainder"
    )
    return daily.unionByName(weekly).unionByName(monthly)
