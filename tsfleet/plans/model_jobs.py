"""Named model jobs: ARIMA-family fits, forecasts, summaries and backtests per area."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tsfleet.functions.cleaning import safe_log
from tsfleet.models.arima import ArimaSpec
from tsfleet.operators import arima_fits, evaluate, forecasting
from tsfleet.operators.correlation import acf
from tsfleet.plans import inputs
from tsfleet.plans.jobs import TEST_START, latest_outlook
from tsfleet.session import run_folder, ship_package
from tsfleet.sources.sinks import write_parquet

KEYS = ["area_code"]
SARIMAX_TARGET = "log_pmcentro"
SARIMAX_XREG = ["log_humidity", "COMMULATIVE_PRECIPITATION"]
SARIMAX_COEFS = ["b_log_humidity", "b_commulative_precipitation"]
SARIMAX_SPEC = ArimaSpec(1, 1, 2)
SEASONAL_SPEC = ArimaSpec(1, 1, 1, sp=1, s=4)


def sarimax_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready rows with the target and both regressors present, with the log offsets."""
    mr = inputs.model_ready(spark, root, ["PM_CENTRO", "HUMIDITY", "COMMULATIVE_PRECIPITATION"])
    cond = F.col(SARIMAX_TARGET).isNotNull()
    for c in SARIMAX_XREG:
        cond = cond & F.col(c).isNotNull()
    return mr.where(cond).select("area_code", "Date", SARIMAX_TARGET, *SARIMAX_XREG, "log_pmcentro_offset", "log_humidity_offset")


def fit_arma(spark: SparkSession, root: str, starts: int = 32) -> DataFrame:
    """ARMA(4,4) with mean per area on weekly PM_CENTRO; the model table is written.

    The likelihood of so many coefficients has many peaks, hence more starting points than elsewhere.
    """
    folder = run_folder(spark, "arma")
    weeks = write_parquet(inputs.weekly_pm(spark, root), os.path.join(folder, "weeks"))
    fits = arima_fits.fit_series(weeks, KEYS, "week_end", "PM_CENTRO", ArimaSpec(4, 0, 4, mean=True), starts=starts)
    models = fits.select("area_code", "n", F.when(F.col("loglik").isNotNull(), F.col("mu")).alias("mu"), F.col("phi").alias("ar"), F.col("theta").alias("ma"), "sigma2", "loglik", "aic", "status")
    return write_parquet(models, os.path.join(folder, "models")).select(*models.columns)


def fit_sarima(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,0,0)_4 per area on weekly PM_CENTRO; the model table is written."""
    folder = run_folder(spark, "sarima")
    weeks = write_parquet(inputs.weekly_pm(spark, root), os.path.join(folder, "weeks"))
    fits = arima_fits.fit_series(weeks, KEYS, "week_end", "PM_CENTRO", SEASONAL_SPEC, min_n=12)
    models = fits.select("area_code", "n", F.col("phi")[0].alias("ar1"), F.col("theta")[0].alias("ma1"), F.col("sphi")[0].alias("sar4"), "sigma2", "loglik", "aic", "status")
    return write_parquet(models, os.path.join(folder, "models")).select(*models.columns)


def fitted_sarimax(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The regression-ARIMA model's rows, and its fit to each area; both written to ``folder``."""
    rows = write_parquet(sarimax_rows(spark, root), os.path.join(folder, "rows"))
    fits = arima_fits.fit_series(rows, KEYS, "Date", SARIMAX_TARGET, SARIMAX_SPEC, SARIMAX_XREG)
    return rows, write_parquet(fits, os.path.join(folder, "fits"))


def fit_sarimax(spark: SparkSession, root: str) -> DataFrame:
    """Regression on log humidity and cumulative precipitation with ARIMA(1,1,2) errors per area; written."""
    folder = run_folder(spark, "sarimax")
    _, fits = fitted_sarimax(spark, root, folder)
    effects = [F.col("beta")[i].alias(c) for i, c in enumerate(SARIMAX_COEFS)]
    errors = [F.col("phi")[0].alias("ar1"), F.col("theta")[0].alias("ma1"), F.col("theta")[1].alias("ma2")]
    models = fits.select("area_code", "n", *effects, *errors, "sigma2", "loglik", "aic", "status")
    return write_parquet(models, os.path.join(folder, "models")).select(*models.columns)


def fitted_residuals(spark: SparkSession, root: str) -> DataFrame:
    """One-step-ahead predictions and residuals of each area's regression-ARIMA model."""
    rows, fits = fitted_sarimax(spark, root, run_folder(spark, "sarimax_residuals"))
    return arima_fits.in_sample_predictions(rows, fits, KEYS, "Date", SARIMAX_TARGET, SARIMAX_XREG)


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of each area's regression-ARIMA model."""
    rows, fits = fitted_sarimax(spark, root, run_folder(spark, "sarimax_summary"))
    return arima_fits.coefficient_tables(rows, fits, KEYS, "Date", SARIMAX_TARGET, SARIMAX_XREG, SARIMAX_COEFS)


def outlook_regressors(spark: SparkSession, root: str, rows: DataFrame, factor: float = 1.0) -> DataFrame:
    """Regressors of future dates from the latest outlook, its humidity and precipitation scaled by ``factor`` before any logarithm."""
    offsets = rows.groupBy("area_code").agg(F.first("log_humidity_offset").alias("off_h"))
    outlook = latest_outlook(inputs.raw(spark, root, "weather_outlook")).join(offsets, "area_code")
    humidity = safe_log(F.col("HUMIDITY") * factor, F.col("off_h")).alias("log_humidity")
    return outlook.select("area_code", F.col("target_date").alias("ds"), humidity, (F.col("COMMULATIVE_PRECIPITATION") * factor).alias("COMMULATIVE_PRECIPITATION"))


def forecast_sarimax(spark: SparkSession, root: str, horizon: int = 15) -> DataFrame:
    """15-day forecasts from the issued outlook with 95% intervals; forecasts and history+forecast written."""
    folder = run_folder(spark, "sarimax_forecast")
    rows, fits = fitted_sarimax(spark, root, folder)
    offsets = rows.groupBy("area_code").agg(F.first("log_pmcentro_offset").alias("off_y"))
    future = outlook_regressors(spark, root, rows)
    fc = arima_fits.future_forecasts(rows, fits, KEYS, "Date", SARIMAX_TARGET, horizon, SARIMAX_XREG, future)
    fc = fc.withColumnsRenamed({"mean_ahead": "yhat_log", "sd_ahead": "sd"}).join(offsets, "area_code")
    lo = F.col("yhat_log") - forecasting.Z_95 * F.col("sd")
    hi = F.col("yhat_log") + forecasting.Z_95 * F.col("sd")
    out = fc.select(
        "area_code",
        "ds",
        "horizon",
        "yhat_log",
        (F.exp("yhat_log") - F.col("off_y")).alias("yhat"),
        (F.exp(lo) - F.col("off_y")).alias("yhat_lower"),
        (F.exp(hi) - F.col("off_y")).alias("yhat_upper"),
    )
    written = write_parquet(out, os.path.join(folder, "forecasts"))
    history = rows.select("area_code", F.col("Date").alias("ds"), SARIMAX_TARGET)
    write_parquet(history.unionByName(written, allowMissingColumns=True), os.path.join(folder, "history_and_forecast"))
    return written.select(*out.columns)


def _original_scale(fc: DataFrame, offsets: DataFrame) -> DataFrame:
    fc = fc.join(offsets, "area_code")
    back = {c: F.exp(F.col(c)) - F.col("__off") for c in ("y", "yhat", "yhat_lower", "yhat_upper")}
    return fc.withColumns(back).drop("__off")


def sarimax_fold_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the regression-ARIMA model for every fold, with intervals, on the original scale; written."""
    folder = run_folder(spark, "sarimax_backtest")
    rows = write_parquet(sarimax_rows(spark, root), os.path.join(folder, "rows"))
    offsets = rows.groupBy("area_code").agg(F.first("log_pmcentro_offset").alias("__off"))
    fc = arima_fits.walk_forward(rows, KEYS, "Date", SARIMAX_TARGET, SARIMAX_XREG, [SARIMAX_SPEC], TEST_START, 15, 5)
    fc = _original_scale(fc.drop("p", "d", "q"), offsets).withColumn("model", F.lit("SARIMAX"))
    fc.write.mode("overwrite").partitionBy("model", "cutoff").parquet(os.path.join(folder, "fold_forecasts"))
    return spark.read.parquet(os.path.join(folder, "fold_forecasts"))


def backtest_sarimax(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward backtest of the regression-ARIMA model, scored on the original scale."""
    metrics = evaluate.backtest_metrics(sarimax_fold_forecasts(spark, root), KEYS, "Date", "log_pmcentro", "SARIMAX", 5)
    return metrics.select("area_code", *evaluate.BACKTEST_COLUMNS)


# Candidate error orders searched by order_search: p in 0..3, d in 0..2, q in 0..2.
ORDER_GRID = [ArimaSpec(p, d, q) for p in range(4) for d in range(3) for q in range(3)]


def order_search(spark: SparkSession, root: str) -> DataFrame:
    """Backtest every ARIMA(p,d,q) error order with log humidity as the only regressor; mean MAPE and the best order."""
    folder = run_folder(spark, "order_search")
    rows = write_parquet(sarimax_rows(spark, root), os.path.join(folder, "rows"))
    offsets = rows.groupBy("area_code").agg(F.first("log_pmcentro_offset").alias("__off"))
    fc = arima_fits.walk_forward(rows, KEYS, "Date", SARIMAX_TARGET, ["log_humidity"], ORDER_GRID, TEST_START, 15, 5)
    fc = write_parquet(fc, os.path.join(folder, "fold_forecasts"))
    fc = _original_scale(fc, offsets)
    per_fold = evaluate.backtest_metrics(
        fc.withColumn("__order", F.struct("p", "d", "q")), KEYS + ["__order"], "Date", "log_pmcentro", "SARIMAX", 5
    ).select("area_code", "__order.*", "MAPE")
    agg = per_fold.groupBy("area_code", "p", "d", "q").agg(F.count("MAPE").cast("long").alias("n_folds"), F.avg("MAPE").alias("mean_mape"))
    rank = F.row_number().over(Window.partitionBy("area_code").orderBy(F.col("mean_mape").asc_nulls_last(), "p", "d", "q"))
    return agg.withColumn("is_best", (rank == 1) & F.col("mean_mape").isNotNull()).select("area_code", "p", "d", "q", "n_folds", "mean_mape", "is_best")


def residual_diagnostics(spark: SparkSession, root: str, lags: int = 40, bins: int = 10) -> DataFrame:
    """Standardized residuals, histogram, normal Q-Q points and correlogram of each area's fitted model.

    Long table (area_code, kind, x, y): kind 'std_resid' (x = row position),
    'histogram' (x = bin lower edge, y = count), 'qq' (x = theoretical normal
    quantile, y = ordered standardized residual) and 'acf' (x = lag).
    """
    from tsfleet.operators.describe import histogram

    res = fitted_residuals(spark, root).where(F.col("resid").isNotNull())
    w_all = Window.partitionBy("area_code")
    z = res.withColumn("z", (F.col("resid") - F.avg("resid").over(w_all)) / F.stddev_samp("resid").over(w_all))
    pos = F.row_number().over(Window.partitionBy("area_code").orderBy("Date"))
    std = z.select("area_code", F.lit("std_resid").alias("kind"), pos.cast("double").alias("x"), F.col("z").alias("y"))
    hist = histogram(z, KEYS, "z", bins).select("area_code", F.lit("histogram").alias("kind"), F.col("lower").alias("x"), F.col("count").cast("double").alias("y"))
    rank = F.row_number().over(Window.partitionBy("area_code").orderBy("z"))
    n = F.count(F.lit(1)).over(w_all)
    qq = z.select("area_code", "z", ((rank - 0.5) / n).alias("pp")).select("area_code", F.lit("qq").alias("kind"), _normal_quantile(F.col("pp")).alias("x"), F.col("z").alias("y"))
    cg = acf(z, KEYS, "Date", "z", lags).select("area_code", F.lit("acf").alias("kind"), F.col("lag").cast("double").alias("x"), F.col("acf").alias("y"))
    return std.unionByName(hist).unionByName(qq).unionByName(cg)


@F.pandas_udf(DoubleType())
def _inv_norm(p: pd.Series) -> pd.Series:
    from statistics import NormalDist

    nd = NormalDist()
    return p.map(lambda v: nd.inv_cdf(v) if 0 < v < 1 else np.nan)


def _normal_quantile(c):
    ship_package(SparkSession.getActiveSession())
    return _inv_norm(c)



# Weather drivers ranked against daily PM_CENTRO.
IMPORTANCE_FEATURES = ["HUMIDITY", "TEMPERATURE", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest impurity importance of the weather drivers of daily PM_CENTRO per area."""
    mr = inputs.model_ready(spark, root)
    return forecasting.feature_importance(mr, KEYS, "PM_CENTRO", IMPORTANCE_FEATURES, 100, 5, 10, seed=42)
