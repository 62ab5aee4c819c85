"""Named jobs that check and compare the forecasting models."""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsfleet.functions.power import yeo_johnson, yeo_johnson_inverse
from tsfleet.models.arima import fit_arima, forecast
from tsfleet.operators import arima_fits, evaluate, forecasting, residual_tests, transform, varying
from tsfleet.plans import inputs, model_jobs, trend_jobs
from tsfleet.plans.jobs import TEST_START
from tsfleet.session import run_folder
from tsfleet.sources.sinks import write_parquet

KEYS = ["area_code"]


def forecast_model_checks(spark: SparkSession, root: str) -> DataFrame:
    """Normality, autocorrelation and changing variance of the residuals of every area's regression-ARIMA model."""
    residuals = model_jobs.fitted_residuals(spark, root).where("resid is not null")
    residuals = write_parquet(residuals, os.path.join(run_folder(spark, "model_checks"), "residuals"))
    sizes = residuals.groupBy("area_code").agg(F.count(F.lit(1)).alias("n"))
    normal = residual_tests.jarque_bera(residuals, KEYS, "resid").select("area_code", F.lit("jarque_bera").alias("test"), F.lit(0).alias("lags"), "statistic", "p_value")
    uncorrelated = residual_tests.ljung_box(residuals, KEYS, "Date", "resid").select("area_code", F.lit("ljung_box").alias("test"), F.col("lag").alias("lags"), F.col("q_stat").alias("statistic"), "p_value")
    steady = residual_tests.arch_lm(residuals, KEYS, "Date", "resid", (1, 2, 5)).select("area_code", F.lit("arch_lm").alias("test"), "lags", "statistic", "p_value")
    found = reduce(DataFrame.unionByName, [normal, uncorrelated, steady]).join(sizes, "area_code")
    return found.select("area_code", "test", "lags", "n", "statistic", "p_value")


def _mean_of_week(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    last = train["PM_CENTRO"].to_numpy(float)[-7:]
    return np.full(len(test), last.mean() if len(last) == 7 else np.nan)


def _sarimax(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    y, X = train[model_jobs.SARIMAX_TARGET].to_numpy(float), train[model_jobs.SARIMAX_XREG].to_numpy(float)
    fit = fit_arima(y, model_jobs.SARIMAX_SPEC, X) if len(y) >= arima_fits.MIN_ROWS else None
    if fit is None:
        raise ValueError("the model can't be fitted to these rows")
    mean, _ = forecast(y, X, fit, model_jobs.SARIMAX_SPEC, test[model_jobs.SARIMAX_XREG].to_numpy(float), len(test))
    return np.exp(mean) - test["log_pmcentro_offset"].to_numpy(float)


def _trend_seasonal(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    found = forecasting.trend_seasonal_fold_model("Date")(train.assign(y=train["log_pmcentro"]), test)
    if found is None:
        raise ValueError("a trend needs two dates")
    return np.exp(found["yhat"]) - test["log_pmcentro_offset"].to_numpy(float)


MODELS = {"NAIVE_MEAN7": _mean_of_week, "SARIMAX": _sarimax, "TREND_SEASONAL": _trend_seasonal}


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean errors and rank of every forecasting model per area, over dated folds that all of them forecast."""
    measures = ["PM_CENTRO", "HUMIDITY", "COMMULATIVE_PRECIPITATION"]
    ready = inputs.model_ready(spark, root, measures).dropna(subset=["log_pmcentro", "log_humidity", "COMMULATIVE_PRECIPITATION"])
    ready = ready.select("area_code", "Date", "PM_CENTRO", "log_pmcentro", "log_humidity", "COMMULATIVE_PRECIPITATION", "log_pmcentro_offset")
    holidays = trend_jobs.area_holidays(spark, root).withColumnRenamed("date", "Date")
    rows = evaluate.dated_folds(ready.join(holidays, ["area_code", "Date"], "left"), "Date", TEST_START)
    forecasts = forecasting.forecasts_on_dated_folds(rows, KEYS, "Date", "PM_CENTRO", MODELS)
    path = os.path.join(run_folder(spark, "model_comparison"), "fold_forecasts")
    forecasts.write.partitionBy("model").parquet(path)
    scored = evaluate.backtest_metrics(spark.read.parquet(path), [*KEYS, "model"], "Date", "PM_CENTRO", "", 5)
    complete = scored.withColumn("_models", F.count("MAE").over(Window.partitionBy("area_code", "test_start"))).where(F.col("_models") == len(MODELS))
    means = complete.groupBy("area_code", F.col("model").alias("model_type")).agg(F.count(F.lit(1)).alias("n_folds"), *[F.avg(m).alias(m) for m in ("MAE", "RMSE", "MAPE")])
    areas = inputs.daily_readings(spark, root, []).select("area_code").distinct()
    every = areas.withColumn("model_type", F.explode(F.array(*map(F.lit, MODELS)))).join(means, ["area_code", "model_type"], "left").fillna(0, ["n_folds"])
    rank = F.row_number().over(Window.partitionBy("area_code").orderBy(F.col("MAPE").asc_nulls_last(), "model_type"))
    return every.select("area_code", "model_type", "n_folds", "MAE", "RMSE", "MAPE", rank.alias("model_rank"))


def weekly_power_forecast(spark: SparkSession, root: str, horizon: int = 100) -> DataFrame:
    """Each area's weekly PM_CENTRO and its forecast, made on the Yeo-Johnson scale and returned to the original one; written."""
    folder = run_folder(spark, "power_forecast")
    weeks = transform.with_power_lambda(inputs.weekly_pm(spark, root).withColumnRenamed("PM_CENTRO", "y"), KEYS, "y")
    weeks = write_parquet(weeks.withColumn("value", yeo_johnson(F.col("y"), F.col("lambda"))), os.path.join(folder, "weeks"))
    known = weeks.where("value is not null")
    fits = arima_fits.fit_series(known, KEYS, "week_end", "value", model_jobs.SEASONAL_SPEC, min_n=12)
    ahead = arima_fits.future_forecasts(known, fits, KEYS, "week_end", "value", horizon)
    ahead = ahead.join(weeks.groupBy("area_code").agg(F.first("lambda").alias("lambda")), "area_code")
    back = lambda steps: yeo_johnson_inverse(F.col("mean_ahead") + steps * forecasting.Z_95 * F.col("sd_ahead"), F.col("lambda"))
    future = ahead.select("area_code", F.date_add("week_end", F.col("horizon") * 7).alias("week_end"), "horizon", back(0).alias("yhat"), back(-1).alias("yhat_lower"), back(1).alias("yhat_upper"), "lambda")
    history = weeks.select("area_code", "week_end", F.lit(0).alias("horizon"), "y", "lambda")
    columns = ["area_code", "week_end", "horizon", "y", "yhat", "yhat_lower", "yhat_upper", "lambda"]
    return write_parquet(history.unionByName(future, allowMissingColumns=True).select(*columns), os.path.join(folder, "forecast")).select(*columns)


def driver_effects_over_time(spark: SparkSession, root: str) -> DataFrame:
    """How the effects of humidity and cumulative precipitation on logged daily PM_CENTRO drift over the years; written."""
    paths = varying.drifting_coefficients(model_jobs.sarimax_rows(spark, root), KEYS, "Date", model_jobs.SARIMAX_TARGET, model_jobs.SARIMAX_XREG)
    columns = ["area_code", "Date", "regressor", "coef", "std_err", "drift_sd", "loglik"]
    return write_parquet(paths, os.path.join(run_folder(spark, "driver_effects"), "paths")).select(*columns)


def forecast_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of actual PM_CENTRO values inside the 95% intervals of the regression-ARIMA backtest, per area."""
    forecasts = model_jobs.sarimax_fold_forecasts(spark, root).where("yhat is not null")
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    found = forecasts.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_if(inside).alias("n_inside"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"),
    )
    areas = inputs.daily_readings(spark, root, []).select("area_code").distinct()
    return areas.join(found, "area_code", "left").fillna(0, ["n_forecasts", "n_inside"])


def weather_scenario_forecast(spark: SparkSession, root: str, factor: float = 0.9, horizon: int = 15) -> DataFrame:
    """The 15-day forecast under the weather outlook beside that under humidity and precipitation scaled by ``factor``; written.

    Both come from one fitted model. A changed regressor moves the forecast by
    its coefficient, so the scenario needs no second fit.
    """
    folder = run_folder(spark, "weather_scenario")
    rows, fits = model_jobs.fitted_sarimax(spark, root, folder)
    future = model_jobs.outlook_regressors(spark, root, rows)
    changed = model_jobs.outlook_regressors(spark, root, rows, factor).withColumnsRenamed({c: f"_{c}" for c in model_jobs.SARIMAX_XREG})
    forecasts = arima_fits.future_forecasts(rows, fits, KEYS, "Date", model_jobs.SARIMAX_TARGET, horizon, model_jobs.SARIMAX_XREG, future)
    forecasts = forecasts.select("area_code", "ds", "horizon", F.col("mean_ahead").alias("yhat_log"), F.col("beta").alias("effects"))
    both = forecasts.join(future, ["area_code", "ds"], "left").join(changed, ["area_code", "ds"], "left")
    both = both.join(rows.groupBy("area_code").agg(F.first("log_pmcentro_offset").alias("_offset")), "area_code")
    change = sum((F.col("effects")[i] * (F.col(f"_{c}") - F.col(c)) for i, c in enumerate(model_jobs.SARIMAX_XREG)), F.lit(0.0))
    both = both.withColumn("change_log", F.when(F.col("yhat_log").isNotNull(), change))
    both = both.withColumns({"yhat_base": F.exp("yhat_log") - F.col("_offset"), "yhat_scenario": F.exp(F.col("yhat_log") + F.col("change_log")) - F.col("_offset")})
    percent = F.when(F.col("yhat_base") != 0, 100 * (F.try_divide(F.col("yhat_scenario"), F.col("yhat_base")) - 1))
    columns = ["area_code", "ds", "horizon", "yhat_base", "yhat_scenario", "change_log", "change_pct"]
    return write_parquet(both.withColumn("change_pct", percent).select(*columns), os.path.join(folder, "forecasts")).select(*columns)
