"""Named jobs over the air-quality tables. Each takes (spark, root) where ``root`` is the
folder holding the Parquet tables, builds its input from the raw tables and returns the
result DataFrame (jobs that publish a table write it first and return what was written)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.operators import calendar_ops, correlation, decompose, describe, evaluate, missing, residual_tests, rollup, transform, unitroot
from tsfleet.operators.ingest import CLEAN_HOURLY_COLUMNS, valid_hourly
from tsfleet.plans import inputs
from tsfleet.session import run_folder
from tsfleet.sources.schemas import DAILY_MEASURES, HOURLY_MEASURES, PM_COLUMNS
from tsfleet.sources.sinks import write_parquet

KEYS = ["area_code"]
WEATHER_DRIVERS = ["DEW_POINT", "HUMIDITY", "TEMPERATURE", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]
TEST_START = "2015-11-01"


# ---------------------------------------------------------------- ingest and rollups


def ingest_hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    """Validate, quarantine and resolve the hourly feed; write and return the clean table."""
    out = run_folder(spark, "ingest_hourly")
    write_parquet(inputs.quarantined_rows(spark, root), os.path.join(out, "quarantine"))
    return write_parquet(inputs.clean_hourly_rows(spark, root), os.path.join(out, "clean_hourly")).select(*CLEAN_HOURLY_COLUMNS)


def quarantine_hourly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly records whose date parts or hour cannot form a reading time, with the reason."""
    out = run_folder(spark, "quarantine_hourly")
    cols = ["row_no", "area_code", "YEAR", "MONTH", "DAY", "HOUR", "received_at", "reason"]
    return write_parquet(inputs.quarantined_rows(spark, root), os.path.join(out, "quarantine")).select(*cols)


def ingest_daily_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per area and date of the daily feed, the highest row_no winning; written."""
    out = run_folder(spark, "ingest_daily")
    df = inputs.daily_readings(spark, root)
    return write_parquet(df, os.path.join(out, "clean_daily")).select(*df.columns)


def hourly_to_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily table from clean hourly readings (min season, means, max running precipitation); written."""
    df = inputs.daily_rollup(spark, root)
    return write_parquet(df, os.path.join(run_folder(spark, "daily_rollup"), "daily")).select(*df.columns)


def hourly_to_weekly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """ISO-week table from clean hourly readings with the closing Sunday; written."""
    df = inputs.weekly_rollup(spark, root)
    return write_parquet(df, os.path.join(run_folder(spark, "weekly_rollup"), "weekly")).select(*df.columns)


def hourly_to_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly table from clean hourly readings with a logged PM_CENTRO; written."""
    df = rollup.hourly_to_monthly(inputs.clean_hourly_rows(spark, root))
    return write_parquet(df, os.path.join(run_folder(spark, "monthly_rollup"), "monthly")).select(*df.columns)


def daily_to_weekly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Tuesday-to-Monday weeks of the daily readings, labelled by the Monday, empty weeks included; written."""
    df = rollup.daily_to_weekly(inputs.daily_readings(spark, root))
    return write_parquet(df, os.path.join(run_folder(spark, "weekly_resample"), "weekly")).select(*df.columns)


def daily_mean_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric hourly column per area and date."""
    return rollup.daily_mean_all(inputs.clean_hourly_rows(spark, root))


def attach_daily_to_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly aggregate beside the label Monday's daily PM_CENTRO (left join on area and date)."""
    daily = inputs.daily_readings(spark, root)
    weekly = rollup.daily_to_weekly(daily).select("area_code", "date", F.col("PM_CENTRO").alias("pm_centro_week"))
    day = daily.select("area_code", "date", F.col("PM_CENTRO").alias("pm_centro_day"))
    return weekly.join(day, ["area_code", "date"], "left").select("area_code", "date", "pm_centro_week", "pm_centro_day")


# ---------------------------------------------------------------- cleaning


def readings_long(spark: SparkSession, root: str) -> DataFrame:
    """Clean hourly readings, one row per area, hour and measure (NULL values kept)."""
    clean = inputs.clean_hourly_rows(spark, root)
    return clean.unpivot(["area_code", "ts"], HOURLY_MEASURES, "measure", "value").select("area_code", "ts", "measure", "value")


def parse_text_dates(spark: SparkSession, root: str) -> DataFrame:
    """'dd/MM/yyyy' text from each raw record's parts and the date it parses to (NULL if not real)."""
    from tsfleet.functions.calendar import day_month_year_text, parse_day_month_year

    raw = inputs.raw(spark, root, "air_hourly").select("row_no", "YEAR", "MONTH", "DAY").dropDuplicates(["row_no"])
    text = day_month_year_text("YEAR", "MONTH", "DAY")
    return raw.select("row_no", text.alias("date_text")).withColumn("date", parse_day_month_year(F.col("date_text")))


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per clean hourly row, 1.0 for each PM slot with a positive reading."""
    from tsfleet.functions.cleaning import presence_flag

    clean = inputs.clean_hourly_rows(spark, root, PM_COLUMNS)
    return clean.select("area_code", "ts", *[presence_flag(c).alias(f"has_{c.lower()}") for c in PM_COLUMNS])


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per area and measure of the clean hourly table."""
    return missing.null_counts(inputs.clean_hourly_rows(spark, root), KEYS, HOURLY_MEASURES)


def station_fallback_fill(spark: SparkSession, root: str) -> DataFrame:
    """PM_CENTRO_final: first present of PM_CENTRO, PM_RETIRO, PM_VALLECAS, PM_CIUDADLINEAL."""
    daily = inputs.daily_rollup(spark, root, PM_COLUMNS)
    res = missing.fallback_fill(daily, ["PM_CENTRO", "PM_RETIRO", "PM_VALLECAS", "PM_CIUDADLINEAL"], "PM_CENTRO_final")
    return res.select("area_code", "FECHA", "PM_CENTRO_final", "source")


def zero_sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Zero PM readings and the 999990 precipitation sentinel become NULL."""
    from tsfleet.sources.schemas import PRECIPITATION_SENTINEL

    clean = inputs.clean_hourly_rows(spark, root)
    res = missing.zeros_to_null(clean, PM_COLUMNS, (0.0,))
    res = missing.zeros_to_null(res, ["PRECIPITAITON", "COMMULATIVE_PRECIPITATION"], (PRECIPITATION_SENTINEL,))
    return res.select("area_code", "ts", *HOURLY_MEASURES)


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly PM_CENTRO linearly interpolated by row position per area."""
    clean = inputs.clean_hourly_series(spark, root, ["PM_CENTRO"]).select("area_code", "ts", "PM_CENTRO")
    return missing.interpolate(clean, KEYS, "ts", ["PM_CENTRO"], outputs=["pm_centro_filled"])


def regularize_daily_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar date between each area's first and last daily reading."""
    return missing.regularize_daily(inputs.daily_readings(spark, root, ["PM_CENTRO"]), KEYS, "date", ["PM_CENTRO"])


def fill_constant_zero(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup with NULL measures replaced by 0.0 (explicit opt-in); written."""
    daily = inputs.daily_rollup(spark, root)
    measures = [c for c in daily.columns if c not in ("area_code", "FECHA", "SEASON")]
    df = missing.fill_constant(daily, measures, 0.0)
    return write_parquet(df, os.path.join(run_folder(spark, "zero_filled"), "daily")).select(*daily.columns)


# ---------------------------------------------------------------- descriptive statistics


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles, max per area and daily measure."""
    return describe.describe(inputs.daily_readings(spark, root), KEYS, DAILY_MEASURES)


def profile_measures(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and zero counts, moments and mode per area and daily measure."""
    return describe.profile(inputs.daily_readings(spark, root), KEYS, DAILY_MEASURES)


def measure_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for every ordered pair of daily measures per area."""
    return describe.correlation_matrix(inputs.daily_readings(spark, root), KEYS, DAILY_MEASURES)


def profile_measures_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct count and median of each hourly measure per area."""
    return describe.profile_approx(inputs.clean_hourly_rows(spark, root), KEYS, HOURLY_MEASURES)


def network_pm_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of hourly PM_CENTRO per network and month."""
    from tsfleet.functions.calendar import year_month_key

    clean = inputs.clean_hourly_rows(spark, root, ["PM_CENTRO"])
    res = describe.quantiles_approx(clean, [F.col("network_code"), year_month_key(F.col("ts")).alias("ym")], "PM_CENTRO")
    return res.select("network_code", "ym", "n", "p50", "p90", "p99")


def histogram_bins(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of daily PM_CENTRO per area."""
    return describe.histogram(inputs.daily_readings(spark, root, ["PM_CENTRO"]), KEYS, "PM_CENTRO", 10)


def _daily_temperature_by(spark, root):
    from tsfleet.functions.calendar import year_month_key

    daily = inputs.daily_rollup(spark, root, ["TEMPERATURE"])
    return daily.withColumn("yyyymm", year_month_key(F.col("FECHA"), sep=""))


def box_stats_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of daily mean temperature per area and month."""
    return describe.box_stats(_daily_temperature_by(spark, root), ["area_code", "yyyymm"], "TEMPERATURE")


def box_stats_by_day_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of daily mean temperature per area by day bucket and by weekday label."""
    daily = calendar_ops.calendar_features(inputs.daily_rollup(spark, root, ["TEMPERATURE"]), "FECHA")
    by_bucket = daily.select("area_code", F.lit("day_bucket").alias("grouping"), F.col("day_bucket").alias("label"), "TEMPERATURE")
    by_day = daily.select("area_code", F.lit("weekday").alias("grouping"), F.col("weekday_label").alias("label"), "TEMPERATURE")
    return describe.box_stats(by_bucket.unionByName(by_day), ["area_code", "grouping", "label"], "TEMPERATURE")


def monthly_volatility_bands(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean of daily temperature with ±2 standard deviation bands."""
    return describe.volatility_bands(_daily_temperature_by(spark, root), ["area_code", "yyyymm"], "TEMPERATURE", 2.0)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean interpolated PM_CENTRO per area, year and month with a 95% standard-error band."""
    mr = inputs.model_ready(spark, root, ["PM_CENTRO"])
    return describe.seasonal_profile(mr, ["area_code", "year", "month"], "PM_CENTRO")


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last date, counts and range of each area's daily PM_CENTRO."""
    return describe.series_extent(inputs.daily_readings(spark, root, ["PM_CENTRO"]), KEYS, "date", "PM_CENTRO")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts, period keys, day bucket and weekday label per daily rollup row."""
    daily = inputs.daily_rollup(spark, root, []).select("area_code", "FECHA")
    return calendar_ops.calendar_features(daily, "FECHA")


def series_positions(spark: SparkSession, root: str, period: int = 365) -> DataFrame:
    """Row position, cycle and phase of each area's daily rows."""
    daily = inputs.daily_readings(spark, root, []).select("area_code", "date")
    return calendar_ops.series_positions(daily, KEYS, "date", period)


# ---------------------------------------------------------------- transforms


def log_transform_auto(spark: SparkSession, root: str) -> DataFrame:
    """ln(PM_CENTRO + offset), the offset 1 for areas holding a zero."""
    daily = inputs.daily_readings(spark, root, ["PM_CENTRO"]).select("area_code", "date", "PM_CENTRO")
    return transform.log_transform(daily, KEYS, "PM_CENTRO", out="log_value", offset_col="offset").select(
        "area_code", "date", "PM_CENTRO", "offset", "log_value"
    )


def back_transform_log(spark: SparkSession, root: str) -> DataFrame:
    """Logged values back on the original scale with the recorded offset."""
    logged = log_transform_auto(spark, root)
    return transform.inverse_log(logged, ["log_value"], outputs=["value"]).select("area_code", "date", "value")


def sqrt_shift(spark: SparkSession, root: str) -> DataFrame:
    """sqrt(TEMPERATURE + 50) of the daily rollup."""
    daily = inputs.daily_rollup(spark, root, ["TEMPERATURE"])
    return transform.sqrt_shift(daily, "TEMPERATURE", 50.0).select("area_code", "FECHA", "value")


def difference_series(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    """y[t] - y[t-lag] of series S."""
    s = inputs.series(spark, root)
    return transform.difference(s, KEYS, "Date", "y", lag).select("area_code", "Date", "y", "diff")


def pct_change_series(spark: SparkSession, root: str) -> DataFrame:
    """Forward-filled daily PM_CENTRO and its change from the previous row."""
    daily = inputs.daily_readings(spark, root, ["PM_CENTRO"]).select("area_code", "date", "PM_CENTRO")
    return transform.pct_change(daily, KEYS, "date", "PM_CENTRO").select("area_code", "date", "filled", "pct_change")


def rolling_mean(spark: SparkSession, root: str, window: int = 2) -> DataFrame:
    s = inputs.series(spark, root)
    return transform.rolling_mean(s, KEYS, "Date", "y", window).select("area_code", "Date", "mean")


def rolling_std(spark: SparkSession, root: str, window: int = 4) -> DataFrame:
    s = inputs.series(spark, root)
    return transform.rolling_std(s, KEYS, "Date", "y", window).select("area_code", "Date", "std")


def rolling_sum(spark: SparkSession, root: str, window: int = 7) -> DataFrame:
    s = inputs.series(spark, root)
    return transform.rolling_sum(s, KEYS, "Date", "y", window).select("area_code", "Date", "total")


def series_transform(spark: SparkSession, root: str) -> DataFrame:
    """Zeros to NULL, interpolation, log, first difference and 2-row mean of daily PM_CENTRO."""
    daily = inputs.daily_readings(spark, root, ["PM_CENTRO"]).select("area_code", "date", "PM_CENTRO")
    res = transform.series_transform(
        daily, KEYS, "date", "PM_CENTRO", out="value", fill_zeros=True, fill_nan=True, log_transform_=True, fix_trend=True, ma_transform=True
    )
    return res.where(F.col("value").isNotNull()).select("area_code", "date", "value")


LSTM_FEATURES = ["SEASON", "month", "HUMIDITY", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION", "PM_CENTRO"]


def standardize_train_split(spark: SparkSession, root: str, train_split: int = 1031) -> DataFrame:
    """Features z-scored with statistics of the first ``train_split`` rows of each area."""
    mr = inputs.model_ready(spark, root).select("area_code", "Date", *LSTM_FEATURES)
    return transform.standardize(mr, KEYS, "Date", LSTM_FEATURES, train_split).select("area_code", "Date", *LSTM_FEATURES)


def yeo_johnson_transform(spark: SparkSession, root: str) -> DataFrame:
    """Yeo-Johnson values and maximum-likelihood lambda of series S."""
    return transform.yeo_johnson(inputs.series(spark, root), KEYS, "Date", "y")


# ---------------------------------------------------------------- correlation and decomposition


def autocorrelation(spark: SparkSession, root: str, nlags: int = 50) -> DataFrame:
    return correlation.acf(inputs.series(spark, root), KEYS, "Date", "y", nlags)


def partial_autocorrelation(spark: SparkSession, root: str, nlags: int = 50) -> DataFrame:
    return correlation.pacf(inputs.series(spark, root), KEYS, "Date", "y", nlags)


def _driver_pairs(spark, root):
    mr = inputs.model_ready(spark, root)
    return correlation.pearson_pairs(mr, KEYS, "Date", "PM_CENTRO", WEATHER_DRIVERS)


def pearson_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Lag-0 Pearson r and p-value of daily changes of PM_CENTRO and each weather driver."""
    found = correlation.pearson(_driver_pairs(spark, root), ["area_code", "driver"])
    pairs = _daily_areas(spark, root).withColumn("driver", F.explode(F.array(*[F.lit(d) for d in WEATHER_DRIVERS])))
    return _every_area(pairs, found, {"n": 0})


def cross_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Lead/lag cross-correlation of PM_CENTRO changes with each driver's changes."""
    return correlation.cross_correlation(_driver_pairs(spark, root), ["area_code", "driver"], "Date")


def decompose_additive(spark: SparkSession, root: str, period: int = 365) -> DataFrame:
    s = inputs.series(spark, root)
    return decompose.decompose_additive(s, KEYS, "Date", "y", period)


def decompose_multiplicative(spark: SparkSession, root: str, period: int = 365) -> DataFrame:
    s = inputs.series(spark, root)
    return decompose.decompose_multiplicative(s, KEYS, "Date", "y", period)


def periodogram(spark: SparkSession, root: str) -> DataFrame:
    return decompose.periodogram(inputs.series(spark, root), KEYS, "Date", "y")


# ---------------------------------------------------------------- tests


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    return unitroot.adf(inputs.series(spark, root), KEYS, "Date", "y")


def adf_trend_test(spark: SparkSession, root: str) -> DataFrame:
    return unitroot.adf_with_trend(inputs.weekly_pm(spark, root), KEYS, "week_end", "PM_CENTRO").select("area_code", "statistic", "lag", "p_value")


def kpss_test(spark: SparkSession, root: str) -> DataFrame:
    return unitroot.kpss(inputs.series(spark, root), KEYS, "Date", "y")


def _hourly_areas(spark, root):
    return valid_hourly(inputs.raw(spark, root, "air_hourly")).select("area_code").distinct()


def _daily_areas(spark, root):
    return inputs.raw(spark, root, "air_daily").select("area_code").distinct()


def _every_area(areas, found, fill):
    """A row for every area, also for those whose series are too short to give a result."""
    return areas.join(found, areas.columns, "left").fillna(fill).select(*found.columns)


def _weekly_residuals(spark, root):
    return residual_tests.first_differences(inputs.weekly_pm(spark, root), KEYS, "week_end", "PM_CENTRO")


def ljung_box_test(spark: SparkSession, root: str) -> DataFrame:
    found = residual_tests.ljung_box(_weekly_residuals(spark, root), KEYS, "week_end", "e")
    return _every_area(_hourly_areas(spark, root), found, {"n": 0})


def jarque_bera_test(spark: SparkSession, root: str) -> DataFrame:
    found = residual_tests.jarque_bera(_weekly_residuals(spark, root), KEYS, "e")
    return _every_area(_hourly_areas(spark, root), found, {"n": 0})


def arch_lm_test(spark: SparkSession, root: str) -> DataFrame:
    found = residual_tests.arch_lm(_weekly_residuals(spark, root), KEYS, "week_end", "e").select("area_code", "lags", "n_used", "statistic", "p_value")
    return _every_area(_hourly_areas(spark, root), found, {"lags": 1, "n_used": 0})


# ---------------------------------------------------------------- evaluation


def train_test_split(spark: SparkSession, root: str, testsize: int = 5) -> DataFrame:
    s = inputs.series(spark, root)
    return evaluate.train_test_split(s, KEYS, "Date", testsize).select("area_code", "Date", "split")


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and MAPE of the 7-row trailing-mean forecast per area."""
    s = evaluate.trailing_mean_forecast(inputs.series(spark, root), KEYS, "Date", "y", 7)
    met = evaluate.error_metrics(s, KEYS)
    areas = _daily_areas(spark, root)
    met = areas.join(met, "area_code", "left")
    return met.select("area_code", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "MAE", "RMSE", "MAPE", F.coalesce("n_zero_actuals", F.lit(0)).cast("long").alias("n_zero_actuals"))


def direction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    s = evaluate.trailing_mean_forecast(inputs.series(spark, root), KEYS, "Date", "y", 7)
    res = evaluate.direction_accuracy(s, KEYS, "Date")
    areas = _daily_areas(spark, root)
    return areas.join(res, "area_code", "left").select("area_code", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mda")


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    s = inputs.series(spark, root)
    folds = evaluate.walk_forward_folds(s, KEYS, "Date", TEST_START, 15, 5)
    return folds.select("area_code", "cutoff", F.col("fold").cast("int").alias("fold"), "Date", "split")


def _write_fold_forecasts(spark, forecasts: DataFrame, name: str) -> None:
    path = os.path.join(run_folder(spark, name), "fold_forecasts")
    forecasts.write.mode("overwrite").partitionBy("model", "cutoff").parquet(path)


def backtest_naive_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward backtest of the 7-row trailing mean on series S; fold forecasts written."""
    s = inputs.series(spark, root)
    metrics, forecasts = evaluate.naive_mean_backtest(s, KEYS, "Date", "y", "PM_CENTRO", TEST_START)
    _write_fold_forecasts(spark, forecasts, "naive_backtest")
    return metrics.select("area_code", *evaluate.BACKTEST_COLUMNS)


def hourly_station_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Raw hourly feed → clean → daily rollup (written) → station fallback → naive walk-forward backtest."""
    daily = inputs.daily_rollup(spark, root, PM_COLUMNS)
    daily = write_parquet(daily, os.path.join(run_folder(spark, "station_backtest"), "daily"))
    filled = missing.fallback_fill(daily, ["PM_CENTRO", "PM_RETIRO", "PM_VALLECAS", "PM_CIUDADLINEAL"], "PM_CENTRO_final")
    s = filled.where(F.col("PM_CENTRO_final").isNotNull()).select("area_code", "FECHA", "PM_CENTRO_final")
    metrics, forecasts = evaluate.naive_mean_backtest(s, KEYS, "FECHA", "PM_CENTRO_final", "PM_CENTRO_final", TEST_START)
    _write_fold_forecasts(spark, forecasts, "station_backtest")
    return metrics.select("area_code", *evaluate.BACKTEST_COLUMNS)


# ---------------------------------------------------------------- calendar regressors


def holiday_features(spark: SparkSession, root: str) -> DataFrame:
    daily = inputs.daily_readings(spark, root, [])
    return calendar_ops.holiday_features(daily, inputs.raw(spark, root, "areas"), inputs.raw(spark, root, "networks"), inputs.raw(spark, root, "holidays"))


def intervention_flags(spark: SparkSession, root: str) -> DataFrame:
    return calendar_ops.intervention_flags(inputs.daily_readings(spark, root, []), inputs.raw(spark, root, "interventions"))


def future_frame(spark: SparkSession, root: str, periods: int = 15) -> DataFrame:
    return calendar_ops.future_frame(inputs.daily_readings(spark, root, []), KEYS, "date", periods)


def changepoint_candidates(spark: SparkSession, root: str) -> DataFrame:
    mr = inputs.model_ready(spark, root, ["PM_CENTRO"]).where(F.col("log_pmcentro").isNotNull())
    return calendar_ops.changepoint_candidates(mr, KEYS, "Date", 30, 0.95)


def regressor_scenario(spark: SparkSession, root: str, factor: float = 0.9) -> DataFrame:
    """Latest issued outlook per area and target date with regressors scaled by ``factor``."""
    from tsfleet.functions.cleaning import safe_log

    outlook = latest_outlook(inputs.raw(spark, root, "weather_outlook"))
    return outlook.select(
        "area_code",
        "target_date",
        safe_log(F.col("HUMIDITY") * F.lit(factor)).alias("log_humidity"),
        (F.col("COMMULATIVE_PRECIPITATION") * F.lit(factor)).alias("commulative_precipitation"),
    )


def latest_outlook(outlook: DataFrame) -> DataFrame:
    """The latest issue per area and target date (a later issue supersedes an earlier one)."""
    from tsfleet.operators.ingest import latest_per_key

    return latest_per_key(outlook, ["area_code", "target_date"], order_cols=("issued_at", "outlook_id"))



# ---------------------------------------------------------------- incremental ingest


def upsert_hourly_readings(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge the hourly feed into the clean table in 30-day arrival batches; a given ``state`` folder resumes an earlier run."""
    from tsfleet.streaming import upsert

    state = state or run_folder(spark, "hourly_upsert")
    raw = inputs.raw(spark, root, "air_hourly")
    return upsert.upsert_in_batches(spark, raw, state, batch_days=30).select(*CLEAN_HOURLY_COLUMNS)


def stream_hourly_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the hourly feed into the clean table with a checkpoint; the table once drained."""
    from tsfleet.streaming import hourly

    state = state or run_folder(spark, "hourly_stream")
    src = hourly.hourly_stream(spark, os.path.join(root, "air_hourly.parquet"))
    return hourly.run_clean_hourly_stream(spark, src, state).select(*CLEAN_HOURLY_COLUMNS)


def stream_daily_rollup_watermark(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Streaming daily PM_CENTRO mean per area, records more than 48 hours late dropped."""
    from tsfleet.streaming import hourly

    state = state or run_folder(spark, "daily_stream")
    src = hourly.hourly_stream(spark, os.path.join(root, "air_hourly.parquet"))
    return hourly.run_daily_rollup_stream(spark, src, state)
