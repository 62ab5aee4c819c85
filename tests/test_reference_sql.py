"""Jobs compared with independent DuckDB SQL over the same tables."""

import pytest

from helpers import assert_frames_match, assert_types_match, duck, duck_types
from tsfleet.plans import jobs, report_jobs
from tsfleet.plans.reference_sql import REFERENCE_SQL

KEYS = {
    "ingest_hourly_readings": ["area_code", "ts"],
    "quarantine_hourly_rows": ["row_no"],
    "ingest_daily_readings": ["area_code", "date"],
    "hourly_to_daily_rollup": ["area_code", "FECHA"],
    "hourly_to_weekly_rollup": ["area_code", "YEAR", "Week"],
    "null_counts": ["area_code", "measure"],
    "series_extent": ["area_code"],
    "station_fallback_fill": ["area_code", "FECHA"],
    "regularize_daily_grid": ["area_code", "date"],
    "monthly_volatility_bands": ["area_code", "yyyymm"],
    "future_frame": ["area_code", "ds"],
    "holiday_features": ["area_code", "date", "holiday_name"],
    "intervention_flags": ["area_code", "date", "intervention_id"],
    "log_transform_auto": ["area_code", "date"],
    "hourly_to_monthly_rollup": ["area_code", "YM"],
    "daily_mean_all_columns": ["area_code", "date"],
    "daily_to_weekly_resample": ["area_code", "date"],
    "presence_flags": ["area_code", "ts"],
    "zero_sentinel_to_null": ["area_code", "ts"],
    "parse_text_dates": ["row_no"],
    "calendar_features": ["area_code", "FECHA"],
    "series_positions": ["area_code", "date"],
    "histogram_bins": ["area_code", "bin"],
    "describe_measures": ["area_code", "measure"],
    "box_stats_by_month": ["area_code", "yyyymm"],
    "pct_change_series": ["area_code", "date"],
    "interpolate_gaps": ["area_code", "ts"],
    "attach_daily_to_weekly": ["area_code", "date"],
    "difference_series": ["area_code", "Date"],
    "rolling_mean": ["area_code", "Date"],
    "rolling_std": ["area_code", "Date"],
    "rolling_sum": ["area_code", "Date"],
    "train_test_split": ["area_code", "Date"],
    "forecast_error_metrics": ["area_code"],
    "direction_accuracy": ["area_code"],
    "seasonal_profile": ["area_code", "year", "month"],
    "walk_forward_folds": ["area_code", "cutoff", "Date"],
    "backtest_naive_baseline": ["area_code", "test_start"],
    "changepoint_candidates": ["area_code", "j"],
    "autocorrelation": ["area_code", "lag"],
    "measure_correlation_matrix": ["area_code", "measure_a", "measure_b"],
    "sqrt_shift": ["area_code", "FECHA"],
    "back_transform_log": ["area_code", "date"],
    "readings_long": ["area_code", "ts", "measure"],
    "fill_constant_zero": ["area_code", "FECHA"],
    "regressor_scenario": ["area_code", "target_date"],
    "standardize_train_split": ["area_code", "Date"],
    "profile_measures": ["area_code", "measure"],
    "seasonality_report": ["area_code"],
    "hourly_station_backtest": ["area_code", "test_start"],
    "box_stats_by_day_bucket": ["area_code", "grouping", "label"],
    "jarque_bera_test": ["area_code"],
    "kpss_test": ["area_code"],
    "cross_correlation": ["area_code", "driver", "lags"],
    "series_transform": ["area_code", "date"],
    "upsert_hourly_readings": ["area_code", "ts"],
    "stream_hourly_ingest": ["area_code", "ts"],
    "stream_daily_rollup_watermark": ["area_code", "date"],
    "periodogram": ["area_code", "k"],
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    import os

    root = os.path.join(data_dir, scale)
    expected = duck(root, REFERENCE_SQL[name])
    module = jobs if hasattr(jobs, name) else report_jobs
    got = getattr(module, name)(spark, root)
    assert_types_match(got, duck_types(root, REFERENCE_SQL[name]))
    assert_frames_match(got, expected, KEYS[name])
