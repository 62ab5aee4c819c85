"""Plan shape: relational jobs stay in the JVM and their scans read only the columns they use."""

import re

import pytest

from tsfleet.plans import inputs, jobs

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|FlatMapCoGroupsInPandas")

RELATIONAL = [
    "hourly_to_daily_rollup",
    "describe_measures",
    "profile_measures",
    "measure_correlation_matrix",
    "network_pm_quantiles_approx",
    "histogram_bins",
    "box_stats_by_month",
    "interpolate_gaps",
    "rolling_std",
    "series_transform",
    "autocorrelation",
    "walk_forward_folds",
    "backtest_naive_baseline",
    "holiday_features",
    "intervention_flags",
]


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_jobs_have_no_python_stage(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert not PYTHON_NODES.search(_plan(df))


def test_tasks_of_whole_areas_follow_the_feed(spark, sf001, monkeypatch):
    monkeypatch.setattr(inputs, "ROWS_PER_TASK", 100)
    tasks = inputs.raw(spark, sf001, "air_hourly").count() // 100 + 1
    shuffles = re.findall(r"hashpartitioning\(([^)]*), (\d+)\)", _plan(jobs.interpolate_gaps(spark, sf001)))
    assert [(re.sub(r"#\d+", "", key), int(n)) for key, n in shuffles] == [("area_code", tasks)]


@pytest.mark.parametrize(
    "name, absent",
    [
        ("presence_flags", ["HUMIDITY", "PREASSURE", "PRECIPITAITON"]),
        ("series_extent", ["HUMIDITY", "PM_RETIRO", "DEW_POINT"]),
        ("network_pm_quantiles_approx", ["PM_RETIRO", "TEMPERATURE"]),
        ("box_stats_by_month", ["PM_CENTRO", "HUMIDITY"]),
        ("rolling_mean", ["HUMIDITY", "PM_RETIRO", "TEMPERATURE"]),
        ("autocorrelation", ["HUMIDITY", "PM_RETIRO", "TEMPERATURE"]),
    ],
)
def test_scans_prune_unused_columns(spark, sf001, name, absent):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for col in absent:
        assert all(f"{col}:" not in s for s in schemas), (col, schemas)
