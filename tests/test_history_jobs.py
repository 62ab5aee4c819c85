"""Daily history, revisions, intervention effects, holiday effects and the CSV exchange."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from helpers import assert_frames_match, duck
from tsfleet.operators.interventions import intervention_effects
from tsfleet.plans import history_jobs, jobs
from tsfleet.plans.history_sql import DAILY_VALUE_REVISIONS_SQL, FULL_DAILY_HISTORY_SQL, RECENT_COMPLETE_READINGS_SQL
from tsfleet.sources.sinks import write_csv
from tsfleet.sources.tables import read_csv


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (history_jobs.full_daily_history, FULL_DAILY_HISTORY_SQL),
        (history_jobs.recent_complete_readings, RECENT_COMPLETE_READINGS_SQL),
        (history_jobs.daily_value_revisions, DAILY_VALUE_REVISIONS_SQL),
    ],
)
def test_history_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_frames_match(job(spark, root), duck(root, sql), ["area_code", "date"])


def test_csv_keeps_every_value(spark, tmp_path):
    # Names made up for the test, with all that can go wrong in delimited text.
    names = [" padded ", 'quoted "name"', "comma, semicolon;", "two\nlines", "carriage\rreturn", "both\r\nbreaks", "", None, "Ünïcode", "\\N", "back\\slash", '"', "#note"]
    df = spark.createDataFrame([(i, n, 0.1 + i / 3, None) for i, n in enumerate(names)], "i int, name string, x double, missing double")
    write_csv(df, str(tmp_path / "names"))
    back = read_csv(spark, str(tmp_path / "names"), schema=df.schema, multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_exchanged_series_have_every_row(spark, sf001):
    got = history_jobs.csv_series_exchange(spark, sf001)
    assert got.count() == jobs.ingest_daily_readings(spark, sf001).count()
    assert got.where("area_name is not null and log_pmcentro is not null").count() > 0


def test_intervention_effects_recover_planted_steps(spark):
    rng = np.random.default_rng(5)
    first = dt.date(2012, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(900)]
    level = [3 + 0.0002 * i + 0.1 * (d.month == 7) + 0.4 * (i >= 400) - 0.7 * (600 <= i <= 620) + rng.normal(0, 0.05) for i, d in enumerate(days)]
    daily = spark.createDataFrame([("a", d, float(np.exp(v))) for d, v in zip(days, level, strict=True)] + [("a", dt.date(2015, 1, 1), 0.0)], "area_code string, date date, y double")
    events = [
        (1, "a", " STEP", days[400], None),
        (2, "a", "impulse", days[600], days[620]),
        (3, "a", "step", dt.date(2020, 1, 1), None),
        (4, "b", "step", days[0], None),
        (5, "a", "other", days[5], None),
    ]
    events = spark.createDataFrame(events, "intervention_id long, area_code string, kind string, start_date date, end_date date")
    got = {r["intervention_id"]: r for r in intervention_effects(daily, events, "date", "y").collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["effect"] == pytest.approx(0.4, abs=0.03) and got[2]["effect"] == pytest.approx(-0.7, abs=0.05)
    assert got[2]["pct_change"] == pytest.approx(100 * np.expm1(got[2]["effect"]))
    assert 0 < got[1]["std_err"] < 0.02 and got[1]["kind"] == "step" and got[2]["n_flagged"] == 21
    assert got[3]["effect"] is None and got[3]["n_days"] == 900
    assert got[4]["n_days"] == 0 and got[4]["std_err"] is None


def test_holiday_effects_cover_every_date_and_name(spark, sf01):
    got = history_jobs.forecast_components_by_holiday(spark, sf01)
    assert got.count() == got.select("area_code", "ds", "holiday_name").distinct().count() > 0
    hits = jobs.holiday_features(spark, sf01).select("area_code", F.col("date").alias("ds"), "holiday_name")
    assert got.where("effect != 0").select("area_code", "ds").distinct().count() > 0
    past = got.where("effect != 0 and ds <= '2015-12-31'").select("area_code", "ds", "holiday_name")
    assert past.exceptAll(hits).count() == 0


def test_holiday_columns_need_no_regrouping(spark, sf001, monkeypatch, tmp_path):
    # A pivot would hold every date of a task with all its holidays in memory.
    monkeypatch.setattr(GroupedData, "pivot", None)
    monkeypatch.setattr(history_jobs, "run_folder", lambda *_: str(tmp_path))
    got = history_jobs.forecast_components_by_holiday(spark, sf001)
    wide = spark.read.option("header", True).csv(str(tmp_path / "forecast"))
    each = {(r["area_code"], str(r["ds"]), r["holiday_name"]): r["effect"] for r in got.collect()}
    rows = [r.asDict() for r in wide.collect()]
    found = {(r["area_code"], r["ds"], c[: -len("_effect")]): float(v) for r in rows for c, v in r.items() if c.endswith("_effect") and v is not None}
    assert found == each and len(rows) == got.select("area_code", "ds").distinct().count() > 0
