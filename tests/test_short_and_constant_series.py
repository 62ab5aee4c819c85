"""Statistics of constant, short and empty series."""

import numpy as np
import pytest

from tsfleet.operators import correlation, forecasting, residual_tests, unitroot
from tsfleet.plans import jobs
from tsfleet.sources.schemas import AIR_DAILY, AIR_HOURLY


@pytest.fixture(scope="module")
def constant(spark):
    return spark.createDataFrame([("a", i, 12.3) for i in range(10)], "area_code string, t int, y double")


def test_constant_series_have_no_correlation(constant):
    assert {r["acf"] for r in correlation.acf(constant, ["area_code"], "t", "y", 4).collect()} == {None}
    assert all(r["pacf"] is None or np.isnan(r["pacf"]) for r in correlation.pacf(constant, ["area_code"], "t", "y", 4).collect())
    assert residual_tests.ljung_box(constant, ["area_code"], "t", "y").first()["q_stat"] is None
    assert unitroot.kpss_level(np.full(10, 12.3))["statistic"] is None


def test_partial_autocorrelation_solves_the_yule_walker_equations():
    rng = np.random.default_rng(3)
    for _ in range(50):
        y = rng.normal(size=24).cumsum()
        e = y - y.mean()
        c = np.array([e[k:] @ e[: len(e) - k] / (len(e) - k) for k in range(11)])
        got = correlation.durbin_levinson(c, 10)
        for k in range(1, 11):
            system = np.array([[c[abs(i - j)] for j in range(k)] for i in range(k)])
            assert got[k] == pytest.approx(np.linalg.solve(system, c[1 : k + 1])[-1], rel=1e-5, abs=1e-5)


def _write(spark, schema, rows, path):
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(str(path))


def test_every_area_has_a_row(spark, tmp_path):
    import datetime as dt

    hourly, daily = [], []
    # Weeks with a value: none in area a0, one in a1, two in a2.
    for n in range(3):
        for week in range(max(n, 1)):
            day = dt.date(2015, 3, 2) + dt.timedelta(weeks=week)
            value = 5.0 + week if n else None
            hourly.append(dict(row_no=len(hourly), area_code=f"a{n}", network_code="n", YEAR=day.year, MONTH=day.month, DAY=day.day, HOUR=3, SEASON=1, PM_CENTRO=value, received_at=dt.datetime(2015, 6, 1)))
            daily.append(dict(row_no=len(daily), area_code=f"a{n}", date=day, SEASON=1, PM_CENTRO=value))
    _write(spark, AIR_HOURLY, hourly, tmp_path / "air_hourly.parquet")
    _write(spark, AIR_DAILY, daily, tmp_path / "air_daily.parquet")
    for job in (jobs.ljung_box_test, jobs.jarque_bera_test, jobs.arch_lm_test, jobs.forecast_error_metrics, jobs.direction_accuracy):
        assert sorted(r["area_code"] for r in job(spark, str(tmp_path)).collect()) == ["a0", "a1", "a2"], job
    assert jobs.pearson_drivers(spark, str(tmp_path)).count() == 3 * len(jobs.WEATHER_DRIVERS)


def test_short_series_get_a_trend_seasonal_model(spark):
    import datetime as dt

    import pandas as pd

    day = dt.date(2015, 3, 2)
    rows = [(f"a{n}", day + dt.timedelta(days=i), 3.0 + 0.01 * i, 0.1 * (i % 5), "fair" if i == 1 else None) for n in (1, 2, 3, 8, 29) for i in range(n)]
    history = spark.createDataFrame(rows, "area_code string, Date date, y double, x double, holiday_name string")
    future = spark.createDataFrame([(f"a{n}", day + dt.timedelta(days=n), 0.2, None) for n in (1, 2, 3, 8, 29)], "area_code string, ds date, x double, holiday_name string")
    for regressors in ([], ["x"]):
        models = forecasting.fit_trend_seasonal_models(history, ["area_code"], "Date", "y", regressors).collect()
        assert {r["area_code"]: r["status"] for r in models} == {"a1": "failed", "a2": "ok", "a3": "ok", "a8": "ok", "a29": "ok"}
        found = {r["area_code"]: r["yhat"] for r in forecasting.forecast_trend_seasonal(history, future, ["area_code"], "Date", "y", regressors).collect()}
        assert sorted(found) == ["a2", "a29", "a3", "a8"] and all(2 < v < 4.5 for v in found.values()), found
    frame = pd.DataFrame([r[1:] for r in rows if r[0] == "a29"], columns=["Date", "y", "x", "holiday_name"])
    model = forecasting.trend_seasonal_fold_model("Date")
    assert np.isfinite(model(frame[:20], frame[20:])["yhat"]).all() and model(frame[:1], frame[1:]) is None
