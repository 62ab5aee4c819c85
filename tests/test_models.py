"""Model kernels on planted signals (series made up for the test)."""

import numpy as np
import pandas as pd

from tsfleet.models.forest import forest_importance
from tsfleet.models.lstm import forward, gradients, init_weights, predict, train
from tsfleet.models.trend_seasonal import changepoint_days, fit_trend_seasonal
from tsfleet.operators import forecasting


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    w = init_weights(3, 4, rng)
    X = rng.normal(size=(5, 6, 3))
    y = rng.normal(size=5)
    _, g = gradients(w, X, y)
    for name in ("W", "U", "b", "V"):
        a, ga = getattr(w, name), getattr(g, name)
        idx = np.unravel_index(3, a.shape)
        old = a[idx]
        a[idx] = old + 1e-6
        lp = np.mean((forward(w, X)[0] - y) ** 2)
        a[idx] = old - 1e-6
        lm = np.mean((forward(w, X)[0] - y) ** 2)
        a[idx] = old
        assert abs(ga[idx] - (lp - lm) / 2e-6) < 1e-6


def test_lstm_beats_mean_on_sine():
    rng = np.random.default_rng(1)
    t = np.arange(1200)
    s = np.sin(2 * np.pi * t / 40) + 0.1 * rng.normal(size=1200)
    idx = np.arange(0, 1200 - 70)
    X = np.stack([s[i : i + 60 : 3, None] for i in idx])
    y = s[idx + 70]
    res = train(X[:800], y[:800], X[800:], y[800:], epochs=10)
    mse = np.mean((predict(res.weights, X[800:]) - y[800:]) ** 2)
    assert mse <= 1.1 * np.mean((y[:800].mean() - y[800:]) ** 2)


def test_trend_seasonal_recovers_slope_break_and_holiday():
    days = np.arange(16000, 16000 + 900).astype(float)
    t = days - days[0]
    slope = np.where(t < 400, 0.01, -0.005)
    trend = np.cumsum(slope)
    hol = (t % 100 == 7).astype(float)
    y = 5 + trend + 0.3 * np.sin(2 * np.pi * days / 7) + 2.0 * hol + np.random.default_rng(2).normal(scale=0.05, size=len(t))
    m = fit_trend_seasonal(days, y, changepoint_days(days, 30, 0.95), hol[:, None], ["spike"])
    comp = m.components(days, hol[:, None], None)
    assert abs(m.holiday_coef[0] * m.y_scale - 2.0) < 0.1
    np.testing.assert_allclose(comp["yhat"], comp["trend"] + comp["additive_terms"], rtol=1e-12)
    changes = m.trend_coef[2:] * m.y_scale / m.t_scale
    cps = m.changepoints * m.t_scale
    assert abs(cps[np.argmin(changes)] - 400) < 60


def test_forest_importance_finds_the_driver():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(400, 4))
    y = 3 * X[:, 2] + 0.1 * rng.normal(size=400)
    imp = forest_importance(X, y, n_estimators=20, max_depth=4, seed=1)
    assert abs(imp.sum() - 1) < 1e-9 and np.argmax(imp) == 2 and imp[2] > 0.8


def test_lstm_job_on_windows(spark):
    s = np.sin(np.arange(400) / 5.0)
    rows = []
    for i in range(300):
        rows.append(("a", i, [[float(v)] for v in s[i : i + 30 : 3]], float(s[i + 40]), "train" if i < 200 else "validation"))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["area_code", "i", "x", "y", "split"]))
    pred = forecasting.lstm_per_series(df, ["area_code"], epochs=3, output="predictions").toPandas()
    assert len(pred) == 100 and np.isfinite(pred["yhat"]).all()


def test_stl_recovers_periodic_shape():
    from tsfleet.models.stl import stl_periodic

    n, p = 240, 12
    t = np.arange(n)
    shape = np.sin(2 * np.pi * np.arange(p) / p) * 3
    y = 0.05 * t + shape[t % p] + np.random.default_rng(5).normal(scale=0.1, size=n)
    res = stl_periodic(y, p)
    np.testing.assert_allclose(res["seasonal"] + res["trend"] + res["remainder"], y, rtol=1e-12)
    est = res["seasonal"][:p]
    assert np.max(np.abs((est - est.mean()) - (shape - shape.mean()))) < 0.2
    assert stl_periodic(y[:20], p) is None


def test_sequence_windows_match_brute_force(spark, monkeypatch):
    """Small windows on made-up daily rows, checked against a direct construction."""
    from tsfleet.plans import inputs, report_jobs

    rng = np.random.default_rng(6)
    n = 80
    days = pd.date_range("2014-01-01", periods=n, freq="D")
    pdf = pd.DataFrame({"area_code": "A1", "Date": days.date, "SEASON": 1.0, "month": days.month.astype(float),
                        "HUMIDITY": rng.normal(50, 5, n), "WIND_SPEED": rng.normal(3, 1, n), "PRECIPITAITON": rng.random(n),
                        "COMMULATIVE_PRECIPITATION": rng.random(n), "PM_CENTRO": rng.normal(20, 4, n)})
    pdf.loc[30, "HUMIDITY"] = np.nan
    df = spark.createDataFrame(pdf)
    monkeypatch.setattr(inputs, "model_ready", lambda s, r: df)
    got = report_jobs.sequence_windows(spark, "unused", past=12, step=3, future=5, train_split=40).toPandas().sort_values("i")
    feats = ["SEASON", "month", "HUMIDITY", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]
    head = pdf.iloc[:40]
    z = pdf.copy()
    for c in feats + ["PM_CENTRO"]:
        m, s = head[c].mean(), head[c].std(ddof=0)
        z[c] = (pdf[c] - m) / s if s > 0 else np.nan
    expected = []
    for i in range(n):
        if i + 17 > n - 1:
            continue
        rows = [z.loc[i + 3 * k, feats].to_numpy(dtype=float) for k in range(4)]
        if any(np.isnan(r).any() for r in rows) or np.isnan(z.loc[i + 17, "PM_CENTRO"]):
            continue
        expected.append((i, rows, z.loc[i + 17, "PM_CENTRO"]))
    assert list(got["i"]) == [e[0] for e in expected]
    for (_, rows, y), x, gy in zip(expected, got["x"], got["y"]):
        np.testing.assert_allclose(np.array([list(r) for r in x], dtype=float), np.array(rows), rtol=1e-9)
        assert abs(gy - y) < 1e-9
