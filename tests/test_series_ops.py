"""Series operators checked against brute-force pandas/NumPy on small rows built here (odd rows included)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from tsfleet.operators import correlation, decompose, missing, unitroot


def _series_df(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["sid", "d", "y"])).selectExpr("sid", "cast(d as date) d", "cast(y as double) y")


def test_interpolate_matches_row_rule(spark):
    d0 = dt.date(2020, 1, 1)
    vals = [None, None, 1.0, None, None, 4.0, 0.0, None, 2.0, None, None]
    rows = [("a", d0 + dt.timedelta(days=i * (1 if i < 5 else 3)), v) for i, v in enumerate(vals)]
    rows += [("b", d0, None), ("b", d0 + dt.timedelta(days=1), None)]
    df = _series_df(spark, rows)
    got = missing.interpolate(df, ["sid"], "d", ["y"], outputs=["f"]).toPandas().sort_values(["sid", "d"])
    exp_a = [np.nan, np.nan, 1.0, 2.0, 3.0, 4.0, 0.0, 1.0, 2.0, 2.0, 2.0]
    np.testing.assert_allclose(got[got.sid == "a"]["f"].to_numpy(dtype=float), exp_a, equal_nan=True)
    assert got[got.sid == "b"]["f"].isna().all()


def test_acf_and_pacf_match_numpy(spark):
    rng = np.random.default_rng(1)
    y = np.zeros(300)
    e = rng.normal(size=300)
    for t in range(1, 300):
        y[t] = 0.6 * y[t - 1] + e[t]
    d0 = dt.date(2020, 1, 1)
    rows = [("a", d0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)] + [("c", d0 + dt.timedelta(days=i), 5.0) for i in range(10)]
    df = _series_df(spark, rows)
    got = correlation.acf(df, ["sid"], "d", "y", 10).toPandas()
    a = got[got.sid == "a"].sort_values("lag")
    x = y - y.mean()
    exp = np.array([np.sum(x[k:] * x[: len(x) - k]) for k in range(11)]) / np.sum(x * x)
    np.testing.assert_allclose(a["acf"].to_numpy(dtype=float), exp, rtol=1e-9)
    assert got[got.sid == "c"]["acf"].isna().all()
    p = correlation.pacf(df, ["sid"], "d", "y", 5).toPandas()
    p = p[p.sid == "a"].sort_values("lag")
    c = np.array([np.sum(x[k:] * x[: len(x) - k]) / (len(x) - k) for k in range(6)])
    for k in range(1, 6):
        R = np.array([[c[abs(i - j)] for j in range(k)] for i in range(k)])
        sol = np.linalg.solve(R, c[1 : k + 1])
        assert abs(p["pacf"].iloc[k] - sol[-1]) < 1e-9


def test_periodogram_matches_fft(spark):
    rng = np.random.default_rng(2)
    y = rng.normal(size=64)
    d0 = dt.date(2020, 1, 1)
    df = _series_df(spark, [("a", d0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)])
    got = decompose.periodogram(df, ["sid"], "d", "y").toPandas().sort_values("k")
    x = y - y.mean()
    X = np.array([np.sum(x * np.exp(-2j * np.pi * k * np.arange(64) / 64)) for k in range(1, 33)])
    dens = 2 * np.abs(X) ** 2 / 64
    dens[-1] /= 2
    np.testing.assert_allclose(got["density"].to_numpy(dtype=float), dens, rtol=1e-9)


def test_additive_decomposition_adds_back(spark):
    n, p = 30, 6
    t = np.arange(n)
    y = 0.5 * t + np.sin(2 * np.pi * t / p) * 3 + 10
    d0 = dt.date(2020, 1, 1)
    df = _series_df(spark, [("a", d0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)])
    got = decompose.decompose_additive(df, ["sid"], "d", "y", p).toPandas().sort_values("d")
    have = got.dropna(subset=["trend"])
    np.testing.assert_allclose(have["trend"] + have["seasonal"] + have["resid"], have["y"], rtol=1e-12)
    s = pd.Series(y).rolling(p + 1, center=True).apply(lambda w: (w[0] / 2 + w[1:-1].sum() + w[-1] / 2) / p, raw=True)
    np.testing.assert_allclose(got["trend"].to_numpy(dtype=float), s.to_numpy(), rtol=1e-9, equal_nan=True)


def test_adf_on_random_walk_and_stationary_series():
    rng = np.random.default_rng(4)
    walk = np.cumsum(rng.normal(size=400))
    noise = rng.normal(size=400)
    assert unitroot.adf_constant(walk)["pvalue"] > 0.05
    res = unitroot.adf_constant(noise)
    assert res["pvalue"] < 0.01 and res["nobs"] == 400 - res["usedlag"] - 1
    assert unitroot.kpss_level(noise)["p_value"] == pytest.approx(0.10)


def test_approximate_profile_and_quantiles_within_bounds(spark, sf01):
    """Sketch results against exact ranks on the clean hourly table."""
    from tsfleet.plans import inputs, jobs

    clean = inputs.clean_hourly_rows(spark, sf01, ["PM_CENTRO", "TEMPERATURE"]).toPandas()
    prof = jobs.profile_measures_approx(spark, sf01).toPandas()
    for r in prof[prof.measure.isin(["PM_CENTRO", "TEMPERATURE"])].itertuples():
        vals = np.sort(clean.loc[clean.area_code == r.area_code, r.measure].dropna().to_numpy())
        if len(vals) == 0:
            assert pd.isna(r.approx_median)
            continue
        exact = len(np.unique(vals))
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
        lo, hi = np.searchsorted(vals, r.approx_median, "left"), np.searchsorted(vals, r.approx_median, "right")
        mid = (len(vals) - 1) / 2
        assert min(abs(lo - mid), abs(hi - 1 - mid)) <= 0.01 * len(vals) + 1
    q = jobs.network_pm_quantiles_approx(spark, sf01).toPandas()
    clean_n = inputs.clean_hourly_rows(spark, sf01, ["PM_CENTRO"]).toPandas()
    clean_n["ym"] = pd.to_datetime(clean_n["ts"]).dt.strftime("%Y-%m")
    for r in q.itertuples():
        vals = np.sort(clean_n[(clean_n.network_code == r.network_code) & (clean_n.ym == r.ym)]["PM_CENTRO"].dropna().to_numpy())
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(p * len(vals)))
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(vals) + 1
