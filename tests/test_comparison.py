"""Power transform, ARCH tests and dated folds on series that the tests make up."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tsfleet.functions.power import yeo_johnson, yeo_johnson_inverse
from tsfleet.operators import residual_tests, transform

START = date(2015, 10, 1)


def frame(spark, series):
    rows = [(a, START + timedelta(days=i), None if v is None else float(v)) for a, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "area string, day date, y double")


def test_power_transform_returns_every_value(spark):
    values = [-30.0, -1.0, -1e-9, 0.0, 1e-9, 0.5, 3.0, 400.0]
    made = spark.createDataFrame([(x, lam) for x in values for lam in (-5.0, -1.0, 0.0, 0.3, 1.0, 2.0, 3.5)], "x double, lam double")
    back = made.withColumn("v", yeo_johnson(F.col("x"), F.col("lam"))).withColumn("back", yeo_johnson_inverse(F.col("v"), F.col("lam")))
    for r in back.collect():
        limit = abs(r["v"]) * max(abs(r["lam"]), abs(2 - r["lam"]))
        if r["lam"] == 1:
            assert r["v"] == pytest.approx(r["x"])
        if limit < 1 - 1e-6 or r["lam"] in (0.0, 0.3, 1.0, 2.0):
            assert r["back"] == pytest.approx(r["x"], rel=1e-6, abs=1e-12)
    none = spark.createDataFrame([(1.0, -2.0), (-1.0, 4.0)], "v double, lam double").select(yeo_johnson_inverse(F.col("v"), F.col("lam")))
    assert [r[0] for r in none.collect()] == [None, None]


def test_power_lambda_has_the_highest_likelihood(spark):
    rng = np.random.default_rng(6)
    series = {"skewed": rng.lognormal(3, 0.8, 200), "mixed": rng.normal(1, 4, 150), "constant": [0.1] * 9}
    found = {r["area"]: r["lambda"] for r in transform.yeo_johnson(frame(spark, series), ["area"], "day", "y").select("area", "lambda").distinct().collect()}
    assert found["constant"] is None
    for area in ("skewed", "mixed"):
        x = np.asarray(series[area])

        def likelihood(lam, x=x):
            up, down = np.log1p(np.maximum(x, 0)), np.log1p(np.maximum(-x, 0))
            v = np.where(x >= 0, np.expm1(lam * up) / lam, -np.expm1((2 - lam) * down) / (2 - lam))
            return -len(x) / 2 * np.log(v.var()) + (lam - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()

        grid = np.linspace(found[area] - 0.01, found[area] + 0.01, 2002)
        assert abs(grid[np.argmax([likelihood(g) for g in grid])] - found[area]) < 2e-5
        assert likelihood(found[area]) >= max(likelihood(g) for g in np.linspace(-4.99, 4.98, 300)) - 1e-9


def test_arch_test_equals_least_squares(spark):
    rng = np.random.default_rng(7)
    e = [1.0]
    for z in rng.normal(size=200):
        e.append(z * np.sqrt(0.3 + 0.6 * e[-1] ** 2))
    df = frame(spark, {"arch": e, "flat": [1.0, -1.0] * 10, "short": [1.0, 2.0]})
    rows = {(r["area"], r["lags"]): r for r in residual_tests.arch_lm(df, ["area"], "day", "y", (1, 2, 5)).collect()}
    scaled = {(r["area"], r["lags"]): r["statistic"] for r in residual_tests.arch_lm(df.withColumn("y", F.col("y") * 1e3), ["area"], "day", "y", (1, 2, 5)).collect()}
    u = np.square(e)
    for h in (1, 2, 5):
        x = np.column_stack([np.ones(len(u) - h), *[u[h - k : len(u) - k] for k in range(1, h + 1)]])
        rest = u[h:] - x @ np.linalg.lstsq(x, u[h:], rcond=None)[0]
        assert rows["arch", h]["statistic"] == pytest.approx((len(u) - h) * (1 - rest.var() / u[h:].var()))
        assert scaled["arch", h] == pytest.approx(rows["arch", h]["statistic"])
        assert 0 <= rows["arch", h]["p_value"] < 0.01
        assert rows["flat", h]["statistic"] is None and rows["short", h]["p_value"] is None


def test_lag_of_the_trend_test_is_exact_at_cubes():
    from tsfleet.operators.unitroot import adf_trend

    rng = np.random.default_rng(8)
    assert [adf_trend(rng.normal(size=n))["lag"] for n in (64, 65, 125, 126, 216, 217)] == [3, 4, 4, 5, 5, 6]


def test_drifting_coefficients_are_followed(spark):
    from tsfleet.operators.varying import drifting_coefficients, log_likelihood

    rng = np.random.default_rng(9)
    n = 300
    x = np.column_stack([rng.normal(4, 1, n), rng.exponential(2, n)])
    path = 0.5 + np.cumsum(rng.normal(0, 0.05, n))
    y = path * x[:, 0] - 0.1 * x[:, 1] + np.cumsum(rng.normal(0, 0.2, n))
    rows = [("a", START + timedelta(days=i), float(y[i]), *map(float, x[i])) for i in range(n)]
    rows += [("short", START + timedelta(days=i), float(i), 1.0, 2.0) for i in range(5)]
    found = drifting_coefficients(spark.createDataFrame(rows, "area string, day date, y double, x1 double, x2 double"), ["area"], "day", "y", ["x1", "x2"]).toPandas()
    assert set(found["area"]) == {"a"} and len(found) == 2 * n
    moving, still = (found[found["regressor"] == c].sort_values("day") for c in ("x1", "x2"))
    assert np.abs(moving["coef"].to_numpy() - path).mean() < 0.1
    assert np.corrcoef(moving["coef"], path)[0, 1] > 0.95
    assert abs(still["coef"].mean() + 0.1) < 0.05 and (still["std_err"] > 0).all()
    truth = np.array([[0.0, 0.0, 0.0, 0.04, 0.0025, 0.0]])
    assert moving["loglik"].iloc[0] >= log_likelihood(y, x, truth)[0]


def test_likelihood_equals_that_of_the_whole_covariance():
    from tsfleet.operators.varying import log_likelihood

    rng = np.random.default_rng(10)
    n, ar, ma, s2, q = 6, 0.4, (-0.8, -0.05), 0.09, (0.01, 0.002)
    x, y = rng.normal(2, 1, (n, 2)), rng.normal(0, 3, n)
    weights = [1.0, ar + ma[0], ar * (ar + ma[0]) + ma[1]]
    weights = np.array(weights + [weights[2] * ar**k for k in range(1, 80)])
    lagged = [s2 * (weights[: len(weights) - h] * weights[h:]).sum() for h in range(n)]
    changes = np.array([[lagged[abs(i - j)] if i and j else 0.0 for j in range(n)] for i in range(n)])
    summed = np.tril(np.ones((n, n)))
    cov = 100 + summed @ changes @ summed.T
    for k in range(2):
        cov = cov + np.outer(x[:, k], x[:, k]) * (100 + q[k] * np.minimum.outer(np.arange(n), np.arange(n)))
    dense = -0.5 * (n * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + y @ np.linalg.solve(cov, y))
    assert log_likelihood(y, x, np.array([[ar, *ma, s2, *q]]))[0] == pytest.approx(dense)


def test_searches_for_drift_share_their_passes_over_the_rows(monkeypatch):
    from tsfleet.operators import varying

    rng, widths, likelihood = np.random.default_rng(11), [], varying.log_likelihood
    monkeypatch.setattr(varying, "log_likelihood", lambda y, x, params: widths.append(len(params)) or likelihood(y, x, params))
    x = rng.normal(3, 1, (60, 2))
    params, value = varying.fitted(x @ [0.5, -0.2] + np.cumsum(rng.normal(0, 0.2, 60)), x)
    assert np.isfinite(value) and len(params) == 6
    assert widths[0] == len(varying.STARTS) and np.mean(widths) > 12
