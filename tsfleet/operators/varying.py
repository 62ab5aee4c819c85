"""Regression with coefficients that drift over time, one fit per series.

Every series is a row, searched from several starting points; the highest
likelihood that a search ends at counts. The likelihood is that of a Kalman filter
whose state holds the coefficients and the ARIMA(1,1,2) error. One pass over the
rows of a series serves all parameters that its searches ask for.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsfleet.models.arima import run_together
from tsfleet.session import ship_package, spread_by_key

#: Variance of each coefficient and of the error before the first row.
FIRST_VARIANCE = 100.0
#: Starting points: AR and the two MA parameters (as partial ones), and how far coefficients drift.
STARTS = [(0.5, 0.9, 0.0, 0.02), (0.5, 0.9, 0.0, 1.0), (0.0, 0.4, 0.1, 0.02), (0.0, 0.4, 0.1, 1.0)]


def _system(params: np.ndarray, n_x: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition, noise and first covariance of the states (coefficients, error, three of its changes) for rows of parameters.

    Parameters: AR, two MA, the noise variance, and the drift variance of every coefficient.
    """
    k, m, u = len(params), n_x + 4, n_x
    ar, ma1, ma2, s2 = params[:, :4].T
    change, load = np.zeros((k, 3, 3)), np.stack([np.ones(k), ma1, ma2], axis=1)
    change[:, 0, 0], change[:, 0, 1], change[:, 1, 2] = ar, 1, 1
    noise = s2[:, None, None] * load[:, :, None] * load[:, None, :]
    # The changes are stationary: their covariance is the sum of all past noise, doubled in length each time.
    cov, power = noise.copy(), change.copy()
    for _ in range(24):
        cov, power = cov + power @ cov @ power.transpose(0, 2, 1), power @ power
    step, q, first = np.tile(np.eye(m), (k, 1, 1)), np.zeros((k, m, m)), np.zeros((k, m, m))
    step[:, u + 1 :, u + 1 :], step[:, u, u + 1 :] = change, change[:, 0]
    g = np.concatenate([np.zeros((k, n_x)), np.ones((k, 1)), load], axis=1)
    q += s2[:, None, None] * g[:, :, None] * g[:, None, :]
    q[:, range(n_x), range(n_x)] += params[:, 4:]
    first[:, range(u + 1), range(u + 1)] = FIRST_VARIANCE
    first[:, u + 1 :, u + 1 :] = cov
    return step, q, first


def log_likelihood(y: np.ndarray, x: np.ndarray, params: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The exact Gaussian log-likelihood of ``y`` for each row of ``params``; ``keep`` collects the filter's states."""
    step, q, p = _system(params, x.shape[1])
    turned, a, total = step.transpose(0, 2, 1), np.zeros((len(params), step.shape[1])), np.zeros(len(params))
    see = np.concatenate([x, np.ones((len(x), 1)), np.zeros((len(x), 3))], axis=1)
    for t, z in enumerate(see):
        if t:
            a, p = (step @ a[:, :, None])[:, :, 0], step @ p @ turned + q
        if keep is not None:
            keep.append((a[0].copy(), p[0].copy()))
        pz = p @ z
        f = np.maximum(pz @ z, 1e-300)
        v = y[t] - a @ z
        total += np.log(2 * np.pi * f) + v * v / f
        gain = pz / f[:, None]
        a, p = a + gain * v[:, None], p - gain[:, :, None] * pz[:, None, :]
    return -total / 2


def highest(start: np.ndarray, tolerance: float = 1e-7) -> Generator[np.ndarray, np.ndarray, tuple[np.ndarray, float]]:
    """A local maximum near ``start`` by quasi-Newton steps until they gain nothing; yields points and is sent their values."""
    size, h = len(start), 1e-4
    at, inverse, lengths = start, np.eye(len(start)), 2.0 ** -np.arange(0, 24, 2)

    def slope(x: np.ndarray):
        around = yield np.concatenate([x + h * np.eye(size), x - h * np.eye(size)])
        return (around[:size] - around[size:]) / (2 * h)

    value, gradient, fresh = (yield at[None])[0], (yield from slope(at)), True
    while True:
        way = inverse @ gradient
        way *= min(1.0, 2.0 / max(np.abs(way).max(), 1e-300))
        tried = yield at + lengths[:, None] * way
        best = int(np.nanargmax(tried))
        gain = tried[best] - value
        if not gain > tolerance:
            if fresh:
                return at, float(value)
            inverse, fresh = np.eye(size), True
            continue
        moved = lengths[best] * way
        at, value, before = at + moved, tried[best], gradient
        gradient = yield from slope(at)
        bend = before - gradient
        if (curve := moved @ bend) > 1e-12:
            left = np.eye(size) - np.outer(moved, bend) / curve
            inverse = left @ inverse @ left.T + np.outer(moved, moved) / curve
        fresh = False


def _search(y: np.ndarray, x: np.ndarray, start: Sequence[float]):
    """Where a search from ``start`` ends and its log-likelihood; None if it breaks off."""
    first = np.array([*np.arctanh(start[:3]), np.log(max(np.diff(y).var(), 1e-12)), *[start[3]] * x.shape[1]])
    try:
        free, value = yield from highest(first)
    except ValueError:  # no step has a likelihood
        return None
    # A coefficient whose drift gains nothing stands still.
    for k in range(4, len(free)):
        still = np.where(np.arange(len(free)) == k, 0.0, free)
        if (without := (yield still[None])[0]) >= value - 1e-6:
            free, value = still, float(without)
    return free, value


def fitted(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Parameters and log-likelihood of the best fit over all ``STARTS``; None if there is none."""
    scale = 0.05 * y.std() / np.maximum(np.sqrt((x * x).mean(axis=0)), 1e-12)

    def params(free: np.ndarray) -> np.ndarray:
        ar, r1, r2 = np.tanh(free[:, :3]).T
        return np.column_stack([ar, -r1 * (1 - r2), -r2, np.exp(np.clip(free[:, 3], -60, 60)), (free[:, 4:] * scale) ** 2])

    ends = run_together([_search(y, x, start) for start in STARTS], lambda free: log_likelihood(y, x, params(free)))
    ends = [end for end in ends if end is not None and np.isfinite(end[1])]
    if not ends:
        return None
    free, value = max(ends, key=lambda end: end[1])
    return params(free[None])[0], value


def smoothed(y: np.ndarray, x: np.ndarray, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every coefficient on every row, given all rows."""
    states: list[tuple[np.ndarray, np.ndarray]] = []
    log_likelihood(y, x, params[None], states)
    step, n_x = _system(params[None], x.shape[1])[0][0], x.shape[1]
    mean, sd = np.zeros((len(y), n_x)), np.zeros((len(y), n_x))
    r, n = np.zeros(len(step)), np.zeros((len(step), len(step)))
    for t in range(len(y) - 1, -1, -1):
        a, p = states[t]
        z = np.concatenate([x[t], [1.0, 0.0, 0.0, 0.0]])
        f, v = max(z @ p @ z, 1e-300), y[t] - z @ a
        left = step @ (np.eye(len(step)) - np.outer(p @ z, z) / f)
        r, n = z * v / f + left.T @ r, np.outer(z, z) / f + left.T @ n @ left
        mean[t], sd[t] = (a + p @ r)[:n_x], np.sqrt(np.maximum(np.diag(p - p @ n @ p)[:n_x], 0))
    return mean, sd


def drifting_coefficients(df: DataFrame, keys: Sequence[str], ts: str, target: str, regressors: Sequence[str], min_n: int = 20) -> DataFrame:
    """The path of each regressor's coefficient: ``regressor``, ``coef``, ``std_err``, ``drift_sd`` and ``loglik`` per row of a series.

    Rows must have all values. Series of fewer than ``min_n`` rows and those whose fit fails give no rows.
    """
    keys, regressors = list(keys), list(regressors)
    ship_package(df.sparkSession)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(target).cast("double").alias("y"), F.array(*[F.col(c).cast("double") for c in regressors]).alias("x"))))
    series = df.groupBy(*keys).agg(ordered.alias("rows")).where(F.size("rows") >= min_n)

    @F.pandas_udf("params array<double>, loglik double")
    def fit(ys: pd.Series, xs: pd.Series) -> pd.DataFrame:
        found = []
        for y, x in zip(ys, xs, strict=True):
            try:
                best = fitted(np.asarray(y), np.stack(x))
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                best = None
            found.append((None, None) if best is None else (best[0].tolist(), best[1]))
        return pd.DataFrame(found, columns=["params", "loglik"])

    @F.pandas_udf("array<struct<coef: array<double>, std_err: array<double>>>")
    def paths(ys: pd.Series, xs: pd.Series, params: pd.Series) -> pd.Series:
        out = []
        for y, x, p in zip(ys, xs, params, strict=True):
            mean, sd = smoothed(np.asarray(y), np.stack(x), np.asarray(p))
            out.append([{"coef": m, "std_err": s} for m, s in zip(mean.tolist(), sd.tolist(), strict=True)])
        return pd.Series(out)

    # Otherwise each use of a result would work it out again.
    fit, paths = fit.asNondeterministic(), paths.asNondeterministic()
    known = spread_by_key(series, keys).withColumn("fit", fit("rows.y", "rows.x")).where("fit.loglik is not null")
    known = known.withColumn("path", paths("rows.y", "rows.x", "fit.params"))
    rows = known.select(*keys, "fit", F.explode(F.arrays_zip(F.col("rows.t").alias("t"), F.col("path").alias("path"))).alias("r"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("regressor"), F.col("r.path.coef")[i].alias("coef"), F.col("r.path.std_err")[i].alias("std_err"), F.sqrt(F.col("fit.params")[4 + i]).alias("drift_sd")) for i, c in enumerate(regressors)]))
    return rows.select(*keys, F.col("r.t").alias(ts), F.col("fit.loglik").alias("loglik"), each.alias("e")).select(*keys, ts, "e.*", "loglik")
