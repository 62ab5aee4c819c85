"""Unit-root and stationarity tests per series: ADF (AIC lag choice), ADF with trend, KPSS.

Each test is a handful of small least-squares problems over one series, so
a series (bounded by its calendar length) is one pandas group and the
algebra runs in NumPy; the result is one row per series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tsfleet.session import ship_package, spread_by_key
from tsfleet.functions.distributions import normal_cdf

# MacKinnon (2010) response-surface coefficients (b0, b1, b2, b3) for the
# constant-only ADF critical values at 1%, 5% and 10%.
ADF_CRIT_CONSTANT = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}

# MacKinnon (1994) approximate p-value of the constant-only ADF statistic:
# bounds, switch point and polynomial coefficients (small and large branch).
ADF_P_TAU_MIN = -18.83
ADF_P_TAU_MAX = 2.74
ADF_P_TAU_STAR = -1.61
ADF_P_SMALL = (2.1659, 1.4412, 0.038269)
ADF_P_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)

# Fuller's large-sample table for the ADF test with constant and trend:
# statistic quantiles and their probabilities.
ADF_TREND_TABLE = (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33)
ADF_TREND_PROBS = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)

# KPSS level-stationarity critical values at 10%, 5%, 2.5% and 1%.
KPSS_CRIT = (0.347, 0.463, 0.574, 0.739)
KPSS_PROBS = (0.10, 0.05, 0.025, 0.01)


def _ols(X: np.ndarray, y: np.ndarray):
    """Coefficients, SSR and coefficient covariance; None if X is rank deficient."""
    N, k = X.shape
    if N <= k:
        return None
    XtX = X.T @ X
    try:
        if np.linalg.matrix_rank(X) < k:
            return None
        inv = np.linalg.inv(XtX)
    except np.linalg.LinAlgError:
        return None
    beta = inv @ (X.T @ y)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    sigma2 = ssr / (N - k)
    return beta, ssr, inv * sigma2


def adf_pvalue(tau: float) -> float:
    if tau < ADF_P_TAU_MIN:
        return 0.0
    if tau > ADF_P_TAU_MAX:
        return 1.0
    if tau <= ADF_P_TAU_STAR:
        c = ADF_P_SMALL
        z = c[0] + c[1] * tau + c[2] * tau**2
    else:
        c = ADF_P_LARGE
        z = c[0] + c[1] * tau + c[2] * tau**2 + c[3] * tau**3
    return float(normal_cdf(z))


def _adf_design(y: np.ndarray, d: np.ndarray, p: int, t0: int, trend: bool = False):
    n = len(y)
    t = np.arange(t0, n)
    cols = [np.ones(len(t)), y[t - 1]]
    if trend:
        cols.insert(1, t.astype(float))
    for j in range(1, p + 1):
        cols.append(d[t - j])
    return np.column_stack(cols), d[t]


def adf_constant(y: np.ndarray) -> dict:
    """ADF with constant; lag by AIC over a common sample, then refit on every usable row."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    empty = dict(adf_stat=None, pvalue=None, usedlag=None, nobs=None, crit_1=None, crit_5=None, crit_10=None, icbest=None)
    if n < 4:
        return empty
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    if maxlag < 0:
        return empty
    d = np.full(n, np.nan)
    d[1:] = np.diff(y)
    best_p, best_aic = None, None
    for p in range(maxlag + 1):
        X, target = _adf_design(y, d, p, maxlag + 1)
        fit = _ols(X, target)
        if fit is None:
            continue
        N, k = X.shape
        ssr = fit[1]
        if ssr <= 0:
            continue
        aic = N * math.log(2 * math.pi * ssr / N) + N + 2 * k
        if best_aic is None or aic < best_aic:
            best_p, best_aic = p, aic
    if best_p is None:
        return empty
    X, target = _adf_design(y, d, best_p, best_p + 1)
    fit = _ols(X, target)
    if fit is None:
        return empty
    beta, _, cov = fit
    if cov[1, 1] <= 0:
        return empty
    tau = float(beta[1] / math.sqrt(cov[1, 1]))
    nobs = n - best_p - 1
    out = dict(adf_stat=tau, pvalue=adf_pvalue(tau), usedlag=best_p, nobs=nobs, icbest=best_aic)
    for name, b in ADF_CRIT_CONSTANT.items():
        out[name] = b[0] + b[1] / nobs + b[2] / nobs**2 + b[3] / nobs**3
    return out


def _whole_cube_root(n: int) -> int:
    """The largest k with k³ <= n; a power of 1/3 would fall just short of whole roots."""
    k = round(n ** (1.0 / 3.0))
    return k - (k**3 > n)


def adf_trend(y: np.ndarray, k: int | None = None) -> dict:
    """ADF with constant and linear trend, fixed lag k = trunc((n-1)^(1/3)), tabulated p-value."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if k is None:
        k = _whole_cube_root(n - 1) if n >= 1 else 0
    out = dict(statistic=None, lag=k, p_value=None)
    if n < k + 5:
        return out
    d = np.full(n, np.nan)
    d[1:] = np.diff(y)
    X, target = _adf_design(y, d, k, k + 1, trend=True)
    fit = _ols(X, target)
    if fit is None or fit[2][2, 2] <= 0:
        return out
    stat = float(fit[0][2] / math.sqrt(fit[2][2, 2]))
    p = float(np.interp(stat, ADF_TREND_TABLE, ADF_TREND_PROBS))
    out.update(statistic=stat, p_value=min(max(p, 0.01), 0.99))
    return out


def kpss_level(y: np.ndarray) -> dict:
    """KPSS level test with Bartlett long-run variance and L = min(ceil(12(n/100)^0.25), n-1) lags."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    crit = dict(zip(("crit_10", "crit_5", "crit_2_5", "crit_1"), KPSS_CRIT))
    L = max(min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n - 1), 0)
    out = dict(statistic=None, p_value=None, lags=L, **crit)
    if n < 2 or y.min() == y.max():
        return out
    e = y - y.mean()
    s2 = float(e @ e)
    for k in range(1, L + 1):
        s2 += 2.0 * (1.0 - k / (L + 1.0)) * float(e[k:] @ e[:-k])
    s2 /= n
    S = np.cumsum(e)
    stat = float((S @ S) / (n * n * s2))
    p = float(np.interp(stat, KPSS_CRIT, KPSS_PROBS))
    out.update(statistic=stat, p_value=min(max(p, 0.01), 0.10))
    return out


def _per_series(df: DataFrame, keys: Sequence[str], ts: str, col: str, fn, fields: list[StructField]) -> DataFrame:
    keys = list(keys)
    schema = StructType([*[df.schema[k] for k in keys], *fields])
    names = [f.name for f in fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        res = fn(pdf[col].to_numpy(dtype=float))
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update({nm: res.get(nm) for nm in names})
        return pd.DataFrame([row], columns=[*keys, *names])

    ship_package(df.sparkSession)
    return spread_by_key(df.select(*keys, ts, col), keys).groupBy(*keys).applyInPandas(run, schema)


def adf(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    fields = [
        StructField("adf_stat", DoubleType()),
        StructField("pvalue", DoubleType()),
        StructField("usedlag", IntegerType()),
        StructField("nobs", LongType()),
        StructField("crit_1", DoubleType()),
        StructField("crit_5", DoubleType()),
        StructField("crit_10", DoubleType()),
        StructField("icbest", DoubleType()),
    ]
    return _per_series(df, keys, ts, col, adf_constant, fields)


def adf_with_trend(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    fields = [StructField("statistic", DoubleType()), StructField("lag", IntegerType()), StructField("p_value", DoubleType())]
    return _per_series(df, keys, ts, col, adf_trend, fields)


def kpss(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    fields = [
        StructField("statistic", DoubleType()),
        StructField("p_value", DoubleType()),
        StructField("lags", IntegerType()),
        StructField("crit_10", DoubleType()),
        StructField("crit_5", DoubleType()),
        StructField("crit_2_5", DoubleType()),
        StructField("crit_1", DoubleType()),
    ]
    return _per_series(df, keys, ts, col, kpss_level, fields)
