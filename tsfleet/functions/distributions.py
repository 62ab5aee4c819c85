"""Tail probabilities of the normal, Student t and chi-square laws, on NumPy.

Spark has no erf or incomplete gamma/beta functions, so p-values are
computed by vectorized pandas UDFs on the small result rows (one per series
or per coefficient), never on the raw data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def normal_cdf(z):
    z = np.asarray(z, dtype=float)
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(-z / math.sqrt(2.0))


def normal_sf(z):
    z = np.asarray(z, dtype=float)
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(z / math.sqrt(2.0))


def _gammainc_lower_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gammainc_upper_cf(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x is None or a is None or not np.isfinite(x) or a <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gammainc_lower_series(a, x))
    return _gammainc_upper_cf(a, x)


def chi2_sf(x, df):
    """Upper tail of chi-square with ``df`` degrees of freedom."""
    xs = np.broadcast_arrays(np.asarray(x, dtype=float), np.asarray(df, dtype=float))
    return np.array([gammaincc(k / 2.0, v / 2.0) if np.isfinite(v) and np.isfinite(k) else np.nan for v, k in zip(*[a.ravel() for a in xs])]).reshape(xs[0].shape)


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t, df):
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    out = []
    for tv, k in zip(np.ravel(np.asarray(t, dtype=float)), np.ravel(np.broadcast_to(np.asarray(df, dtype=float), np.shape(t)))):
        if not (np.isfinite(k) and k > 0) or np.isnan(tv):
            out.append(np.nan)
        elif np.isinf(tv):
            out.append(0.0)
        else:
            out.append(betainc(k / 2.0, 0.5, k / (k + tv * tv)))
    return np.array(out, dtype=float)


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(chi2_sf(x.to_numpy(dtype=float), df.to_numpy(dtype=float)))


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided(t.to_numpy(dtype=float), df.to_numpy(dtype=float)))


@F.pandas_udf(DoubleType())
def _normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return pd.Series(2.0 * normal_sf(np.abs(z.to_numpy(dtype=float))))


def _ship() -> None:
    from tsfleet.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)


def chi2_sf_col(x: Column, df: Column) -> Column:
    """Chi-square upper tail as a column (for result rows)."""
    _ship()
    return _chi2_sf_udf(x.cast("double"), df.cast("double"))


def t_two_sided_col(t: Column, df: Column) -> Column:
    _ship()
    return _t_two_sided_udf(t.cast("double"), df.cast("double"))


def normal_two_sided_col(z: Column) -> Column:
    _ship()
    return _normal_two_sided_udf(z.cast("double"))
