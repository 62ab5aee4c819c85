"""Seasonal-trend decomposition by loess with a periodic seasonal shape (Cleveland et al. 1990).

Inner loop, twice: detrend; average each cycle-subseries (the periodic
seasonal smoother) over one extra cycle at each end; low-pass the result with
moving averages of length period, period and 3 followed by a loess; the
seasonal part is the subseries means minus the low-pass; the trend is a
loess of the deseasonalised series. Finally the seasonal part is made
exactly periodic and the remainder is what is left.
"""

from __future__ import annotations

import math

import numpy as np


def next_odd(x: float) -> int:
    v = int(math.ceil(x))
    return v if v % 2 else v + 1


def loess(y: np.ndarray, span: int) -> np.ndarray:
    """Local linear fit with tricube weights over the ``span`` nearest rows, at every row."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    pos = np.arange(n)
    q = min(span, n)
    start = np.clip(pos - q // 2, 0, n - q)
    idx = start[:, None] + np.arange(q)[None, :]
    dist = np.abs(idx - pos[:, None]).astype(float)
    h = dist.max(axis=1)
    if span > n:
        h = h + (span - n) / 2.0
    h = np.maximum(h, 1.0)
    u = np.clip(dist / h[:, None], 0.0, 1.0)
    w = (1.0 - u**3) ** 3
    x = (idx - pos[:, None]).astype(float)
    yy = y[idx]
    sw = w.sum(axis=1)
    xm = (w * x).sum(axis=1) / sw
    ym = (w * yy).sum(axis=1) / sw
    sxx = (w * (x - xm[:, None]) ** 2).sum(axis=1)
    sxy = (w * (x - xm[:, None]) * (yy - ym[:, None])).sum(axis=1)
    slope = np.where(sxx > 1e-12, sxy / np.where(sxx > 1e-12, sxx, 1.0), 0.0)
    return ym + slope * (0.0 - xm)


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.concatenate([[0.0], np.cumsum(x)])
    return (c[k:] - c[:-k]) / k


def stl_periodic(y: np.ndarray, period: int, inner: int = 2) -> dict | None:
    """Seasonal, trend and remainder of ``y``; None when the series is shorter than two periods."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if period < 2 or n < 2 * period:
        return None
    nt = next_odd(1.5 * period / (1.0 - 1.5 / (10 * n + 1)))
    nl = next_odd(period)
    phase = np.arange(n) % period
    counts = np.bincount(phase, minlength=period)
    trend = np.zeros(n)
    seasonal = np.zeros(n)
    for _ in range(inner):
        detr = y - trend
        means = np.bincount(phase, weights=detr, minlength=period) / counts
        ext = means[np.arange(-period, n + period) % period]
        low = loess(_moving_average(_moving_average(_moving_average(ext, period), period), 3), nl)
        seasonal = ext[period : period + n] - low
        trend = loess(y - seasonal, nt)
    shape = np.bincount(phase, weights=seasonal, minlength=period) / counts
    seasonal = shape[phase]
    return {"seasonal": seasonal, "trend": trend, "remainder": y - seasonal - trend}
