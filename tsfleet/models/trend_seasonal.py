"""Trend-seasonal regression for one series (the decomposable model of Taylor and Letham 2018).

y(t) = g(t)·(1 + sum b_r x_r(t)) + s(t) + h(t) + e(t)

* g: piecewise-linear trend with slope changes at candidate changepoints,
  Laplace prior (L1 penalty) on the changes;
* s: yearly (order 10) and weekly (order 3) Fourier terms, Gaussian prior;
* h: one effect per named holiday, Gaussian prior;
* x: optional regressors acting multiplicatively on the trend.

The maximum a posteriori fit is a penalised least-squares problem: the L1
part is solved by iteratively reweighted ridge steps, and multiplicative
regressors by alternating between the trend/seasonal block and the
regressor block. Forecast bounds are closed-form: observation noise plus
the variance of future slope changes drawn at the fitted rate and scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

Z_80 = 1.2815515655446004
YEAR_DAYS = 365.25


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        arg = 2.0 * math.pi * k * days / period
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


@dataclass
class TrendSeasonalModel:
    t0: float = 0.0
    t_scale: float = 1.0
    y_scale: float = 1.0
    changepoints: np.ndarray = field(default_factory=lambda: np.zeros(0))  # scaled time
    trend_coef: np.ndarray = field(default_factory=lambda: np.zeros(0))  # [m, k, deltas...]
    yearly: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weekly: np.ndarray = field(default_factory=lambda: np.zeros(0))
    holiday_names: list = field(default_factory=list)
    holiday_coef: np.ndarray = field(default_factory=lambda: np.zeros(0))
    regressor_names: list = field(default_factory=list)
    regressor_coef: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sigma: float = 0.0
    yearly_order: int = 10
    weekly_order: int = 3
    changepoint_scale: float = 0.05

    def _trend_design(self, ts: np.ndarray) -> np.ndarray:
        hinge = np.maximum(ts[:, None] - self.changepoints[None, :], 0.0) if len(self.changepoints) else np.zeros((len(ts), 0))
        return np.column_stack([np.ones(len(ts)), ts, hinge])

    def components(self, days: np.ndarray, holiday_hits: np.ndarray, X: np.ndarray | None) -> dict:
        """Components on the original scale for day numbers ``days``."""
        ts = (days - self.t0) / self.t_scale
        trend = self._trend_design(ts) @ self.trend_coef * self.y_scale
        yearly = fourier(days, YEAR_DAYS, self.yearly_order) @ self.yearly * self.y_scale
        weekly = fourier(days, 7.0, self.weekly_order) @ self.weekly * self.y_scale
        hol = holiday_hits @ self.holiday_coef * self.y_scale if len(self.holiday_coef) else np.zeros(len(days))
        mult = X @ self.regressor_coef if X is not None and len(self.regressor_coef) else np.zeros(len(days))
        additive = yearly + weekly + hol
        yhat = trend * (1.0 + mult) + additive
        horizon = np.maximum(ts - 1.0, 0.0)
        rate = len(self.changepoints)
        scale = np.mean(np.abs(self.trend_coef[2:])) if len(self.trend_coef) > 2 else 0.0
        var = self.sigma**2 + rate * 2.0 * scale**2 * horizon**3 / 3.0
        sd = np.sqrt(var) * self.y_scale
        return {
            "yhat": yhat,
            "yhat_lower": yhat - Z_80 * sd,
            "yhat_upper": yhat + Z_80 * sd,
            "trend": trend,
            "yearly": yearly,
            "weekly": weekly,
            "holidays": hol,
            "additive_terms": additive,
            "multiplicative_terms": mult,
        }


def fit_trend_seasonal(
    days: np.ndarray,
    y: np.ndarray,
    changepoint_days: np.ndarray,
    holiday_hits: np.ndarray | None = None,
    holiday_names=(),
    X: np.ndarray | None = None,
    regressor_names=(),
    changepoint_scale: float = 0.05,
    seasonality_scale: float = 10.0,
    holiday_scale: float = 10.0,
    regressor_scale: float = 10.0,
    yearly_order: int = 10,
    weekly_order: int = 3,
    iterations: int = 30,
) -> TrendSeasonalModel:
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(y)
    t0, t1 = days.min(), days.max()
    m = TrendSeasonalModel(t0=t0, t_scale=max(t1 - t0, 1.0), y_scale=max(np.max(np.abs(y)), 1e-12), yearly_order=yearly_order, weekly_order=weekly_order, changepoint_scale=changepoint_scale)
    m.changepoints = (np.asarray(changepoint_days, dtype=float) - t0) / m.t_scale
    m.holiday_names = list(holiday_names)
    m.regressor_names = list(regressor_names)
    ys = y / m.y_scale
    ts = (days - t0) / m.t_scale
    A_trend = m._trend_design(ts)
    A_season = np.column_stack([fourier(days, YEAR_DAYS, yearly_order), fourier(days, 7.0, weekly_order)])
    H = holiday_hits if holiday_hits is not None and np.size(holiday_hits) else np.zeros((n, 0))
    nt, ns, nh = A_trend.shape[1], A_season.shape[1], H.shape[1]
    prior = np.concatenate([np.zeros(2), np.zeros(nt - 2), np.full(ns, 1.0 / seasonality_scale**2), np.full(nh, 1.0 / holiday_scale**2)])
    has_x = X is not None and np.size(X) and len(regressor_names)
    b = np.zeros(X.shape[1]) if has_x else np.zeros(0)
    coef = np.zeros(nt + ns + nh)
    sigma2 = max(np.var(ys), 1e-6) * 0.1
    for outer in range(6 if has_x else 1):
        scale_rows = 1.0 + (X @ b if has_x else 0.0)
        A = np.column_stack([A_trend * np.asarray(scale_rows).reshape(-1, 1) if has_x else A_trend, A_season, H])
        delta = np.full(nt - 2, 0.01)
        for _ in range(iterations):
            pen = prior.copy()
            pen[2:nt] = (2.0 / changepoint_scale) / (2.0 * np.abs(delta) + 1e-6)
            lhs = A.T @ A / sigma2 + np.diag(pen) + 1e-10 * np.eye(A.shape[1])
            coef = np.linalg.solve(lhs, A.T @ ys / sigma2)
            resid = ys - A @ coef
            sigma2 = max(float(resid @ resid) / n, 1e-10)
            new_delta = coef[2:nt]
            if np.max(np.abs(new_delta - delta), initial=0.0) < 1e-8:
                delta = new_delta
                break
            delta = new_delta
        if has_x:
            g = A_trend @ coef[:nt]
            rest = ys - A_season @ coef[nt : nt + ns] - H @ coef[nt + ns :] - g
            G = X * g[:, None]
            b = np.linalg.solve(G.T @ G / sigma2 + np.eye(len(b)) / regressor_scale**2, G.T @ rest / sigma2)
    m.trend_coef = coef[:nt]
    m.yearly = coef[nt : nt + 2 * yearly_order]
    m.weekly = coef[nt + 2 * yearly_order : nt + ns]
    m.holiday_coef = coef[nt + ns :]
    m.regressor_coef = b
    m.sigma = math.sqrt(sigma2)
    return m


def changepoint_days(days: np.ndarray, n_changepoints: int = 30, changepoint_range: float = 0.95) -> np.ndarray:
    """Evenly spaced candidate dates over the first ``changepoint_range`` of the history (positions rounded half to even)."""
    days = np.sort(np.asarray(days, dtype=float))
    n = len(days)
    h = int(math.floor(changepoint_range * n))
    k = min(n_changepoints, h - 1)
    if k <= 0:
        return np.zeros(0)
    pos = np.round(np.arange(1, k + 1) * (h - 1) / k).astype(int)
    return days[pos]
