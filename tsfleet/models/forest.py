"""Regression forest impurity importance for one series' rows (bounded by its calendar length)."""

from __future__ import annotations

import numpy as np


def _best_split(X: np.ndarray, y: np.ndarray, features: np.ndarray):
    """Best (feature, threshold, impurity decrease × n) over ``features`` by exhaustive sorted scans."""
    n = len(y)
    total = y.sum()
    base = (y * y).sum() - total * total / n
    best = (None, None, 0.0)
    for f in features:
        order = np.argsort(X[:, f], kind="mergesort")
        xs, ys = X[order, f], y[order]
        cs = np.cumsum(ys)[:-1]
        cq = np.cumsum(ys * ys)[:-1]
        nl = np.arange(1, n)
        nr = n - nl
        sse_l = cq - cs * cs / nl
        sse_r = (cq[-1] + ys[-1] ** 2 - cq) - (total - cs) ** 2 / nr
        gain = base - sse_l - sse_r
        valid = xs[1:] > xs[:-1]
        if not valid.any():
            continue
        gain = np.where(valid, gain, -np.inf)
        i = int(np.argmax(gain))
        if gain[i] > best[2] + 1e-12:
            best = (f, (xs[i] + xs[i + 1]) / 2.0, float(gain[i]))
    return best


def _grow(X, y, depth, max_depth, features, imp, rng, max_features):
    if depth >= max_depth or len(y) < 2:
        return
    cand = features if max_features >= len(features) else rng.choice(features, size=max_features, replace=False)
    f, thr, gain = _best_split(X, y, cand)
    if f is None or gain <= 0:
        return
    imp[f] += gain
    left = X[:, f] <= thr
    _grow(X[left], y[left], depth + 1, max_depth, features, imp, rng, max_features)
    _grow(X[~left], y[~left], depth + 1, max_depth, features, imp, rng, max_features)


def forest_importance(X: np.ndarray, y: np.ndarray, n_estimators: int = 100, max_depth: int = 5, max_features: int = 10, seed: int = 0) -> np.ndarray:
    """Mean (over bootstrapped trees) of each tree's normalised variance-impurity decrease, normalised to sum 1."""
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n, k = X.shape
    rng = np.random.default_rng(seed)
    features = np.arange(k)
    per_tree = np.zeros(k)
    for _ in range(n_estimators):
        idx = rng.integers(0, n, size=n)
        imp = np.zeros(k)
        _grow(X[idx], y[idx], 0, max_depth, features, imp, rng, min(max_features, k))
        if imp.sum() > 0:
            per_tree += imp / imp.sum()
    per_tree /= n_estimators
    total = per_tree.sum()
    return per_tree / total if total > 0 else per_tree
