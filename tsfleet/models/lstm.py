"""A small recurrent regressor for one series' windows: one LSTM layer and one dense output,
trained with Adam on squared error, early stopping on validation loss and best-weight restore."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass
class LstmWeights:
    W: np.ndarray  # (features, 4·units) input kernel, gate order i, f, c, o
    U: np.ndarray  # (units, 4·units) recurrent kernel
    b: np.ndarray  # (4·units,)
    V: np.ndarray  # (units,) dense output weights
    c: float  # dense output bias

    def copy(self) -> "LstmWeights":
        return LstmWeights(self.W.copy(), self.U.copy(), self.b.copy(), self.V.copy(), float(self.c))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.W.ravel(), self.U.ravel(), self.b, self.V, [self.c]])


def init_weights(n_features: int, units: int, rng: np.random.Generator) -> LstmWeights:
    lim = np.sqrt(6.0 / (n_features + 4 * units))
    W = rng.uniform(-lim, lim, size=(n_features, 4 * units))
    q, _ = np.linalg.qr(rng.normal(size=(4 * units, units)))
    U = q.T[:units, : 4 * units] if q.shape[0] >= 4 * units else q.T
    U = U.reshape(units, 4 * units)
    b = np.zeros(4 * units)
    b[units : 2 * units] = 1.0
    lim_v = np.sqrt(6.0 / (units + 1))
    return LstmWeights(W, U, b, rng.uniform(-lim_v, lim_v, size=units), 0.0)


def forward(w: LstmWeights, X: np.ndarray, keep: bool = False):
    """X (batch, steps, features) -> predictions (batch,), and the cache for backpropagation."""
    B, S, _ = X.shape
    H = w.U.shape[0]
    h = np.zeros((B, H))
    c = np.zeros((B, H))
    cache = []
    for s in range(S):
        z = X[:, s, :] @ w.W + h @ w.U + w.b
        i = _sigmoid(z[:, :H])
        f = _sigmoid(z[:, H : 2 * H])
        g = np.tanh(z[:, 2 * H : 3 * H])
        o = _sigmoid(z[:, 3 * H :])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        if keep:
            cache.append((h, c, i, f, g, o, tc))
        h, c = h_new, c_new
    return h @ w.V + w.c, (cache, h)


def gradients(w: LstmWeights, X: np.ndarray, y: np.ndarray):
    """Mean squared error and its gradients by backpropagation through time."""
    B, S, _ = X.shape
    H = w.U.shape[0]
    pred, (cache, h_last) = forward(w, X, keep=True)
    err = pred - y
    loss = float(np.mean(err**2))
    dpred = 2.0 * err / B
    gV = h_last.T @ dpred
    gc = float(dpred.sum())
    gW = np.zeros_like(w.W)
    gU = np.zeros_like(w.U)
    gb = np.zeros_like(w.b)
    dh = np.outer(dpred, w.V)
    dc = np.zeros((B, H))
    for s in reversed(range(S)):
        h_prev, c_prev, i, f, g, o, tc = cache[s]
        do = dh * tc
        dc = dc + dh * o * (1.0 - tc**2)
        di = dc * g
        dg = dc * i
        df = dc * c_prev
        dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg * (1 - g**2), do * o * (1 - o)], axis=1)
        gW += X[:, s, :].T @ dz
        gU += h_prev.T @ dz
        gb += dz.sum(axis=0)
        dh = dz @ w.U.T
        dc = dc * f
    return loss, LstmWeights(gW, gU, gb, gV, gc)


@dataclass
class TrainResult:
    weights: LstmWeights
    train_loss: list = field(default_factory=list)
    val_loss: list = field(default_factory=list)
    best_epoch: int = -1


def train(
    X: np.ndarray,
    y: np.ndarray,
    X_val: np.ndarray,
    y_val: np.ndarray,
    units: int = 32,
    learning_rate: float = 0.001,
    batch_size: int = 200,
    epochs: int = 10,
    patience: int = 5,
    seed: int = 0,
) -> TrainResult:
    rng = np.random.default_rng(seed)
    w = init_weights(X.shape[2], units, rng)
    names = ("W", "U", "b", "V", "c")
    m = {k: np.zeros_like(np.asarray(getattr(w, k), dtype=float)) for k in names}
    v = {k: np.zeros_like(np.asarray(getattr(w, k), dtype=float)) for k in names}
    beta1, beta2, eps = 0.9, 0.999, 1e-7
    step = 0
    res = TrainResult(weights=w.copy())
    best = np.inf
    waited = 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        losses = []
        for start in range(0, len(y), batch_size):
            idx = order[start : start + batch_size]
            loss, g = gradients(w, X[idx], y[idx])
            losses.append(loss * len(idx))
            step += 1
            for k in names:
                gk = np.asarray(getattr(g, k), dtype=float)
                m[k] = beta1 * m[k] + (1 - beta1) * gk
                v[k] = beta2 * v[k] + (1 - beta2) * gk * gk
                mh = m[k] / (1 - beta1**step)
                vh = v[k] / (1 - beta2**step)
                setattr(w, k, np.asarray(getattr(w, k), dtype=float) - learning_rate * mh / (np.sqrt(vh) + eps))
        w.c = float(w.c)
        res.train_loss.append(float(np.sum(losses) / len(y)))
        val = float(np.mean((forward(w, X_val)[0] - y_val) ** 2)) if len(y_val) else res.train_loss[-1]
        res.val_loss.append(val)
        if val < best - 1e-12:
            best, waited = val, 0
            res.weights = w.copy()
            res.best_epoch = epoch
        else:
            waited += 1
            if waited >= patience:
                break
    return res


def predict(w: LstmWeights, X: np.ndarray, batch_size: int = 500) -> np.ndarray:
    out = [forward(w, X[s : s + batch_size])[0] for s in range(0, len(X), batch_size)]
    return np.concatenate(out) if out else np.zeros(0)
