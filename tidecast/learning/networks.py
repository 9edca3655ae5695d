"""Small sequence networks in NumPy, fitted on one asset's windows inside a Spark task.

Two families read a window of L rows by F features:

* ``cnn``: filters spanning three rows and every feature, an activation,
  then a dense output over the flattened filter map (needs L >= 3).
* ``lstm``: an LSTM layer of ``units`` cells over the L rows, then a dense
  output from the last hidden state.

Regression trains on log-cosh with a linear output; classification on
binary cross-entropy with a sigmoid output. Adam updates the weights per
mini-batch, batches are taken in time order, and the weights of the epoch
with the lowest validation loss are kept.
"""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass, field

import numpy as np


def _act(name: str, z):
    if name == "relu":
        return np.maximum(z, 0.0)
    return np.tanh(z)


def _dact(name: str, z, a):
    if name == "relu":
        return (z > 0).astype(z.dtype)
    return 1.0 - a * a


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


class CNN:
    def __init__(self, look_back: int, n_features: int, filters: int, activation: str, rng):
        if look_back < 3:
            raise ValueError("the convolutional network needs a look-back of at least 3")
        self.T = look_back - 2
        self.act = activation
        scale = np.sqrt(2.0 / (3 * n_features))
        self.p = {"W": rng.normal(0, scale, (3, n_features, filters)), "b": np.zeros(filters),
                  "V": rng.normal(0, np.sqrt(1.0 / (self.T * filters)), (self.T * filters, 1)), "v": np.zeros(1)}

    def forward(self, X):
        W = self.p["W"]
        Z = sum(np.einsum("btf,fc->btc", X[:, j:j + self.T], W[j]) for j in range(3)) + self.p["b"]
        A = _act(self.act, Z)
        H = A.reshape(len(X), -1)
        return (H @ self.p["V"] + self.p["v"])[:, 0], (X, Z, A, H)

    def backward(self, dout, cache):
        X, Z, A, H = cache
        g = {"V": H.T @ dout[:, None], "v": np.array([dout.sum()])}
        dA = (dout[:, None] @ self.p["V"].T).reshape(A.shape)
        dZ = dA * _dact(self.act, Z, A)
        g["W"] = np.stack([np.einsum("btf,btc->fc", X[:, j:j + self.T], dZ) for j in range(3)])
        g["b"] = dZ.sum((0, 1))
        return g


class LSTM:
    def __init__(self, look_back: int, n_features: int, units: int, activation: str, rng):
        self.u = units
        self.act = activation
        s = np.sqrt(1.0 / (n_features + units))
        b = np.zeros(4 * units)
        b[units:2 * units] = 1.0  # forget gate starts open
        self.p = {"Wx": rng.normal(0, s, (n_features, 4 * units)), "Wh": rng.normal(0, s, (units, 4 * units)),
                  "b": b, "V": rng.normal(0, np.sqrt(1.0 / units), (units, 1)), "v": np.zeros(1)}

    def forward(self, X):
        B, L, _ = X.shape
        u = self.u
        # the input part of every gate, for all steps in one product
        XW = (X.reshape(B * L, -1) @ self.p["Wx"] + self.p["b"]).reshape(B, L, 4 * u)
        h = np.zeros((B, u))
        c = np.zeros((B, u))
        steps = []
        for t in range(L):
            z = XW[:, t] + h @ self.p["Wh"]
            ifo = _sigmoid(z[:, :3 * u])
            i, f, o = ifo[:, :u], ifo[:, u:2 * u], ifo[:, 2 * u:]
            g = _act(self.act, z[:, 3 * u:])
            c_prev, h_prev = c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            steps.append((h_prev, c_prev, i, f, o, g, z[:, 3 * u:], tc))
        return (h @ self.p["V"] + self.p["v"])[:, 0], (X, steps, h)

    def backward(self, dout, cache):
        X, steps, h_last = cache
        u = self.u
        g = {"V": h_last.T @ dout[:, None], "v": np.array([dout.sum()])}
        dh = dout[:, None] @ self.p["V"].T
        dc = np.zeros_like(dh)
        dZ = np.empty((X.shape[0], X.shape[1], 4 * u))
        H = np.empty((X.shape[0], X.shape[1], u))
        for t in range(len(steps) - 1, -1, -1):
            h_prev, c_prev, i, f, o, gg, zg, tc = steps[t]
            do = dh * tc
            dc = dc + dh * o * (1 - tc * tc)
            di, df, dg = dc * gg, dc * c_prev, dc * i
            dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), do * o * (1 - o),
                                 dg * _dact(self.act, zg, gg)], axis=1)
            dZ[:, t] = dz
            H[:, t] = h_prev
            dh = dz @ self.p["Wh"].T
            dc = dc * f
        # the weight gradients of all steps in one product each
        flat_dz = dZ.reshape(-1, 4 * u)
        g["Wx"] = X.reshape(flat_dz.shape[0], -1).T @ flat_dz
        g["Wh"] = H.reshape(flat_dz.shape[0], -1).T @ flat_dz
        g["b"] = flat_dz.sum(0)
        return g


def loss_and_grad(task: str, out, y):
    """Mean loss over the batch and its gradient with respect to the network output."""
    n = len(y)
    if task == "classification":
        p = np.clip(_sigmoid(out), 1e-7, 1 - 1e-7)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))), (p - y) / n
    e = out - y
    ae = np.abs(e)
    return float(np.mean(ae + np.log1p(np.exp(-2 * ae)) - np.log(2.0))), np.tanh(e) / n


@dataclass
class FitResult:
    model: object
    history: list = field(default_factory=list)  # (epoch, loss, val_loss)
    best_epoch: int = 0


def build(family: str, look_back: int, n_features: int, params: dict, rng):
    act = params.get("activation", "tanh")
    if family == "cnn":
        return CNN(look_back, n_features, int(params.get("filters", 32)), act, rng)
    if family == "lstm":
        return LSTM(look_back, n_features, int(params.get("units", 32)), act, rng)
    raise ValueError(f"unknown model family {family!r}")


def fit(family: str, task: str, X, y, Xv, yv, params: dict, seed: int = 0) -> FitResult:
    """Adam over time-ordered mini-batches; keep the epoch with the lowest validation loss."""
    rng = np.random.default_rng(seed)
    model = build(family, X.shape[1], X.shape[2], params, rng)
    lr = float(params.get("learning_rate", 1e-3))
    batch = max(int(params.get("batch_size", 16)), 1)
    epochs = max(int(params.get("epochs", 10)), 1)
    m = {k: np.zeros_like(v) for k, v in model.p.items()}
    s = {k: np.zeros_like(v) for k, v in model.p.items()}
    b1, b2, eps, step = 0.9, 0.999, 1e-7, 0
    result = FitResult(model)
    best_val, best = np.inf, None
    for epoch in range(1, epochs + 1):
        total = 0.0
        for start in range(0, len(X), batch):
            xb, yb = X[start:start + batch], y[start:start + batch]
            out, cache = model.forward(xb)
            loss, dout = loss_and_grad(task, out, yb)
            total += loss * len(xb)
            grads = model.backward(dout, cache)
            step += 1
            for k in model.p:
                m[k] = b1 * m[k] + (1 - b1) * grads[k]
                s[k] = b2 * s[k] + (1 - b2) * grads[k] ** 2
                mh, sh = m[k] / (1 - b1 ** step), s[k] / (1 - b2 ** step)
                model.p[k] = model.p[k] - lr * mh / (np.sqrt(sh) + eps)
        val = loss_and_grad(task, model.forward(Xv)[0], yv)[0] if len(Xv) else total / max(len(X), 1)
        result.history.append((epoch, total / max(len(X), 1), val))
        if np.isfinite(val) and val < best_val:
            best_val, best = val, {k: v.copy() for k, v in model.p.items()}
            result.best_epoch = epoch
    if best is not None:
        model.p = best
    return result


def pack(weights: np.ndarray) -> dict:
    """An array of weights for JSON: exact, in half the space of written-out numbers."""
    return {"shape": weights.shape, "base64": base64.b64encode(weights.astype("<f8").tobytes()).decode()}


def unpack(saved: dict | list) -> np.ndarray:
    """Weights from ``pack``, or from the nested lists that earlier models hold."""
    if isinstance(saved, list):
        return np.asarray(saved, dtype=float)
    return np.frombuffer(base64.b64decode(saved["base64"]), "<f8").reshape(saved["shape"])


def load(spec: str) -> tuple[FitResult, str]:
    """A fitted network and its task from the JSON that its fit wrote."""
    d = json.loads(spec)
    model = build(d["family"], d["look_back"], d["n_features"], d["params"], np.random.default_rng(0))
    model.p = {k: unpack(v) for k, v in d["weights"].items()}
    return FitResult(model, d["history"]), d["task"]


def predict(result: FitResult, task: str, X):
    out = result.model.forward(X)[0] if len(X) else np.zeros(0)
    return _sigmoid(out) if task == "classification" else out
