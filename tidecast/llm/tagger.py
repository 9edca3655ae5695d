"""A character tagger: a bidirectional LSTM with CRF transitions, in numpy.

Texts enter as windows of character codes; the embedding is folded into the
input weights, so each step is one small matrix product per direction.
"""

from __future__ import annotations

import numpy as np

ALPHABET = 129  # ASCII and one code for everything else
Params = dict[str, np.ndarray]


def char_codes(text: str) -> np.ndarray:
    """Codes of a text's characters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.minimum(points, ALPHABET - 1).astype(np.int64)


def new_params(tags: int, hidden: int, seed: int) -> Params:
    rng = np.random.default_rng(seed)
    params: Params = {"transitions": np.zeros((tags, tags)), "bias": np.zeros(tags)}
    for side in ("forward", "backward"):
        params[f"{side}_in"] = rng.normal(0, 0.3, (ALPHABET, 4 * hidden))
        params[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember at first
        params[f"{side}_state"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        params[f"{side}_out"] = rng.normal(0, hidden**-0.5, (hidden, tags))
    return {k: v.astype(np.float32) for k, v in params.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(codes: np.ndarray, table: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states, one row of ``codes`` (time by window) after another."""
    size = state.shape[0]
    h = c = np.zeros((codes.shape[1], size), dtype=np.float32)
    out = np.empty((*codes.shape, size), dtype=np.float32)
    for t, row in enumerate(codes):
        gates = table[row] + h @ state
        sig = _sigmoid(gates[:, :3 * size])
        new, before, last = np.tanh(gates[:, 3 * size:]), c, h
        c = sig[:, size:2 * size] * before + sig[:, :size] * new
        squashed = np.tanh(c)
        h = out[t] = sig[:, 2 * size:] * squashed
        if keep is not None:
            keep.append((sig, new, before, squashed, last))
    return out


def _run_back(codes: np.ndarray, state: np.ndarray, keep: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the state weights."""
    size = state.shape[0]
    table_grad, state_grad = np.zeros((ALPHABET, 4 * size), np.float32), np.zeros_like(state)
    dh = dc = np.zeros((codes.shape[1], size), np.float32)
    for t in range(len(codes) - 1, -1, -1):
        sig, new, before, squashed, last = keep[t]
        i, f, o = sig[:, :size], sig[:, size:2 * size], sig[:, 2 * size:]
        dh = dh + grad[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                dc * i * (1 - new**2)], axis=1)
        np.add.at(table_grad, codes[t], gates)
        state_grad += last.T @ gates
        dh, dc = gates @ state.T, dc * f
    return table_grad, state_grad


def emissions(params: Params, codes: np.ndarray) -> np.ndarray:
    """Tag scores of each character, time by window by tag."""
    ahead = _run(codes, params["forward_in"], params["forward_state"])
    back = _run(codes[::-1], params["backward_in"], params["backward_state"])[::-1]
    return ahead @ params["forward_out"] + back @ params["backward_out"] + params["bias"]


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def loss_and_gradients(params: Params, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Params]:
    """Mean negative log-likelihood of the tag sequences and its gradients."""
    steps, n = codes.shape
    keeps: dict[str, list] = {"forward": [], "backward": []}
    hidden = {"forward": _run(codes, params["forward_in"], params["forward_state"], keeps["forward"]),
              "backward": _run(codes[::-1], params["backward_in"], params["backward_state"], keeps["backward"])[::-1]}
    scores = sum(hidden[s] @ params[f"{s}_out"] for s in hidden) + params["bias"]
    moves = params["transitions"]
    alpha, beta = np.empty_like(scores), np.zeros_like(scores)
    alpha[0] = scores[0]
    for t in range(1, steps):
        alpha[t] = _logsum(alpha[t - 1][:, :, None] + moves, 1) + scores[t]
        s = steps - 1 - t
        beta[s] = _logsum(moves + (scores[s + 1] + beta[s + 1])[:, None, :], 2)
    total = _logsum(alpha[-1], 1)
    true = np.take_along_axis(scores, tags[:, :, None], 2).sum() + moves[tags[:-1], tags[1:]].sum()
    score_grad = np.exp(alpha + beta - total[:, None])
    both = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
    move_grad = both.sum(axis=(0, 1))
    np.subtract.at(move_grad, (tags[:-1], tags[1:]), 1)
    score_grad[np.arange(steps)[:, None], np.arange(n), tags] -= 1
    grads: Params = {"transitions": move_grad, "bias": score_grad.sum(axis=(0, 1))}
    for side, order in (("forward", slice(None)), ("backward", slice(None, None, -1))):
        grads[f"{side}_out"] = np.einsum("tbh,tbk->hk", hidden[side], score_grad)
        into = (score_grad @ params[f"{side}_out"].T)[order]
        grads[f"{side}_in"], grads[f"{side}_state"] = _run_back(codes[order], params[f"{side}_state"], keeps[side], into)
    return float(total.sum() - true) / n, {k: v / n for k, v in grads.items()}


def fit_tagger(codes: np.ndarray, tags: np.ndarray, n_tags: int, hidden: int = 16, epochs: int = 10,
               batch: int = 64, rate: float = 0.02, seed: int = 7) -> Params:
    """Train on labelled windows (window by time) with Adam; digits are redrawn each time, so none is learnt by heart."""
    rng = np.random.default_rng(seed)
    params = new_params(n_tags, hidden, seed)
    mean, square = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for start in range(0, len(order), batch):
            part = codes[order[start:start + batch]]
            part = np.where((part >= 48) & (part < 58), rng.integers(48, 58, part.shape), part)
            _, grads = loss_and_gradients(params, part.T, tags[order[start:start + batch]].T)
            size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            step += 1
            for k, grad in grads.items():
                grad = grad * min(1.0, 5.0 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad**2
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                params[k] = (params[k] - rate * change).astype(np.float32)
    return params


def best_tags(params: Params, codes: np.ndarray) -> np.ndarray:
    """The most likely tag sequence of each window (window by time)."""
    scores = emissions(params, codes.T)
    best, came = scores[0], []
    for row in scores[1:]:
        reach = best[:, :, None] + params["transitions"]
        came.append(reach.argmax(axis=1))
        best = reach.max(axis=1) + row
    out = [best.argmax(axis=1)]
    for back in reversed(came):
        out.append(np.take_along_axis(back, out[-1][:, None], 1)[:, 0])
    return np.stack(out[::-1], axis=1)
