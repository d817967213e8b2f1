"""A small character tagger in numpy: a bidirectional LSTM whose outputs feed a linear-chain CRF.

Gates are piecewise linear, so a step costs a few array operations. Arrays are laid out as (steps, features, windows), so that each operation runs over windows.
Tag 0 stands between spans: one kind of span never follows another directly.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_NEVER = np.float32(-1e4)


def _barred(tags: int) -> np.ndarray:
    """The steps from one kind of span straight to another."""
    k = np.arange(tags)
    return (k[:, None] != k) & (k[:, None] > 0) & (k > 0)


def new_weights(classes: int, tags: int, hidden: int, seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    out = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "step": draw(tags, tags)}
    for side in "fb":
        out[f"in_{side}"], out[f"own_{side}"] = draw(classes, 4 * hidden), draw(hidden, 4 * hidden)
        out[f"in_{side}"][:, : 3 * hidden] += 0.5
    out["step"][_barred(tags)] = _NEVER
    return out


def _lstm(classes: np.ndarray, inputs: np.ndarray, own: np.ndarray, kept: list | None = None) -> np.ndarray:
    """Hidden states for each step. Rows: input, forget and output gates in 0..1, then the candidate in -1..1."""
    hidden = own.shape[0]
    inputs, own = np.ascontiguousarray(inputs.T), np.ascontiguousarray(own.T)
    low, one = np.repeat(np.array([0, -1], np.float32), [3 * hidden, hidden])[:, None], np.float32(1)
    h = np.zeros((hidden, classes.shape[1]), np.float32)
    c = np.zeros_like(h)
    out = np.empty((len(classes), *h.shape), np.float32)
    for t, now in enumerate(classes):
        gates = inputs.take(now, axis=1, mode="clip")
        gates += own @ h
        if kept is not None:
            free = np.abs(gates - 0.5) < 0.5
            free[3 * hidden :] = np.abs(gates[3 * hidden :]) < 1
        np.maximum(gates, low, out=gates)
        np.minimum(gates, one, out=gates)
        i, f, o, g = gates.reshape(4, hidden, -1)
        before, c = c, f * c
        c += i * g
        bounded = np.minimum(np.maximum(c, -one), one)
        if kept is not None:
            kept.append((h, before, c, bounded, gates, free))
        h = np.multiply(o, bounded, out=out[t])
    return out


def _lstm_gradient(classes: np.ndarray, own: np.ndarray, kept: list, above: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    hidden = own.shape[0]
    d_own = np.zeros_like(own)
    d_gates = np.empty((len(classes), 4 * hidden, classes.shape[1]), np.float32)
    dh, dc = np.zeros_like(above[0]), np.zeros_like(above[0])
    for t in range(len(classes) - 1, -1, -1):
        h, before, c, bounded, gates, free = kept[t]
        i, f, o, g = gates.reshape(4, hidden, -1)
        dh = dh + above[t]
        dc = dc + dh * o * (np.abs(c) < 1)
        d_gates[t] = np.concatenate([dc * g, dc * before, dh * bounded, dc * i]) * free
        dc = dc * f
        d_own += h @ d_gates[t].T
        dh = own @ d_gates[t]
    one_hot = (classes.reshape(-1) == np.arange(rows)[:, None]).astype(np.float32)
    return one_hot @ d_gates.transpose(0, 2, 1).reshape(-1, 4 * hidden), d_own


def _emissions(w: Weights, classes: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    forward = _lstm(classes, w["in_f"], w["own_f"], kept and kept[0])
    backward = _lstm(classes[::-1], w["in_b"], w["own_b"], kept and kept[1])[::-1]
    hidden = forward.shape[1]
    score = w["out"][:hidden].T @ forward
    score += w["out"][hidden:].T @ backward
    score += w["bias"][:, None]
    return forward, backward, score


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _gradient(w: Weights, classes: np.ndarray, tags: np.ndarray) -> Weights:
    """Of the mean negative log-likelihood of the tags."""
    kept: tuple[list, list] = ([], [])
    forward, backward, score = _emissions(w, classes, kept)
    steps, kinds, count = score.shape
    step = w["step"][:, :, None]
    ahead, behind = np.empty_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, steps):
        ahead[t] = score[t] + _log_sum(ahead[t - 1][:, None] + step, 0)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(step + (score[t + 1] + behind[t + 1])[None], 1)
    total = _log_sum(ahead[-1], 0)
    d_score = np.exp(ahead + behind - total)
    d_step = np.exp(ahead[:-1][:, :, None] + step + (score[1:] + behind[1:])[:, None] - total).sum(axis=(0, 3))
    true = tags[:, None] == np.arange(kinds)[:, None]
    d_score = (d_score - true) / np.float32(count)
    np.subtract.at(d_step, (tags[:-1], tags[1:]), 1)
    d_step[_barred(kinds)] = 0
    above_f, above_b = (np.ascontiguousarray(part @ d_score) for part in np.split(w["out"], 2))
    out = {"bias": d_score.sum(axis=(0, 2)), "step": d_step / count}
    out["out"] = np.concatenate([np.einsum("thb,tkb->hk", side, d_score, optimize=True) for side in (forward, backward)])
    out["in_f"], out["own_f"] = _lstm_gradient(classes, w["own_f"], kept[0], above_f, len(w["in_f"]))
    out["in_b"], out["own_b"] = _lstm_gradient(classes[::-1], w["own_b"], kept[1], above_b[::-1], len(w["in_b"]))
    return out


def train(classes: np.ndarray, tags: np.ndarray, kinds: int, alphabet: int, hidden: int = 6, steps: int = 160, batch: int = 128, rate: float = 0.03) -> Weights:
    """Fit the tagger to windows (one a row) with Adam; the same rows in the same order give the same weights."""
    w = new_weights(alphabet, kinds, hidden)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    rng = np.random.default_rng(3)
    for n in range(1, steps + 1):
        rows = rng.integers(0, len(classes), min(batch, len(classes)))
        g = _gradient(w, np.ascontiguousarray(classes[rows].T), tags[rows].T)
        norm = np.sqrt(sum(float((x * x).sum()) for x in g.values()))
        for k in w:
            x = g[k] * min(1.0, 5.0 / (norm + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * x
            square[k] = 0.98 * square[k] + 0.02 * x * x
            w[k] = (w[k] - rate * (1 - n / (steps + 1)) * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.98**n)) + 1e-6)).astype(np.float32)
    return w


def decode(w: Weights, classes: np.ndarray) -> np.ndarray:
    """The most probable tags of windows; classes and tags are (steps, windows)."""
    score = _emissions(w, classes.astype(np.intp))[2]
    steps, kinds, count = score.shape
    stay, enter, leave = np.diag(w["step"])[1:, None], w["step"][0, 1:, None], w["step"][1:, 0, None]
    # A span's tag comes from itself or, where `opened`, from tag 0. Tag 0 comes from tag 0 or the tag in `closed`.
    opened = np.empty((steps, kinds - 1, count), bool)
    closed = np.zeros((steps, count), np.uint8)
    best = score[0]
    for t in range(1, steps):
        now = score[t]
        outside, inside = best[0], best[1:]
        kept, fresh, left = inside + stay, outside + enter, inside + leave
        np.greater(fresh, kept, out=opened[t])
        now[1:] += np.maximum(fresh, kept, out=kept)
        top, outside = left.max(axis=0), outside + w["step"][0, 0]
        ended = np.flatnonzero(top > outside)
        if len(ended):
            closed[t, ended] = left[:, ended].argmax(axis=0) + 1
        now[0] += np.maximum(top, outside, out=top)
        best = now
    last = best.argmax(axis=0).astype(np.uint8)
    out = np.zeros((steps, count), np.uint8)
    rows = np.flatnonzero(closed.any(axis=0) | (last > 0))  # all others stay at tag 0
    tag = out[-1, rows] = last[rows]
    for t in range(steps - 1, 0, -1):
        begun = opened[t, np.maximum(tag, 1) - 1, rows]
        tag = out[t - 1, rows] = np.where(tag == 0, closed[t, rows], np.where(begun, 0, tag))
    return out
