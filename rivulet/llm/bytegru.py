"""A bidirectional gated recurrent network over bytes that labels every position, in numpy.

Each direction reads a segment byte by byte.  Both states at a position give the
class probabilities there.  Training is backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def fresh_weights(classes: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Per direction: a table of gate inputs for each byte, and the recurrent matrix; gates in the order update, reset, new."""
    w = {"bias": np.zeros(classes)}
    for way in "fb":
        w[f"in_{way}"] = rng.normal(0, 0.3, (256, 3 * hidden))
        w[f"re_{way}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden))
        w[f"out_{way}"] = rng.normal(0, 0.3, (hidden, classes))
    return {k: v.astype(np.float32) for k, v in w.items()}


def _steps(way: str, length: int) -> range:
    return range(length) if way == "f" else range(length - 1, -1, -1)


def states(w: Weights, way: str, data: np.ndarray, there: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (position, segment, hidden) of one direction; beyond a segment's end the state is zero."""
    re, table = w[f"re_{way}"], w[f"in_{way}"]
    n = re.shape[0]
    h = np.zeros((data.shape[1], n), dtype=np.float32)
    out = np.empty((*data.shape, n), dtype=np.float32)
    for t in _steps(way, len(data)):
        given, back = table[data[t]], h @ re
        gates = np.tanh(0.5 * (given[:, : 2 * n] + back[:, : 2 * n])) * 0.5 + 0.5
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + r * back[:, 2 * n :])
        if trace is not None:
            trace.append((t, h, z, r, new, back[:, 2 * n :]))
        h = (new + z * (h - new)) * there[t][:, None]
        out[t] = h
    return out


def label_positions(w: Weights, data: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Class probabilities (position, segment, class), zero beyond a segment's end."""
    scores = states(w, "f", data, there) @ w["out_f"] + states(w, "b", data, there) @ w["out_b"] + w["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores * (there[:, :, None] / scores.sum(axis=2, keepdims=True))


def gradients(w: Weights, data: np.ndarray, there: np.ndarray, label: np.ndarray) -> tuple[float, Weights]:
    """Mean cross entropy over all positions, and its gradient by backpropagation through time."""
    traces: dict[str, list] = {"f": [], "b": []}
    h = {way: states(w, way, data, there, traces[way]) for way in "fb"}
    scores = h["f"] @ w["out_f"] + h["b"] @ w["out_b"] + w["bias"]
    p = np.exp(scores - scores.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    total = there.sum()
    at = np.arange(data.shape[1])
    loss = float(-(np.log(p[:, at, label] + 1e-9) * there).sum() / total)
    p[:, at, label] -= 1
    p *= there[:, :, None] / total
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["bias"] = p.sum(axis=(0, 1))
    for way in "fb":
        grad[f"out_{way}"] = np.tensordot(h[way], p, axes=([0, 1], [0, 1]))
        re = w[f"re_{way}"]
        n = re.shape[0]
        later = np.zeros((data.shape[1], n), dtype=np.float32)
        for t, before, z, r, new, back in reversed(traces[way]):
            d = (p[t] @ w[f"out_{way}"].T + later) * there[t][:, None]
            d_new = d * (1 - z) * (1 - new * new)
            d_z = d * (before - new) * z * (1 - z)
            d_r = d_new * back * r * (1 - r)
            np.add.at(grad[f"in_{way}"], data[t], np.concatenate([d_z, d_r, d_new], axis=1))
            through = np.concatenate([d_z, d_r, d_new * r], axis=1)
            grad[f"re_{way}"] += before.T @ through
            later = d * z + through @ re.T
    return loss, grad


def train(segments: list[bytes], labels: np.ndarray, classes: int, hidden: int = 16, epochs: int = 4, seed: int = 5) -> Weights:
    """Fit the network to labelled segments; the same segments give the same weights."""
    rng = np.random.default_rng(seed)
    w = fresh_weights(classes, hidden, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    order, size, step = np.argsort([len(s) for s in segments], kind="stable"), 256, 0
    batches = [order[i : i + size] for i in range(0, len(order), size)]
    for epoch in range(epochs):
        for b in rng.permutation(len(batches)):
            chosen = [segments[i] for i in batches[b]]
            data, there = padded(chosen)
            _, grad = gradients(w, data, there, labels[batches[b]])
            step += 1
            rate = 0.01 * 0.5**epoch * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k in w:
                mean[k] += 0.1 * (grad[k] - mean[k])
                square[k] += 0.001 * (grad[k] ** 2 - square[k])
                w[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return w


def padded(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (position, segment) of segments of different lengths, and a mask of the places that are filled."""
    lengths = np.array([len(s) for s in segments])
    there = np.arange(lengths.max(initial=0))[:, None] < lengths
    data = np.zeros(there.shape[::-1], dtype=np.uint8)
    data[there.T] = np.frombuffer(b"".join(segments), dtype=np.uint8)
    return np.ascontiguousarray(data.T), there.astype(np.float32)
