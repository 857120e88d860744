"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters are small integer codes; tags are small integers with 0 for "outside".
Both directions advance together as one stacked array.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def new_parameters(codes: int, tags: int, hidden: int, seed: int = 0) -> Parameters:
    rng = np.random.default_rng(seed)
    scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
    bias = np.zeros((2, 1, 4 * hidden), np.float32)
    bias[:, :, hidden : 2 * hidden] = 1  # remember at first
    return {
        "input": scale(2, codes, 4 * hidden),
        "state": scale(2, hidden, 4 * hidden),
        "bias": bias,
        "output": scale(2 * hidden, tags),
        "output_bias": np.zeros(tags, np.float32),
        "moves": np.zeros((tags, tags), np.float32),
    }


def _lstm(p: Parameters, codes: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of both directions, ``(2, time, rows, hidden)`` in reading order of each."""
    rows, length = codes.shape
    hidden = p["state"].shape[1]
    table = (p["input"] + p["bias"]).reshape(-1, 4 * hidden)
    shift = np.array([[0], [p["input"].shape[1]]])
    h = np.zeros((2, rows, hidden), np.float32)
    c = np.zeros_like(h)
    out, trace = np.empty((2, length, rows, hidden), np.float32), []
    for t in range(length):
        at = np.stack([codes[:, t], codes[:, length - 1 - t]]) + shift
        z = table[at]
        z += h @ p["state"]
        gates = z[:, :, : 3 * hidden]
        gates *= 0.5
        np.tanh(z, out=z)
        gates *= 0.5
        gates += 0.5
        i, f, o, g = (z[:, :, k * hidden : (k + 1) * hidden] for k in range(4))
        before, last = c, h
        c = f * c
        c += i * g
        squashed = np.tanh(c)
        h = o * squashed
        out[:, t] = h
        if keep:
            trace.append((at, z, before, squashed, last))
    return out, trace


def _emissions(p: Parameters, states: np.ndarray) -> np.ndarray:
    """Score of each tag at each place, ``(time, rows, tags)``."""
    hidden = states.shape[-1]
    return states[0] @ p["output"][:hidden] + states[1, ::-1] @ p["output"][hidden:] + p["output_bias"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_gradient(p: Parameters, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Parameters]:
    """Mean negative log-likelihood of whole tag sequences, and its gradient."""
    rows, length = codes.shape
    hidden = p["state"].shape[1]
    states, trace = _lstm(p, codes, keep=True)
    scores, moves, every = _emissions(p, states), p["moves"], np.arange(rows)

    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(length - 2, -1, -1):
        behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    whole = _log_sum(ahead[-1], 1)
    place = np.arange(length)[:, None]
    truth = scores[place, every, tags.T].sum(0) + moves[tags[:, :-1], tags[:, 1:]].sum(1)

    grad = {name: np.zeros_like(value) for name, value in p.items()}
    d_scores = np.exp(ahead + behind - whole[:, None])
    d_scores[place, every, tags.T] -= 1
    d_scores /= rows
    for t in range(1, length):
        pair = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t] - whole[:, None])[:, None, :]
        grad["moves"] += np.exp(pair).sum(0) / rows
    np.add.at(grad["moves"], (tags[:, :-1], tags[:, 1:]), -1 / rows)

    grad["output_bias"] += d_scores.sum((0, 1))
    both = np.concatenate([states[0], states[1, ::-1]], axis=2).reshape(-1, 2 * hidden)
    grad["output"] += both.T @ d_scores.reshape(len(both), -1)
    back = d_scores @ p["output"].T
    d_states = np.stack([back[:, :, :hidden], back[::-1, :, hidden:]])

    d_h, d_c = np.zeros((2, rows, hidden), np.float32), np.zeros((2, rows, hidden), np.float32)
    flat = grad["input"].reshape(-1, 4 * hidden)
    for t in range(length - 1, -1, -1):
        at, z, before, squashed, last = trace[t]
        i, f, o, g = (z[:, :, k * hidden : (k + 1) * hidden] for k in range(4))
        d_h = d_h + d_states[:, t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_z = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=2)
        np.add.at(flat, at, d_z)
        grad["bias"] += d_z.sum(1, keepdims=True)
        grad["state"] += last.transpose(0, 2, 1) @ d_z
        d_h = d_z @ p["state"].transpose(0, 2, 1)
        d_c = d_c * f
    return float((whole - truth).mean()), grad


def train(codes: np.ndarray, tags: np.ndarray, n_codes: int, n_tags: int, hidden: int = 16, steps: int = 250, batch: int = 48, rate: float = 0.05, seed: int = 0) -> Parameters:
    """Fit on labelled rows with Adam, a fixed number of steps whatever their number."""
    p, rng = new_parameters(n_codes, n_tags, hidden, seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(codes), batch)
        _, grad = loss_and_gradient(p, codes[chosen], tags[chosen])
        norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
        speed = rate * (1 - step / (steps + 1))
        for k, g in grad.items():
            g = g / max(1.0, norm / 5)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            p[k] = (p[k] - speed * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def decode(p: Parameters, codes: np.ndarray) -> np.ndarray:
    """Most likely tag sequence of each row."""
    states, _ = _lstm(p, codes, keep=False)
    scores = _emissions(p, states)
    best, came = scores[0], []
    for t in range(1, len(scores)):
        paths = best[:, :, None] + p["moves"]
        came.append(paths.argmax(1).astype(np.int8))
        best = paths.max(1) + scores[t]
    tags = np.empty(codes.shape, np.int8)
    tags[:, -1] = best.argmax(1)
    every = np.arange(len(codes))
    for t in range(len(came) - 1, -1, -1):
        tags[:, t] = came[t][every, tags[:, t + 1]]
    return tags
