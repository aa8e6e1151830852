"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

CHARACTERS = 129  # ASCII, and one code for everything else
SIZES = {"embedding": 8, "state": 12}

Parameters = dict[str, np.ndarray]


def codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), CHARACTERS - 1).astype(np.int64)


def fresh(tags: int, seed: int = 0) -> Parameters:
    rng, e, h = np.random.default_rng(seed), SIZES["embedding"], SIZES["state"]
    make = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    out = {"embedding": make(CHARACTERS, e) * 3, "out": make(2 * h, tags), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for way in ("right", "left"):
        out |= {f"{way}_in": make(e, 4 * h), f"{way}_state": make(h, 4 * h), f"{way}_bias": np.repeat([1.0, 0, 0, 0], h)}
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _run(p: Parameters, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction; ``x`` is (time, text, embedding)."""
    h = c = np.zeros((x.shape[1], SIZES["state"]))
    states, memory = [], []
    given = x @ p[f"{way}_in"] + p[f"{way}_bias"]
    for t in range(len(x)):
        forget, enter, leave, new = np.split(given[t] + h @ p[f"{way}_state"], 4, axis=1)
        forget, enter, leave, new = _sigmoid(forget), _sigmoid(enter), _sigmoid(leave), np.tanh(new)
        before, h_before = c, h
        c = forget * c + enter * new
        h = leave * np.tanh(c)
        states.append(h)
        memory.append((forget, enter, leave, new, before, np.tanh(c), h_before))
    return np.stack(states), memory


def _run_back(p: Parameters, way: str, x: np.ndarray, memory: list, given: np.ndarray, grad: Parameters) -> np.ndarray:
    """Gradients of one direction from those of its states."""
    dh = dc = np.zeros_like(given[0])
    gates = np.empty((*x.shape[:2], 4 * SIZES["state"]))
    for t in range(len(x) - 1, -1, -1):
        forget, enter, leave, new, before, tanh_c, h_before = memory[t]
        dh = dh + given[t]
        dc = dc + dh * leave * (1 - tanh_c**2)
        gates[t] = np.concatenate(
            (dc * before * forget * (1 - forget), dc * new * enter * (1 - enter), dh * tanh_c * leave * (1 - leave), dc * enter * (1 - new**2)), axis=1
        )
        grad[f"{way}_state"] += h_before.T @ gates[t]
        dh, dc = gates[t] @ p[f"{way}_state"].T, dc * forget
    grad[f"{way}_in"] += np.einsum("tbe,tbg->eg", x, gates)
    grad[f"{way}_bias"] += gates.sum((0, 1))
    return gates @ p[f"{way}_in"].T


def emissions(p: Parameters, chars: np.ndarray) -> np.ndarray:
    """Tag scores (text, time, tag) of equally long texts."""
    x = p["embedding"][chars.T]
    right, left = _run(p, "right", x)[0], _run(p, "left", x[::-1])[0][::-1]
    return (np.concatenate((right, left), axis=2) @ p["out"] + p["bias"]).transpose(1, 0, 2)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def loss(p: Parameters, chars: np.ndarray, tags: np.ndarray) -> tuple[float, Parameters]:
    """Mean negative log-likelihood of the tag sequences, and its gradient."""
    grad = {k: np.zeros_like(v) for k, v in p.items()}
    x = p["embedding"][chars.T]
    right, right_memory = _run(p, "right", x)
    left, left_memory = _run(p, "left", x[::-1])
    states = np.concatenate((right, left[::-1]), axis=2)
    scores = states @ p["out"] + p["bias"]
    steps, texts, kinds = scores.shape

    ahead, behind = [scores[0]], [np.zeros((texts, kinds))]
    for t in range(1, steps):
        ahead.append(scores[t] + _sum_exp(ahead[-1][:, :, None] + p["moves"], 1))
        behind.append(_sum_exp(p["moves"] + (scores[-t] + behind[-1])[:, None, :], 2))
    behind = behind[::-1]
    total = _sum_exp(ahead[-1], 1)
    d_scores = np.stack([np.exp(a + b - total[:, None]) for a, b in zip(ahead, behind, strict=True)])
    right_tags, rows = tags.T, np.arange(texts)
    value = total.sum()
    for t in range(steps):
        value -= scores[t, rows, right_tags[t]].sum()
        d_scores[t, rows, right_tags[t]] -= 1
        if t:
            value -= p["moves"][right_tags[t - 1], right_tags[t]].sum()
            grad["moves"] += np.exp(ahead[t - 1][:, :, None] + p["moves"] + (scores[t] + behind[t])[:, None, :] - total[:, None, None]).sum(0)
            np.add.at(grad["moves"], (right_tags[t - 1], right_tags[t]), -1)
    grad["out"] += np.einsum("tbh,tbk->hk", states, d_scores)
    grad["bias"] += d_scores.sum((0, 1))
    d_right, d_left = np.split(d_scores @ p["out"].T, 2, axis=2)
    d_x = _run_back(p, "right", x, right_memory, d_right, grad) + _run_back(p, "left", x[::-1], left_memory, d_left[::-1], grad)[::-1]
    np.add.at(grad["embedding"], chars.T, d_x)
    return value / texts, {k: v / texts for k, v in grad.items()}


def fit(chars: np.ndarray, tags: np.ndarray, kinds: int, epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Parameters:
    """Train on equally long texts by Adam, in an order fixed by ``seed``."""
    p, rng = fresh(kinds, seed), np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(chars))
        for at in range(0, len(order), batch):
            some, step = order[at : at + batch], step + 1
            for k, g in loss(p, chars[some], tags[some])[1].items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return p


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tag sequence of one text for its scores (time, tag)."""
    came, best = [], scores[0]
    for now in scores[1:]:
        through = best[:, None] + moves
        came.append(through.argmax(0))
        best = through.max(0) + now
    out = [int(best.argmax())]
    for before in came[::-1]:
        out.append(int(before[out[-1]]))
    return np.array(out[::-1])
