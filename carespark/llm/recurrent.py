"""A small gated recurrent language model in numpy.

Symbols are predicted in two steps, first a class and then a symbol of that
class, so that no step looks at the whole vocabulary.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
CLASSES = 32
SYMBOLS = CLASSES * CLASSES
WINDOW = 32
BATCH = 256
PADDING = -1
"""Fills up short sequences at their end."""

_SHAPES = {
    "inputs": (SYMBOLS, 3 * HIDDEN),
    "state": (HIDDEN, 3 * HIDDEN),
    "gates": (3 * HIDDEN,),
    "classes": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "members": (CLASSES, HIDDEN, CLASSES),
    "member_bias": (CLASSES, CLASSES),
}
SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())


def unpacked(vector: np.ndarray) -> dict[str, np.ndarray]:
    """Views of one flat vector as the model's arrays."""
    views, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        views[name] = vector[at : at + size].reshape(shape)
        at += size
    return views


def initial(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Small random weights, with biases that give the symbols their frequencies."""
    vector = np.random.default_rng(seed).normal(0, 0.1, SIZE).astype(np.float32)
    model = unpacked(vector)
    mass = (counts + 0.5).reshape(CLASSES, CLASSES)
    model["class_bias"][:] = np.log(mass.sum(axis=1) / mass.sum())
    model["member_bias"][:] = np.log(mass / mass.sum(axis=1, keepdims=True))
    model["gates"][:] = 0
    return vector


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def step(model: dict[str, np.ndarray], given: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what the backward pass needs; ``given`` is the input's share of the gates."""
    from_state = hidden @ model["state"]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + from_state[:, : 2 * HIDDEN])
    new = np.tanh(given[:, 2 * HIDDEN :] + gates[:, :HIDDEN] * from_state[:, 2 * HIDDEN :])
    return new + gates[:, HIDDEN:] * (hidden - new), gates, new, from_state[:, 2 * HIDDEN :]


def log_odds(model: dict[str, np.ndarray], hidden: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Natural log probability of each symbol, given the state before it."""
    kind, member = symbols // CLASSES, symbols % CLASSES
    out = _log_softmax(hidden @ model["classes"] + model["class_bias"])[np.arange(len(symbols)), kind]
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    for k in range(CLASSES):
        at = order[bounds[k] : bounds[k + 1]]
        if len(at):
            out[at] += _log_softmax(hidden[at] @ model["members"][k] + model["member_bias"][k])[np.arange(len(at)), member[at]]
    return out


def _gradients(model: dict[str, np.ndarray], symbols: np.ndarray, before: np.ndarray, hidden: np.ndarray, slope: dict[str, np.ndarray]) -> np.ndarray:
    """Add the gradients of one window to ``slope`` and return the last state; padding is not predicted."""
    rows, steps = symbols.shape
    previous = np.maximum(np.concatenate((before[:, None], symbols[:, :-1]), axis=1), 0)
    given = model["inputs"][previous] + model["gates"]
    trail, states = [], [hidden]
    for t in range(steps):
        hidden, *rest = step(model, given[:, t], hidden)
        trail.append(rest)
        states.append(hidden)
    targets = symbols.T.ravel()
    real = np.flatnonzero(targets != PADDING)
    seen, targets = np.concatenate(states[1:])[real], targets[real]
    # The state after reading the symbol before position t predicts position t.
    kind, member = targets // CLASSES, targets % CLASSES
    error = np.exp(_log_softmax(seen @ model["classes"] + model["class_bias"]))
    error[np.arange(len(targets)), kind] -= 1
    slope["classes"] += seen.T @ error
    slope["class_bias"] += error.sum(axis=0)
    back = error @ model["classes"].T
    for k in np.unique(kind):
        at = np.flatnonzero(kind == k)
        error = np.exp(_log_softmax(seen[at] @ model["members"][k] + model["member_bias"][k]))
        error[np.arange(len(at)), member[at]] -= 1
        slope["members"][k] += seen[at].T @ error
        slope["member_bias"][k] += error.sum(axis=0)
        back[at] += error @ model["members"][k].T
    spread = np.zeros((steps * rows, HIDDEN), back.dtype)
    spread[real] = back
    back = spread.reshape(steps, rows, HIDDEN)
    to_gates, carried = np.empty_like(given), np.zeros_like(hidden)
    for t in range(steps - 1, -1, -1):
        gates, new, recalled = trail[t]
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        carried = carried + back[t]
        d_new = carried * (1 - keep) * (1 - new * new)
        d_reset, d_keep = d_new * recalled * reset * (1 - reset), carried * (states[t] - new) * keep * (1 - keep)
        to_gates[:, t] = np.concatenate((d_reset, d_keep, d_new), axis=1)
        from_state = np.concatenate((d_reset, d_keep, d_new * reset), axis=1)
        slope["state"] += states[t].T @ from_state
        carried = carried * keep + from_state @ model["state"].T
    flat, index = to_gates.reshape(-1, 3 * HIDDEN), previous.ravel()
    slope["gates"] += flat.sum(axis=0)
    order = np.argsort(index, kind="stable")
    used, first = np.unique(index[order], return_index=True)
    slope["inputs"][used] += np.add.reduceat(flat[order], first)
    return hidden


def trained(vector: np.ndarray, sequences: np.ndarray, rate: float = 0.03) -> np.ndarray:
    """Weights after one pass over equally long sequences.

    Each begins with the symbol before its first one.  Back-propagation stops at the edge of each window, while the state is
    carried on into the next one.
    """
    vector = vector.copy()
    model = unpacked(vector)
    mean, square, count = np.zeros_like(vector), np.zeros_like(vector), 0
    for begin in range(0, len(sequences), BATCH):
        batch = sequences[begin : begin + BATCH]
        hidden, before = np.zeros((len(batch), HIDDEN), np.float32), batch[:, 0]
        for at in range(1, batch.shape[1], WINDOW):
            window = batch[:, at : at + WINDOW]
            size = np.count_nonzero(window != PADDING)
            if not size:
                break
            gradient = np.zeros_like(vector)
            hidden = _gradients(model, window, before, hidden, unpacked(gradient))
            before = window[:, -1]
            gradient /= size
            count += 1
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            vector -= rate * (mean / (1 - 0.9**count)) / (np.sqrt(square / (1 - 0.99**count)) + 1e-6)
    return vector


def text_scores(vector: np.ndarray, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole text; text r has symbols bounds[r] to bounds[r + 1].

    Texts advance together, the longest first, so that those still running are
    always the first rows of the state.
    """
    model = unpacked(vector)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = bounds[:-1][order], lengths[order]
    hidden, before = np.zeros((len(order), HIDDEN), np.float32), np.zeros(len(order), np.int64)
    total = np.zeros(len(order))
    for at in range(0, int(lengths[0]) if len(lengths) else 0, WINDOW):
        running = int(np.searchsorted(-lengths, -at))
        block = max(1, min(running, 4096))
        for first in range(0, running, block):
            rows = slice(first, min(first + block, running))
            left = lengths[rows] - at
            places = np.minimum(begins[rows, None] + at + np.arange(min(WINDOW, int(left[0]))), len(symbols) - 1)
            window = symbols[places]
            given = model["inputs"][np.concatenate((before[rows, None], window[:, :-1]), axis=1)] + model["gates"]
            state, states = hidden[rows], []
            for t in range(window.shape[1]):
                state = step(model, given[:, t], state)[0]
                states.append(state)
            hidden[rows], before[rows] = state, window[:, -1]
            inside = (np.arange(window.shape[1]) < left[:, None]).ravel()
            odds = log_odds(model, np.stack(states, axis=1).reshape(-1, HIDDEN)[inside], window.ravel()[inside])
            total[rows] += np.bincount(np.repeat(np.arange(len(left)), window.shape[1])[inside], odds, minlength=len(left))
    out = np.empty(len(order))
    out[order] = total
    return out
