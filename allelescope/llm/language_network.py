"""A small two-way gated recurrent network that labels every byte of a word with a language.

One layer reads the word's bytes forwards, another backwards; both states at a byte
together give that byte's language probabilities. Words are read on their own, between
two spaces, so equal words get equal labels wherever they stand. It is trained with numpy
by backpropagation through time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bytes read at once; longer words are read in pieces of this length.
LONGEST = 24


class Network(NamedTuple):
    """For each direction: input table (256 bytes x 3 hidden), state weights; then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(inputs: np.ndarray, state: np.ndarray) -> list[tuple]:
    """States after each byte of equally long words, with what the backward pass needs.
    `inputs`: bytes x words x 3 hidden; `state`: hidden x 3 hidden."""
    hidden = state.shape[0]
    h = np.zeros((inputs.shape[1], hidden), dtype=np.float32)
    steps = []
    for x in inputs:
        u = h @ state
        gates = _sigmoid(x[:, : 2 * hidden] + u[:, : 2 * hidden])
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(x[:, 2 * hidden :] + reset * u[:, 2 * hidden :])
        before, h = h, new + keep * (h - new)
        steps.append((before, keep, reset, new, u[:, 2 * hidden :], h))
    return steps


def _read_back(steps: list[tuple], state: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of `_read`'s inputs and state weights; `above`: gradient of each state."""
    grad_state, grad_inputs, later = np.zeros_like(state), [], 0.0
    for (before, keep, reset, new, u_new, _), grad in zip(steps[::-1], above[::-1]):
        grad = grad + later
        d_new = grad * (1 - keep) * (1 - new * new)
        d_keep = grad * (before - new) * keep * (1 - keep)
        d_reset = d_new * u_new * reset * (1 - reset)
        d_u = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        grad_inputs.append(np.concatenate([d_keep, d_reset, d_new], axis=1))
        grad_state += before.T @ d_u
        later = grad * keep + d_u @ state.T
    return np.stack(grad_inputs[::-1]), grad_state


def _states(weights: dict[str, np.ndarray], words: np.ndarray) -> tuple[list, list, np.ndarray]:
    """`words`: words x bytes. Both directions' steps, and their states side by side."""
    fore = _read(weights["fore_in"][words.T], weights["fore_state"])
    back = _read(weights["back_in"][words.T[::-1]], weights["back_state"])
    return fore, back, np.stack([np.concatenate([f[-1], b[-1]], axis=1) for f, b in zip(fore, back[::-1])])


def position_log_probabilities(network: Network, words: np.ndarray) -> np.ndarray:
    """Log probability of each language at each byte: bytes x words x languages."""
    scores = _states(network.weights, words)[2] @ network.weights["out"] + network.weights["bias"]
    scores -= scores.max(axis=2, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))


def gradients(weights: dict[str, np.ndarray], words: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all bytes of equally long words, and its gradients."""
    fore, back, both = _states(weights, words)
    grad = np.exp(position_log_probabilities(Network([], weights), words))
    loss = -np.log(np.maximum(grad[:, np.arange(len(labels)), labels], 1e-30)).mean()
    grad[:, np.arange(len(labels)), labels] -= 1
    grad /= grad.shape[0] * grad.shape[1]
    out = {"out": np.einsum("twh,twl->hl", both, grad), "bias": grad.sum(axis=(0, 1))}
    above, hidden = grad @ weights["out"].T, weights["fore_state"].shape[0]
    for name, steps, part, order in (("fore", fore, above[:, :, :hidden], words.T), ("back", back, above[::-1, :, hidden:], words.T[::-1])):
        inputs, out[f"{name}_state"] = _read_back(steps, weights[f"{name}_state"], part)
        seen = (order.reshape(-1, 1) == np.arange(256)).astype(inputs.dtype)
        out[f"{name}_in"] = seen.T @ inputs.reshape(len(seen), -1)
    return float(loss), out


def new_weights(languages: int, hidden: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"fore_in": (256, 3 * hidden), "back_in": (256, 3 * hidden), "fore_state": (hidden, 3 * hidden),
              "back_state": (hidden, 3 * hidden), "out": (2 * hidden, languages), "bias": (1, languages)}
    weights = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    return weights | {"bias": np.zeros(languages, dtype=np.float32)}


def train(
    examples: dict[str, list[tuple[bytes, int]]], hidden: int = 12, steps: int = 1500, batch: int = 256, seed: int = 0
) -> Network:
    """Fit a network to words with their counts, by language. Every language weighs the same.

    Each step takes words of one length, so that a batch needs no padding. Adam, with a
    step size that falls to nothing at the end.
    """
    rng, languages = np.random.default_rng(seed), sorted(examples)
    by_length: dict[int, list] = {}
    for label, language in enumerate(languages):
        total = sum(count for _, count in examples[language]) or 1
        for word, count in examples[language]:
            by_length.setdefault(len(word), []).append((word, label, count / total))
    sets = []
    for words in by_length.values():
        share = np.array([w[2] for w in words])
        matrix = np.frombuffer(b"".join(w[0] for w in words), dtype=np.uint8).reshape(len(words), -1)
        sets.append((matrix, np.array([w[1] for w in words]), np.cumsum(share / share.sum()), share.sum()))
    weights = new_weights(len(languages), hidden, rng)
    if not sets:
        return Network(languages, weights)
    chance = np.array([s[3] for s in sets])
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        matrix, labels, share, _ = sets[rng.choice(len(sets), p=chance / chance.sum())]
        at = np.minimum(np.searchsorted(share, rng.random(batch)), len(labels) - 1)
        _, grads = gradients(weights, matrix[at], labels[at])
        rate = 0.02 * (1 - step / (steps + 1))
        for name, grad in grads.items():
            first[name] = 0.9 * first[name] + 0.1 * grad
            second[name] = 0.99 * second[name] + 0.01 * grad * grad
            mean, spread = first[name] / (1 - 0.9**step), second[name] / (1 - 0.99**step)
            weights[name] = (weights[name] - rate * mean / (np.sqrt(spread) + 1e-6)).astype(np.float32)
    return Network(languages, weights)


def word_scores(network: Network, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, batch: int = 4096) -> np.ndarray:
    """For each word at `starts[i]:ends[i]` of `data`, the mean over its bytes of each
    language's log probability. Words longer than `LONGEST` are read in pieces."""
    pieces = np.maximum(-(-(ends - starts) // LONGEST), 1)
    word = np.repeat(np.arange(len(starts)), pieces)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = starts[word] + nth * LONGEST
    length = np.minimum(ends[word] - begin, LONGEST)
    sums = np.zeros((len(word), len(network.languages)))
    order = np.argsort(length, kind="stable")
    cuts = np.searchsorted(length[order], np.arange(1, LONGEST + 2))
    for size, i, j in zip(range(1, LONGEST + 1), cuts, cuts[1:]):
        for k in range(i, j, batch):
            part = order[k : min(k + batch, j)]
            text = data[begin[part][:, None] + np.arange(size)]
            sums[part] = position_log_probabilities(network, text).sum(axis=0)
    if len(starts):
        sums = np.add.reduceat(sums, np.cumsum(pieces) - pieces)
    return sums / np.maximum(ends - starts, 1)[:, None]
