"""Linear-chain conditional random fields over words, in numpy.

A word's score for each label is the sum of the weights of its features, which are strings
hashed to a fixed number of slots; labels of neighbouring words are tied by learned
transitions. Sequences of a batch are processed side by side, one word of each at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from zlib import crc32

import numpy as np

SLOTS = 1 << 16
LONGEST = 256  # words that are labelled as one sequence; longer texts are several


def slots(features: Sequence[str]) -> list[int]:
    return [crc32(f.encode()) % SLOTS for f in features]


def cut(lengths: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the sequences that texts of ``lengths`` words are cut into."""
    parts = -(-lengths // longest)
    out = np.full(parts.sum(), longest)
    last = np.cumsum(parts)[parts > 0] - 1
    out[last] = (lengths - (parts - 1) * longest)[parts > 0]
    return out


def side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sequence, longest first, and how many sequences reach each place."""
    order = np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    return (np.cumsum(lengths) - lengths)[order], running


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's label probabilities, and the expected label pairs."""
    start, running = side_by_side(lengths)
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    t = np.exp(transitions)
    ahead, behind, pairs = np.empty_like(e), np.ones_like(e), np.zeros_like(t)
    a = np.ones((len(start), len(t)), e.dtype)
    for k, n in enumerate(running):
        at = start[:n] + k
        a = (a[:n] @ t if k else a[:n]) * e[at]
        a /= a.sum(axis=1, keepdims=True)
        ahead[at] = a
    b = np.ones((len(start), len(t)), e.dtype)
    for k in range(len(running) - 1, 0, -1):
        n = running[k]
        at = start[:n] + k
        v = e[at] * b[:n]
        p = ahead[at - 1].T @ (v / np.einsum("ni,ij,nj->n", ahead[at - 1], t, v)[:, None])
        pairs += p * t
        b[:n] = v @ t.T
        b[:n] /= b[:n].sum(axis=1, keepdims=True)
        behind[at - 1] = b[:n]
    p = ahead * behind
    return p / p.sum(axis=1, keepdims=True), pairs


def best_labels(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely label sequence."""
    start, running = side_by_side(lengths)
    came, label = np.zeros(scores.shape, np.int8), np.zeros(len(scores), np.int8)
    s = np.zeros((len(start), scores.shape[1]), scores.dtype)
    for k, n in enumerate(running):
        at = start[:n] + k
        if k:
            through = s[:n, :, None] + transitions
            came[at] = through.argmax(axis=1)
            s[:n] = through.max(axis=1)
        s[:n] += scores[at]
    now = s.argmax(axis=1)
    for k in range(len(running) - 1, -1, -1):
        at = start[: running[k]] + k
        label[at] = now[: running[k]]
        now[: running[k]] = came[at, now[: running[k]]] if k else 0
    return label


def fit(features: list[list[int]], labels: np.ndarray, lengths: np.ndarray, n_labels: int, rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights (slots x labels) and transitions by gradient steps (Adagrad) over mini-batches.

    ``features`` has the slots of every word, at least one each; ``labels`` its label.
    """
    rng = np.random.default_rng(0)
    weights, transitions = np.zeros((SLOTS, n_labels)), np.zeros((n_labels, n_labels))
    seen_w, seen_t = np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)
    ends = np.cumsum(lengths)
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(len(lengths)), max(1, len(lengths) // 256)):
            words = np.concatenate([np.arange(ends[i] - lengths[i], ends[i]) for i in part])
            count = np.array([len(features[w]) for w in words])
            flat = np.concatenate([features[w] for w in words])
            own = lengths[part]
            p, pairs = marginals(np.add.reduceat(weights[flat], np.cumsum(count) - count, axis=0), own, transitions)
            y = labels[words]
            p[np.arange(len(words)), y] -= 1
            inside = np.ones(len(words), bool)
            inside[np.cumsum(own) - own] = False
            np.add.at(pairs, (y[np.flatnonzero(inside) - 1], y[inside]), -1)
            each = np.repeat(p, count, axis=0)
            g = np.stack([np.bincount(flat, each[:, j], SLOTS) for j in range(n_labels)], axis=1) / len(part) + decay * weights
            pairs = pairs / len(part) + decay * transitions
            seen_w += g**2
            seen_t += pairs**2
            weights -= rate * g / np.sqrt(seen_w)
            transitions -= rate * pairs / np.sqrt(seen_t)
    return weights, transitions


class WordScores(dict):
    """Scores of words, computed once per worker for each different word.

    ``describe`` gives a word's features. Values are rows of ``table``.
    """

    def __init__(self, describe: Callable[[str], Sequence[str]], weights: np.ndarray, most: int = 500_000):
        super().__init__()
        self.describe, self.weights, self.most = describe, weights.astype(np.float32), most
        self.table = np.empty((0, weights.shape[1]), np.float32)

    def scores(self, texts: list[list[str]]) -> np.ndarray:
        """Label scores of all words of the texts, one text after the other."""
        if len(self) > self.most:
            self.clear()
            self.table = self.table[:0]
        new = list(set().union(*texts).difference(self))
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            found = [slots(self.describe(w)) for w in part]
            count = np.array([len(f) for f in found])
            flat = np.fromiter((s for f in found for s in f), np.int64, count.sum())
            self.update(zip(part, range(len(self), len(self) + len(part))))
            self.table = np.vstack([self.table, np.add.reduceat(self.weights[flat], np.cumsum(count) - count, axis=0)])
        return self.table[np.fromiter((i for words in texts for i in map(self.__getitem__, words)), np.int64)]
