"""A linear-chain conditional random field over word shapes, trained and decoded in numpy.

Each word has a few shape features; a label's score is the sum of its features'
weights and of the step from the label before. Sequences are handled in padded
batches of like length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _batches(lengths: np.ndarray, cells: int = 1 << 16) -> Iterator[np.ndarray]:
    """Sequence numbers in groups of like length, each of a bounded padded size."""
    order, first = np.argsort(lengths, kind="stable"), 0
    while first < len(order):
        last = first + 1
        while last < len(order) and (last - first + 1) * lengths[order[last]] <= cells:
            last += 1
        yield order[first:last]
        first = last


class ChainField:
    """Weights of features and steps for ``labels``; label 0 means none."""

    def __init__(self, labels: list[str], weights: dict[str, np.ndarray], steps: np.ndarray):
        self.labels, self.weights, self.steps = labels, weights, steps

    @classmethod
    def train(cls, sequences: list[tuple[list[list[str]], list[int]]], labels: list[str], rounds: int = 150, decay: float = 0.02) -> ChainField:
        """Fit to ``(features of each word, label of each word)`` by the gradient of the log likelihood."""
        names = sorted({f for words, _ in sequences for word in words for f in word})
        number = {f: i for i, f in enumerate(names)}
        size, longest, k = len(sequences), max(len(w) for w, _ in sequences), len(labels)
        hot = np.zeros((size, longest, len(names)), np.float32)
        gold, real = np.zeros((size, longest), int), np.zeros((size, longest), bool)
        for i, (words, truth) in enumerate(sequences):
            for j, word in enumerate(words):
                hot[i, j, [number[f] for f in word]] = 1
            gold[i, : len(words)], real[i, : len(words)] = truth, True
        weights, steps = np.zeros((len(names), k)), np.zeros((k + 1, k))  # the last row of steps starts a sequence
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, steps)]
        truth = np.eye(k)[gold] * real[:, :, None]
        both = (real[:, 1:] & real[:, :-1])[:, :, None, None]
        for t in range(1, rounds + 1):
            score = hot @ weights
            ahead, behind = np.zeros((size, longest, k)), np.zeros((size, longest, k))
            ahead[:, 0] = score[:, 0] + steps[-1]
            for j in range(1, longest):
                ahead[:, j] = np.logaddexp.reduce(ahead[:, j - 1, :, None] + steps[:k], axis=1) + score[:, j]
            for j in range(longest - 2, -1, -1):
                back = np.logaddexp.reduce(steps[:k] + (score[:, j + 1] + behind[:, j + 1])[:, None, :], axis=2)
                behind[:, j] = np.where(real[:, j + 1, None], back, 0)
            total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
            seen = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
            pair = ahead[:, :-1, :, None] + steps[:k] + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
            pair = np.where(both, np.exp(np.minimum(pair - total[:, None, None, None], 0)), 0).sum(axis=(0, 1))
            true_pair = (truth[:, :-1, :, None] * truth[:, 1:, None, :]).sum(axis=(0, 1))
            slope = np.concatenate([true_pair - pair, (truth[:, 0] - seen[:, 0]).sum(axis=0)[None]])
            for value, grad, (m, v) in ((weights, np.tensordot(hot, truth - seen, ([0, 1], [0, 1])), moments[0]), (steps, slope, moments[1])):
                grad = grad - decay * value
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                value += 0.2 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        return cls(labels, dict(zip(names, weights, strict=True)), steps)

    def score(self, word: list[str]) -> np.ndarray:
        """Each label's score for a word with these features; unknown ones count nothing."""
        return sum((self.weights[f] for f in word if f in self.weights), np.zeros(len(self.labels)))

    def decode(self, scores: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best label of every word (Viterbi), for sequences ``scores[first[i]:first[i] + lengths[i]]``."""
        best = np.zeros(len(scores), np.int64)
        k = len(self.labels)
        for group in _batches(lengths):
            longest, size = int(lengths[group].max()), lengths[group]
            place = np.minimum(first[group, None] + np.arange(longest), len(scores) - 1)
            came = np.zeros((longest, len(group), k), np.int8)
            state = scores[place[:, 0]] + self.steps[-1]
            for j in range(1, longest):
                way = state[:, :, None] + self.steps[:k]
                came[j] = way.argmax(axis=1)
                state = np.where((j < size)[:, None], way.max(axis=1) + scores[place[:, j]], state)
            label = state.argmax(axis=1)
            for j in range(longest - 1, -1, -1):
                inside = j < size
                best[place[inside, j]] = label[inside]
                label = np.where(inside, came[j][np.arange(len(group)), label], label) if j else label
        return best
