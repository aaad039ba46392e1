"""Generalised additive model with pairwise interactions, for two classes.

Every feature is cut into bins.  Boosting visits the features in turn and adds
a small tree of two leaves to the feature's lookup table; the pairs of features
that explain most of what is left get two-dimensional tables from trees of four
leaves.  A row's score is the sum of its bins' entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
_SHRINK = 1.0


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``intercept`` alone when nothing was learned."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(features), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], features[:, i], "right")]
        for (i, j), table in self.pairs.items():
            a = np.searchsorted(self.pair_edges[i], features[:, i], "right")
            total += table[a, np.searchsorted(self.pair_edges[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _sums(at: np.ndarray, size: int, slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(at, slope, size), np.bincount(at, weight, size)


def _leaves(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best two-leaf tree over ordered bins: each bin's value, and the gain."""
    whole = slope.sum() ** 2 / (weight.sum() + _SHRINK)
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right_s, right_w = slope.sum() - left_s, weight.sum() - left_w
    gains = left_s**2 / (left_w + _SHRINK) + right_s**2 / (right_w + _SHRINK) - whole
    if not len(gains):
        return np.full(len(slope), slope.sum() / (weight.sum() + _SHRINK)), 0.0
    cut = int(gains.argmax())
    values = np.full(len(slope), right_s[cut] / (right_w[cut] + _SHRINK))
    values[: cut + 1] = left_s[cut] / (left_w[cut] + _SHRINK)
    return values, float(gains[cut])


def _pair_leaves(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts the first axis once and then the second once on either side."""
    best, gain = np.zeros_like(slope), -1.0
    for cut in range(1, len(slope)):
        halves = [_leaves(slope[part].sum(0), weight[part].sum(0)) for part in (slice(cut), slice(cut, None))]
        if (total := halves[0][1] + halves[1][1]) > gain:
            gain = total
            best = np.concatenate([np.tile(h[0], (n, 1)) for h, n in zip(halves, (cut, len(slope) - cut), strict=True)])
    return best, gain


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 6) -> AdditiveModel:
    """Learn from rows of numbers and their 0/1 labels."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(intercept=float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return model
    width, total = features.shape[1], np.full(len(labels), model.intercept)

    def gradient() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    model.edges = [_edges(features[:, i], BINS) for i in range(width)]
    binned = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(model.edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    for _ in range(rounds):
        for i, at in enumerate(binned):
            step = rate * _leaves(*_sums(at, len(model.tables[i]), *gradient()))[0]
            model.tables[i] += step
            total += step[at]

    model.pair_edges = [_edges(features[:, i], PAIR_BINS) for i in range(width)]
    coarse = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(model.pair_edges)]
    size = [len(e) + 1 for e in model.pair_edges]

    def tree(i: int, j: int, now: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, float]:
        sums = _sums(coarse[i] * size[j] + coarse[j], size[i] * size[j], *now)
        return _pair_leaves(*(s.reshape(size[i], size[j]) for s in sums))

    now = gradient()
    ranked = sorted(combinations(range(width), 2), key=lambda ij: -tree(*ij, now)[1])
    model.pairs = {ij: np.zeros((size[ij[0]], size[ij[1]])) for ij in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * tree(i, j, gradient())[0]
            table += step
            total += step[coarse[i], coarse[j]]
    return model
