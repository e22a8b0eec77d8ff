"""Gradient-boosted regression trees for yes-or-no questions, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete trees: for each, the feature and threshold of every inner node, and the leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def probabilities(self, table: np.ndarray) -> np.ndarray:
        """The probability of yes for each row of features."""
        total, rows = np.full(len(table), self.start), np.arange(len(table))
        depth = int(np.log2(self.leaves.shape[1]))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            at = np.zeros(len(table), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (table[rows, features[at]] > thresholds[at])
            total += leaves[at - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(table: np.ndarray, labels: np.ndarray, count: int = 60, depth: int = 4, rate: float = 0.2) -> Trees:
    """Each tree follows the slope of the logistic loss left by those before it; splits lie at quantiles."""
    edges = np.quantile(table, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.array([np.searchsorted(e, column, "left") for e, column in zip(edges, table.T, strict=True)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, trees, inner = np.full(len(labels), start), [], 2**depth - 1
    for _ in range(count):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        features, thresholds, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, bins in enumerate(binned):
                cells = (at - first) * BINS + bins
                left = [np.bincount(cells, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend)]
                gains = sum(g**2 / (h + 1) for g, h in (left, [x[:, -1:] - x for x in left])) - left[0][:, -1:] ** 2 / (left[1][:, -1:] + 1)
                cut = gains[:, :-1].argmax(axis=1)
                better = gains[np.arange(width), cut] > best
                best = np.where(better, gains[np.arange(width), cut], best)
                nodes = first + np.flatnonzero(better)
                features[nodes], thresholds[nodes] = f, edges[f][cut[better]]
            at = 2 * at + 1 + (table[np.arange(len(table)), features[at]] > thresholds[at])
        leaf = at - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += leaves[leaf]
        trees.append((features, thresholds, leaves))
    return Trees(*map(np.array, zip(*trees, strict=True)), start)
