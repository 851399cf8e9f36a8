"""Histogram gradient-boosted trees for small training tables.

Features are cut into quantile bins once. Each tree level then needs only
per-bin sums of gradients and curvatures. The trees are complete binary trees
stored in flat arrays, so a batch of rows walks down all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` have one row per tree and one column per inner node."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        margin = np.full(len(x), self.base)
        if len(self.leaf) and len(x):
            rows, trees = np.arange(len(x))[:, None], np.arange(len(self.leaf))[None, :]
            node = np.zeros((len(x), len(self.leaf)), dtype=np.int64)
            for _ in range(self.depth):
                right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            margin += self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
                      rate: float = 0.15, l2: float = 2.0) -> BoostedTrees:
    """Fit on features ``x`` and 0/1 labels ``y`` with logistic loss.

    Without rows, or with one class only, the model has no trees and returns the
    smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((0, 2**depth - 1), int),
                         np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)), depth)
    if len(y) == 0 or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    margin = np.full(len(y), model.base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        feature = np.zeros(2**depth - 1, int)
        threshold = np.full(2**depth - 1, np.inf)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, edge in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, curvature, width * bins).reshape(width, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (all_g - g)**2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
                gain = gain[:, :len(edge)]
                if not len(edge):
                    continue
                at = gain.argmax(axis=1)
                value = gain[np.arange(width), at]
                better = np.flatnonzero(value > best)
                best[better], cut[better] = value[better], at[better]
                feature[first + better], threshold[first + better] = f, edge[at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node - first])
        node -= 2**depth - 1
        leaf = rate * np.bincount(node, gradient, 2**depth) / (np.bincount(node, curvature, 2**depth) + l2)
        margin += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return BoostedTrees(model.base, np.array(features), np.array(thresholds), np.array(leaves), depth)
