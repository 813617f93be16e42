"""Gradient-boosted trees for two classes, on numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth over binned features, fitted to the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32, shrink: float = 1.0):
        self.n_trees, self.depth, self.rate, self.bins, self.shrink = trees, depth, rate, bins, shrink
        self.features = np.zeros((trees, 2**depth - 1), np.int64)
        self.limits = np.full((trees, 2**depth - 1), np.inf)
        self.leaves = np.zeros((trees, 2**depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        quantiles = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(q, column, "left") for q, column in zip(quantiles, x.T, strict=True)], 1)
        width, margin = x.shape[1] * self.bins, np.zeros(len(x))
        cells = binned + np.arange(x.shape[1]) * self.bins
        for t in range(self.n_trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p)
            at = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                n, first = 2**level, 2**level - 1
                where = (at[:, None] * width + cells).ravel()
                g, h = (
                    np.bincount(where, np.repeat(v, x.shape[1]), n * width).reshape(n, x.shape[1], self.bins).cumsum(2)
                    for v in (slope, curve)
                )
                all_g, all_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + self.shrink) + (all_g - g) ** 2 / (all_h - h + self.shrink) - all_g**2 / (all_h + self.shrink)
                best = gain.reshape(n, -1).argmax(1)
                feature, cut = best // self.bins, best % self.bins
                self.features[t, first : first + n] = feature
                self.limits[t, first : first + n] = [
                    quantiles[f][c] if c < len(quantiles[f]) else np.inf for f, c in zip(feature, cut, strict=True)
                ]
                at = 2 * at + (binned[np.arange(len(x)), feature[at]] > cut[at])
            g, h = (np.bincount(at, v, 2**self.depth) for v in (slope, curve))
            self.leaves[t] = self.rate * g / (h + self.shrink)
            margin += self.leaves[t][at]
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, features[at]] > limits[at])
            total += leaves[at - len(features)]
        return total
