"""Gradient-boosted decision trees for two classes, small enough to fit on a sample in seconds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray
    leaf: np.ndarray  # tree x leaf
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for each row."""
        total, index = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(rows: np.ndarray, label: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.25, bins: int = 32, penalty: float = 2.0) -> BoostedTrees:
    """Fit to the logistic loss by second-order boosting over binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    share = label.mean().clip(0.01, 0.99)
    inner, n_features = 2**depth - 1, rows.shape[1]
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    total = np.full(len(rows), model.start)
    slot = binned + np.arange(n_features) * bins
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = label - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * bins) + slot).ravel()
            g, h = (np.bincount(at, np.repeat(x, n_features), width * n_features * bins).reshape(width, n_features, bins).cumsum(axis=2) for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            for i in range(width):
                f, cut = np.unravel_index(gain[i].argmax(), gain[i].shape)
                if gain[i, f, cut] > 1e-6 and cut < len(edges[f]):
                    model.feature[t, first + i], model.threshold[t, first + i] = f, edges[f][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[t, node]] > model.threshold[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        model.leaf[t] = rate * g / (h + penalty)
        total += model.leaf[t][node - inner]
    return model
