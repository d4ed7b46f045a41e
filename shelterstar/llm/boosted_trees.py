"""Gradient-boosted decision trees for yes/no labels, for small samples of narrow rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, RATE, CUTS = 40, 3, 0.3, 32


@dataclass
class BoostedTrees:
    """trees: per inner node (feature, cut), and the leaves' values; node k has children 2k+1 and 2k+2."""

    constant: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.constant)
        for feature, cut, leaf in self.trees:
            total += leaf[_leaves(rows, feature, cut)]
        return 1 / (1 + np.exp(-total))


def _leaves(rows: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    node = np.zeros(len(rows), int)
    for _ in range(depth):
        node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
    return node - (2**depth - 1)


def boost(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit trees to the logistic loss, each by its slope and curvature, with cuts at quantiles."""
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, CUTS))) for f in range(rows.shape[1])]
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    total = np.full(len(rows), model.constant)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        inner = 2**DEPTH - 1
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(rows), int)
        for k in range(inner):
            own = node == k
            best = 1e-6
            g, h, x = slope[own], curve[own], rows[own]
            for f, values in enumerate(cuts):
                for value in values[:-1]:
                    right = x[:, f] > value
                    gr, hr = g[right].sum(), h[right].sum()
                    gain = gr**2 / (hr + 1) + (g.sum() - gr) ** 2 / (h.sum() - hr + 1) - g.sum() ** 2 / (h.sum() + 1)
                    if gain > best:
                        best, feature[k], cut[k] = gain, f, value
            node[own] = 2 * k + 1 + (x[:, feature[k]] > cut[k])
        at = node - inner
        leaf = RATE * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + 1)
        total += leaf[at]
        model.trees.append((feature, cut, leaf))
    return model
