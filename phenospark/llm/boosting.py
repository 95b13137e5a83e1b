"""Gradient-boosted trees on binned features, flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A row goes right where its feature is above the node's threshold; an inner
    node that was not split has an infinite threshold, which sends all rows left.
    """

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    leaf: np.ndarray  # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees stepped through at once."""
        trees, inner = self.feature.shape if self.feature.size else (0, 0)
        total = np.full(len(rows), self.base)
        if trees:
            each, at = np.arange(trees), np.zeros((len(rows), trees), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                value = np.take_along_axis(rows, self.feature[each, at], axis=1)
                at = 2 * at + 1 + (value > self.threshold[each, at])
            total += self.leaf[each, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 5
) -> Trees:
    """Fit by second-order boosting of the logistic loss; each node's split comes from histograms of its rows.

    With no rows, or one label only, every score is the smoothed share of label 1.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(base, np.empty((0, inner), np.int64), np.empty((0, inner)), np.empty((0, leaves)))
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], side="left") for j in range(width)], axis=1)
    cells = binned + bins * np.arange(width)
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            index = ((at - first)[:, None] * (width * bins) + cells).ravel()
            shape, size = (nodes, width, bins), nodes * width * bins
            g, h, c = (
                np.bincount(index, w, size).reshape(shape).cumsum(axis=2)
                for w in (np.repeat(slope, width), np.repeat(curve, width), None)
            )
            gain = g**2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
            gain[(c < least) | (c[..., -1:] - c < least)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for k in range(nodes):
                j, b = divmod(int(best[k]), bins)
                if gain[k, j, b] > 1e-6:
                    out.feature[t, first + k], out.threshold[t, first + k] = j, edges[j][b]
            value = rows[np.arange(n), out.feature[t, at]]
            at = 2 * at + 1 + (value > out.threshold[t, at])
        at -= inner
        out.leaf[t] = rate * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + 1)
        total += out.leaf[t, at]
    return out
