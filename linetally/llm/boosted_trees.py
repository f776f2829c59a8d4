"""Gradient-boosted trees for two classes, fitted on histograms.

Each column is cut into bins at quantiles. A tree's split is the bin border with the
largest gain, found in the sums of gradients and curvatures per node and bin. Trees
are complete and stored level by level in arrays, so that scoring walks all rows
through all trees at once: the children of node i are 2i + 1 and 2i + 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 40
DEPTH = 3
RATE = 0.3
BINS = 64
# Added to a node's curvature, so that few rows cannot give it a large value.
SHRINKAGE = 1.0


@dataclass(frozen=True)
class Model:
    """``columns`` and ``borders`` per tree and inner node, ``values`` per tree and leaf."""

    base: float
    columns: np.ndarray
    borders: np.ndarray
    values: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        trees, inner = self.columns.shape
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            right = x[row, self.columns[tree, node]] > self.borders[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.values[tree, node - inner].sum(axis=1)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE,
        bins: int = BINS, shrinkage: float = SHRINKAGE) -> Model:
    """Fit the rows of ``x`` to their classes ``y``, 0 or 1.

    Without rows every score is 0.5; with one class only, all are near that class.
    """
    rows, width = x.shape
    inner = (1 << depth) - 1
    columns = np.zeros((trees, inner), np.int64)
    borders = np.full((trees, inner), np.inf, np.float32)  # where no split helps, all go left
    values = np.zeros((trees, inner + 1))
    share = (y.sum() + 0.5) / (rows + 1)
    base = float(np.log(share / (1 - share)))
    if not rows:
        return Model(base, columns, borders, values)
    cuts = [np.unique(np.quantile(c, np.arange(1, bins) / bins, method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(q, c) for q, c in zip(cuts, x.T)], axis=1)
    cells = binned + np.arange(width) * bins
    raw = np.full(rows, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        gradient, curvature = y - chance, chance * (1 - chance)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            sums = [np.bincount(at, np.repeat(w, width), nodes * width * bins)
                    .reshape(nodes, width, bins) for w in (gradient, curvature)]
            (g, h), (all_g, all_h) = ([a.cumsum(axis=2) for a in sums],
                                      [a.sum(axis=2, keepdims=True) for a in sums])
            gain = (g * g / (h + shrinkage) + (all_g - g) ** 2 / (all_h - h + shrinkage)
                    - all_g ** 2 / (all_h + shrinkage)).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = np.flatnonzero(gain[np.arange(nodes), best] > 1e-9)
            for i in split:
                column, cut = divmod(int(best[i]), bins)
                if cut < len(cuts[column]):  # the last bin has no upper border
                    columns[tree, first + i], borders[tree, first + i] = column, cuts[column][cut]
            node = 2 * node + 1 + (x[np.arange(rows), columns[tree, node]] > borders[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, curvature))
        values[tree] = rate * g / (h + shrinkage)
        raw += values[tree, leaf]
    return Model(base, columns, borders, values)
