"""Small gradient-boosted trees for yes-or-no questions on a few thousand rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

TREES = 60
DEPTH = 3
RATE = 0.2
BINS = 16
LEAST_ROWS = 8


@dataclass
class _Tree:
    """Split k sends a row to 2k+1 if its value is at most the cut, else to 2k+2; the last level holds the gains."""

    columns: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            at = 2 * at + 1 + (rows[np.arange(len(rows)), self.columns[at]] > self.cuts[at])
        return self.gains[at - len(self.columns)]


@dataclass
class BoostedTrees:
    bias: float = 0.0
    trees: list[_Tree] = field(default_factory=list)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.bias - sum((t.margin(rows) for t in self.trees), np.zeros(len(rows)))))


def fit_trees(rows: np.ndarray, yes: np.ndarray) -> BoostedTrees:
    """Boost trees of fixed depth on the log loss; cuts are taken from quantiles of each column."""
    share = np.clip(yes.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[:-1], method="lower")) for c in rows.T]
    binned = np.column_stack([np.searchsorted(k, c) for k, c in zip(cuts, rows.T)])
    margin = np.full(len(rows), model.bias)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        tree = _grow(binned, cuts, yes - p, p * (1 - p))
        model.trees.append(tree)
        margin += tree.margin(rows)
    return model


def _grow(binned: np.ndarray, cuts: list[np.ndarray], pull: np.ndarray, weight: np.ndarray) -> _Tree:
    splits = (1 << DEPTH) - 1
    tree = _Tree(np.zeros(splits, np.int64), np.full(splits, np.inf), np.zeros(1 << DEPTH))
    at = np.zeros(len(binned), np.int64)
    for node in range(splits):
        own = np.flatnonzero(at == node)
        best = 1e-6
        chosen = None
        for column, edges in enumerate(cuts if len(own) >= 2 * LEAST_ROWS else []):
            bins = binned[own, column]
            g, h, n = (np.bincount(bins, w, len(edges) + 1).cumsum() for w in (pull[own], weight[own], None))
            left, right = g[:-1] ** 2 / (h[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
            gain = left + right - g[-1] ** 2 / (h[-1] + 1)
            gain[(n[:-1] < LEAST_ROWS) | (n[-1] - n[:-1] < LEAST_ROWS)] = 0
            if len(gain) and gain.max() > best:
                best, chosen = gain.max(), (column, int(gain.argmax()))
        right = np.zeros(len(own), bool)
        if chosen:
            tree.columns[node], tree.cuts[node] = chosen[0], cuts[chosen[0]][chosen[1]]
            right = binned[own, chosen[0]] > chosen[1]
        at[own] = 2 * node + 1 + right
    leaf = at - splits
    tree.gains = RATE * np.bincount(leaf, pull, 1 << DEPTH) / (np.bincount(leaf, weight, 1 << DEPTH) + 1)
    return tree
