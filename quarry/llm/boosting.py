"""Gradient boosted decision trees for small feature tables, scored in array batches."""

from __future__ import annotations

import numpy as np

from quarry.llm.learning import sigmoid


class BoostedTrees:
    """Boosted log-loss trees of a fixed depth; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, depth: int = 3, trees: int = 40, rate: float = 0.3, least: int = 10):
        self.depth, self.trees, self.rate, self.least = depth, trees, rate, least
        self.feature = np.zeros((trees, 2 ** depth - 1), np.int64)
        self.limit = np.full((trees, 2 ** depth - 1), np.inf)
        self.value = np.zeros((trees, 2 ** depth))
        self.start = 0.0

    def _best_split(self, x: np.ndarray, pull: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
        best = (1e-6, 0, np.inf)
        whole = pull.sum() ** 2 / (curve.sum() + 1.0)
        for f in range(x.shape[1]):
            order = np.argsort(x[:, f], kind="stable")
            v, g, h = x[order, f], np.cumsum(pull[order]), np.cumsum(curve[order])
            cut = np.flatnonzero(v[1:] > v[:-1])
            cut = cut[(cut + 1 >= self.least) & (len(v) - cut - 1 >= self.least)]
            if len(cut):
                gain = g[cut] ** 2 / (h[cut] + 1.0) + (g[-1] - g[cut]) ** 2 / (h[-1] - h[cut] + 1.0) - whole
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (float(gain[k]), f, float((v[cut[k]] + v[cut[k] + 1]) / 2))
        return best[1:]

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(len(y), self.start)
        for t in range(self.trees):
            p = sigmoid(margin)
            pull, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for inner in range(2 ** self.depth - 1):
                rows = node == inner
                if rows.sum() >= 2 * self.least:
                    self.feature[t, inner], self.limit[t, inner] = self._best_split(x[rows], pull[rows], curve[rows])
                right = x[:, self.feature[t, inner]] > self.limit[t, inner]
                node[rows] = 2 * inner + 1 + right[rows]
            leaf = node - (2 ** self.depth - 1)
            self.value[t] = self.rate * (np.bincount(leaf, pull, 2 ** self.depth)
                                         / (np.bincount(leaf, curve, 2 ** self.depth) + 1.0))
            margin += self.value[t][leaf]
        return self

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        margin, every = np.full(len(x), self.start), np.arange(len(x))
        for t in range(self.trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[every, self.feature[t][node]] > self.limit[t][node])
            margin += self.value[t][node - (2 ** self.depth - 1)]
        return sigmoid(margin)
