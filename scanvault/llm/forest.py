"""A small random forest for two classes, fitted in memory and applied inside tasks."""

from __future__ import annotations

import numpy as np


class Forest:
    """Decision trees on bootstrap samples, each split chosen among a random part of the features.

    ``x`` is a bounded table of numbers (a row per example) and ``y`` holds 0 or 1.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            pick = rng.integers(0, len(y), len(y))
            nodes: list[tuple[int, float, int, int, float]] = []
            self._grow(x[pick], y[pick], depth, rng, nodes)
            self.trees.append([np.array(column) for column in zip(*nodes)])

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator, nodes: list) -> int:
        here, share = len(nodes), float(y.mean())
        nodes.append((0, np.inf, here, here, share))
        if depth == 0 or share in (0.0, 1.0) or len(y) < 4:
            return here
        best = (np.inf, 0, 0.0)
        for feature in rng.choice(x.shape[1], max(1, round(x.shape[1] ** 0.5)), replace=False):
            order = np.argsort(x[:, feature], kind="stable")
            value, ones = x[order, feature], np.cumsum(y[order])
            cut = np.flatnonzero(value[1:] > value[:-1])
            if not len(cut):
                continue
            left, right = cut + 1, len(y) - cut - 1
            a, b = ones[cut] / left, (ones[-1] - ones[cut]) / right
            impurity = left * a * (1 - a) + right * b * (1 - b)
            at = int(np.argmin(impurity))
            best = min(best, (float(impurity[at]), int(feature), float(value[cut[at]] + value[cut[at] + 1]) / 2))
        if best[0] < np.inf:
            low = x[:, best[1]] <= best[2]
            if 0 < low.sum() < len(low):
                left = self._grow(x[low], y[low], depth - 1, rng, nodes)
                right = self._grow(x[~low], y[~low], depth - 1, rng, nodes)
                nodes[here] = (best[1], best[2], left, right, share)
        return here

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The mean share of class 1 in the leaves that each row falls into."""
        total = np.zeros(len(x))
        for feature, cut, left, right, share in self.trees:
            at = np.zeros(len(x), dtype=np.int64)
            while True:
                to = np.where(x[np.arange(len(x)), feature[at]] <= cut[at], left[at], right[at])
                if (to == at).all():
                    break
                at = to
            total += share[at]
        return total / len(self.trees)
