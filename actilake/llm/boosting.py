"""Gradient-boosted trees on a few numbers, fitted in memory and applied as a Spark expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Tree = float | tuple[int, float, "Tree", "Tree"]  # a leaf, or feature, threshold, below and from it on


def _grow(x: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int, least: int) -> Tree:
    """Tree that lowers the logistic loss most: Newton steps in its leaves."""
    leaf = float(slope.sum() / (weight.sum() + 1))
    best = (slope.sum() ** 2 / (weight.sum() + 1) + 1e-6, None, None)
    for f in range(x.shape[1] if depth else 0):
        order = np.argsort(x[:, f], kind="stable")
        value, s, w = x[order, f], np.cumsum(slope[order])[:-1], np.cumsum(weight[order])[:-1]
        gain = s**2 / (w + 1) + (slope.sum() - s) ** 2 / (weight.sum() - w + 1)
        n = np.arange(1, len(x))
        gain[(np.diff(value) <= 0) | (n < least) | (len(x) - n < least)] = -1
        if len(gain) and gain.max() > best[0]:
            at = int(gain.argmax())
            best = (gain[at], f, float((value[at] + value[at + 1]) / 2))
    _, f, cut = best
    if f is None:
        return leaf
    below = x[:, f] < cut
    return f, cut, _grow(x[below], slope[below], weight[below], depth - 1, least), _grow(x[~below], slope[~below], weight[~below], depth - 1, least)


def _apply(tree: Tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, cut, below, above = tree
    return np.where(x[:, f] < cut, _apply(below, x), _apply(above, x))


def _expression(tree: Tree, x: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    f, cut, below, above = tree
    return F.when(F.get(x, F.lit(f)) < cut, _expression(below, x)).otherwise(_expression(above, x))


@dataclass
class BoostedTrees:
    """Trees whose sum is the log-odds of the positive class, and the sum from which a row is selected."""

    base: float
    trees: list[Tree]
    threshold: float

    @classmethod
    def fit(cls, x: np.ndarray, positive: np.ndarray, weight: np.ndarray | None = None, trees: int = 20, depth: int = 3, rate: float = 0.3,
            precision: float = 0.98) -> BoostedTrees:
        """Fit on three quarters of the rows; the rest sets the threshold to the lowest with this precision.

        A row's weight is the number of rows it stands for when the threshold is set.
        With fewer than ten examples of either class nothing is ever selected.
        """
        held = np.random.default_rng(3).random(len(x)) < 0.25
        if min((positive & ~held).sum(), (~positive & ~held).sum()) < 10:
            return cls(0.0, [], np.inf)
        train, y = x[~held], positive[~held]
        model = cls(float(np.log(y.mean() / (1 - y.mean()))), [], np.inf)
        sums = np.full(len(train), model.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-sums))
            tree = _grow(train, (y - p) * rate, p * (1 - p), depth, 5)
            model.trees.append(tree)
            sums += _apply(tree, train)
        scores = model.predict(x[held])
        order = np.argsort(-scores, kind="stable")
        many = (np.ones(len(x)) if weight is None else weight)[held][order]
        right = np.cumsum(positive[held][order] * many) / np.cumsum(many)
        last = np.append(np.diff(scores[order]) < 0, True)
        good = np.flatnonzero(last & (right >= precision))
        if len(good):
            model.threshold = float(scores[order[good[-1]]]) - 1e-9
        return model

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((_apply(tree, x) for tree in self.trees), np.zeros(len(x)))

    def score(self, x: Column) -> Column:
        """The log-odds as an expression over an array column."""
        total = F.lit(self.base)
        for tree in self.trees:
            total = total + _expression(tree, x)
        return total
