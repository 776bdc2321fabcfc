"""Correlations of value pairs held as arrays, with a weight for each pair.

A pair of weight w counts as w equal pairs, so a bootstrap sample needs no copies of its
rows. Equal values share the mean of their positions.
"""

from __future__ import annotations

import numpy as np

NAN = float("nan")


class Side:
    """One side of the pairs: its values, and for each its place among the distinct ones."""

    def __init__(self, values: np.ndarray):
        self.values = values
        distinct, self.place = np.unique(values, return_inverse=True)
        self.size = len(distinct)

    def ranks(self, weights: np.ndarray | None = None) -> tuple[np.ndarray, bool]:
        """The mean rank of every value, and whether pairs of weight above 0 differ in value."""
        counts = np.bincount(self.place, weights, self.size)
        ranks = np.cumsum(counts) - (counts - 1) / 2
        return ranks[self.place], np.count_nonzero(counts) > 1


def pearson(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None) -> float:
    """Pearson's r of weighted pairs; NaN if it is undefined or a value is infinite."""
    if weights is not None:
        # An infinite value of weight 0 isn't part of the sample.
        x, y, weights = (values[weights > 0] for values in (x, y, weights))
    with np.errstate(all="ignore"):
        x, y = x - np.average(x, weights=weights), y - np.average(y, weights=weights)
        wx, wy = (x, y) if weights is None else (x * weights, y * weights)
        # Each root is taken alone, as the product of two small sums could vanish.
        return float(np.dot(wx, y) / np.sqrt(np.dot(wx, x)) / np.sqrt(np.dot(wy, y)))


class Pairs:
    """Pairs without missing values."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.signed, self.unsigned = (Side(x), Side(y)), (Side(np.abs(x)), Side(np.abs(y)))

    def metrics(self, weights: np.ndarray | None = None) -> list[float]:
        """Spearman's correlation of the values and of their sizes, then Pearson's of both.
        NaN for fewer than three pairs, and where one side has a single value."""
        if (len(self.signed[0].values) if weights is None else weights.sum()) < 3:
            return [NAN] * 4
        spearman, linear = [], []
        for x, y in (self.signed, self.unsigned):
            (rx, x_varies), (ry, y_varies) = x.ranks(weights), y.ranks(weights)
            defined = x_varies and y_varies
            spearman.append(pearson(rx, ry, weights) if defined else NAN)
            linear.append(pearson(x.values, y.values, weights) if defined else NAN)
        return spearman + linear
