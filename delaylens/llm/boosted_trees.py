"""Gradient-boosted trees on a small matrix, with monotonic constraints, flattened into node arrays for scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class FlatTrees:
    """Complete binary trees of one depth as arrays of shape (trees, nodes). A row goes right where
    ``x[feature] > threshold``; the leaves follow the inner nodes in ``value``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: float, weight: float, low: float, high: float) -> float:
    return float(np.clip(-gradient / (weight + 1.0), low, high))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], rounds: int = 60, depth: int = 4, rate: float = 0.2) -> FlatTrees:
    """Fit trees for the labels ``y`` (0 or 1) with logistic loss.

    ``monotone`` has -1, 0 or 1 for each column: the score never rises (-1) or never falls (1) as the column
    grows. Splits that break this are passed over, and both sides of a constrained split keep to their side of its middle,
    so deeper splits cannot break it either. With one class only, or no rows, the score is constant.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        return FlatTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)], 1)
    score = np.full(len(y), base)
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = chance - y, chance * (1 - chance)
        feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for k in range(inner):
            here, (low, high) = np.flatnonzero(node == k), bounds[k]
            split = _best_split(binned[here], gradient[here], weight[here], monotone, low, high)
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            right = np.zeros(len(here), bool)
            if split:
                column, cut, left_value, right_value = split
                feature[k], threshold[k] = column, edges[column][cut]
                right = binned[here, column] > cut
                middle = (left_value + right_value) / 2
                if monotone[column] > 0:
                    bounds[2 * k + 1], bounds[2 * k + 2] = (low, middle), (middle, high)
                elif monotone[column] < 0:
                    bounds[2 * k + 1], bounds[2 * k + 2] = (middle, high), (low, middle)
            node[here] = 2 * k + 1 + right
        for leaf in range(inner + 1):
            here = node == inner + leaf
            value[leaf] = rate * _leaf(gradient[here].sum(), weight[here].sum(), *bounds[inner + leaf])
        score += value[node - inner]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return FlatTrees(base, np.array(features), np.array(thresholds), np.array(values))


def _best_split(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, monotone: list[int], low: float, high: float):
    """``(column, last bin on the left, left value, right value)`` of the split with the largest gain, or None."""
    best, most = None, 1e-6
    total_g, total_w = gradient.sum(), weight.sum()
    gain = lambda g, w, v: -(g * v + 0.5 * (w + 1.0) * v * v)
    whole = gain(total_g, total_w, np.clip(-total_g / (total_w + 1.0), low, high))
    for column, direction in enumerate(monotone):
        g = np.cumsum(np.bincount(binned[:, column], gradient, BINS + 1))[:-1]
        w = np.cumsum(np.bincount(binned[:, column], weight, BINS + 1))[:-1]
        left, right = np.clip(-g / (w + 1.0), low, high), np.clip((g - total_g) / (total_w - w + 1.0), low, high)
        gains = gain(g, w, left) + gain(total_g - g, total_w - w, right) - whole
        gains[((right - left) * direction < 0) | (w < 1e-3) | (total_w - w < 1e-3)] = -1
        cut = int(gains.argmax())
        if gains[cut] > most:
            best, most = (column, cut, float(left[cut]), float(right[cut])), gains[cut]
    return best
