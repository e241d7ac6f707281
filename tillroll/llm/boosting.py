"""Gradient-boosted trees on feature histograms, kept as arrays.

Trees are complete binary trees: the children of node n are 2n+1 and 2n+2, so a batch walks down with one
vectorised step per level.  Training takes a bounded sample on one machine; scoring runs in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature``, ``threshold`` and ``value`` have a row per tree and a column per node."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of ``x``."""
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
    least_weight: float = 2.0, shrink: float = 1.0,
) -> Trees:
    """Fit boosted trees to labels 0 and 1.

    Features are binned by quantiles once.  Each level of a tree sums gradients and weights per node and
    bin and takes the best cut; a node without a good one passes all rows to the left.  Without rows, or
    with one label only, the result is a constant close to the label's share.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    nodes = 2 ** (depth + 1) - 1
    model = Trees(
        float(np.log(share / (1 - share))), np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf),
        np.zeros((trees, nodes)), depth,
    )
    if not n or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    margin = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for f in range(width):
                key = (node - first) * bins + binned[f]
                g = np.bincount(key, slope, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(key, weight, count * bins).reshape(count, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + shrink) + (g_all - g) ** 2 / (h_all - h + shrink) - g_all**2 / (h_all + shrink)
                gain[(h < least_weight) | (h_all - h < least_weight)] = 0
                gain = gain[:, : len(edges[f])]
                cut = gain.argmax(axis=1) if gain.shape[1] else np.zeros(count, np.int64)
                for k in np.flatnonzero(gain[np.arange(count), cut] > best if gain.shape[1] else []):
                    best[k] = gain[k, cut[k]]
                    model.feature[t, first + k], model.threshold[t, first + k] = f, edges[f][cut[k]]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - (2**depth - 1)
        g, h = np.bincount(leaf, slope, 2**depth), np.bincount(leaf, weight, 2**depth)
        model.value[t, 2**depth - 1 :] = rate * g / (h + shrink)
        margin += model.value[t, node]
    return model


@dataclass
class Isotonic:
    """A non-decreasing step from scores to calibrated probabilities, joined by straight lines."""

    at: np.ndarray
    value: np.ndarray

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return np.interp(score, self.at, self.value)


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> Isotonic:
    """Isotonic regression of labels on scores by pooling neighbours that are out of order.

    Half a case of either label is added at the ends, so that no probability is exactly 0 or 1.
    """
    order = np.argsort(score, kind="stable")
    points = [(-np.inf, 0.5, 1.0), *zip(score[order], y[order].astype(float), np.ones(len(y))), (np.inf, 0.5, 1.0)]
    pools: list[list[float]] = []  # sum of labels, cases, first and last score
    for s, label, cases in points:
        s = float(np.clip(s, 0, 1))
        pools.append([label, cases, s, s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            label, cases, _, last = pools.pop()
            pools[-1][0] += label
            pools[-1][1] += cases
            pools[-1][3] = last
    at = np.array([x for p in pools for x in (p[2], p[3])])
    return Isotonic(at, np.repeat([p[0] / p[1] for p in pools], 2))
