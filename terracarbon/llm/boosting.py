"""Gradient-boosted trees on binned features, and isotonic calibration, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Full trees of one depth: level by level, a feature and a threshold per node, then a value per leaf."""

    start: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves

    def raw(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Second-order boosting of the logistic loss; splits are searched over quantile bins."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    n, width = x.shape
    inner = 2**depth - 1
    edges = [np.unique(np.quantile(c[c != 0] if (c != 0).any() else c, np.linspace(0, 1, bins - 1))) for c in x.T]
    # The zero that most texts have in a sparse feature gets a bin of its own.
    edges = [np.unique(np.concatenate([[0.0], e]))[: bins - 1] for e in edges]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)
    raw = np.full(n, start)
    features, thresholds, leaves = (np.zeros((trees, k)) for k in (inner, inner, inner + 1))
    features = features.astype(np.int64)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = p - y, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            gains = np.full((many, width, bins), -np.inf)
            for f in range(width):
                at = (node - first) * bins + binned[:, f]
                g = np.bincount(at, slope, many * bins).reshape(many, bins).cumsum(axis=1)
                h = np.bincount(at, curve, many * bins).reshape(many, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gains[:, f, : len(edges[f])] = gain[:, : len(edges[f])]
            best = gains.reshape(many, -1).argmax(axis=1)
            for k in range(many):
                f, b = divmod(int(best[k]), bins)
                features[t, first + k], thresholds[t, first + k] = f, edges[f][min(b, len(edges[f]) - 1)]
            node = 2 * node + 1 + (x[np.arange(n), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        values = -np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1) * rate
        leaves[t] = values
        raw += values[leaf]
    return Trees(start, features, thresholds, leaves)


def fit_isotonic(raw: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step levels through (raw, y) by pooling neighbours that fall; read with ``np.interp``.

    Each pool also counts a twentieth of a row of either kind, which keeps
    the levels off 0 and 1 for small samples.
    """
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []  # sum of y, rows, sum of raw
    for r, v in zip(raw[order], y[order], strict=True):
        pools.append([float(v), 1.0, float(r)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    at = np.array([p[2] / p[1] for p in pools])
    level = np.array([(p[0] + 0.05) / (p[1] + 0.1) for p in pools])
    return at, np.maximum.accumulate(level)
