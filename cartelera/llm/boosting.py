"""Gradient-boosted trees for yes-or-no labels, with isotonic calibration, in numpy.

Features are cut into quantile bins; a tree is grown level by level from per-bin sums of the logistic
loss's gradients. Calibration pools neighbouring scores until the share of positives never falls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    trees: int = 80
    depth: int = 3
    rate: float = 0.15
    bins: int = 64
    least_rows: int = 5
    smoothing: float = 1.0
    edges: list[np.ndarray] = field(default_factory=list)
    grown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    start: float = 0.0
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned, share = self._binned(x), np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        raw = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-raw))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.grown.append(tree)
            raw += self._leaves(tree, binned)
        return self

    def _grow(self, binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature and bin of each inner node in level order, and the value of each leaf."""
        inner = (1 << self.depth) - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, self.bins + 1)
        node, columns = np.zeros(len(binned), np.int64), np.arange(binned.shape[1])
        gain_of = lambda g, h: g**2 / (h + self.smoothing)
        for level in range(self.depth):
            first, nodes = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * len(columns) + columns) * (self.bins + 1) + binned
            shape = (nodes, len(columns), self.bins + 1)
            sums = [np.bincount(at.ravel(), np.repeat(w, len(columns)), np.prod(shape)).reshape(shape).cumsum(axis=2) for w in (gradient, curvature, np.ones(len(node)))]
            g, h, n = sums
            gain = gain_of(g, h) + gain_of(g[..., -1:] - g, h[..., -1:] - h) - gain_of(g[..., -1:], h[..., -1:])
            gain[(n < self.least_rows) | (n[..., -1:] - n < self.least_rows)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            feature[first : first + nodes] = best // (self.bins + 1)
            cut[first : first + nodes] = np.where(useful, best % (self.bins + 1), self.bins + 1)
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (gradient, curvature))
        return feature, cut, self.rate * g / (h + self.smoothing)

    def _leaves(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(binned), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node])
        return value[node - len(feature)]

    def raw(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.start + sum((self._leaves(t, binned) for t in self.grown), np.zeros(len(x)))

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit the isotonic steps on rows that the trees have not seen."""
        score = self.raw(x)
        places, at = np.unique(score, return_inverse=True)
        blocks: list[list[float]] = []
        for place, n, hits in zip(places, np.bincount(at), np.bincount(at, y)):
            blocks.append([place, n, hits])
            while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
                _, n, hits = blocks.pop()
                blocks[-1][1] += n
                blocks[-1][2] += hits
        # One row of each label in every block keeps shares off 0 and 1.
        self.steps = np.array([b[0] for b in blocks]), np.array([(b[2] + y.mean()) / (b[1] + 1) for b in blocks])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a small share of the raw score keeps their order within a step."""
        raw = self.raw(x)
        places, shares = self.steps
        step = np.maximum.accumulate(shares)[np.maximum(np.searchsorted(places, raw, side="right") - 1, 0)]
        return np.clip(step + 1e-4 * (np.tanh(raw / 4) - 1), 0, 1)
