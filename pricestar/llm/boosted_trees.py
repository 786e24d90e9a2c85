"""Histogram gradient-boosted trees for a binary target, evaluated as flat arrays.

Features are cut into quantile bins once; every split then comes from histograms of
gradients.  A fitted model is four arrays with one row per tree, and a batch of rows walks
down all trees together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete binary trees: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        total = np.full(len(inputs), self.start)
        rows = np.arange(len(inputs))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(inputs), np.int64)
            for _ in range(int(inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (inputs[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(inputs: np.ndarray, target: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        ridge: float = 2.0) -> Trees:
    """Boosted trees for 0/1 targets; without rows every probability is one half."""
    rows, features = inputs.shape
    inner = 2 ** depth - 1
    mean = (target.sum() + 0.5) / (rows + 1)
    start = float(np.log(mean / (1 - mean)))
    model = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)))
    if not rows:
        return model
    cuts = [np.unique(np.quantile(inputs[:, f], np.linspace(0, 1, BINS + 1)[1:-1]))
            for f in range(features)]
    binned = np.stack([np.searchsorted(c, inputs[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    total = np.full(rows, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = target - chance, chance * (1 - chance)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            slots = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
            sums = [np.bincount(slots.ravel(), np.repeat(w, features), width * features * BINS)
                    .reshape(width, features, BINS).cumsum(axis=2) for w in (slope, bend)]
            (left, left_bend), (all_, all_bend) = sums, [s[:, :, -1:] for s in sums]
            gain = (left ** 2 / (left_bend + ridge) + (all_ - left) ** 2 / (all_bend - left_bend + ridge)
                    - all_ ** 2 / (all_bend + ridge)).reshape(width, -1)
            best = gain.argmax(axis=1)
            for k in np.flatnonzero(gain[np.arange(width), best] > 1e-6):
                feature, cut = divmod(int(best[k]), BINS)
                if cut < len(cuts[feature]):
                    model.feature[tree, first + k] = feature
                    model.threshold[tree, first + k] = cuts[feature][cut]
            node = 2 * node + 1 + (inputs[np.arange(rows), model.feature[tree, node]]
                                   > model.threshold[tree, node])
        place = node - inner
        sums = [np.bincount(place, w, inner + 1) for w in (slope, bend)]
        model.leaf[tree] = rate * sums[0] / (sums[1] + ridge)
        total += model.leaf[tree][place]
    return model
