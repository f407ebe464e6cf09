"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate than normal points."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays with one row per tree. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``.

    A leaf above the last level has an infinite split threshold, so points fall through to its leftmost descendant.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    mean_path: float

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own random sample of up to ``max_samples`` rows of ``points``."""
        rng = np.random.default_rng(seed)
        n_samples = min(max_samples, len(points))
        max_depth = math.ceil(math.log2(max(n_samples, 2)))
        shape = n_trees, 2 ** (max_depth + 1)
        features = np.zeros(shape, np.intp)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(n_trees):
            stack = [(1, 0, points[rng.permutation(len(points))[:n_samples]])]
            while stack:
                node, depth, samples = stack.pop()
                splittable_features = np.flatnonzero(
                    (samples != samples[:1]).any(axis=0)
                )
                if depth == max_depth or not len(splittable_features):
                    path_lengths[tree, node << (max_depth - depth)] = (
                        depth + _average_path_length(len(samples))
                    )
                    continue
                features[tree, node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                values = samples[:, features[tree, node]]
                thresholds[tree, node] = rng.uniform(values.min(), values.max())
                right_mask = values > thresholds[tree, node]
                stack += [
                    (2 * node, depth + 1, samples[~right_mask]),
                    (2 * node + 1, depth + 1, samples[right_mask]),
                ]
        return cls(features, thresholds, path_lengths, _average_path_length(n_samples))

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score between 0 and 1 for each point; about 0.5 or less is normal.

        A forest fitted on fewer than two points always returns 0.5.
        """
        if not self.mean_path:
            return np.full(len(points), 0.5)
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(len(thresholds).bit_length() - 2):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes]
        return 2 ** (-total_path_length / len(self.cuts) / self.mean_path)


def _average_path_length(n_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))
