"""Isolation forest for anomaly detection: anomalies take fewer random splits to isolate than normal points."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row, where node `n` has children `2n` and `2n + 1`.

    A point goes right if its feature value exceeds the threshold in `cuts`. `path_lengths` is read only at max depth.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_path: float

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, max_samples: int, seed: int
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = (num_trees, 2 ** (max_depth + 1))
        features = np.zeros(shape, np.int8)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(num_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, samples = stack.pop()
                candidates = (
                    np.flatnonzero(np.ptp(samples, axis=0))
                    if depth < max_depth and len(samples) > 1
                    else []
                )
                if not len(candidates):
                    path_lengths[tree, node << (max_depth - depth)] = (
                        depth + _average_path_length(len(samples))
                    )
                    continue
                feature = features[tree, node] = candidates[
                    rng.integers(len(candidates))
                ]
                thresholds[tree, node] = rng.uniform(
                    samples[:, feature].min(), samples[:, feature].max()
                )
                right_mask = samples[:, feature] > thresholds[tree, node]
                stack += [
                    (2 * node, depth + 1, samples[~right_mask]),
                    (2 * node + 1, depth + 1, samples[right_mask]),
                ]
        return cls(
            features, thresholds, path_lengths, _average_path_length(sample_size)
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. An average path length scores 0.5, and shorter paths score higher."""
        if not self.usual_path:
            return np.full(len(points), 0.5)
        trees = np.arange(len(self.cuts))[:, None]
        rows = np.arange(len(points))
        nodes = np.ones((len(trees), len(points)), np.int64)
        for _ in range(self.cuts.shape[1].bit_length() - 2):
            nodes = 2 * nodes + (
                points[rows, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
        return 2 ** (-self.path_lengths[trees, nodes].mean(0) / self.usual_path)


def _average_path_length(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n` points."""
    return (
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1, 0)
    )
