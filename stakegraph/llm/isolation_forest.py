"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are scored as anomalies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees stored in heap order, one tree per row of each array.

    For each leaf, ``path_lengths`` holds the depth at which its path narrowed to at most one training sample, or
    else the full depth plus the expected remaining depth. Values are normalized by the average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        trees: int = 200,
        max_samples: int = 256,
        depth: int = 8,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on an independent subsample of ``points``, whose features must be between 0 and 1.

        Split thresholds are sampled uniformly within the node's bounds rather than the observed range of its
        points. This lets a forest trained only on normal points isolate values it has never seen.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        fitted_trees = [
            _build_tree(
                points[rng.choice(len(points), sample_size, replace=False)], depth, rng
            )
            for _ in range(trees)
        ]
        features, thresholds, path_lengths = map(np.stack, zip(*fitted_trees))
        return cls(
            features,
            thresholds,
            path_lengths / max(_average_path_length(np.array(sample_size)), 1),
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. A shorter mean path length gives a higher score."""
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.zeros(len(points), np.int64)
            for _ in range(len(thresholds).bit_length()):
                nodes = (
                    2 * nodes + 1 + (points[rows, features[nodes]] >= thresholds[nodes])
                )
            total_path_length += path_lengths[nodes - len(thresholds)]
        return 2 ** (-total_path_length / len(self.cuts))


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one tree level by level, splitting all nodes of a level in one vectorized step."""
    lower, upper = np.zeros((1, points.shape[1])), np.ones((1, points.shape[1]))
    point_nodes, node_sizes, n_splits = (
        np.zeros(len(points), np.int64),
        np.array([len(points)]),
        np.zeros(1),
    )
    features, thresholds = [], []
    for level in range(depth):
        nodes = np.arange(2**level)
        feature = rng.integers(points.shape[1], size=len(nodes))
        threshold = rng.uniform(lower[nodes, feature], upper[nodes, feature])
        features.append(feature)
        thresholds.append(threshold)
        lower, upper, n_splits = (
            np.repeat(values, 2, axis=0)
            for values in (lower, upper, n_splits + (node_sizes > 1))
        )
        upper[2 * nodes, feature] = lower[2 * nodes + 1, feature] = threshold
        point_nodes = 2 * point_nodes + (
            points[np.arange(len(points)), feature[point_nodes]]
            >= threshold[point_nodes]
        )
        node_sizes = np.bincount(point_nodes, minlength=2 * len(nodes))
    return (
        np.concatenate(features),
        np.concatenate(thresholds),
        n_splits + _average_path_length(node_sizes),
    )


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    n_others = np.maximum(n_samples - 1, 1)
    return np.where(
        n_samples > 2,
        2 * (np.log(n_others) + np.euler_gamma - n_others / (n_others + 1)),
        n_samples == 2,
    )
