"""Gradient-boosted trees trained on a bounded dataset. The model is small enough to ship to each task for scoring."""

from dataclasses import dataclass

import numpy as np

# Number of histogram bins. Features are non-negative integers, clipped to LEVELS - 1.
LEVELS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order. A row goes right if its feature exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 80,
        depth: int = 4,
        lr: float = 0.3,
    ) -> "BoostedTrees":
        """Minimise the logistic loss with one regularised Newton step per tree, scaled by the learning rate ``lr``."""
        rows, margins, trees = np.minimum(rows, LEVELS - 1), np.zeros(len(rows)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(rows), np.int64)
            features = []
            thresholds = []
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    rows, nodes, 2**level, residuals, hessians
                )
                nodes = 2 * nodes + (
                    rows[np.arange(len(rows)), feature[nodes]] > threshold[nodes]
                )
                features.append(feature)
                thresholds.append(threshold)
            leaves = (
                lr
                * np.bincount(nodes, residuals, 2**depth)
                / (np.bincount(nodes, hessians, 2**depth) + 1)
            )
            margins += leaves[nodes]
            trees.append((np.concatenate(features), np.concatenate(thresholds), leaves))
        return cls(*map(np.stack, zip(*trees)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of each row."""
        rows = np.minimum(rows, LEVELS - 1)
        trees = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - num_splits].sum(axis=1)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve, fitted on held-out rows, that converts margins to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, num_iterations: int = 25
    ) -> "Calibration":
        # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
        positives = labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        weights = np.zeros(2)
        for _ in range(num_iterations):
            probs = sigmoid(inputs @ weights)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return cls(*weights)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _find_best_splits(
    rows: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and threshold for each node of one tree level, using histograms."""
    num_features = rows.shape[1]
    bin_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * LEVELS + rows
    ).ravel()

    def sum_left_and_right(values: np.ndarray) -> np.ndarray:
        histograms = np.bincount(
            bin_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * LEVELS,
        )
        left = histograms.reshape(num_nodes, num_features, LEVELS).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    gains = (
        sum_left_and_right(residuals) ** 2 / (sum_left_and_right(hessians) + 1)
    ).sum(axis=0)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), LEVELS)
