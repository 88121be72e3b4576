"""Gradient-boosted trees for binary classification, with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from carrydesk.llm.optimise import minimise

BINS = 64
LEAF_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n has the children 2n and 2n + 1; the root is 1.

    A sample goes right at a node if its feature in `columns` exceeds the value in `thresholds`.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding."""
        quantiles = np.linspace(0, 1, BINS - 1)
        bin_edges = np.array(
            [np.quantile(np.unique(x), quantiles, method="lower") for x in features.T]
        )
        bins = np.array(
            [np.searchsorted(edges, x) for edges, x in zip(bin_edges, features.T)]
        )
        sample_indices = np.arange(len(labels))
        margins = np.zeros(len(labels))
        fitted_trees = []
        for _ in range(trees):
            probs = sigmoid(margins)
            derivatives = np.array([labels - probs, probs * (1 - probs)])
            columns, split_bins = np.zeros((2, 2**depth), np.intp)
            nodes = np.ones(len(labels), np.intp)
            for width in 2 ** np.arange(depth):
                level = slice(width, 2 * width)
                columns[level], split_bins[level] = _best_splits(
                    bins, nodes - width, width, derivatives
                )
                nodes = 2 * nodes + (
                    bins[columns[nodes], sample_indices] > split_bins[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes - 2**depth, d, 2**depth) for d in derivatives
            )
            leaves = learning_rate * residual_sum / (hessian_sum + LEAF_PENALTY)
            margins += leaves[nodes - 2**depth]
            fitted_trees.append((columns, bin_edges[columns, split_bins], leaves))
        return cls(*map(np.array, zip(*fitted_trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of each sample."""
        num_trees, num_leaves = self.leaves.shape
        tree_indices = np.arange(num_trees)
        nodes = np.ones((len(features), num_trees), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                features, self.columns[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_leaves].sum(axis=1)


@dataclass(frozen=True)
class PlattCalibrator:
    """Platt scaling: a linear map from margins to log odds calibrated for unseen samples."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> PlattCalibrator:
        """Fit on samples held out from tree training. Label smoothing keeps parameters finite."""
        num_positive = labels.sum()
        num_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ params
            cross_entropy = np.logaddexp(0, logits) - targets * logits
            return cross_entropy.sum(), (sigmoid(logits) - targets) @ inputs

        return cls(*minimise(loss, np.array([1.0, 0.0])))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability of each sample."""
        return sigmoid(self.slope * margins + self.intercept)


def find_threshold_for_precision(
    precision: float, probabilities: np.ndarray, labels: np.ndarray
) -> float:
    """Return the lowest threshold >= 0.5 such that predictions above it reach `precision`."""
    candidates = np.unique(
        np.append(probabilities[~labels & (probabilities > 0.5)], 0.5)
    )
    selections = (
        (threshold, labels[probabilities > threshold])
        for threshold in candidates.tolist()
    )
    return next(
        threshold
        for threshold, selected in selections
        if selected.sum() >= precision * len(selected)
    )


def _best_splits(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, derivatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of each node's highest-gain split."""
    histograms = [
        [np.bincount(nodes * BINS + b, d, num_nodes * BINS) for b in bins]
        for d in derivatives
    ]
    left = np.reshape(histograms, (2, len(bins), num_nodes, BINS)).cumsum(axis=3)
    left, right = left[..., :-1], left[..., -1:] - left[..., :-1]
    gains = sum(
        residual_sum**2 / (hessian_sum + LEAF_PENALTY)
        for residual_sum, hessian_sum in (left, right)
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), BINS - 1
    )
