"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 50
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 128
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node `n` has children `2n + 1` and `2n + 2`.

    A sample goes to the right child if its `feature` exceeds `threshold`, which is infinite for nodes with no split.
    `leaves` holds each leaf's contribution to the log-odds, added to `bias`.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return _sigmoid(self.bias + self.leaves[trees, node - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a classifier to 0/1 labels using histogram-based Newton boosting with logistic loss.

    `constraints` gives each feature's monotonic constraint on the probability: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training samples, the model always predicts 0.5.
    """
    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds, trees = np.full(len(labels), bias), []
    for _ in range(settings.trees):
        predicted = _sigmoid(log_odds)
        feature, split_bin, leaf_values, leaf_idx = _grow_tree(
            binned,
            labels - predicted,
            predicted * (1 - predicted),
            np.array(constraints),
            settings,
        )
        log_odds += settings.learning_rate * leaf_values[leaf_idx]
        trees.append(
            (
                feature,
                bin_edges[feature, split_bin],
                settings.learning_rate * leaf_values,
            )
        )
    return Forest(bias, *map(np.array, zip(*trees, strict=True)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper bin edges: midpoints between adjacent distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= n_bins:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, n_bins - 1).astype(int)
        ]
    return np.pad(midpoints, (0, n_bins - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return its split features, split bins, leaf values and each sample's leaf index.

    Splits on a constrained feature must have monotonic child values, whose midpoint then bounds both subtrees.
    """
    n_bins = settings.bins
    sample_idx = np.arange(binned.shape[1])
    node, low, high = (
        np.zeros(len(sample_idx), np.intp),
        np.array([-np.inf]),
        np.array([np.inf]),
    )
    split_features, split_bins = [], []

    def compute_split_sums(values: np.ndarray) -> np.ndarray:
        """Sum `values` by side, node, feature and split. A feature's last split sends all samples left."""
        hist = np.array(
            [
                np.bincount(node * n_bins + column, values, len(low) * n_bins)
                for column in binned
            ],
            float,
        )
        left = hist.reshape(len(binned), len(low), n_bins).swapaxes(0, 1).cumsum(axis=2)
        return np.array([left, left[:, :, -1:] - left])

    for _ in range(settings.depth):
        residual_sum = compute_split_sums(residuals)
        hessian_sum = compute_split_sums(hessians) + settings.l2
        value = np.clip(
            residual_sum / hessian_sum, low[:, None, None], high[:, None, None]
        )
        gain = (2 * residual_sum * value - hessian_sum * value**2).sum(axis=0)
        gain[constraints[:, None] * (value[1] - value[0]) < 0] = -np.inf
        gain[:, :, -1] = (2 * residual_sum * value - hessian_sum * value**2)[
            0, :, :, -1
        ] + 1e-9
        feature, split_bin = np.divmod(
            gain.reshape(len(low), -1).argmax(axis=1), n_bins
        )

        child_values = value[:, np.arange(len(low)), feature, split_bin]
        mid = child_values.mean(axis=0)
        direction = np.where(split_bin == n_bins - 1, 0, constraints[feature])
        low = np.column_stack(
            [np.where(direction < 0, mid, low), np.where(direction > 0, mid, low)]
        ).ravel()
        high = np.column_stack(
            [np.where(direction > 0, mid, high), np.where(direction < 0, mid, high)]
        ).ravel()
        node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
        split_features.append(feature)
        split_bins.append(split_bin)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        child_values.T.ravel(),
        node,
    )
