"""Gradient-boosted trees on binned features, stored as flat arrays.

Every tree is complete, so the children of node `n` are `2n + 1` and `2n + 2`. Traversal is
vectorized over all rows and trees, with one step per tree level.
"""

from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one row per tree of split features, thresholds and leaf values."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, learning_rate: float
) -> BoostedTrees:
    """Fit trees to labels in [0, 1], minimizing logistic loss with one Newton step per tree."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((n_trees, 2**depth - 1), np.int64)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros((n_trees, 2**depth))
    if len(rows):
        edges = _bin_edges(rows)
        bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
        logits = np.full(len(rows), bias)
        for tree in range(n_trees):
            predicted = _sigmoid(logits)
            gradients, hessians = predicted - labels, predicted * (1 - predicted)
            features[tree], split_bins, leaf_ids = _grow_tree(
                bins, gradients, hessians, depth
            )
            thresholds[tree] = edges[features[tree], split_bins]
            gradient, hessian = (
                np.bincount(leaf_ids, weights, 2**depth)
                for weights in (gradients, hessians)
            )
            leaves[tree] = -learning_rate * gradient / (hessian + _L2_PENALTY)
            logits += leaves[tree, leaf_ids]
    return BoostedTrees(bias, features, thresholds, leaves)


def _bin_edges(rows: np.ndarray) -> np.ndarray:
    """Return the upper bin edges per feature. The last is infinite, so a split there is a no-op.

    Half of the edges are quantiles. The others are evenly spaced to cover wide gaps in the data.
    """
    fractions = np.linspace(0, 1, _N_BINS // 2, endpoint=False)
    uniform_edges = rows.min(axis=0) + fractions[1:, None] * np.ptp(rows, axis=0)
    last_edge = np.full((1, rows.shape[1]), np.inf)
    return np.sort(
        np.concatenate(
            [np.quantile(rows, fractions, axis=0), uniform_edges, last_edge]
        ).T
    )


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree, returning each split's feature and last left bin, and each row's leaf."""
    n_rows = bins.shape[1]
    nodes, features, split_bins = np.zeros(n_rows, np.int64), [], []
    for level in range(depth):
        gradient, hessian = (
            _cumulative_histograms(bins, nodes, 2**level, weights)
            for weights in (gradients, hessians)
        )
        right_gradient = gradient[..., -1:] - gradient
        right_hessian = hessian[..., -1:] - hessian
        gain = gradient**2 / (hessian + _L2_PENALTY)
        gain += right_gradient**2 / (right_hessian + _L2_PENALTY)
        feature = gain.max(axis=2).argmax(axis=1)
        split_gains = gain[np.arange(2**level), feature]
        # Empty bins cause ties between adjacent splits; pick the middle one for the widest margin.
        n_best = (split_gains == split_gains.max(axis=1, keepdims=True)).cumsum(axis=1)
        split_bin = (2 * n_best > n_best[:, -1:]).argmax(axis=1)
        features.append(feature)
        split_bins.append(split_bin)
        nodes = 2 * nodes + (bins[feature[nodes], np.arange(n_rows)] > split_bin[nodes])
    return np.concatenate(features), np.concatenate(split_bins), nodes


def _cumulative_histograms(
    bins: np.ndarray, nodes: np.ndarray, n_nodes: int, weights: np.ndarray
) -> np.ndarray:
    """Return cumulative weighted histograms, indexed by node, feature and bin."""
    offsets = nodes * _N_BINS
    histograms = [
        np.bincount(offsets + bin_ids, weights, n_nodes * _N_BINS) for bin_ids in bins
    ]
    return (
        np.stack(histograms)
        .reshape(len(bins), n_nodes, _N_BINS)
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
