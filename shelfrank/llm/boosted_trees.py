"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``min_leaf`` is the minimum samples per leaf, ``min_gain`` the minimum loss reduction to split."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    regularization: float = 2.0
    min_leaf: int = 3
    min_gain: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its value for the split feature exceeds the threshold. Unsplit
    nodes have an infinite threshold. Leaf values and ``base`` are log-odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorised over samples and trees, level by level."""
        tree_ids = np.arange(len(self.features))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Minimise the logistic loss by Newton boosting. With no training samples, every prediction is 0.5."""
    edges = _compute_bin_edges(samples, params.bins)
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    num_internal = 2**params.depth - 1
    ensemble = TreeEnsemble(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal), np.intp),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
    )
    log_odds = np.full(len(labels), ensemble.base)
    sample_ids = np.arange(len(labels))
    for tree in range(params.trees):
        probabilities = sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_ids = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            features, split_bins = _find_best_splits(
                binned, node_ids, num_nodes, residuals, hessians, params
            )
            ensemble.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            ensemble.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            node_ids = 2 * node_ids + (
                binned[features[node_ids], sample_ids] > split_bins[node_ids]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_ids, values, num_internal + 1)
            for values in (residuals, hessians)
        )
        ensemble.leaves[tree] = (
            params.learning_rate
            * residual_sums
            / (hessian_sums + params.regularization)
        )
        log_odds += ensemble.leaves[tree, node_ids]
    return ensemble


def _compute_bin_edges(samples: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each feature's upper bin edges, at midpoints between adjacent values. The last edge is infinite.

    Half of the edges are quantile-based. The rest are evenly spaced so that gaps between clusters get an edge.
    """
    edges = np.full((samples.shape[1], num_bins), np.inf)
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    for feature_edges, values in zip(edges, samples.T):
        distinct = np.unique(values)
        if len(distinct) > 1:
            candidates = np.concatenate(
                [
                    np.quantile(values, fractions),
                    distinct[0] + fractions * np.ptp(distinct),
                ]
            )
            upper_idx = np.unique(
                np.searchsorted(distinct, candidates, "right").clip(
                    1, len(distinct) - 1
                )
            )
            feature_edges[: len(upper_idx)] = (
                distinct[upper_idx - 1] + distinct[upper_idx]
            ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    histogram_indices = node_ids * params.bins + binned

    def compute_child_sums(values: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(len(binned), num_nodes, params.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left, left[:, :, -1:] - left]).reshape(2, num_nodes, -1)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + params.regularization) / 2

    residual_sums, hessian_sums, counts = map(
        compute_child_sums, (residuals, hessians, None)
    )
    gains = score_leaf(residual_sums, hessian_sums).sum(axis=0) - score_leaf(
        residual_sums.sum(axis=0), hessian_sums.sum(axis=0)
    )
    gains[counts.min(axis=0) < params.min_leaf] = -np.inf
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(
        gains.max(axis=1) >= params.min_gain, split_bins, params.bins - 1
    )
