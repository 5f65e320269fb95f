"""Histogram-based gradient-boosted trees for binary (0/1) classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from accountwatch.llm.learning import sigmoid


class BoostingConfig(NamedTuple):
    """Boosting hyperparameters. ``l2`` regularises leaf values, and a leaf needs ``min_leaf_rows`` training rows."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 256
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array, where node i has children 2i + 1 and 2i + 2.

    A sample goes right if its ``feature`` exceeds the threshold ``cut``. Unsplit nodes have an infinite threshold.
    """

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf_value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal, vectorised over rows and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.cut[tree, node])
            )
        return sigmoid(
            self.base + self.leaf_value[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no training rows, the model always predicts 0.5."""
    bin_edges = np.stack(
        [_quantile_bin_edges(column, config.bins) for column in features.T]
    )
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ]
    )
    base_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))

    num_leaves = 1 << config.depth
    shape = (config.trees, num_leaves - 1)
    model = BoostedTrees(
        base_log_odds,
        np.zeros(shape, np.intp),
        np.zeros(shape),
        np.zeros((config.trees, num_leaves)),
    )
    log_odds = np.full(len(labels), base_log_odds)
    row_indices = np.arange(len(labels))
    for tree in range(config.trees):
        probability = sigmoid(log_odds)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        node_indices = np.zeros(len(labels), np.intp)
        for num_nodes in (1 << level for level in range(config.depth)):
            feature, split_bin = _best_splits(
                binned, node_indices, num_nodes, gradient, hessian, config
            )
            model.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.cut[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node_indices = 2 * node_indices + (
                binned[feature[node_indices], row_indices] > split_bin[node_indices]
            )
        newton_step = np.bincount(node_indices, gradient, num_leaves) / (
            np.bincount(node_indices, hessian, num_leaves) + config.l2
        )
        model.leaf_value[tree] = -config.learning_rate * newton_step
        log_odds += model.leaf_value[tree, node_indices]
    return model


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent values. Unused bins have an infinite edge."""
    edges = np.full(num_bins, np.inf)
    distinct, counts = np.unique(values, return_counts=True)
    edge_indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
        )
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    edges[: len(edge_indices)] = (
        distinct[edge_indices] + distinct[edge_indices + 1]
    ) / 2
    return edges


def _best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-side bin for each node of a level. With no gain, all bins go left."""
    histogram_indices = node_indices * config.bins + binned

    def compute_child_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.stack(
            [
                np.bincount(indices, weights, num_nodes * config.bins)
                for indices in histogram_indices
            ]
        )
        left = histograms.reshape(len(binned), num_nodes, config.bins).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    def compute_leaf_gain(
        gradient_sum: np.ndarray, hessian_sum: np.ndarray
    ) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + config.l2)

    gradient_sums = compute_child_sums(gradient)
    hessian_sums = compute_child_sums(hessian)
    gain = sum(map(compute_leaf_gain, gradient_sums, hessian_sums)) - compute_leaf_gain(
        sum(gradient_sums), sum(hessian_sums)
    )
    gain[np.minimum(*compute_child_sums(None)) < config.min_leaf_rows] = 0
    gain_by_node = gain.transpose(1, 0, 2).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain_by_node.argmax(axis=1), config.bins)
    return feature, np.where(
        gain_by_node.max(axis=1) > 1e-9, split_bin, config.bins - 1
    )
