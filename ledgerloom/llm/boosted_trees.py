"""Histogram-based gradient boosting for binary classification, with trees stored as arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    `l2` regularises leaf values. `min_gain` is the gain a split must exceed, measured as twice the
    reduction in log loss.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 0.1


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row.

    Node n has children 2n + 1 and 2n + 2. Values above a node's threshold go to the right child.
    Nodes without a split have an infinite threshold.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Each level is vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.bias + self.leaf_value[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimising log loss with Newton steps. With no samples, it predicts 0.5."""
    num_leaves = 2**params.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        feature=np.zeros((params.trees, num_leaves - 1), np.intp),
        threshold=np.full((params.trees, num_leaves - 1), np.inf),
        leaf_value=np.zeros((params.trees, num_leaves)),
    )
    if not len(samples):
        return forest
    bin_edges = np.array(
        [_compute_bin_edges(values, params.bins) for values in samples.T]
    )
    binned = np.array(
        [
            edges.searchsorted(values)
            for edges, values in zip(bin_edges, samples.T, strict=True)
        ]
    )
    margin = np.full(len(samples), forest.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        probability = _sigmoid(margin)
        grad_hess = probability - labels, probability * (1 - probability)
        node = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(params.depth):
            feature, last_left_bin = _find_best_splits(
                binned, node, width, grad_hess, params
            )
            forest.feature[tree, width - 1 : 2 * width - 1] = feature
            forest.threshold[tree, width - 1 : 2 * width - 1] = bin_edges[
                feature, last_left_bin
            ]
            node = 2 * node + (
                binned[feature[node], sample_indices] > last_left_bin[node]
            )
        gradient, hessian = (
            np.bincount(node, weights, num_leaves) for weights in grad_hess
        )
        forest.leaf_value[tree] = (
            -params.learning_rate * gradient / (hessian + params.l2)
        )
        margin += forest.leaf_value[tree, node]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midway from each quantile to the next greater value, or infinity."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[distinct.searchsorted(quantiles, side="right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    grad_hess: tuple,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and its last left-child bin for each node in a level."""
    num_bins = params.bins
    node_offsets = node * params.bins
    histograms = np.array(
        [
            [
                np.bincount(node_offsets + bin_ids, weights, num_nodes * num_bins)
                for weights in grad_hess
            ]
            for bin_ids in binned
        ]
    )
    left = (
        histograms.reshape(len(binned), 2, num_nodes, num_bins)
        .cumsum(axis=3)
        .transpose(1, 2, 0, 3)
    )
    total = left[..., -1:]

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    gain = (score_leaf(left) + score_leaf(total - left) - score_leaf(total)).reshape(
        num_nodes, -1
    )
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), num_bins)
    return feature, np.where(
        gain.max(axis=1) > params.min_gain, last_left_bin, num_bins - 1
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
