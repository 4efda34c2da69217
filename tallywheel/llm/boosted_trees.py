"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FlatTreeEnsemble:
    """Complete binary trees, one per array row, where node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability per row. Each tree level is vectorized across all rows and trees."""
        n_trees, n_internal_nodes = self.features.shape
        rows = np.arange(len(X))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(X), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (X[rows, self.features[trees, nodes]] > self.thresholds[trees, nodes])
            )
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )

    def to_json(self) -> dict:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_json(cls, data: dict) -> FlatTreeEnsemble:
        return cls(
            data["bias"],
            *(np.array(data[name]) for name in ("features", "thresholds", "leaves")),
        )


@dataclass(frozen=True)
class GradientBoostingClassifier:
    """Newton boosting with logistic loss. Split finding uses histograms with ``bins`` quantile bins per feature.

    Each tree samples a ``feature_share`` fraction of the features, with a minimum of ``depth``. When labelled data is
    scarce, this subsampling prevents overfitting to whichever feature happens to separate the classes first.
    """

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.1
    feature_share: float = 0.25
    bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0
    seed: int = 0

    def fit(self, X: np.ndarray, y: np.ndarray) -> FlatTreeEnsemble:
        """Fit the ensemble. With no rows it always predicts 0.5; with a single class, all predictions favour it."""
        bias = math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        shape = (self.trees, 2**self.depth - 1)
        model = FlatTreeEnsemble(
            bias,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros((self.trees, shape[1] + 1)),
        )
        if not len(y):
            return model

        bin_edges = np.array([self._borders(column) for column in X.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, X.T)])
        rows = np.arange(len(y))
        margins = np.full(len(y), bias)
        rng = np.random.default_rng(self.seed)
        for tree in range(self.trees):
            feature_subset = rng.permutation(len(binned))[
                : max(math.ceil(self.feature_share * len(binned)), self.depth)
            ]
            probabilities = _sigmoid(margins)
            gradients, hessians = probabilities - y, probabilities * (1 - probabilities)
            nodes = np.zeros(len(y), np.intp)
            for n_nodes in 2 ** np.arange(self.depth):
                best_indices, split_bins = self._best_splits(
                    binned[feature_subset], nodes, n_nodes, gradients, hessians
                )
                features = feature_subset[best_indices]
                model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
                model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
            gradient_sums, hessian_sums = (
                np.bincount(nodes, weights, 2**self.depth)
                for weights in (gradients, hessians)
            )
            model.leaves[tree] = (
                -self.learning_rate * gradient_sums / (hessian_sums + self.l2)
            )
            margins += model.leaves[tree, nodes]
        return model

    def _borders(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway between each quantile and the next larger value. The last edge is infinite."""
        values = np.append(np.sort(values).astype(np.float64), np.inf)
        quantiles = values[np.arange(1, self.bins) * (len(values) - 1) // self.bins]
        return np.append(
            (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2,
            np.inf,
        )

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level.

        If no split has a positive gain, all bins go to the left child.
        """
        flat_indices = nodes * self.bins + binned

        def compute_left_sums(weights: np.ndarray | None) -> np.ndarray:
            histograms = [
                np.bincount(row, weights, n_nodes * self.bins).reshape(
                    n_nodes, self.bins
                )
                for row in flat_indices
            ]
            return np.stack(histograms, axis=1).cumsum(axis=2)

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.l2)

        left = np.array(
            [
                compute_left_sums(gradients),
                compute_left_sums(hessians),
                compute_left_sums(None),
            ]
        )
        parent = left[..., -1:]
        right = parent - left
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(
            is_valid, score_node(left) + score_node(right) - score_node(parent), 0
        ).reshape(n_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 0, split_bins, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
