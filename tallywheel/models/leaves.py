"""Bitmask-based leaf lookup for ensembles of shallow trees, which is much faster than traversing each tree."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tree's leaves must fit in one 64-bit mask.
MAX_INDEXED_DEPTH = 6

# Rows per lookup chunk, small enough to keep their bitmasks in the CPU cache.
ROWS_PER_LOOKUP = 64


@dataclass(frozen=True, eq=False)
class LeafIndex:
    """Bitmasks of each tree's unreachable leaves (``ruled_out``), per feature and bucket between thresholds (``cuts``).

    A value above a split's threshold makes the leaves of its left subtree unreachable, and a row ends at the leftmost
    leaf that none of its features masks out. ``outputs`` holds each leaf's weighted contribution to the prediction.
    """

    cuts: dict[int, np.ndarray]
    ruled_out: dict[int, np.ndarray]
    outputs: np.ndarray

    @classmethod
    def of(cls, nodes_df: DataFrame, weights: Sequence[float]) -> LeafIndex:
        """Build the index from the saved nodes of a boosted ensemble with at most 127 nodes per tree."""
        split_exprs = ["split.featureIndex", "get(split.leftCategoriesOrThreshold, 0)"]
        node_rows = nodes_df.selectExpr(
            "treeID", "id", "prediction", "leftChild", "rightChild", *split_exprs
        ).collect()
        nodes_by_id = {
            (tree_id, node_id): fields for tree_id, node_id, *fields in node_rows
        }
        outputs = np.zeros((len(weights), 2**MAX_INDEXED_DEPTH))
        splits = defaultdict(list)

        def index_leaves(tree_id: int, node_id: int, first_leaf: int) -> int:
            prediction, left, right, feature, threshold = nodes_by_id[tree_id, node_id]
            if left < 0:
                outputs[tree_id, first_leaf] = weights[tree_id] * prediction
                return first_leaf + 1
            first_right_leaf = index_leaves(tree_id, left, first_leaf)
            splits[feature].append(
                (threshold, tree_id, np.uint64(2**first_right_leaf - 2**first_leaf))
            )
            return index_leaves(tree_id, right, first_right_leaf)

        for tree_id in range(len(weights)):
            index_leaves(tree_id, 0, 0)

        thresholds, unreachable_masks = {}, {}
        for feature, feature_splits in splits.items():
            values, tree_ids, left_masks = map(np.array, zip(*feature_splits))
            thresholds[feature], threshold_indices = np.unique(
                values, return_inverse=True
            )
            incremental_masks = np.zeros(
                (len(thresholds[feature]) + 1, len(weights)), np.uint64
            )
            np.bitwise_or.at(
                incremental_masks, (threshold_indices + 1, tree_ids), left_masks
            )
            unreachable_masks[feature] = np.bitwise_or.accumulate(incremental_masks)
        return cls(thresholds, unreachable_masks, outputs)

    def prediction(self, features: Column) -> Column:
        """Return the ensemble prediction for a feature array column, summing the reached leaf of each tree."""

        def predict(batch: pa.Array) -> pa.Array:
            rows = batch.flatten().to_numpy().reshape(len(batch), -1)
            chunks = np.split(rows, range(ROWS_PER_LOOKUP, len(rows), ROWS_PER_LOOKUP))
            return pa.array(
                np.concatenate([self._sum_leaves(chunk) for chunk in chunks])
            )

        return F.arrow_udf(predict, "double")(features)

    def _sum_leaves(self, rows: np.ndarray) -> np.ndarray:
        num_trees, num_leaves = self.outputs.shape
        masks = np.zeros((len(rows), num_trees), np.uint64)
        for feature, thresholds in self.cuts.items():
            masks |= self.ruled_out[feature][thresholds.searchsorted(rows[:, feature])]
        lowest_clear_bit = np.frexp(~masks & (masks + 1))[1] - 1
        return self.outputs.take(
            np.arange(num_trees) * num_leaves + lowest_clear_bit
        ).sum(axis=1)
