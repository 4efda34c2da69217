"""Bucketing of the feature space into grid cells, using a tree model's split thresholds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywheel.models.encoding import OneHot

MAX_CELLS_PER_KEY = 2**63 - 1


@dataclass(frozen=True)
class Grid:
    """A grid defined by the category labels seen in training and each numeric feature's ascending split thresholds.

    Rows in the same cell fall on the same side of every split, so they reach the same leaf of every tree.
    """

    cuts: dict[str, list[float]]
    one_hot: OneHot

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a cell. There is only one, unless the cell ID would overflow a bigint."""
        return list(dict.fromkeys(key for _, _, key, _ in self._axes()))

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add the ``keys`` columns that identify each row's cell."""
        bucket_cols = {
            name: f"_bucket_{name}"
            for name, thresholds in self.cuts.items()
            if thresholds
        }
        # Trees put a value equal to a threshold in the lower bucket, while Bucketizer puts it in the upper one.
        splits = [
            [
                -math.inf,
                *(math.nextafter(t, math.inf) for t in self.cuts[name]),
                math.inf,
            ]
            for name in bucket_cols
        ]
        if bucket_cols:
            bucketizer = Bucketizer(
                splitsArray=splits,
                inputCols=list(bucket_cols),
                outputCols=list(bucket_cols.values()),
            )
            df = bucketizer.setHandleInvalid("keep").transform(df)
        labels = F.lit(self.one_hot.labels)
        category_col = self.one_hot.column
        bucket_indices = {
            name: F.col(bucket_col).cast("long")
            for name, bucket_col in bucket_cols.items()
        }
        bucket_indices[category_col] = F.coalesce(
            F.array_position(labels, F.col(category_col)), F.lit(0)
        )

        key_exprs = dict.fromkeys(self.keys, F.lit(0).cast("long"))
        for name, _, key, stride in self._axes():
            key_exprs[key] += bucket_indices.get(name, 0) * stride
        return df.withColumns(key_exprs).drop(*bucket_cols.values())

    def with_inputs(self, cells_df: DataFrame) -> DataFrame:
        """Decode the ``keys`` columns and add the feature values of a representative point in each cell."""
        feature_exprs = {
            name: F.get(
                F.lit(values), F.expr(f"int({key} DIV {stride} % {len(values)})")
            )
            for name, values, key, stride in self._axes()
        }
        return cells_df.withColumns(feature_exprs)

    def _axes(self) -> Iterator[tuple[str, list, str, int]]:
        """Yield each feature's name, representative value per bucket, key column and stride within that key.

        Features with the most buckets get the smallest strides, so cells with nearby IDs follow similar tree paths.
        """
        axes = {
            name: [*thresholds, math.inf, math.nan]
            for name, thresholds in self.cuts.items()
        }
        axes[self.one_hot.column] = [None, *self.one_hot.labels]
        key_index, stride = 0, 1
        for name, values in sorted(axes.items(), key=lambda axis: -len(axis[1])):
            if stride * len(values) > MAX_CELLS_PER_KEY:
                key_index, stride = key_index + 1, 1
            yield name, values, f"_cell_{key_index}", stride
            stride *= len(values)
