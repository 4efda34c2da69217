"""A mergeable quantile sketch for non-negative values, stored as a regular table.

Values are counted in buckets with geometrically growing boundaries (Masson, Rim and Lee, "DDSketch", 2019), so a
quantile's relative error is at most ``RELATIVE_ERROR``. Sketches merge by summing counts, so the result is independent
of order and partitioning. Each group needs about 115 rows per order of magnitude that its values span.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Low enough that the bucket's representative value underflows to exactly 0.0.
ZERO_BUCKET = -1_000_000


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of the group keys, ``bucket`` and ``count``. Null values are ignored."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(BUCKET_GROWTH_FACTOR))
    ).otherwise(ZERO_BUCKET)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine unioned batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per named probability.

    A quantile is the smallest value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = (
        2
        * F.pow(F.lit(BUCKET_GROWTH_FACTOR), F.col("bucket"))
        / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_exprs)
    )
