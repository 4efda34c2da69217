"""Skew-resistant per-group operations that stay distributed when a hot key holds much of the table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_offset(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    length: Column,
    max_group_fraction: float = 1.0,
) -> DataFrame:
    """Add ``offset``: the cumulative sum of ``length`` over the preceding rows in each group.

    ``order_cols`` must start with a 64-bit hash. Its high bits split each group into evenly sized ranges, enough for
    a group holding ``max_group_fraction`` of the rows. Each task sorts only its own ranges and adds the totals of the
    preceding ones. The number of ranges does not affect the result.
    """
    range_bits = math.ceil(
        RANGES_PER_PARTITION * get_shuffle_partitions(df) * max_group_fraction
    ).bit_length()
    ranged_df = df.withColumn(
        "hash_range", F.shiftright(order_cols[0], 64 - range_bits)
    )

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    totals_df = ranged_df.groupBy(key, "hash_range").agg(F.sum(length).alias("total"))
    range_offset = sum_preceding(
        F.col("total"), Window.partitionBy(key).orderBy("hash_range")
    )
    joined_df = ranged_df.join(
        totals_df.select(key, "hash_range", range_offset.alias("offset")),
        [key, "hash_range"],
    )
    local_offset = sum_preceding(
        length, Window.partitionBy(key, "hash_range").orderBy(*order_cols)
    )
    return joined_df.withColumn("offset", F.col("offset") + local_offset).drop(
        "hash_range"
    )


def with_group_max(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` per ``key`` as ``output_col``. The key must not be null."""
    salted_df = _with_salt(df, value_col)
    partial_max_df = salted_df.groupBy(key, "salt").agg(
        F.max(value_col).alias(output_col)
    )
    group_max_df = partial_max_df.withColumn(
        output_col, F.max(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(group_max_df, [key, "salt"]).drop("salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table that has one row per key, salting the join key with a hash of ``spread_by``.

    Rows of ``lookup_df`` are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted_df = _with_salt(df, spread_by)
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df)))
    )
