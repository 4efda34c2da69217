"""Global row numbers and running totals without a single-partition sort.

The table is range-partitioned and sorted. Each row's result is its partition-local result plus the totals of the
preceding partitions. Spark samples the data to choose range boundaries, so the partitions are materialized first:
the offsets and the rows they are added to must use the same boundaries, even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.session import materialize, materialize_as_table

BLOCK = "_block"
# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
INDEX_MASK = (1 << 33) - 1

Order = Sequence[Column | str]


def with_position(
    df: DataFrame,
    order_by: Order,
    output_col: str = "row_no",
    series: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, globally or within each series.

    Rows that tie on ``order_by`` share a partition, so add a tie-breaker if the sort key is heavily skewed. Each
    series is sorted in a single task, which is fine for hourly series because the date range bounds their length.
    To number arbitrarily large groups, take the running total of a column of ones instead.
    """
    if series:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*series).orderBy(*order_by))
            .cast("long"),
        )

    local_index = F.monotonically_increasing_id().bitwiseAND(INDEX_MASK)
    partitioned = materialize_as_table(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, local_index)
    )
    # Only one count per partition is collected to the driver.
    sizes = dict(partitioned.groupBy(BLOCK).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return partitioned.withColumn(
        output_col, F.col(output_col) + F.get(offset_array, F.col(BLOCK))
    ).drop(BLOCK)


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and group total ``total_<name>`` for each of ``sum_cols``.

    Groups can span partitions, so they may be arbitrarily large. ``order_by`` must be unique within a group.
    """
    partitioned = materialize(_range_partition(df, [*by, *order_by]))

    group_window = Window.partitionBy(*by).orderBy(BLOCK)
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend an offset row to each partition of a group, holding the sums of the preceding partitions.
    offset_rows = (
        partitioned.groupBy(*by, BLOCK)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *by,
            BLOCK,
            F.lit(True).alias("_is_opener"),
            *(
                F.coalesce(F.sum(name).over(preceding_partitions), F.lit(0)).alias(name)
                for name in sum_cols
            ),
            *(
                F.sum(name).over(all_partitions).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )

    partition_window = Window.partitionBy(*by, BLOCK).orderBy(
        F.asc_nulls_last("_is_opener"), *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
    totals = {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    summed = partitioned.unionByName(offset_rows, allowMissingColumns=True).withColumns(
        {**running, **totals}
    )
    return summed.filter(F.col("_is_opener").isNull()).drop(BLOCK, "_is_opener")


def with_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a 1-based rank column ``place`` to a report and sort by it."""
    return (
        with_position(df, order_by, "place")
        .withColumn("place", F.col("place").cast("int"))
        .orderBy("place")
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())
