"""Column profiling: counts, percentiles, histograms and means. Non-finite numbers are treated as null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.functions.numeric import quoted
from tallywheel.operators.frames import (
    explode_rows,
    unpivot_finite_values,
    alias_columns,
    nullify_non_finite,
)
from tallywheel.operators.ordering import with_running_totals
from tallywheel.session import materialize

QUARTILES = (25, 50, 75)
TAIL_PERCENTS = (10, 25, 50, 75, 90, 95, 99)

# Values within this many bin widths below an edge snap to it, so rounding errors cannot put them in the lower bin.
EDGE_TOLERANCE = 1e-9
# A distinct-count sketch keeps 2**14 hashes: it is exact up to that many values, with 0.8% standard error beyond.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def fill_missing_column_rows(
    stats: DataFrame, columns: Sequence[str], join_key: str = "column_name"
) -> DataFrame:
    """Ensure each column has a row in a per-column result, filling with nulls for columns that had no values."""
    names = stats.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias(join_key)
    )
    return names.join(stats, join_key, "left")


def column_summary(rows: DataFrame) -> DataFrame:
    """Return the position, data type and null count of every column in one pass."""
    counts = nullify_non_finite(rows).agg(
        F.count("*").alias("row_count"),
        F.array(*(F.count(quoted(name)) for name in rows.columns)).alias("filled"),
    )
    names, types = (F.lit(list(part)) for part in zip(*rows.dtypes))
    return counts.select(
        "row_count", F.posexplode("filled").alias("index", "value_count")
    ).select(
        F.get(names, "index").alias("column_name"),
        (F.col("index") + 1).alias("column_no"),
        F.get(types, "index").alias("data_type"),
        "row_count",
        (F.col("row_count") - F.col("value_count")).alias("null_count"),
        "value_count",
    )


def describe(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = QUARTILES
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact percentiles per column.

    Spark's exact ``percentile`` collects all distinct values of a column in one task. To avoid that, values are
    counted and ranked across the cluster, and each percentile is linearly interpolated between adjacent ranks.
    """
    numeric_df = nullify_non_finite(
        rows.select(*(F.col(quoted(name)).cast("double") for name in columns))
    )
    value, frequency = F.col("value"), F.col("size")
    value_counts = (
        numeric_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("value").alias("size"), F.count_if(value.isNull()).alias("nulls"))
        .withColumn("mass", value * frequency)
    )
    ranked = with_running_totals(
        value_counts, ["column_name"], ["value"], ["size", "mass"]
    )

    mean = F.try_divide("total_mass", "total_size")
    count = F.sum(frequency)
    sum_of_squares = F.when(
        F.min(value) < F.max(value), F.sum(frequency * (value - mean) ** 2)
    ).otherwise(0.0)
    stats = ranked.groupBy("column_name").agg(
        count.alias("value_count"),
        F.sum("nulls").alias("null_count"),
        F.max(mean).alias("mean"),
        F.when(count > 1, F.sqrt(sum_of_squares / (count - 1))).alias("std"),
        F.min(value).alias("min_value"),
        *(
            _interpolate_percentile(percentile).alias(f"p{percentile}")
            for percentile in percentiles
        ),
        F.max(value).alias("max_value"),
    )
    return fill_missing_column_rows(stats, columns).fillna(
        0, ["value_count", "null_count"]
    )


def _interpolate_percentile(percentile: int) -> Column:
    rank = f"{percentile} * (total_size - 1) / 100D"
    lower, upper = (
        f"min(value) FILTER (WHERE running_size > {round_fn}({rank}))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def histogram(
    rows: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    count_filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute an equal-width histogram from each column's min to its max, including empty bins.

    ``count_filters`` maps output count columns to row predicates; by default ``row_count`` counts all rows. Bins
    include their lower edge, and the last bin also its upper edge. A constant column gets a centred range of width 1.
    """
    count_filters = count_filters or {"row_count": F.lit(True)}
    values = unpivot_finite_values(
        rows.withColumns(dict(count_filters)), columns, keep=list(count_filters)
    )
    min_value = F.min("value")
    max_value = F.max("value")
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = materialize(
        values.groupBy("column_name").agg(
            (min_value - margin).alias("low"), (max_value + margin).alias("high")
        )
    )

    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    width = (high - low) / num_bins
    unclamped_bin = (
        F.floor(F.try_divide(F.col("value") - low, width) + EDGE_TOLERANCE) + 1
    )
    # The broadcast side has one row per profiled column.
    counts = (
        values.join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name",
            F.least(unclamped_bin, F.lit(num_bins)).cast("int").alias("bin_no"),
        )
        .agg(*(F.count_if(name).alias(name) for name in count_filters))
    )
    edges = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    ).select(
        "column_name",
        "bin_no",
        (low + (bin_no - 1) * width).alias("lower_edge"),
        F.when(bin_no == num_bins, high)
        .otherwise(low + bin_no * width)
        .alias("upper_edge"),
    )
    return edges.join(counts, ["column_name", "bin_no"], "left").fillna(
        0, list(count_filters)
    )


def group_means(
    rows: DataFrame, by: Sequence[Column | str], value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, the mean of ``value_col`` as ``mean_count``, and any extra aggregates per group."""
    return rows.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.avg(value_col).alias("mean_count"),
        *alias_columns(extra_aggs),
    )


def means_by_flag(
    rows: DataFrame,
    by: str,
    value_col: str,
    flag_col: str,
    false_alias: str,
    true_alias: str,
) -> DataFrame:
    """Compute the mean of ``value_col`` per group, pivoted on a boolean flag. A flag value with no rows gives null."""
    means = rows.groupBy(by).pivot(flag_col, [False, True]).agg(F.avg(value_col))
    return means.toDF(by, false_alias, true_alias)


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Compute exact non-null and distinct counts for every column in one scan."""
    cleaned = nullify_non_finite(rows)
    return _aggregate_per_column(
        cleaned,
        "distinct_values",
        {name: F.count_distinct(quoted(name)) for name in rows.columns},
    )


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Approximate ``distinct_counts`` without shuffling raw values. The estimate depends only on the set of values."""

    def estimate(column: Column) -> Column:
        sketch = F.theta_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS
        )
        return F.theta_sketch_estimate(sketch)

    estimates = {name: estimate(F.col(quoted(name))) for name in rows.columns}
    return _aggregate_per_column(
        nullify_non_finite(rows), "distinct_estimate", estimates
    )


def _aggregate_per_column(
    rows: DataFrame, output_col: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    return rows.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "value_count": F.count(quoted(name)),
                output_col: aggregate,
            }
            for name, aggregate in aggregates.items()
        )
    )


def estimate_percentiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles with a fixed-size mergeable sketch, returning a row per non-empty column and percentile."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    by_column = unpivot_finite_values(rows, columns).groupBy("column_name")
    return (
        by_column.agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "column_name",
            F.get(F.lit(list(percentiles)), "index").alias("percent"),
            "value_count",
            "estimate",
        )
    )
