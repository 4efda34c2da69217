"""Pearson correlations with pairwise deletion of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.functions.numeric import quoted, sum_or_zero
from tallywheel.operators.frames import nullify_non_finite
from tallywheel.session import materialize_as_table

# Each row's null pattern is encoded as a 64-bit bitmask, with one bit per column.
MAX_COLUMNS = 63


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each ordered column pair, or null if either is constant where both are present.

    Rows are grouped by null pattern, of which there are few, and aggregated in two passes: first means, then
    centered cross-products. This avoids catastrophic cancellation when values have large offsets. Each pair's
    moments are pooled across the patterns in which both columns are present.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"At most {MAX_COLUMNS} columns can be correlated at once.")
    pooled_df = _pool_moments(
        _pair_moments(_pattern_moments(df, columns), len(columns))
    )
    column_names = F.lit(list(columns))
    symmetric_pairs = F.expr(
        "inline(array_distinct(array(struct(a AS x, b AS y), struct(b AS x, a AS y))))"
    )
    return pooled_df.select("*", symmetric_pairs).select(
        F.get(column_names, "x").alias("column_a"),
        F.get(column_names, "y").alias("column_b"),
        "pair_count",
        "correlation",
    )


def _pattern_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and arrays of means, minima, maxima and centered cross-product sums per null pattern."""
    aliases = [f"x{index}" for index in range(len(columns))]

    def build_array_sql(template: str, column_names: Sequence[str] = aliases) -> str:
        return f"array({', '.join(template.format(x) for x in column_names)})"

    # An all-null row contributes to no pair, but ensures every pair appears in the output when the input is empty.
    null_row_df = df.sparkSession.sql(
        "SELECT " + ", ".join(f"double(NULL) AS {x}" for x in aliases)
    )
    numeric_df = nullify_non_finite(
        df.selectExpr(
            *(f"double({quoted(c)}) AS {x}" for c, x in zip(columns, aliases))
        )
    )
    null_mask_sql = " + ".join(
        f"if({x} IS NULL, {1 << bit}L, 0L)" for bit, x in enumerate(aliases)
    )
    values_df = numeric_df.unionByName(null_row_df).selectExpr(
        "*", f"{null_mask_sql} AS pattern"
    )

    agg_exprs = {
        "count": "count(*)",
        "mean": build_array_sql("avg({})"),
        "low": build_array_sql("min({})"),
        "high": build_array_sql("max({})"),
    }
    pattern_stats = materialize_as_table(
        values_df.groupBy("pattern").agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )
    )
    lower_triangle_sql = ", ".join(
        build_array_sql(f"sum({x} * {{}})", aliases[: index + 1])
        for index, x in enumerate(aliases)
    )
    cross_products = (
        values_df.join(pattern_stats, "pattern")
        .selectExpr(
            "pattern",
            *(f"{x} - mean[{index}] AS {x}" for index, x in enumerate(aliases)),
        )
        .groupBy("pattern")
        .agg(F.expr(f"array({lower_triangle_sql})").alias("product"))
    )
    return cross_products.join(pattern_stats, "pattern")


def _pair_moments(pattern_stats: DataFrame, num_columns: int) -> DataFrame:
    """Return one row per null pattern and column index pair ``b <= a``. Moments are null if either is missing."""
    moments = {
        "count": "count",
        **{
            f"{moment}_{side}": f"{moment}[{side}]"
            for moment in ("mean", "low", "high")
            for side in "ab"
        },
        **{f"product_{x}{y}": f"product[{x}][{y}]" for x, y in ("ab", "aa", "bb")},
    }
    both_present = "low[a] IS NOT NULL AND low[b] IS NOT NULL"
    return (
        pattern_stats.selectExpr("*", f"explode(sequence(0, {num_columns - 1})) AS a")
        .selectExpr("*", "explode(sequence(0, a)) AS b")
        .selectExpr(
            "a",
            "b",
            *(
                f"if({both_present}, {moment}, NULL) AS {name}"
                for name, moment in moments.items()
            ),
        )
    )


def _pool_moments(moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation by re-centering the per-pattern cross-products on the pair's pooled means."""
    count = F.col("count")
    pair_window = Window.partitionBy("a", "b")

    def center_mean(mean: Column) -> Column:
        return mean - F.sum(count * mean).over(pair_window) / F.sum(count).over(
            pair_window
        )

    centered_df = moments.withColumns(
        {
            "shift_a": center_mean(F.col("mean_a")),
            "shift_b": center_mean(F.col("mean_b")),
        }
    )
    sum_ab, sum_aa, sum_bb = (
        F.expr(f"sum(product_{x}{y} + count * shift_{x} * shift_{y})")
        for x, y in ("ab", "aa", "bb")
    )
    raw_corr = F.try_divide(sum_ab, F.sqrt(sum_aa) * F.sqrt(sum_bb))
    clipped_corr = F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    both_non_constant = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    correlation = F.when(
        both_non_constant, F.when(F.col("a") == F.col("b"), 1.0).otherwise(clipped_corr)
    )
    return centered_df.groupBy("a", "b").agg(
        sum_or_zero(count).alias("pair_count"), correlation.alias("correlation")
    )
