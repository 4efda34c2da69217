"""Data quality checks for duplicate keys, duplicate rows, sort order and invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.functions.numeric import floor_double, sum_or_zero
from tallywheel.operators.frames import (
    explode_rows,
    unpivot_finite_values,
    join_null_safe,
    nullify_non_finite,
)
from tallywheel.operators.ordering import with_running_totals
from tallywheel.operators.profiling import fill_missing_column_rows
from tallywheel.session import materialize_as_table

# ``check_order`` merges 2**16 adjacent runs per pass, so four passes cover all 64-bit sequence numbers.
RUN_BITS = 16
RUN_MERGES = 4


def audit_key(rows: DataFrame, key_col: str) -> DataFrame:
    """Return one row with counts of null, distinct and duplicate keys, and of the extra rows the duplicates add."""
    has_key = F.col(key_col).isNotNull()
    key_count = F.col("count")
    return (
        rows.groupBy(key_col)
        .count()
        .agg(
            F.lit(key_col).alias("key_column"),
            sum_or_zero(key_count).alias("row_count"),
            sum_or_zero(F.when(~has_key, key_count)).alias("null_keys"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (key_count > 1)).alias("repeated_keys"),
            sum_or_zero(F.when(has_key, key_count - 1)).alias("surplus_rows"),
        )
    )


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return one row with the count and fraction of exact duplicates. Non-finite numbers are treated as null."""
    row_counts = (
        nullify_non_finite(rows)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
    )
    totals = row_counts.agg(
        sum_or_zero("_copies").alias("row_count"),
        sum_or_zero(F.col("_copies") - 1).alias("duplicate_rows"),
    )
    return totals.withColumn(
        "duplicate_share", F.try_divide("duplicate_rows", "row_count")
    )


def find_duplicates_with_new_id(
    rows: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return each id that duplicates a lower id on ``key_cols``, with its ``occurrence`` (from 2) and ``first_id``.

    An aggregation first finds the few groups that have more than one id; only their rows are then ranked.
    """
    groups = rows.groupBy(*key_cols).agg(
        F.min(id_col).alias("first_id"), F.max(id_col).alias("_last_id")
    )
    duplicate_keys = materialize_as_table(
        groups.filter(F.col("first_id") < F.col("_last_id")).drop("_last_id")
    )
    duplicates = join_null_safe(
        rows.select(*key_cols, id_col), duplicate_keys, key_cols
    ).filter(F.col(id_col) > F.col("first_id"))
    ranked = with_running_totals(
        duplicates.distinct().withColumn("ids", F.lit(1)), key_cols, [id_col], ["ids"]
    )
    return ranked.select(
        *key_cols, id_col, (F.col("running_ids") + 1).alias("occurrence"), "first_id"
    )


def check_order(rows: DataFrame, sequence_col: str, value_col: str) -> DataFrame:
    """Return one row counting how often ``value_col`` decreases between consecutive sequence numbers.

    Nulls and duplicates are skipped. Each run of rows is reduced to its first value, last value and number of
    decreases. Adjacent runs are merged in a few passes with bounded group sizes, regardless of sequence number skew.
    """
    runs = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(F.col(sequence_col).cast("long").alias("run"))
        .agg(F.min(value_col).alias("first"))
        .withColumns(
            {"last": F.col("first"), "checked_rows": F.lit(1), "descents": F.lit(0)}
        )
        # Flip the sign bit so the unsigned shifts below preserve order and eventually reduce every run key to zero.
        .withColumn("bits", F.col("run").bitwiseXOR(F.lit(-(2**63))))
    )
    for _ in range(RUN_MERGES):
        is_decrease = F.col("first") < F.lag("last").over(
            Window.partitionBy("bits").orderBy("run")
        )
        runs = (
            runs.withColumn("bits", F.shiftrightunsigned("bits", RUN_BITS))
            .withColumn("descends", is_decrease)
            .groupBy("bits")
            .agg(
                F.min_by("first", "run").alias("first"),
                F.max_by("last", "run").alias("last"),
                F.sum("checked_rows").alias("checked_rows"),
                (F.sum("descents") + F.count_if("descends")).alias("descents"),
            )
            .withColumn("run", F.col("bits"))
        )
    totals = runs.agg(
        sum_or_zero("checked_rows").alias("checked_rows"),
        sum_or_zero("descents").alias("descents"),
    )
    return totals.withColumn("is_sorted", F.col("descents") == 0)


def check_series(numbered_df: DataFrame, time_col: str, count_col: str) -> DataFrame:
    """Check a series for time order along ``row_no``, unique timestamps and non-negative counts, one row per check."""
    totals = numbered_df.agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct(time_col)).alias("unique_hours"),
        F.count_if(F.col(count_col) < 0).alias("non_negative"),
    ).withColumn(
        "sorted",
        check_order(numbered_df, "row_no", time_col).select("descents").scalar(),
    )
    checks = (
        {
            "check_name": F.lit(name),
            "row_count": F.col("row_count"),
            "violations": F.col(name),
        }
        for name in ("sorted", "unique_hours", "non_negative")
    )
    return totals.select(explode_rows(checks)).withColumn(
        "passed", F.col("violations") == 0
    )


def check_binary_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each column's distinct values and count the rows that are not 0 or 1, including nulls.

    Rows are grouped by value first, so ``collect_list`` sees each value only once.
    """
    value_counts = (
        rows.unpivot([], list(columns), "column_name", "code")
        .groupBy("column_name", "code")
        .count()
    )
    is_valid = F.coalesce(F.col("code").isin(0, 1), F.lit(False))
    stats = value_counts.groupBy("column_name").agg(
        F.sort_array(F.collect_list("code")).alias("values_seen"),
        F.sum(F.when(~is_valid, F.col("count"))).alias("invalid_rows"),
    )
    return fill_missing_column_rows(stats, columns).select(
        "column_name",
        F.coalesce("values_seen", F.array()).alias("values_seen"),
        F.coalesce("invalid_rows", F.lit(0)).alias("invalid_rows"),
        F.col("invalid_rows").isNull().alias("passed"),
    )


def check_one_hot_encoding(rows: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Return one row counting the rows whose flags sum to less than, exactly and more than 1. Null counts as 0."""
    total = sum(F.coalesce(F.col(flag).cast("long"), F.lit(0)) for flag in flag_cols)
    counts = rows.agg(
        F.count("*").alias("row_count"),
        F.count_if(total < 1).alias("below_one"),
        F.count_if(total == 1).alias("exactly_one"),
        F.count_if(total > 1).alias("above_one"),
    )
    return counts.withColumn("passed", F.col("exactly_one") == F.col("row_count"))


def check_continuous_columns(
    rows: DataFrame, columns: Sequence[str], listed: Sequence[str] = ()
) -> DataFrame:
    """Count negative rows and distinct finite values per column; also list values for integer columns in ``listed``."""
    value = F.col("value")
    is_listed = F.col("column_name").isin(*listed)
    value_counts = (
        unpivot_finite_values(rows, columns).groupBy("column_name", "value").count()
    )
    integer_bins = value_counts.groupBy(
        "column_name", floor_double(value).alias("floor")
    ).agg(
        F.sum(F.when(value < 0, F.col("count"))).alias("negative_rows"),
        F.count("*").alias("distinct_values"),
    )
    stats = integer_bins.groupBy("column_name").agg(
        F.sum("negative_rows").alias("negative_rows"),
        F.sum("distinct_values").alias("distinct_values"),
        F.count("*").alias("distinct_floored"),
        F.sort_array(
            F.collect_list(F.when(is_listed, F.col("floor").try_cast("int")))
        ).alias("values_seen"),
    )
    filled = fill_missing_column_rows(stats, columns).fillna(0)
    return filled.withColumn(
        "values_seen", F.when(is_listed, F.coalesce("values_seen", F.array()))
    )
