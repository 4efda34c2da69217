"""Chronological and stratified train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.operators.frames import replicate_rows
from tallywheel.session import materialize, materialize_as_table

SPLIT = "split"
TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = Fraction(4, 5)
COPIES = "copies"
SAMPLE_BUCKET_BITS = 12


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col(SPLIT) == split)


def with_chronological_split(
    numbered_df: DataFrame,
    series: Sequence[str] = (),
    train_fraction: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Assign the earliest ``train_fraction`` of each series by ``row_no``, rounded down, to the training split."""
    row_count = (
        F.count("*").over(Window.partitionBy(*series))
        if series
        else F.lit(numbered_df.count()).cast("long")
    )
    return numbered_df.withColumn(
        SPLIT, _assign_split(F.col("row_no"), row_count, train_fraction)
    )


def with_stratified_split(
    df: DataFrame, label_col: str, seed: int, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Randomly assign ``train_fraction`` of each class to training, to within one row. Unlabelled rows are dropped."""
    return expand_counted_rows(stratified_counts(df, label_col, seed, train_fraction))


def stratified_counts(
    df: DataFrame, label_col: str, seed: int, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Compute a stratified split, returning the number of ``copies`` of each distinct row in each split.

    Duplicate rows get a copy number, and the sampling key is a hash of the values, that number and the seed, so the
    split is independent of input order, partitioning and task retries. A histogram of each class's hashes locates
    the bucket containing the train/test boundary, and only the rows in that bucket are sorted.
    """
    columns = df.columns
    counts = materialize(
        df.dropna(subset=[label_col]).groupBy(*columns).agg(F.count("*").alias(COPIES))
    )
    hashed = replicate_rows(counts, COPIES, "_copy_no")
    hashed = hashed.withColumn("_draw", F.xxhash64(F.lit(seed), *columns, "_copy_no"))
    hashed = hashed.withColumn(
        "_bucket", F.shiftright("_draw", 64 - SAMPLE_BUCKET_BITS)
    )

    class_window = Window.partitionBy(label_col)
    buckets = hashed.groupBy(label_col, "_bucket").agg(F.count("*").alias("_count"))
    buckets = buckets.withColumn("_size", F.sum("_count").over(class_window))
    buckets = buckets.withColumn(
        "_before",
        F.sum("_count").over(class_window.orderBy("_bucket")) - F.col("_count"),
    )

    def get_split(rank_in_bucket: Column) -> Column:
        return _assign_split(
            F.col("_before") + rank_in_bucket, F.col("_size"), train_fraction
        )

    # Find each class's first bucket with a test row. Materialize the result so Spark knows it is small enough to broadcast.
    first_test_bucket = F.min(
        F.struct(F.col("_bucket").alias("_cut"), "_before", "_size")
    ).alias("cut")
    boundaries = (
        buckets.filter(get_split(F.col("_count")) == TEST)
        .groupBy(label_col)
        .agg(first_test_bucket)
        .select(label_col, "cut.*")
    )
    joined = hashed.join(materialize_as_table(boundaries), label_col, "left")

    is_boundary = F.col("_bucket").eqNullSafe(F.col("_cut"))
    split_by_bucket = F.when(F.col("_bucket") > F.col("_cut"), TEST).otherwise(TRAIN)
    split_by_rank = get_split(
        F.row_number().over(class_window.orderBy("_draw", *columns, "_copy_no"))
    )
    non_boundary_rows = joined.filter(~is_boundary).select(
        *columns, split_by_bucket.alias(SPLIT)
    )
    boundary_rows = joined.filter(is_boundary).select(
        *columns, split_by_rank.alias(SPLIT)
    )
    return materialize(
        non_boundary_rows.union(boundary_rows)
        .groupBy(*columns, SPLIT)
        .agg(F.count("*").alias(COPIES))
    )


def expand_counted_rows(counts: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times."""
    return replicate_rows(counts, COPIES, "_copy_no").drop("_copy_no")


def _assign_split(
    position: Column, row_count: Column, train_fraction: Fraction
) -> Column:
    return F.when(
        position * train_fraction.denominator <= row_count * train_fraction.numerator,
        TRAIN,
    ).otherwise(TEST)
