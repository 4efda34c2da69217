"""Profiling and data quality checks for the survival study's raw passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.numeric import sum_or_zero
from tallywheel.operators import profiling, quality
from tallywheel.operators.correlation import correlation_matrix
from tallywheel.operators.frames import explode_rows, union_with_label
from tallywheel.operators.passengers import LABEL, clean, filter_labelled
from tallywheel.plans.datasets import passengers
from tallywheel.session import materialize
from tallywheel.sources.workspace import Workspace

CLASS_FLAGS = {"first": "first_class", "second": "second_class", "third": "third_class"}
MEASURES = ("age", "family_size", "fare")
HISTOGRAM_BINS = 20


def passenger_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every passenger column; also write the duplicate row rate and the correlations."""
    passengers_df = passengers(spark, input_dir)
    reports = {
        "columns": lambda: profiling.describe(passengers_df, passengers_df.columns),
        "duplicate_rows": quality.duplicate_rows(passengers_df),
        "correlations": lambda: correlation_matrix(
            passengers_df, passengers_df.columns
        ),
    }
    return (
        Workspace(spark, output_dir)
        .within("passenger_profile")
        .write_all(reports)["columns"]
    )


def clean_passenger_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the cleaned passenger data used for modelling."""
    cleaned_df = clean(passengers(spark, input_dir))
    return profiling.describe(cleaned_df, cleaned_df.columns)


def passenger_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of all passenger columns to find survival predictors and redundant features."""
    passengers_df = passengers(spark, input_dir)
    return correlation_matrix(passengers_df, passengers_df.columns)


def binary_column_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that the passenger flags and the label contain only 0 and 1."""
    return quality.check_binary_columns(
        passengers(spark, input_dir), ["sex", LABEL, *CLASS_FLAGS.values()]
    )


def class_flag_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that every passenger belongs to exactly one ticket class."""
    return quality.check_one_hot_encoding(
        passengers(spark, input_dir), list(CLASS_FLAGS.values())
    )


def continuous_column_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count negative and distinct values in the age, family size and fare columns."""
    return quality.check_continuous_columns(
        passengers(spark, input_dir), MEASURES, listed=["family_size"]
    )


def survival_class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the label distribution and the overall survival rate."""
    row_count = F.col("row_count")
    non_null_df = passengers(spark, input_dir).filter(F.col(LABEL).isNotNull())
    counts = materialize(
        non_null_df.groupBy(LABEL).agg(F.count("*").alias("row_count"))
    )
    total_count, rate = counts.agg(
        F.sum(row_count),
        F.sum(row_count * F.col(LABEL).cast("double")) / F.sum(row_count),
    ).first()
    return counts.withColumns(
        {
            "share": row_count / F.lit(total_count),
            "overall_rate": F.lit(rate).cast("double"),
        }
    )


def survival_rate_by_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare survival rates by sex and by ticket class."""
    non_null_df = passengers(spark, input_dir).filter(F.col(LABEL).isNotNull())
    class_indicators = (
        (F.col(flag) == 1).alias(name) for name, flag in CLASS_FLAGS.items()
    )
    group_counts = materialize(
        non_null_df.groupBy("sex", *class_indicators).agg(
            F.count("*").alias("size"), F.sum(LABEL).alias("alive")
        )
    )

    by_sex = (
        group_counts.filter(F.col("sex").isNotNull())
        .groupBy(F.col("sex").cast("string").alias("category"))
        .agg(F.sum("size").alias("row_count"), F.sum("alive").alias("alive"))
    )
    class_aggs = (
        {
            "category": F.lit(name),
            "row_count": sum_or_zero(F.when(F.col(name), F.col("size"))),
            "alive": F.sum(F.when(F.col(name), F.col("alive"))),
        }
        for name in CLASS_FLAGS
    )
    groups = union_with_label(
        "feature",
        {"sex": by_sex, "ticket_class": group_counts.select(explode_rows(class_aggs))},
    )
    return groups.withColumn("survival_rate", F.try_divide("alive", "row_count")).drop(
        "alive"
    )


def histogram_by_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute histograms of age, family size and fare by survival outcome."""
    label_filters = {
        "died_count": F.col(LABEL) == 0,
        "survived_count": F.col(LABEL) == 1,
    }
    return profiling.histogram(
        filter_labelled(passengers(spark, input_dir)),
        MEASURES,
        HISTOGRAM_BINS,
        label_filters,
    )
