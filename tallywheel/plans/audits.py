"""Audits of the raw sources and the prepared dataset: hourly coverage, duplicates and sort order."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.clock import HourSpan
from tallywheel.operators import coverage, profiling, quality
from tallywheel.operators.frames import union_with_label
from tallywheel.operators.hourly import hourly_counts
from tallywheel.plans import datasets
from tallywheel.plans.preparation import FINAL_DATASET, read_or_build_final_dataset
from tallywheel.schemas import SOURCE, TIME, TRIP_STATE, TRIP_TABLES
from tallywheel.session import materialize
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace

# The years the service operated, and the maximum number of duplicate hours an audit lists.
SERVICE_YEARS = HourSpan.of_years(2011, 2012)
MAX_DUPLICATES_LISTED = 20

DATASET = "dataset"
LARGE_TABLES = (*TRIP_TABLES.values(), "passengers")
TABLE_KEYS = {
    "registered_trips": "id",
    "direct_trips": "id",
    "weather": TIME,
    "holidays": "holiday_date",
}


def _run_check_on_tables(
    spark: SparkSession,
    input_dir: str,
    table_names: Iterable[str],
    check: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    raw = RawTables(spark, input_dir)
    return union_with_label(
        "table_name", {name: check(raw.read(name)) for name in table_names}
    )


def _count_time_occurrences(
    spark: SparkSession, weather_dir: str, prepared: DataFrame
) -> DataFrame:
    weather = RawTables(spark, weather_dir).read("weather")
    return coverage.count_timestamp_occurrences(
        DATASET, {"weather": weather, FINAL_DATASET: prepared}
    )


def audit_stored_coverage(
    spark: SparkSession, input_dir: str, output_dir: str, span: HourSpan = SERVICE_YEARS
) -> DataFrame:
    """Audit hourly coverage of the raw weather and the prepared dataset in ``output_dir``, which must already exist.

    The summary, coverage gaps and earliest duplicate hours are written alongside the prepared dataset.
    """
    workspace = Workspace(spark, output_dir)
    timestamp_counts = materialize(
        _count_time_occurrences(spark, input_dir, workspace.read(FINAL_DATASET))
    )
    summary = coverage.summarize_coverage(timestamp_counts, DATASET, span).drop(
        "first_hour", "last_hour"
    )
    reports = {
        "hour_coverage_audit": summary.withColumn(
            "is_complete", (F.col("missing") == 0) & (F.col("duplicates") == 0)
        ),
        "hour_coverage_gaps": coverage.find_coverage_gaps(
            timestamp_counts, DATASET, span
        ),
        "first_duplicate_hours": coverage.find_earliest_duplicates(
            timestamp_counts, DATASET, span, MAX_DUPLICATES_LISTED
        ),
    }
    return workspace.write_all(reports)["hour_coverage_audit"]


def hour_coverage_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    span: HourSpan = SERVICE_YEARS,
) -> DataFrame:
    """Check that the weather table and the prepared dataset each have exactly one row for every hour of service."""
    workspace = datasets.create_tracking_workspace(spark, input_dir, output_dir)
    read_or_build_final_dataset(workspace, input_dir)
    return audit_stored_coverage(spark, input_dir, workspace.path, span)


def hour_coverage_gaps(
    spark: SparkSession, input_dir: str, span: HourSpan = SERVICE_YEARS
) -> DataFrame:
    """List the ranges of consecutive missing hours in the weather table and the prepared dataset."""
    return coverage.find_coverage_gaps(
        _count_time_occurrences(
            spark, input_dir, datasets.build_hourly_counts(spark, input_dir)
        ),
        DATASET,
        span,
    )


def first_duplicate_hours(
    spark: SparkSession, input_dir: str, span: HourSpan = SERVICE_YEARS
) -> DataFrame:
    """List the earliest duplicate hours in the weather table and the prepared dataset."""
    timestamp_counts = _count_time_occurrences(
        spark, input_dir, datasets.build_prepared_dataset(spark, input_dir)
    )
    return coverage.find_earliest_duplicates(
        timestamp_counts, DATASET, span, MAX_DUPLICATES_LISTED
    )


def missing_hours(
    spark: SparkSession, input_dir: str, span: HourSpan = SERVICE_YEARS
) -> DataFrame:
    """List the hours with no trips in a trip source, or no weather row at the start of the hour."""
    raw = RawTables(spark, input_dir)
    tables = {
        **{name: hourly_counts(raw.read(name)) for name in TRIP_TABLES.values()},
        "weather": raw.read("weather"),
    }
    return union_with_label(
        "table_name",
        {name: coverage.find_missing_hours(df, span) for name, df in tables.items()},
    )


def raw_table_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the row count, column types and null counts of every raw table."""
    return _run_check_on_tables(
        spark,
        input_dir,
        (*datasets.DEMAND_SOURCES, "passengers"),
        profiling.column_summary,
    )


def duplicate_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate keys in the raw sources, which would inflate counts or fan out hourly rows in joins."""
    raw = RawTables(spark, input_dir)
    audits = {
        name: quality.audit_key(raw.read(name), key) for name, key in TABLE_KEYS.items()
    }
    return union_with_label("table_name", audits)


def duplicate_row_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the count and fraction of exact duplicate rows in the large tables."""
    return _run_check_on_tables(spark, input_dir, LARGE_TABLES, quality.duplicate_rows)


def repeated_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the trips that duplicate an earlier trip from the same source under a new id."""
    duplicates = quality.find_duplicates_with_new_id(
        RawTables(spark, input_dir).trips(), [SOURCE, *TRIP_STATE], "id"
    )
    return duplicates.drop(*TRIP_STATE)


def time_order_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each source arrived in chronological order, and count how often its timestamp decreases."""
    tables = (*TRIP_TABLES.values(), "weather")
    return _run_check_on_tables(
        spark, input_dir, tables, lambda df: quality.check_order(df, "id", TIME)
    )


def exact_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct values in every column of the large tables."""
    return _run_check_on_tables(
        spark, input_dir, LARGE_TABLES, profiling.distinct_counts
    )


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of every column of the large tables, without shuffling raw values."""
    return _run_check_on_tables(
        spark, input_dir, LARGE_TABLES, profiling.estimate_distinct_counts
    )
