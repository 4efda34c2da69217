"""Build the citywide analysis and training tables from raw trips, weather and holidays."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.operators.enrichment import (
    with_calendar,
    with_day_parts,
    with_holiday_flag,
    with_weather,
)
from tallywheel.operators.features import LAGS, TIME_ORDER_COLUMNS, engineer_features
from tallywheel.operators.hourly import (
    hourly_counts,
    hourly_counts_by_source,
    join_source_counts,
)
from tallywheel.operators.lags import with_clock_lags
from tallywheel.operators.ordering import with_position
from tallywheel.operators.quality import check_series
from tallywheel.operators.splits import SPLIT, TEST, TRAIN, filter_split
from tallywheel.plans import datasets
from tallywheel.plans.datasets import create_tracking_workspace
from tallywheel.schemas import DEMAND, SOURCE, TIME, TRIP_TABLES
from tallywheel.sources.csv_tables import read_untyped_csv, with_file_order
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import StagedTable, Workspace

# Stage tables, in dependency order.
HOURLY = "hourly_rentals"
WITH_CALENDAR = "rentals_with_time_features"
WITH_WEATHER = "rentals_with_weather"
FINAL_DATASET = "final_dataset"
FEATURES = "engineered_features"
STAGE_TABLES = (HOURLY, WITH_CALENDAR, WITH_WEATHER, FINAL_DATASET, FEATURES)

log = logging.getLogger(__name__)


def write_stages(
    workspace: Workspace,
    raw: RawTables,
    counts_df: DataFrame,
    add_calendar: Callable[[DataFrame], DataFrame] = with_calendar,
    final_format: str = "parquet",
) -> DataFrame:
    """Write the hourly counts and each enrichment stage as tables, and return the final dataset."""
    calendar_df = add_calendar(workspace.write(HOURLY, counts_df))
    with_weather_df = with_weather(calendar_df, raw.read("weather"))
    stages = {
        WITH_CALENDAR: calendar_df,
        WITH_WEATHER: with_weather_df,
        FINAL_DATASET: with_holiday_flag(with_weather_df, raw.read("holidays")),
    }
    written_tables = workspace.write_all(stages, formats={FINAL_DATASET: final_format})
    # Reading the CSV back would convert empty strings to null.
    return (stages if final_format == "csv" else written_tables)[FINAL_DATASET]


def publish_if_valid(workspace: Workspace, name: str, staged: StagedTable) -> DataFrame:
    """Publish staged hourly files if they are sorted by time and have no duplicate hours or negative counts.

    Returns the check results, which are also written to ``<name>_checks``.
    """
    indexed_df = with_position(
        with_file_order(staged.rows, "place").select(TIME, DEMAND, "place"), ["place"]
    )
    checks_df = workspace.write(
        f"{name}_checks", check_series(indexed_df, TIME, DEMAND)
    )
    if failed_checks := [
        check.check_name for check in checks_df.collect() if not check.passed
    ]:
        log.warning(
            "%s was not published; it failed: %s", name, ", ".join(failed_checks)
        )
    else:
        staged.publish()
    return checks_df


def _read_or_build_counts(workspace: Workspace, input_dir: str) -> DataFrame:
    return workspace.read_or_build(
        HOURLY, lambda: datasets.build_hourly_counts(workspace.spark, input_dir)
    )


def read_or_build_final_dataset(workspace: Workspace, input_dir: str) -> DataFrame:
    """Read the latest output of ``final_dataset``, building it first if that job has never run."""
    return workspace.read_or_build(
        FINAL_DATASET,
        lambda: datasets.build_prepared_dataset(workspace.spark, input_dir),
    )


def hourly_rentals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count trips per clock hour across the registered and direct sources."""
    workspace = create_tracking_workspace(spark, input_dir, output_dir)
    return workspace.write(
        HOURLY, hourly_counts(RawTables(spark, input_dir, quarantine=workspace).trips())
    )


def hourly_rentals_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count hourly trips per source and join the results, keeping hours present in only one source."""
    raw = RawTables(spark, input_dir)
    return join_source_counts(
        {
            source: hourly_counts(raw.read(table))
            for source, table in TRIP_TABLES.items()
        }
    )


def citywide_clock_lags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add lag features for citywide demand exactly one hour, one day and one week earlier."""
    return with_clock_lags(datasets.build_hourly_counts(spark, input_dir), DEMAND, LAGS)


def rentals_with_time_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the calendar stage on the stored hourly counts."""
    workspace = create_tracking_workspace(
        spark, input_dir, output_dir, TRIP_TABLES.values()
    )
    return workspace.write(
        WITH_CALENDAR, with_calendar(_read_or_build_counts(workspace, input_dir))
    )


def rentals_with_weather(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weather stage on the stored hourly counts, so weather revisions don't require rescanning trips."""
    workspace = create_tracking_workspace(
        spark, input_dir, output_dir, TRIP_TABLES.values()
    )
    weather_df = RawTables(spark, input_dir, quarantine=workspace).read("weather")
    return workspace.write(
        WITH_WEATHER,
        with_weather(
            with_calendar(_read_or_build_counts(workspace, input_dir)), weather_df
        ),
    )


def final_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model-ready hourly table. Per-source counts are excluded because they sum to the target."""
    workspace = create_tracking_workspace(spark, input_dir, output_dir)
    raw = RawTables(spark, input_dir, quarantine=workspace)
    return write_stages(workspace, raw, hourly_counts(raw.trips()))


def prepared_dataset_by_source(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly analytics table, with separate registered and direct counts, as CSV under ``by_source``."""
    workspace = Workspace(spark, output_dir).within("by_source")
    raw = RawTables(spark, input_dir, quarantine=workspace)
    return write_stages(
        workspace,
        raw,
        hourly_counts_by_source(raw.trips()),
        with_day_parts,
        final_format="csv",
    )


def stored_table_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the per-source table as CSV and read it back with schema inference, as a downstream stage would."""
    raw = RawTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    calendar_df = with_day_parts(hourly_counts_by_source(raw.trips()))
    enriched_df = with_holiday_flag(
        with_weather(calendar_df, raw.read("weather")), raw.read("holidays")
    )
    workspace.stage_export("prepared_dataset_by_source", enriched_df).publish()
    fallback_types = {
        name: "bigint" if data_type == "int" else data_type
        for name, data_type in enriched_df.dtypes
    }
    return read_untyped_csv(
        spark, workspace.folder("prepared_dataset_by_source"), if_blank=fallback_types
    )


def final_dataset_verified_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model-ready table as CSV in time order, and publish the files only if they pass all checks."""
    workspace = Workspace(spark, output_dir)
    staged = workspace.stage(
        "final_dataset_export",
        datasets.build_prepared_dataset(spark, input_dir).orderBy(*TIME_ORDER_COLUMNS),
        "csv",
    )
    return publish_if_valid(workspace, "final_dataset_export", staged)


def engineered_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build training features from the stored final dataset: cyclical hour, peak flag, merged rain categories, lags."""
    workspace = create_tracking_workspace(spark, input_dir, output_dir)
    return workspace.write(
        FEATURES, engineer_features(read_or_build_final_dataset(workspace, input_dir))
    )


def chronological_split(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a chronological 80/20 train/test split as two tables, and return their row counts and time ranges."""
    split_df = datasets.build_split_features(spark, input_dir)
    Workspace(spark, output_dir).write_all(
        {
            f"{name}_features": filter_split(split_df, name).drop(SPLIT)
            for name in (TRAIN, TEST)
        }
    )
    return split_df.groupBy(SPLIT).agg(
        F.count("*").alias("row_count"),
        F.min(TIME).alias("first_hour"),
        F.max(TIME).alias("last_hour"),
    )


def trip_time_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign chronological row numbers to trips from both sources, excluding null timestamps."""
    trips_df = (
        RawTables(spark, input_dir)
        .trips()
        .select(SOURCE, "id", TIME)
        .filter(F.col(TIME).isNotNull())
    )
    # Duplicate trips tie on every column. Break ties by scan position, which is stable across task retries,
    # so that even a very large group of duplicates can be spread across blocks instead of causing skew.
    with_tiebreaker_df = trips_df.withColumn(
        "scan_place", F.monotonically_increasing_id()
    )
    return with_position(with_tiebreaker_df, [TIME, SOURCE, "id", "scan_place"]).select(
        "row_no", SOURCE, "id", TIME
    )
