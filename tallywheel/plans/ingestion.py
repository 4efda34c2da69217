"""Jobs that load CSV exports into typed tables and quarantine invalid lines.

Exports are read from the ``raw_files`` table. If the input directory has no such table, they are read as plain files
from the ``trips``, ``weather``, ``holidays`` and ``passengers`` subdirectories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.operators.enrichment import (
    WEATHER_COLUMNS,
    with_calendar,
    with_holiday_flag,
    with_weather,
)
from tallywheel.operators.hourly import hourly_counts
from tallywheel.plans.preparation import publish_if_valid
from tallywheel.schemas import TIME
from tallywheel.session import run_concurrently, materialize_as_table
from tallywheel.sources import csv_exports
from tallywheel.sources.csv_exports import (
    ExportLayout,
    select_rejected_lines,
    extract_export_lines,
    select_valid_rows,
    read_landed_lines,
    parse_lines,
)
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace

FINAL_DATASET_FROM_FILES = "final_dataset_from_files"


def load_exports(
    workspace: Workspace, lines: DataFrame, layout: ExportLayout
) -> DataFrame:
    """Parse the lines once, write ``loaded_<kind>`` and ``quarantined_<kind>``, and return the loaded table."""
    parsed_df = parse_lines(lines, layout)
    loaded_table = f"loaded_{layout.kind}"
    quarantine_table = f"quarantined_{layout.kind}"
    target_table = F.when(F.col("reason").isNull(), loaded_table).otherwise(
        quarantine_table
    )
    columns_by_table = {
        loaded_table: select_valid_rows(parsed_df).columns,
        quarantine_table: select_rejected_lines(parsed_df).columns,
    }
    return workspace.write_divided(parsed_df, target_table, columns_by_table)[
        loaded_table
    ]


def _lines(spark: SparkSession, input_dir: str, layout: ExportLayout) -> DataFrame:
    raw = RawTables(spark, input_dir)
    if raw.has("raw_files"):
        return extract_export_lines(raw.read("raw_files"), layout)
    return read_landed_lines(spark, f"{input_dir}/{layout.kind}")


def _load_raw_files(
    spark: SparkSession, input_dir: str, output_dir: str | None, layout: ExportLayout
) -> DataFrame:
    return load_exports(
        Workspace(spark, output_dir),
        _lines(spark, input_dir, layout).drop("place"),
        layout,
    )


def final_dataset_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hourly dataset directly from raw exports, validate it, and publish it as CSV.

    Overlapping exports do not produce duplicate hours: weather is deduplicated by hour, keeping the last line of the
    last file.
    """
    workspace = Workspace(spark, output_dir)
    trips, weather, holidays = run_concurrently(
        spark,
        lambda layout: load_exports(
            workspace, _lines(spark, input_dir, layout), layout
        ),
        [
            csv_exports.TRIP_EXPORT,
            csv_exports.WEATHER_EXPORT,
            csv_exports.HOLIDAY_EXPORT,
        ],
    )
    latest_weather = weather.groupBy(TIME).agg(
        F.max_by(F.struct(*WEATHER_COLUMNS), "place").alias("line")
    )
    deduped_holidays = holidays.groupBy("holiday_date").agg(
        F.max("holiday").alias("holiday")
    )
    enriched_df = with_weather(
        with_calendar(hourly_counts(trips)), latest_weather.select(TIME, "line.*")
    )
    final_df = materialize_as_table(with_holiday_flag(enriched_df, deduped_holidays))
    publish_if_valid(
        workspace,
        FINAL_DATASET_FROM_FILES,
        workspace.stage_export(FINAL_DATASET_FROM_FILES, final_df.orderBy(TIME)),
    )
    return final_df


def read_trip_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load trip exports and quarantine invalid lines."""
    return _load_raw_files(spark, input_dir, output_dir, csv_exports.TRIP_EXPORT)


def read_weather_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load weather exports and quarantine invalid lines."""
    return _load_raw_files(spark, input_dir, output_dir, csv_exports.WEATHER_EXPORT)


def read_holiday_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load holiday exports, whose fields may be quoted, and quarantine invalid lines."""
    return _load_raw_files(spark, input_dir, output_dir, csv_exports.HOLIDAY_EXPORT)


def read_passenger_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load passenger exports, regardless of their header names, and quarantine invalid lines."""
    return _load_raw_files(spark, input_dir, output_dir, csv_exports.PASSENGER_EXPORT)
