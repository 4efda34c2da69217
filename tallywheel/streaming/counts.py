"""Hourly counts, updated incrementally as trips arrive.

Trips can arrive weeks late and must still be counted, so a streaming aggregation could never evict its state. The
stored table serves as the state instead: each batch is aggregated separately and merged into the affected months.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.operators.enrichment import (
    WEATHER_COLUMNS,
    with_holiday_flag,
    with_weather,
)
from tallywheel.operators.hourly import (
    add_counts,
    aggregate_hourly,
    hourly_counts,
    hourly_counts_by_source,
)
from tallywheel.schemas import DEMAND, LOCATION, TIME, WEATHER, to_ddl
from tallywheel.session import cached
from tallywheel.sources.csv_exports import (
    TRIP_EXPORT,
    select_rejected_lines,
    extract_export_lines,
    select_valid_rows,
    parse_lines,
)
from tallywheel.sources.partitioned_table import PartitionedTable, by_id_range, by_month
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace
from tallywheel.streaming.batches import process_available_batches

SOURCE_COUNTS_SCHEMA = "datetime timestamp_ntz, registered_count bigint, direct_count bigint, total_count bigint"
FILE_COUNTS_SCHEMA = "datetime timestamp_ntz, total_count bigint, file_count bigint"
BAD_LINES_SCHEMA = "file_id bigint, line_no int, line string, reason string"
LOCATION_COUNTS_SCHEMA = (
    "location_id bigint, datetime timestamp_ntz, total_count bigint"
)
ENRICHMENT_SCHEMA = to_ddl(
    {**{name: WEATHER[name] for name in WEATHER_COLUMNS}, "is_holiday": "boolean"}
)


def hourly_rentals_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the citywide hourly counts for both trip sources, with no limit on lateness."""
    folder = Workspace(spark, output_dir).folder("live_hourly_rentals")
    table = PartitionedTable(spark, folder, SOURCE_COUNTS_SCHEMA, by_month(TIME))

    def merge_batch(trips: DataFrame, batch_id: int) -> None:
        table.merge(
            hourly_counts_by_source(trips), partial(add_counts, keys=[TIME]), batch_id
        )

    process_available_batches(
        RawTables(spark, input_dir).trip_stream(files_per_batch), folder, merge_batch
    )
    return table.read()


def location_demand_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update hourly demand per location, enriched with weather and a holiday flag."""
    raw = RawTables(spark, input_dir)
    folder = Workspace(spark, output_dir).folder("live_location_demand")
    table = PartitionedTable(
        spark, folder, f"{LOCATION_COUNTS_SCHEMA}, {ENRICHMENT_SCHEMA}", by_month(TIME)
    )
    join_keys = [LOCATION, TIME]

    def upsert_counts(existing: DataFrame, new_counts: DataFrame) -> DataFrame:
        # Deduplicate, as duplicate weather or holiday rows fan an hour out into several rows, each with the full count.
        previous_counts = (
            existing.join(new_counts, join_keys, "left_semi")
            .select(*join_keys, DEMAND)
            .distinct()
        )
        totals = add_counts(previous_counts, new_counts, join_keys)
        enriched = with_holiday_flag(
            with_weather(totals, raw.read("weather")), raw.read("holidays")
        )
        return existing.join(new_counts, join_keys, "left_anti").unionByName(enriched)

    def merge_batch(trips: DataFrame, batch_id: int) -> None:
        table.merge(hourly_counts(trips, [LOCATION]), upsert_counts, batch_id)

    process_available_batches(raw.trip_stream(files_per_batch), folder, merge_batch)
    return table.read()


def quarantined_trip_lines(workspace: Workspace) -> PartitionedTable:
    """Return the table of invalid lines quarantined by ``trip_file_stream``."""
    folder = workspace.folder("live_quarantined_trips")
    return PartitionedTable(
        workspace.spark, folder, BAD_LINES_SCHEMA, by_id_range("file_id")
    )


def trip_file_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new trip export exactly once and update the hourly trip and file counts."""
    workspace = Workspace(spark, output_dir)
    table = PartitionedTable(
        spark,
        workspace.folder("live_exported_trips"),
        FILE_COUNTS_SCHEMA,
        by_month(TIME),
    )
    quarantine = quarantined_trip_lines(workspace)
    # Each export belongs to exactly one batch, so distinct file counts are additive across batches.
    measures = {DEMAND: F.count("*"), "file_count": F.count_distinct("file_id")}

    def load_batch(files: DataFrame, batch_id: int) -> None:
        lines = parse_lines(extract_export_lines(files, TRIP_EXPORT), TRIP_EXPORT)
        with cached(lines.drop("place", "id", "user_id", LOCATION)) as parsed:
            quarantine.append(select_rejected_lines(parsed), batch_id)
            table.merge(
                aggregate_hourly(select_valid_rows(parsed), measures),
                partial(add_counts, keys=[TIME]),
                batch_id,
            )

    process_available_batches(
        RawTables(spark, input_dir).stream("raw_files", files_per_batch),
        table.path,
        load_batch,
    )
    return table.read()
