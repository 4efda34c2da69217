"""Hourly counts over tumbling event-time windows, for feeds with bounded lateness.

Unlike ``streaming.counts``, which accepts arbitrarily late trips, this finalizes an hour once the watermark has
passed it. Readers can then rely on finalized hours never changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.clock import HourSpan, hour_number, hour_start
from tallywheel.schemas import DEMAND, TIME
from tallywheel.sources.partitioned_table import PartitionedTable, by_month
from tallywheel.sources.raw import RawTables, union_trip_sources
from tallywheel.sources.workspace import Workspace
from tallywheel.streaming.batches import process_available_batches

SECONDS_PER_HOUR = 3600
# The watermark starts at the Unix epoch and would drop anything older, so event times are measured from year 1.
ORIGIN = HourSpan.of_years(1, 1).first


def with_watermark(trips: DataFrame, lateness: str) -> DataFrame:
    """Select one source's trip hours as the event-time column ``instant``, with a watermark delay of ``lateness``."""
    # Watermarks require TIMESTAMP, not TIMESTAMP_NTZ. Using hour numbers avoids depending on the session time zone.
    event_time = F.timestamp_seconds(
        (hour_number(F.col(TIME)) - ORIGIN) * SECONDS_PER_HOUR
    )
    return (
        trips.filter(F.col(TIME).isNotNull())
        .select(event_time.alias("instant"))
        .withWatermark("instant", lateness)
    )


def windowed_counts(watermarked_df: DataFrame) -> DataFrame:
    """Count trips per hourly window. A window's state is evicted once the minimum watermark has passed it."""
    counts = watermarked_df.groupBy(F.window("instant", "1 hour")).agg(
        F.count("*").alias(DEMAND)
    )
    hour = F.floor(F.unix_seconds("window.start") / SECONDS_PER_HOUR) + ORIGIN
    return counts.select(hour_start(hour).alias(TIME), DEMAND)


def watermarked_hourly_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    lateness: str = "90 days",
) -> DataFrame:
    """Incrementally update citywide hourly counts, finalizing each hour once both sources are ``lateness`` past it.

    Each source has its own watermark, so a faster source cannot close the windows of a slower one. Trips that arrive
    for a closed window are dropped, and a warning is logged.
    """
    raw = RawTables(spark, input_dir)
    folder = Workspace(spark, output_dir).folder("watermarked_hourly_rentals")
    table = PartitionedTable(
        spark, folder, f"{TIME} timestamp_ntz, {DEMAND} bigint", by_month(TIME)
    )

    def upsert(totals: DataFrame, _batch_id: int) -> None:
        # Upserting totals is idempotent. Don't skip replays: Spark commits state only if the batch is consumed.
        table.merge(
            totals,
            lambda existing, updates: existing.join(
                updates, TIME, "left_anti"
            ).unionByName(updates),
        )

    watermarked_df = union_trip_sources(
        lambda name: with_watermark(raw.stream(name, files_per_batch), lateness)
    )
    process_available_batches(windowed_counts(watermarked_df), folder, upsert, "update")
    return table.read()
