"""Hourly counts per location, maintained from a stream of new and corrected trips."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.operators import corrections
from tallywheel.operators.hourly import add_counts, hourly_counts
from tallywheel.plans.deliveries import sync_with_trip_files
from tallywheel.schemas import LOCATION, TIME, to_ddl
from tallywheel.session import cached
from tallywheel.sources.partitioned_table import PartitionedTable, by_id_range, by_month
from tallywheel.sources.raw import RawTables, deserialize_snapshots
from tallywheel.sources.workspace import Workspace
from tallywheel.streaming.batches import process_available_batches
from tallywheel.streaming.counts import LOCATION_COUNTS_SCHEMA

MAX_ID_RANGES = 64


def corrected_hourly_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply incoming trip updates to the hourly counts per location, retracting the records they replace.

    A state table tracks the last update applied to each trip, so that stale and duplicate updates are ignored.
    It is committed after the counts: a batch that fails between the two commits is replayed against the same state,
    skips the counts and updates only the state table. New or modified trip files are synced at the end of each
    call, when no batch is partially applied.
    """
    raw = RawTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    counts = PartitionedTable(
        spark,
        workspace.folder("corrected_counts"),
        LOCATION_COUNTS_SCHEMA,
        by_month(TIME),
    )
    applied_updates = PartitionedTable(
        spark,
        f"{counts.path}/applied_updates",
        to_ddl(corrections.TRACKED_TRIPS_SCHEMA),
        by_id_range("trip_id"),
    )
    merge_counts = partial(add_counts, keys=[LOCATION, TIME])

    def count_trips(trips: DataFrame, is_full_refresh: bool) -> DataFrame:
        unchanged = corrections.to_tracked_trips(trips).join(
            applied_updates.read(), corrections.TRIP_KEY, "left_anti"
        )
        return hourly_counts(
            (
                unchanged.unionByName(applied_updates.read())
                if is_full_refresh
                else unchanged
            ),
            [LOCATION],
        )

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        prior_updates = applied_updates.read()
        with cached(
            corrections.drop_stale_updates(
                corrections.get_latest_updates(updates), prior_updates
            )
        ) as new_updates:
            candidate_trips = raw.trips(
                until=deserialize_snapshots(counts.built_from())
            ).filter(_build_id_range_filter(new_updates))
            deltas = corrections.compute_count_deltas(
                corrections.to_tracked_trips(candidate_trips),
                prior_updates,
                new_updates,
                [LOCATION],
            )
            counts.merge(deltas, merge_counts, batch_id)
            applied_updates.merge(new_updates, corrections.replace_trips, batch_id)

    if not counts.exists():
        sync_with_trip_files(counts, raw, count_trips, merge_counts)
    process_available_batches(
        raw.stream("trip_updates", files_per_batch), counts.path, apply_batch
    )
    sync_with_trip_files(counts, raw, count_trips, merge_counts)
    return counts.read()


def _build_id_range_filter(updates: DataFrame) -> Column:
    """Build a range predicate covering all updated ids. Trips are stored in id order, so it enables data skipping."""
    id_bounds = (F.min("trip_id"), F.max("trip_id"))
    min_id, max_id = updates.agg(*id_bounds).first()
    ranges = updates.groupBy(
        F.width_bucket("trip_id", F.lit(min_id), F.lit(max_id), MAX_ID_RANGES)
    ).agg(*id_bounds)
    return reduce(
        or_,
        (F.col("id").between(low, high) for _, low, high in ranges.collect()),
        F.lit(False),
    )
