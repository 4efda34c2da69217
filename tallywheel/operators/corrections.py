"""Upsert batches of new and corrected trips.

Each update contains the full new state of one trip. The latest update, ordered by ``data_version`` and then
``update_id``, replaces every row of that trip. Updates are always deduplicated to one row per trip before they are
joined to the trips, so neither repeated corrections nor duplicate trip rows cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.operators.frames import explode_rows
from tallywheel.operators.hourly import aggregate_hourly, filter_non_null_series_keys
from tallywheel.schemas import DEMAND, SOURCE, TIME, TRIP_STATE, TRIP_TABLES

VERSION_COL = "data_version"
TRIP_KEY = [SOURCE, "trip_id"]

# A trip and the last update applied to it. Both update columns are null if the trip has never been updated.
TRACKED_TRIPS_SCHEMA = {
    SOURCE: "string",
    "trip_id": "bigint",
    **TRIP_STATE,
    VERSION_COL: "int",
    "update_id": "bigint",
}


def has_known_source() -> Column:
    """Check whether an update's source exactly matches a known trip source, including case and whitespace."""
    return F.coalesce(F.col(SOURCE).isin(*TRIP_TABLES), F.lit(False))


def to_tracked_trips(trips: DataFrame) -> DataFrame:
    """Convert raw trips to ``TRACKED_TRIPS_SCHEMA``."""
    null_update_cols = [
        F.lit(None).cast(TRACKED_TRIPS_SCHEMA[name]).alias(name)
        for name in (VERSION_COL, "update_id")
    ]
    return trips.select(
        SOURCE, F.col("id").alias("trip_id"), *TRIP_STATE, *null_update_cols
    )


def get_latest_updates(updates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest update for each trip and any additional keys in ``per``, ignoring unknown sources.

    Filtering on ``row_number`` lets Spark keep only each task's top row per trip before the shuffle.
    """
    window = Window.partitionBy(*TRIP_KEY, *per).orderBy(
        F.desc(VERSION_COL), F.desc("update_id")
    )
    ranked_df = updates.filter(has_known_source()).withColumn(
        "_rank", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("_rank") == 1).select(*TRACKED_TRIPS_SCHEMA)


def drop_stale_updates(winners: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keep the updates in ``winners`` that are newer than any update already applied to the same trip."""
    applied_updates = tracked.filter(F.col(VERSION_COL).isNotNull()).select(
        *TRIP_KEY, _update_order_key().alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (_update_order_key() > F.col("_applied"))
    return (
        winners.join(applied_updates, TRIP_KEY, "left")
        .filter(is_newer)
        .drop("_applied")
    )


def replace_trips(tracked: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert ``winners`` into ``tracked``, replacing all rows of matching trips and inserting new trips."""
    return tracked.join(winners, TRIP_KEY, "left_anti").unionByName(winners)


def compute_count_deltas(
    original_trips: DataFrame,
    applied_updates: DataFrame,
    winners: DataFrame,
    series_cols: Sequence[str],
) -> DataFrame:
    """Compute the hourly count deltas per series caused by the new updates in ``winners``.

    Each update retracts the trip's previous update in ``applied_updates``, or its original rows if there is none.
    """
    first_updates = winners.join(applied_updates, TRIP_KEY, "left_anti")
    superseded_df = applied_updates.join(winners, TRIP_KEY, "left_semi").unionByName(
        original_trips.join(first_updates, TRIP_KEY, "left_semi")
    )
    deltas = winners.withColumn("change", F.lit(1)).unionByName(
        superseded_df.withColumn("change", F.lit(-1))
    )
    return aggregate_hourly(
        filter_non_null_series_keys(deltas, series_cols),
        {DEMAND: F.sum("change")},
        series_cols,
    ).filter(F.col(DEMAND) != 0)


def build_hourly_changelog(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the count delta (``change``) per data version and hour. A null version holds the original counts.

    Trips are scanned once, regardless of the number of versions.
    """
    version_window = Window.partitionBy(*TRIP_KEY).orderBy(VERSION_COL)
    trip_states = get_latest_updates(updates, per=[VERSION_COL]).withColumn(
        "until", F.lead(VERSION_COL).over(version_window)
    )
    first_updates = (
        updates.filter(has_known_source())
        .groupBy(*TRIP_KEY)
        .agg(F.min(VERSION_COL).alias("until"))
    )
    original_trips = to_tracked_trips(trips).join(first_updates, TRIP_KEY, "left")

    # Each trip state is valid for a range of versions: it is added at its own version and retracted at ``until``.
    interval_counts = aggregate_hourly(
        original_trips.unionByName(trip_states),
        {"trips": F.count("*")},
        [VERSION_COL, "until"],
    )
    addition = {VERSION_COL: F.col(VERSION_COL), "change": F.col("trips")}
    retraction = {
        VERSION_COL: F.col("until"),
        "change": F.when(F.col("until").isNotNull(), -F.col("trips")),
    }
    deltas = interval_counts.select(TIME, explode_rows([addition, retraction]))
    return (
        deltas.groupBy(VERSION_COL, TIME)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def counts_at_version(changelog: DataFrame, version: int) -> DataFrame:
    """Return the hourly counts as of the given data version, inclusive."""
    deltas = changelog.filter(
        F.col(VERSION_COL).isNull() | (F.col(VERSION_COL) <= version)
    )
    return (
        deltas.groupBy(TIME)
        .agg(F.sum("change").alias(DEMAND))
        .filter(F.col(DEMAND) > 0)
    )


def find_changed_hours(changelog: DataFrame) -> DataFrame:
    """Return the hours changed by each data version, with their counts before and after."""
    running_total = F.sum("change").over(
        Window.partitionBy(TIME).orderBy(F.asc_nulls_first(VERSION_COL))
    )
    counts = changelog.select(
        VERSION_COL,
        TIME,
        (running_total - F.col("change")).alias("count_before"),
        running_total.alias("count_after"),
    )
    return counts.filter(F.col(VERSION_COL).isNotNull())


def _update_order_key() -> Column:
    return F.struct(VERSION_COL, "update_id")
