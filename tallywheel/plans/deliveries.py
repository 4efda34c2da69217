"""Jobs that process versioned batches of new and corrected trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.operators import corrections
from tallywheel.schemas import TRIP_TABLES, TRIP_UPDATES, to_ddl
from tallywheel.session import run_concurrently
from tallywheel.sources.partitioned_table import Combine, PartitionedTable, by_id_range
from tallywheel.sources.raw import RawTables, deserialize_snapshots
from tallywheel.sources.workspace import TableNotFound, Workspace


class StoredTrips:
    """The merge-on-read trips table maintained by ``merge_trip_updates``.

    Corrections are spread across all ids, so applying them in place would rewrite every partition. Instead, the
    latest update for each trip is stored in a small separate table and applied at read time.
    """

    def __init__(self, workspace: Workspace):
        schema = to_ddl(corrections.TRACKED_TRIPS_SCHEMA)
        partition = by_id_range("trip_id")
        self.originals = PartitionedTable(
            workspace.spark, workspace.folder("trips/originals"), schema, partition
        )
        self.winners = PartitionedTable(
            workspace.spark, workspace.folder("trips/winners"), schema, partition
        )

    def read(self) -> DataFrame:
        if not (self.originals.exists() and self.winners.exists()):
            raise TableNotFound(
                "The trips have not been merged yet; run merge_trip_updates first."
            )
        return corrections.replace_trips(self.originals.read(), self.winners.read())

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored ones in a single commit."""
        latest_updates = corrections.get_latest_updates(updates)
        if self.winners.exists():
            self.winners.merge(
                corrections.drop_stale_updates(latest_updates, self.winners.read()),
                corrections.replace_trips,
            )
        else:
            self.winners.replace(latest_updates)


def delivered_updates(workspace: Workspace) -> PartitionedTable:
    """Return the append-only log of delivered updates, used to restore the trips as of any data version."""
    path = workspace.folder("delivered_updates")
    return PartitionedTable(
        workspace.spark, path, to_ddl(TRIP_UPDATES), F.col(corrections.VERSION_COL)
    )


def sync_with_trip_files(
    table: PartitionedTable,
    raw: RawTables,
    transform: Callable[[DataFrame, bool], DataFrame],
    combine: Combine | None = None,
) -> None:
    """Refresh a table derived from the raw trips to match the current trip files.

    If files were only added, the refresh is incremental: only the new files are read, and the result is appended or
    merged using ``combine``. Any other change triggers a full refresh. ``transform`` receives the trips and a flag
    that is true for a full refresh. The source file snapshots are committed together with the rows.
    """
    previous = deserialize_snapshots(table.built_from())
    current = raw.snapshots(TRIP_TABLES.values())
    if previous == current:
        return
    if not (previous and raw.only_grew_since(previous)):
        table.replace(transform(raw.trips(until=current), True), built_from=current)
    elif combine:
        table.merge(
            transform(raw.trips(previous, current), False), combine, built_from=current
        )
    else:
        table.append(transform(raw.trips(previous, current), False), built_from=current)


def merge_trip_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered updates into the stored trips and quarantine updates from unknown sources.

    Subsequent runs copy only newly landed trip files. Updates never rewrite the original trips.
    """
    raw = RawTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    trips = StoredTrips(workspace)
    updates = raw.read("trip_updates")
    tasks = [
        lambda: sync_with_trip_files(
            trips.originals,
            raw,
            lambda raw_trips, _: corrections.to_tracked_trips(raw_trips),
        ),
        lambda: trips.upsert(updates),
        lambda: workspace.write(
            "rejected_trip_updates",
            updates.filter(~corrections.has_known_source()).distinct(),
        ),
    ]
    run_concurrently(spark, lambda task: task(), tasks)
    return trips.read().drop("update_id")


def data_version_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the hourly totals changed by each data version, to explain why a retrained model differs."""
    raw = RawTables(spark, input_dir)
    return corrections.find_changed_hours(
        corrections.build_hourly_changelog(raw.trips(), raw.read("trip_updates"))
    )
