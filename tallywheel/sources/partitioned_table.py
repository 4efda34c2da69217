"""A Parquet table that supports upserts by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.operators.frames import create_small_df
from tallywheel.session import materialize
from tallywheel.sources.files import Files
from tallywheel.sources.versions import Versions

PARTITION = "part"
MAX_PARTITIONS = 4096
MAX_PIECES = 16
ID_RANGE_BITS = 18

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def by_month(time_col: str) -> Column:
    """Partition by calendar month, so that recent rows affect only the latest partitions."""
    return F.year(time_col) * 12 + F.month(time_col)


def by_id_range(id_col: str) -> Column:
    """Partition by contiguous id range, so that new sequential ids affect few partitions."""
    return F.shiftright(id_col, ID_RANGE_BITS)


def get_partition_folders(
    versions: Versions, layout: Mapping[str, Sequence[int]]
) -> list[str]:
    """Return the paths of the partition folders referenced by a layout."""
    return [
        f"{versions.path_of(number)}/{PARTITION}={part}"
        for part, numbers in layout.items()
        for number in numbers
    ]


class PartitionedTable:
    """A table where each write creates new partition files, then commits a manifest of the table's folders.

    This makes writes atomic. A commit can record a streaming batch id, so that a batch replayed after a restart
    is detected and skipped. It can also record ``built_from``, lineage metadata describing the input that the
    table reflects as of that commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ):
        self.spark = spark
        self.path = path
        self._empty = create_small_df(spark, [], schema)
        self._partition = F.coalesce(
            F.pmod(partition_expr, F.lit(MAX_PARTITIONS)), F.lit(0)
        ).cast("int")
        self._versions = Versions(spark, path)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot as of the latest commit; later commits don't affect the returned DataFrame."""
        return self._read()

    def built_from(self) -> Any:
        return self._state().get("built_from")

    def replace(self, df: DataFrame, built_from: Any = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, self._state()["layout"], built_from=built_from)

    def merge(
        self,
        changes: DataFrame,
        combine: Combine,
        batch_id: int | None = None,
        built_from: Any = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing_rows, changes)``."""
        if self._has_applied(batch_id):
            return
        changes = materialize(changes)
        if (affected := self._partitions_of(changes)) or built_from:
            self._commit(
                combine(self._read(affected), changes),
                affected,
                batch_id=batch_id,
                built_from=built_from,
            )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        unless_stored: Sequence[str] = (),
        built_from: Any = None,
    ) -> None:
        """Append rows, skipping those whose key (the ``unless_stored`` columns) already exists in their partition.

        Existing rows are rewritten only to compact partitions fragmented by many appends. The key lookup evaluates
        ``df`` twice, so it must be deterministic, and should be cached if it is expensive to compute.
        """
        if self._has_applied(batch_id):
            return
        if unless_stored and self.exists():
            df = df.join(
                self._read(self._partitions_of(df)), list(unless_stored), "left_anti"
            )
        fragmented = {
            part
            for part, numbers in self._state()["layout"].items()
            if len(numbers) >= MAX_PIECES
        }
        df = df.select(*self._empty.columns).union(self._read(fragmented))
        self._commit(df, fragmented, batch_id=batch_id, built_from=built_from)

    def _has_applied(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._state()["batch_id"]

    def _partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df`` (at most ``MAX_PARTITIONS``)."""
        return {str(row[0]) for row in df.select(self._partition).distinct().collect()}

    def _state(self) -> dict:
        """Return the last applied batch id and the layout, which maps partitions to the versions with their files."""
        latest = self._versions.latest()
        return latest.facts if latest else {"batch_id": -1, "layout": {}}

    def _read(self, partitions: Container[str] | None = None) -> DataFrame:
        layout = self._state()["layout"]
        selected = {
            part: numbers
            for part, numbers in layout.items()
            if partitions is None or part in partitions
        }
        folders = get_partition_folders(self._versions, selected)
        return (
            self.spark.read.schema(self._empty.schema).parquet(*folders)
            if folders
            else self._empty
        )

    def _commit(
        self, df: DataFrame, replaced_partitions: Container[str], **metadata: Any
    ) -> None:
        """Write and commit ``df`` as a new version that supersedes ``replaced_partitions``."""
        state = self._state()
        draft = self._versions.begin()
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rebalanced_df = df.select(
            *self._empty.columns, self._partition.alias(PARTITION)
        ).hint("rebalance", PARTITION)
        rebalanced_df.write.partitionBy(PARTITION).parquet(draft.path)

        layout = {
            part: numbers
            for part, numbers in state["layout"].items()
            if part not in replaced_partitions
        }
        for name in Files(self.spark, self.path).names(draft.path):
            column, _, part = name.partition("=")
            if column == PARTITION:
                layout[part] = [*layout.get(part, []), draft.number]
        metadata_updates = {
            name: value for name, value in metadata.items() if value is not None
        }
        self._versions.commit(draft, **{**state, **metadata_updates, "layout": layout})
