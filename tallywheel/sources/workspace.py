"""A folder of named output tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywheel.session import run_concurrently, new_run_folder
from tallywheel.sources import csv_tables
from tallywheel.sources.files import Files
from tallywheel.sources.versions import Version, Versions

WRITE_OPTIONS = {"parquet": {}, "csv": csv_tables.WRITE_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": csv_tables.READ_OPTIONS}
UNPUBLISHED = "_unpublished"
SUPERSEDED = "_superseded"

log = logging.getLogger(__name__)


class TableNotFound(LookupError):
    """Raised when no complete version of a table exists at the expected path."""


@dataclass(frozen=True)
class StagedTable:
    """Written output that can be inspected through ``rows``, but is visible to readers only after ``publish()``."""

    rows: DataFrame
    publish: Callable[[], object]


class Workspace:
    """Tables stored as ``<path>/<name>/<version>``. Rewriting a table replaces it atomically for readers.

    ``built_from`` holds current file snapshots of the raw inputs. It is recorded with every table that is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        built_from: Mapping[str, Sequence] | None = None,
    ):
        self.spark = spark
        self.path = path or new_run_folder(spark)
        self._built_from = {
            name: list(snapshot) for name, snapshot in (built_from or {}).items()
        }

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def within(self, name: str) -> Workspace:
        """Return a workspace in a subfolder, for grouping related tables."""
        return Workspace(self.spark, self.folder(name), self._built_from)

    def stage(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> StagedTable:
        """Write the next version of a table without publishing it yet."""
        versions = Versions(self.spark, self.folder(name))
        draft = versions.begin()
        df.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(
            draft.path
        )
        metadata = self._facts(file_format, df.schema)
        return StagedTable(
            self._load(draft.path, file_format, df.schema),
            lambda: versions.commit(draft, **metadata),
        )

    def stage_export(self, name: str, df: DataFrame) -> StagedTable:
        """Stage a CSV export that is published directly to the table folder, for readers that aren't version-aware.

        Publishing replaces the folder's entire contents, which are archived under ``_superseded``.
        """
        fs = Files(self.spark, self.path)
        export_id = f"{name}-{uuid.uuid4().hex}"
        staging_path = f"{self.folder(UNPUBLISHED)}/{export_id}"
        df.write.options(**WRITE_OPTIONS["csv"]).csv(staging_path)

        def publish() -> None:
            if fs.exists(self.folder(name)):
                fs.move(self.folder(name), f"{self.folder(SUPERSEDED)}/{export_id}")
            fs.move(staging_path, self.folder(name))

        return StagedTable(self._load(staging_path, "csv", df.schema), publish)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table and read it back from its files, which also truncates its lineage."""
        staged = self.stage(name, df, file_format)
        staged.publish()
        return staged.rows

    def write_all(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        formats: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several independent tables concurrently, as Parquet unless overridden in ``formats``.

        If building a DataFrame itself triggers Spark jobs, pass a callable so that those also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(
                name,
                table() if callable(table) else table,
                (formats or {}).get(name, "parquet"),
            )

        return dict(zip(tables, run_concurrently(self.spark, write_table, tables)))

    def write_divided(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Route rows to the tables named by ``destination`` in one pass, with the columns in ``columns_by_table``."""
        fs = Files(self.spark, self.path)
        staging_path = f"{self.folder(UNPUBLISHED)}/{uuid.uuid4().hex}"
        df.withColumn("destination", destination).write.parquet(
            staging_path, partitionBy="destination"
        )
        for name, columns in columns_by_table.items():
            versions = Versions(self.spark, self.folder(name))
            draft = versions.begin()
            if fs.exists(partition_path := f"{staging_path}/destination={name}"):
                fs.move(partition_path, draft.path)
            versions.commit(draft, **self._facts("parquet", df.select(*columns).schema))
        return {name: self.read(name) for name in columns_by_table}

    def current(self, name: str) -> Version:
        """Return the latest committed version of a table."""
        version = Versions(self.spark, self.folder(name)).latest()
        if version is None:
            raise TableNotFound(
                f"There is no table '{name}' in {self.path}; run the job that writes it first."
            )
        return version

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table, with the schema it was written with."""
        version = self.current(name)
        return self._load(
            version.path,
            version.facts["file_format"],
            StructType.fromJson(version.facts["schema"]),
        )

    def read_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table if it exists, otherwise build and write it.

        Logs a warning if the table is stale, meaning its recorded input snapshots differ from ``built_from``.
        """
        try:
            recorded = self.current(name).facts.get("built_from", {})
        except TableNotFound:
            return self.write(name, build())
        if changed := [
            table
            for table, snapshot in self._built_from.items()
            if recorded.get(table, snapshot) != snapshot
        ]:
            log.warning(
                "The stored %s is out of date: %s changed after it was built.",
                name,
                ", ".join(changed),
            )
        return self.read(name)

    def _facts(self, file_format: str, schema: StructType) -> dict:
        return {
            "file_format": file_format,
            "schema": schema.jsonValue(),
            "built_from": self._built_from,
        }

    def _load(self, path: str, file_format: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            path, file_format, schema, **READ_OPTIONS[file_format]
        )
