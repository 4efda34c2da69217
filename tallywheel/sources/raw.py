"""Batch and streaming readers for the raw input tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallywheel.schemas import RAW_TABLES, SOURCE, TRIP_TABLES, to_ddl
from tallywheel.sources import raw_csv
from tallywheel.sources.files import Files
from tallywheel.sources.workspace import TableNotFound, Workspace

# Accepted formats in order of preference.
FORMATS = ("parquet", "csv")

# By default a stream ignores files over a week older than the newest it has seen, which would skip restored backfills.
MAX_FILE_AGE = "36500d"

log = logging.getLogger(__name__)


class Snapshot(NamedTuple):
    """A point-in-time summary of a table's files: a hash of their paths, sizes and mtimes, and the latest mtime."""

    digest: int = 0
    newest_millis: int = -1


Snapshots = Mapping[str, Snapshot]


class RawTables:
    """Tables stored as ``<folder>/<name>.parquet`` or ``<folder>/<name>.csv``: one file, or a folder of files.

    Invalid CSV lines are written to the ``quarantine`` workspace if one is given, and otherwise fail the job.
    """

    def __init__(
        self, spark: SparkSession, folder: str, quarantine: Workspace | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._quarantine = quarantine
        self._files = Files(spark, str(folder))

    def has(self, name: str) -> bool:
        return any(
            self._files.exists(f"{self.folder}/{name}.{file_format}")
            for file_format in FORMATS
        )

    def read(self, name: str, file_filter: Column | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtering files by a predicate on ``_metadata``."""
        return self._load(self.spark.read, name, self._path_of(name), file_filter)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. New rows must arrive as new files; rewritten files are not detected."""
        path = self._path_of(name)
        if not self._files.is_folder(path):
            # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
            path = f"{path[:-1]}{{{path[-1]}}}"
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self._load(
            self.spark.readStream.options(maxFileAge=MAX_FILE_AGE, **rate_limit),
            name,
            path,
        )

    def trips(
        self, after: Snapshots | None = None, until: Snapshots | None = None
    ) -> DataFrame:
        """Union booked and walk-up trips. If ``until`` is given, read only files modified in ``(after, until]``."""

        def build_mtime_filter(name: str) -> Column:
            return _file_modification_time().between(
                after[name].newest_millis + 1 if after else 0, until[name].newest_millis
            )

        return union_trip_sources(
            lambda name: self.read(name, build_mtime_filter(name) if until else None)
        )

    def trip_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the streaming equivalent of ``trips``."""
        return union_trip_sources(lambda name: self.stream(name, files_per_batch))

    def snapshots(
        self, names: Iterable[str], until: Snapshots | None = None
    ) -> dict[str, Snapshot]:
        """Snapshot each table's files, optionally excluding those newer than ``until``. Reads only file metadata."""

        def list_files(name: str) -> DataFrame:
            files = self.spark.read.load(
                self._path_of(name), "binaryFile", recursiveFileLookup=True
            )
            files = (
                files.filter(_file_modification_time() <= until[name].newest_millis)
                if until
                else files
            )
            return files.select(
                F.lit(name).alias("name"),
                "path",
                "length",
                _file_modification_time().alias("millis"),
            )

        listings = {name: list_files(name) for name in names}
        agg_exprs = (F.bit_xor(F.xxhash64("path", "length", "millis")), F.max("millis"))
        table_stats = (
            reduce(DataFrame.union, listings.values())
            .groupBy("name")
            .agg(*agg_exprs)
            .collect()
        )
        return dict.fromkeys(listings, Snapshot()) | {
            name: Snapshot(*values) for name, *values in table_stats
        }

    def only_grew_since(self, previous: Snapshots) -> bool:
        """Check that changes since ``previous`` are append-only: its files are unchanged and all others are newer."""
        return self.snapshots(previous, until=previous) == previous

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a short hash that changes when a file in these tables is added, removed or rewritten."""
        digests = sorted(snapshot.digest for snapshot in self.snapshots(names).values())
        return hashlib.sha256(str(digests).encode()).hexdigest()[:16]

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        name: str,
        path: str,
        file_filter: Column | None = None,
    ) -> DataFrame:
        schema = RAW_TABLES[name]
        is_csv = self._path_of(name).endswith(".csv")
        df = (
            raw_csv.scan(reader, path, schema)
            if is_csv
            else reader.load(path, "parquet", to_ddl(schema))
        )
        if file_filter is not None:
            df = df.filter(file_filter)
        if not is_csv:
            # Drop any extra columns added by partition discovery.
            return df.select(*schema)
        if self._quarantine is None or df.isStreaming:
            return raw_csv.select_valid_rows(df, schema, fail_on_bad=True)
        if count := self._quarantine.write(
            f"quarantined_{name}", raw_csv.select_rejected_lines(df, schema)
        ).count():
            log.warning(
                "%d bad lines of %s were set aside in quarantined_%s.",
                count,
                path,
                name,
            )
        return raw_csv.select_valid_rows(df, schema)

    def _path_of(self, name: str) -> str:
        for file_format in FORMATS:
            if self._files.exists(path := f"{self.folder}/{name}.{file_format}"):
                return path
        raise TableNotFound(
            f"Found neither {name}.parquet nor {name}.csv in {self.folder}"
        )


def union_trip_sources(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Call ``read_table`` for each trip table and union the results, tagged with ``trip_source``."""
    tagged_dfs = [
        read_table(table).select(F.lit(source).alias(SOURCE), "*")
        for source, table in TRIP_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def deserialize_snapshots(
    serialized: Mapping[str, list[int]] | None,
) -> dict[str, Snapshot] | None:
    """Rebuild snapshots from their JSON representation."""
    return serialized and {
        name: Snapshot(*values) for name, values in serialized.items()
    }


def _file_modification_time() -> Column:
    return F.unix_millis("_metadata.file_modification_time")
