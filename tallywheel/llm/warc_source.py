"""``warc``: a Spark data source for web archives.

The reader assigns whole files to partitions and evaluates filters on record headers before reading the payload. It
skips the payloads of filtered-out records, or of all records if the schema has no ``payload``. Paths are opened with
PyArrow, so they can be local or on HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywheel.llm.warc_records import (
    MalformedArchiveError,
    Record,
    gzip_record,
    serialize_headers,
    iter_records,
)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# Each column's Spark type and extractor, in the order the fields are read from a record.
COLUMNS: dict[str, tuple[str, Callable[[Record], Any]]] = {
    **{
        column: ("string", lambda record, name=header.lower(): record.headers.get(name))
        for column, header in HEADER_COLUMNS.items()
    },
    "content_length": ("long", lambda record: int(record.headers["content-length"])),
    "other_headers": (
        "map<string,string>",
        lambda record: _drop_reserved_headers(record.headers),
    ),
    "http_status": ("int", lambda record: record.http()[0]),
    "http_content_type": (
        "string",
        lambda record: record.http()[1].get("content-type"),
    ),
    "http_headers": ("map<string,string>", lambda record: record.http()[1]),
    "payload": ("binary", Record.read_payload),
}
FILTERABLE_COLUMNS = [
    column
    for column, (data_type, _) in COLUMNS.items()
    if data_type in ("string", "long", "int")
]
RESERVED_HEADERS = {"content-length", *map(str.lower, HEADER_COLUMNS.values())}

COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, values: value in values
    or (None if None in values else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
NULL_AWARE_PREDICATES = {
    source.IsNull: lambda value, _: value is None,
    source.IsNotNull: lambda value, _: value is not None,
    source.EqualNullSafe: lambda value, condition: value == condition.value,
}

WARC_SUFFIXES = (".warc", ".warc.gz")
TARGET_FILE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
BATCH_ROWS = 4096
IO_BUFFER_BYTES = 1 << 18


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | None = None,
) -> DataFrame:
    """Read the records matching ``where`` from a file, or from the ``.warc`` and ``.warc.gz`` files under a directory.

    Returns one row per record, with nulls for missing headers. A directory without archives gives an empty DataFrame.
    A malformed file fails the job with an error that names the file.

    Only ``where`` is pushed down. Spark 4.1 applies the most recently pushed filters to every scan of a loaded Python
    source, so also pushing down later filters would drop rows whenever the DataFrame is reused with different filters.
    """
    _register_data_source(spark)
    options = {
        "partition_bytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        "min_partitions": spark.sparkContext.defaultParallelism,
        "push_filters": where is not None,
    }
    records_df = spark.read.load(
        path, WarcSource.name(), _build_schema(columns), **options
    )
    # The partition ID check is always true, but Spark treats it as nondeterministic and won't push filters past it.
    return (
        records_df
        if where is None
        else records_df.where(where & (F.spark_partition_id() >= 0))
    )


def write_warc(
    df: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES, level: int = 6
) -> None:
    """Append rows to a directory as gzipped WARC files of about ``file_bytes``, committed once all tasks succeed.

    Accepts any subset of the read schema and ignores other columns. Null headers are omitted, and a null payload is
    written as empty. A row with an ``http_status`` is wrapped in an HTTP response. Rows are not deduplicated.
    """
    _register_data_source(df.sparkSession)
    warc_df = df.select(*(column for column in COLUMNS if column in df.columns))
    warc_df.write.save(
        path, WarcSource.name(), "append", file_bytes=file_bytes, level=level
    )


class WarcSource(source.DataSource):
    """WARC source with read options ``partition_bytes``, ``min_partitions`` and ``push_filters``; see ``read_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes=int(self.options.get("partition_bytes", TARGET_FILE_BYTES)),
            min_partitions=int(self.options.get("min_partitions", 1)),
            takes_filters=self.options.get("push_filters", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead."
            )
        file_bytes = int(self.options.get("file_bytes", TARGET_FILE_BYTES))
        return WarcWriter(
            self.options["path"],
            file_bytes,
            int(self.options.get("level", 6)),
            uuid.uuid4().hex,
        )


@dataclass
class WarcReader(source.DataSourceReader):
    path: str
    schema: StructType
    partition_bytes: int = TARGET_FILE_BYTES
    min_partitions: int = 1
    takes_filters: bool = False
    filters: Sequence[source.Filter] = ()

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Push down filters on header columns, WARC headers before HTTP headers, and return the remaining filters."""
        if not self.takes_filters:
            return filters
        pushed = [
            condition
            for condition in filters
            if _get_filter_column(condition) in FILTERABLE_COLUMNS
        ]
        self.filters = sorted(
            pushed,
            key=lambda condition: FILTERABLE_COLUMNS.index(
                _get_filter_column(condition)
            ),
        )
        return [
            condition
            for condition in filters
            if _get_filter_column(condition) not in FILTERABLE_COLUMNS
        ]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole files by size. Files aren't splittable, as payload content can look like a record boundary."""
        files = sorted(
            _list_archives(self.path), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            self.partition_bytes, sum(file.size for file in files) / self.min_partitions
        )
        file_groups, group_bytes = [[]], 0
        for file in files:
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return list(map(source.InputPartition, file_groups))

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, buffered_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, paths: list[str]) -> Iterator[dict[str, Any]]:
        filesystem, _ = _resolve_filesystem(self.path)
        extractors = {column: COLUMNS[column][1] for column in self.schema.names}
        for path in paths:
            with io.BufferedReader(
                filesystem.open_input_file(path), IO_BUFFER_BYTES
            ) as file:
                try:
                    for record in iter_records(file):
                        if all(
                            _evaluate_filter(condition, record)
                            for condition in self.filters
                        ):
                            yield {
                                column: extract(record)
                                for column, extract in extractors.items()
                            }
                except (MalformedArchiveError, zlib.error) as error:
                    raise MalformedArchiveError(
                        f"{path}, near byte {file.tell()}: {error}"
                    ) from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Writes to a hidden per-job staging directory and commits only the files of task attempts that Spark accepts."""

    path: str
    file_bytes: int
    level: int
    job: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, _, staging_dir = self._folders()
        filesystem.create_dir(staging_dir)
        file_names, file = [], None
        with ExitStack() as stack:
            for batch in iterator:
                for row in batch.to_pylist():
                    if file is None or file.tell() >= self.file_bytes:
                        stack.close()
                        file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                        stream = filesystem.open_output_stream(
                            f"{staging_dir}/{file_names[-1]}", None, IO_BUFFER_BYTES
                        )
                        file = stack.enter_context(stream)
                    file.write(self._record(row))
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir, staging_dir = self._folders()
        filesystem.create_dir(staging_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{staging_dir}/{name}", f"{output_dir}/{name}")
        filesystem.delete_dir(staging_dir)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        self.commit([])

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        filesystem, output_dir = _resolve_filesystem(self.path)
        return filesystem, output_dir, f"{output_dir}/_staging-{self.job}"

    def _record(self, row: dict[str, Any]) -> bytes:
        block = row.get("payload") or b""
        headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        if row.get("http_status") is not None:
            http_headers = {"content-type": row.get("http_content_type")}
            http_headers |= {
                name.lower(): value for name, value in row.get("http_headers") or ()
            }
            http_headers |= {
                "transfer-encoding": None,
                "content-length": len(block) or None,
            }
            block = (
                serialize_headers(f"HTTP/1.1 {row['http_status']} ", http_headers)
                + block
            )
            headers["Content-Type"] = "application/http;msgtype=response"
        return gzip_record(
            headers | _drop_reserved_headers(dict(row.get("other_headers") or ())),
            block,
            self.level,
        )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {COLUMNS[column][0]}" for column in columns)


def _drop_reserved_headers(headers: dict[str, str]) -> dict[str, str]:
    return {
        name: value
        for name, value in headers.items()
        if name.lower() not in RESERVED_HEADERS
    }


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return (
        fs.LocalFileSystem(),
        Path(re.sub("^file:(//)?", "", path)).absolute().as_posix(),
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    visible_entries = (
        file
        for file in entries
        if not re.search("/[._]", file.path[len(root.rstrip("/")) :])
    )
    return [
        file
        for file in visible_entries
        if file.is_file and file.path.endswith(WARC_SUFFIXES)
    ]


def _get_filter_column(condition: source.Filter) -> str | None:
    if isinstance(condition, source.Not):
        return _get_filter_column(condition.child)
    is_supported = (
        type(condition) in COMPARISONS or type(condition) in NULL_AWARE_PREDICATES
    )
    return ".".join(condition.attribute) if is_supported else None


def _evaluate_filter(condition: source.Filter, record: Record) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns ``None``."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = COLUMNS[condition.attribute[0]][1](record)
    if predicate := NULL_AWARE_PREDICATES.get(type(condition)):
        return predicate(value, condition)
    return (
        None if value is None else COMPARISONS[type(condition)](value, condition.value)
    )
