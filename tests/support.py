"""Test helpers for writing small raw tables, querying them with DuckDB and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallywheel.models.demand import DemandModel
from tallywheel.models.linear import LinearModel
from tallywheel.schemas import RAW_TABLES
from tallywheel.sources.versions import Versions
from tallywheel.statements import build_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}

# Disable partition coalescing and broadcast joins so small inputs are shuffled the same way as large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def append_raw_file(data_dir, table_name, rows):
    """Append rows to a raw table as a new Parquet file and return its path."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in RAW_TABLES[table_name].items()
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    path = Path(data_dir) / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return path


def write_raw_tables(data_dir, **tables):
    """Write every raw table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in RAW_TABLES:
        append_raw_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir, name):
    """Run one of the library's named SQL statements in DuckDB and return the result."""
    return query_duckdb(data_dir, build_statement(name))


def features_as_of(version, tables, work_dir):
    """Return the engineered features after merging trip updates up to and including ``version``."""
    tables = tables | {
        "trip_updates": [
            update for update in tables["trip_updates"] if update[1] <= version
        ]
    }
    merged = collect_sorted_rows(
        run_statement(
            write_raw_tables(work_dir / "delivered", **tables), "merge_trip_updates"
        )
    )
    for source in ("registered", "direct"):
        tables[f"{source}_trips"] = [trip[1:5] for trip in merged if trip[0] == source]
    return run_statement(
        write_raw_tables(work_dir / "merged", **tables), "engineered_features"
    )


def make_lag_offset_model(offset):
    """Build a demand model that predicts the previous hour's demand plus a constant offset."""
    regressor = LinearModel(
        ["lag_1h"], "conditions", [0.0], [1.0], [1.0], ["clear"], [0.0], offset
    )
    return DemandModel(regressor, False, {"lag_1h": "double", "conditions": "string"})


def collect_sorted_rows(table):
    """Return the rows of a Spark DataFrame or Arrow table as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_table(df, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(name, ARROW_TYPES[data_type]) for name, data_type in df.dtypes] == [
        (field.name, field.type) for field in expected.schema
    ], f"{df.dtypes} differs from {expected.schema}"
    actual_rows = collect_sorted_rows(df)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_before_commit(monkeypatch, folder_name, after=0):
    """Simulate a job killed after writing a version's files to ``folder_name`` but before committing them."""
    original_commit = Versions.commit
    committed_drafts = []

    def commit_or_fail(version_store, draft, **metadata):
        if Path(version_store.root).name == folder_name:
            if len(committed_drafts) == after:
                raise InterruptedError("stopped for the test")
            committed_drafts.append(draft)
        return original_commit(version_store, draft, **metadata)

    with monkeypatch.context() as patch:
        patch.setattr(Versions, "commit", commit_or_fail)
        yield


def _sort_key(row):
    def key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7f}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(key, row))


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
