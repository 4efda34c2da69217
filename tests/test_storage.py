from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallywheel.cli import main
from tallywheel.operators.frames import create_small_df
from tallywheel.plans import preparation
from tallywheel.schemas import RAW_TABLES
from tallywheel.session import shared_folder
from tallywheel.sources.csv_tables import read_untyped_csv
from tallywheel.sources.partitioned_table import PartitionedTable
from tallywheel.sources.raw import RawTables
from tallywheel.sources.versions import Versions
from tallywheel.sources.workspace import TableNotFound, Workspace
from tallywheel.streaming.counts import hourly_rentals_stream
from tests.support import (
    query_duckdb,
    assert_same_table,
    append_raw_file,
    collect_sorted_rows,
    run_statement,
    stopping_before_commit,
    write_raw_tables,
)

KEY_VALUE_SCHEMA = "key int, value string"


def upsert(stored, changes):
    return stored.join(changes, "key", "left_anti").unionByName(changes)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, KEY_VALUE_SCHEMA)


@pytest.fixture
def table(spark, output_dir):
    return PartitionedTable(
        spark, output_dir, KEY_VALUE_SCHEMA, F.floor(F.col("key") / 10)
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_overwrites_existing_table(spark, output_dir, pairs, file_format):
    Workspace(spark, output_dir).write("t", pairs((1, "old")), file_format)
    Workspace(spark, output_dir).write("t", pairs((2, "new")), file_format)
    assert collect_sorted_rows(Workspace(spark, output_dir).read("t")) == [(2, "new")]


def test_interrupted_write_preserves_previous_version(
    spark, output_dir, pairs, monkeypatch
):
    workspace = Workspace(spark, output_dir)
    workspace.write("t", pairs((1, "old")))
    with stopping_before_commit(monkeypatch, "t"), pytest.raises(InterruptedError):
        workspace.write("t", pairs((2, "lost")))
    assert collect_sorted_rows(workspace.read("t")) == [(1, "old")]
    workspace.write("t", pairs((3, "new")))
    assert collect_sorted_rows(workspace.read("t")) == [(3, "new")]


def test_missing_table_error_includes_table_name(spark, output_dir):
    with pytest.raises(TableNotFound, match="final_dataset"):
        Workspace(spark, output_dir).read("final_dataset")
    with pytest.raises(TableNotFound, match="weather"):
        RawTables(spark, output_dir).read("weather")


def test_conflicting_commit_is_rejected(spark, output_dir):
    versions = Versions(spark, output_dir)
    first, second = versions.begin(), versions.begin()
    versions.commit(first, by="first")
    with pytest.raises(FileExistsError):
        versions.commit(second, by="second")
    assert versions.latest().facts == {"by": "first"}


def test_merge_rewrites_only_affected_partitions(table, pairs):
    table.replace(pairs((1, "a"), (2, "b"), (11, "c"), (-5, "d")))
    files_before = set(table.read().inputFiles())
    table.merge(pairs((2, "B"), (3, "C")), upsert)
    assert collect_sorted_rows(table.read()) == [
        (-5, "d"),
        (1, "a"),
        (2, "B"),
        (3, "C"),
        (11, "c"),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_merge_can_delete_all_rows_in_partition(table, pairs):
    table.replace(pairs((1, "a"), (11, "c")))
    table.merge(
        pairs((11, None)),
        lambda stored, deletes: stored.join(deletes, "key", "left_anti"),
    )
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_append_is_idempotent_per_batch_id(table, pairs):
    for batch_id in (0, 0, 1, 1):
        table.append(pairs((batch_id, "x")), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, "x"), (1, "x")]


def test_repeated_appends_trigger_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr("tallywheel.sources.partitioned_table.MAX_PIECES", 3)
    for key in range(5):
        table.append(pairs((key, "x")))
    assert collect_sorted_rows(table.read()) == [(key, "x") for key in range(5)]
    assert len(table.read().inputFiles()) == 2


def test_append_can_skip_existing_keys(table, pairs):
    table.append(pairs((1, "first")), unless_stored=["key"])
    table.append(pairs((1, "again"), (2, "new")), unless_stored=["key"])
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "new")]


def test_unused_command_lists_only_orphaned_directories(
    spark, output_dir, pairs, capsys
):
    workspace = Workspace(spark, output_dir).within("reports")
    for value in ("old", "new"):
        workspace.write("plain", pairs((1, value)))
    workspace.stage("plain", pairs((1, "still being checked")))
    table = PartitionedTable(
        spark, f"{output_dir}/upserted", KEY_VALUE_SCHEMA, F.col("key")
    )
    table.replace(pairs((1, "a"), (2, "b")))
    table.merge(pairs((2, "B")), upsert)
    history = Versions(spark, f"{output_dir}/history")
    retained, abandoned, latest = history.begin_many(3)
    Path(abandoned.path).mkdir(parents=True)
    history.commit(retained)
    history.commit(latest)

    assert main(["unused", "--output", output_dir]) == 0
    unused_paths = [
        line.removeprefix(f"{output_dir}/")
        for line in capsys.readouterr().out.splitlines()
    ]
    assert unused_paths == [
        "history/v000002",
        "reports/plain/v000001",
        "upserted/v000001/part=2",
    ]


def test_csv_round_trip_preserves_special_characters(spark, output_dir, pairs):
    # Synthetic strings built from characters that CSV readers treat specially.
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('\r\n"\\, \t\0\ufeff#a', repeat=length)
    ]
    stored = Workspace(spark, output_dir).write("t", pairs(*enumerate(texts)), "csv")
    assert collect_sorted_rows(stored) == list(enumerate(texts))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_schema_is_inferred_from_headers_and_values(spark, tmp_path, line_end):
    (tmp_path / "t.csv").write_text(
        "datetime,date,other_day,whole,mixed,flag,padded,blank\n"
        "2011-03-13 02:30:00,2011-03-13,2011-03-13,7,1,True, 1,\n"
        ",,,,2.5,false,2,\n",
        newline=line_end,
    )
    df = read_untyped_csv(spark, str(tmp_path / "t.csv"))
    expected_types = [
        "timestamp_ntz",
        "timestamp_ntz",
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert [data_type for _, data_type in df.dtypes] == expected_types
    assert df.first() == (
        datetime(2011, 3, 13, 2, 30),
        datetime(2011, 3, 13),
        "2011-03-13",
        7,
        1,
        True,
        " 1",
        None,
    )


def test_raw_tables_support_csv_files(spark, small_dir, tmp_path):
    for name in ("registered_trips", "direct_trips", "weather", "holidays"):
        pdf = query_duckdb(small_dir, f"FROM {name}").to_pandas(
            integer_object_nulls=True
        )
        pdf.rename(columns={"holiday_date": "date"}).to_csv(
            tmp_path / f"{name}.csv", index=False
        )
    assert_same_table(
        preparation.final_dataset(spark, str(tmp_path)),
        run_statement(small_dir, "final_dataset"),
    )


def test_raw_tables_support_partitioned_directories(spark, small_dir, tmp_path):
    raw = RawTables(spark, small_dir)
    registered_df = raw.read("registered_trips").withColumn("year", F.year("datetime"))
    registered_df.write.partitionBy("year").parquet(
        str(tmp_path / "registered_trips.parquet")
    )
    raw.read("direct_trips").write.parquet(str(tmp_path / "direct_trips.parquet"))
    assert_same_table(
        preparation.hourly_rentals(spark, tmp_path),
        run_statement(small_dir, "hourly_rentals"),
    )
    assert_same_table(
        hourly_rentals_stream(spark, tmp_path),
        run_statement(small_dir, "hourly_rentals_by_source"),
    )


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    raw = RawTables(spark, write_raw_tables(tmp_path))
    initial_fingerprint = raw.fingerprint(RAW_TABLES)
    assert raw.fingerprint(RAW_TABLES) == initial_fingerprint
    append_raw_file(tmp_path, "holidays", [(1, date(2011, 1, 1), "Lantern Day")])
    assert raw.fingerprint(RAW_TABLES) != initial_fingerprint


def test_workspace_defaults_to_unique_directory_on_shared_storage(spark):
    first = Workspace(spark).path
    second = Workspace(spark).path
    assert first != second
    assert (
        Path(first).parent
        == Path(second).parent
        == Path(spark.sparkContext.getCheckpointDir())
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
