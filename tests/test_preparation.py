"""Test the outputs that preparation, ingestion and audit jobs write in addition to the rows they return."""

from datetime import datetime
from pathlib import Path

import pytest

from tallywheel.plans import audits, deliveries, demand_reports, ingestion, preparation
from tallywheel.sources.csv_exports import HOLIDAY_EXPORT, read_landed_lines
from tallywheel.sources.retention import find_unused_folders
from tallywheel.sources.workspace import TableNotFound, Workspace
from tests.awkward_tables import TRIP_LINES, timestamp_at, build_edge_case_tables
from tests.support import (
    assert_same_table,
    append_raw_file,
    collect_sorted_rows,
    settings,
    run_statement,
    stopping_before_commit,
    write_raw_tables,
)


def write_constant_hourly_tables(input_dir, hours):
    return write_raw_tables(
        input_dir,
        registered_trips=[(hour, timestamp_at(hour, 5), 1, 1) for hour in range(hours)],
        weather=[
            (hour, timestamp_at(hour), "clear", 1.0, 1.0, 1.0, 1.0)
            for hour in range(hours)
        ],
    )


def test_all_stages_are_stored_and_features_read_final_stage(
    spark, awkward_dir, empty_dir, output_dir
):
    preparation.final_dataset(spark, awkward_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    assert_same_table(
        workspace.read("hourly_rentals"), run_statement(awkward_dir, "hourly_rentals")
    )
    assert workspace.read("rentals_with_time_features").columns[-1] == "is_weekend"
    assert workspace.read("rentals_with_weather").columns[-1] == "windspeed_kmh"

    features_df = preparation.engineered_features(spark, empty_dir, output_dir)
    assert_same_table(features_df, run_statement(awkward_dir, "engineered_features"))


@pytest.mark.parametrize(("hours", "feature_rows"), [(168, 0), (169, 1)])
def test_first_week_is_dropped_as_lag_warmup(spark, tmp_path, hours, feature_rows):
    assert (
        preparation.engineered_features(
            spark, write_constant_hourly_tables(tmp_path, hours)
        ).count()
        == feature_rows
    )


def test_train_and_test_splits_are_stored(spark, awkward_dir, output_dir):
    row_counts = dict(
        preparation.chronological_split(spark, awkward_dir, output_dir)
        .select("split", "row_count")
        .collect()
    )
    assert row_counts == {
        name: Workspace(spark, output_dir).read(f"{name}_features").count()
        for name in ("train", "test")
    }


@pytest.mark.usefixtures("many_partitions")
def test_failed_validation_preserves_published_export(
    spark, tmp_path, awkward_dir, output_dir
):
    def read_published_timestamps():
        part_files = sorted(
            Path(
                Workspace(spark, output_dir).current("final_dataset_export").path
            ).glob("*.csv")
        )
        assert len(part_files) > 1
        lines = [
            line
            for part_file in part_files
            for line in part_file.read_text().splitlines()[1:]
        ]
        return [datetime.fromisoformat(line.split(",")[0]) for line in lines]

    passing_report_df = preparation.final_dataset_verified_export(
        spark, write_constant_hourly_tables(tmp_path / "in", 50), output_dir
    )
    assert all(check.passed for check in passing_report_df.collect())
    assert read_published_timestamps() == [timestamp_at(hour) for hour in range(50)]

    failing_report_df = preparation.final_dataset_verified_export(
        spark, awkward_dir, output_dir
    )
    assert [
        check.check_name for check in failing_report_df.collect() if not check.passed
    ] == ["unique_hours"]
    assert read_published_timestamps() == [timestamp_at(hour) for hour in range(50)]


def test_every_line_is_either_loaded_or_quarantined(spark, awkward_dir, output_dir):
    loaded_df = ingestion.read_trip_files(spark, awkward_dir, output_dir).filter(
        "file_id = 1"
    )
    quarantined = collect_sorted_rows(
        Workspace(spark, output_dir).read("quarantined_trips").filter("file_id = 1")
    )
    assert loaded_df.count() == sum(TRIP_LINES.values())
    assert [row[1:3] for row in quarantined] == [
        (line_no, line)
        for line_no, (line, is_valid) in enumerate(TRIP_LINES.items(), 2)
        if not is_valid
    ]
    assert {row[3] for row in quarantined} == {
        "malformed line",
        "impossible datetime",
        "impossible id",
    }


def test_large_export_file_is_loaded_in_multiple_partitions(
    spark, tmp_path, output_dir
):
    valid_lines = [
        f'{holiday_id},2011-01-17,"Bells, ""Boats"" \\ "' for holiday_id in range(300)
    ]
    # These records are intentionally invalid.
    invalid_lines = [
        "1,2011-01-32,Never",
        '"2,2011-01-17,Unclosed',
        " 3,2011-01-17,Padded ",
        "#4,2011-01-17,Commented",
    ]
    (tmp_path / "export.csv").write_bytes(
        "\r\n".join(["id,date,holiday", *invalid_lines, "", *valid_lines]).encode()
    )
    workspace = Workspace(spark, output_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_landed_lines(spark, str(tmp_path / "export.csv"))
        assert lines_df.rdd.getNumPartitions() > 4
        loaded_df = ingestion.load_exports(workspace, lines_df, HOLIDAY_EXPORT)
    assert collect_sorted_rows(loaded_df.select("id", "holiday")) == [
        (holiday_id, 'Bells, "Boats" \\ ') for holiday_id in range(300)
    ]
    assert sorted(
        row.line for row in workspace.read("quarantined_holidays").collect()
    ) == sorted(invalid_lines)


def test_coverage_audit_stores_detail_reports(spark, awkward_dir, output_dir):
    with pytest.raises(TableNotFound):
        audits.audit_stored_coverage(spark, awkward_dir, output_dir)
    audits.hour_coverage_audit(spark, awkward_dir, output_dir)
    for report in ("hour_coverage_gaps", "first_duplicate_hours"):
        assert_same_table(
            Workspace(spark, output_dir).read(report),
            run_statement(awkward_dir, report),
        )


def test_merge_handles_out_of_order_updates_and_interrupted_commit(
    spark, tmp_path, output_dir, monkeypatch
):
    tables = build_edge_case_tables()
    updates_desc = sorted(tables.pop("trip_updates"), key=lambda update: -update[1])
    input_dir = write_raw_tables(
        tmp_path / "in", **tables, trip_updates=updates_desc[:7]
    )
    deliveries.merge_trip_updates(spark, input_dir, output_dir)
    expected_before = run_statement(input_dir, "merge_trip_updates")

    append_raw_file(input_dir, "trip_updates", updates_desc[5:])
    with stopping_before_commit(monkeypatch, "winners"), pytest.raises(
        InterruptedError
    ):
        deliveries.merge_trip_updates(spark, input_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    assert_same_table(
        deliveries.StoredTrips(workspace).read().drop("update_id"), expected_before
    )

    merged_df = deliveries.merge_trip_updates(spark, input_dir, output_dir)
    assert_same_table(merged_df, run_statement(input_dir, "merge_trip_updates"))
    assert set(
        deliveries.merge_trip_updates(spark, input_dir, output_dir).inputFiles()
    ) == set(merged_df.inputFiles())
    assert [
        row[0] for row in collect_sorted_rows(workspace.read("rejected_trip_updates"))
    ] == [14, 15, 16]


def test_merge_ingests_new_files_without_rewriting_existing_trips(
    spark, tmp_path, output_dir
):
    tables = build_edge_case_tables()
    second_batch = {
        name: tables[name][::2] for name in ("registered_trips", "trip_updates")
    }
    input_dir = write_raw_tables(
        tmp_path / "in", **tables | {name: tables[name][1::2] for name in second_batch}
    )
    deliveries.merge_trip_updates(spark, input_dir, output_dir)
    existing_files = (
        deliveries.StoredTrips(Workspace(spark, output_dir))
        .originals.read()
        .inputFiles()
    )

    new_files = [
        append_raw_file(input_dir, name, rows) for name, rows in second_batch.items()
    ]
    merged_df = deliveries.merge_trip_updates(spark, input_dir, output_dir)
    assert_same_table(merged_df, run_statement(input_dir, "merge_trip_updates"))
    assert set(existing_files) < set(merged_df.inputFiles())
    new_files[0].unlink()
    assert_same_table(
        deliveries.merge_trip_updates(spark, input_dir, output_dir),
        run_statement(input_dir, "merge_trip_updates"),
    )


def test_stale_stored_table_logs_warning(spark, tmp_path, output_dir, caplog):
    input_dir = write_constant_hourly_tables(tmp_path / "in", 5)
    preparation.final_dataset(spark, input_dir, output_dir)
    append_raw_file(input_dir, "weather", [])
    preparation.rentals_with_weather(spark, input_dir, output_dir)
    assert "out of date" not in caplog.text
    preparation.engineered_features(spark, input_dir, output_dir)
    assert "The stored final_dataset is out of date: weather changed" in caplog.text


def test_export_directory_contains_only_latest_version(spark, tmp_path, output_dir):
    for hours in (3, 5):
        preparation.stored_table_round_trip(
            spark,
            write_constant_hourly_tables(tmp_path / str(hours), hours),
            output_dir,
        )
    part_files = Path(output_dir, "prepared_dataset_by_source").rglob("*.csv")
    assert (
        sum(len(part_file.read_text().splitlines()) - 1 for part_file in part_files)
        == 5
    )
    assert len(list(find_unused_folders(spark, output_dir))) == 1


def write_files(input_dir, files):
    for name, lines in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text("\n".join(["header", *lines]))
    return str(input_dir)


def test_raw_csv_ingestion_handles_missing_values_and_invalid_lines(
    spark, tmp_path, output_dir
):
    # These lines are intentionally invalid.
    reasons_by_line = {
        "3,2011-02-30 00:00:00,1,1": "impossible datetime",
        "4,1": "malformed line",
        "5,,,,": "malformed line",
    }
    files = {
        "registered_trips.csv": [
            "1,2011-03-01 00:10:00,NA,1",
            "2,NA,1,1",
            *reasons_by_line,
        ],
        "direct_trips.csv": ["1,2011-03-01 00:20:00,,NaN"],
        "weather.csv": ["1,2011-03-01 00:00:00,clear,NA,1e1,3,4"],
        "holidays.csv": ['1,2011-03-01,"Bells, Boats"'],
    }
    input_dir = write_files(tmp_path / "in", files)
    [row] = collect_sorted_rows(preparation.final_dataset(spark, input_dir, output_dir))
    assert (*row[:2], *row[-6:]) == (timestamp_at(0), 2, "clear", None, 10, 3, 4, True)
    quarantined = (
        Workspace(spark, output_dir).read("quarantined_registered_trips").collect()
    )
    assert {row.line: row.reason for row in quarantined} == reasons_by_line
    assert all(row.file_path.endswith("/registered_trips.csv") for row in quarantined)
    with pytest.raises(Exception, match="Bad CSV line"):
        demand_reports.mean_demand_by_hour(spark, input_dir).collect()


def test_overlapping_files_publish_one_row_per_hour(spark, tmp_path, output_dir):
    files = {
        "trips/a.csv": [
            "1,2011-03-01 00:10:00,NA,1",
            "cut off on purpose",
            "2,2011-03-01 01:00:00,1,1",
        ],
        "trips/b.csv": ["1,2011-03-01 00:10:00,NA,1"],
        "weather/a.csv": ["9,2011-03-01 00:00:00,snow,9,9,9,9"] * 3,
        "weather/b.csv": [
            "2,2011-03-01 00:00:00,clouds,2,2,2,2",
            "1,2011-03-01 00:00:00,Clear ,NA,1,1,1",
        ],
        "holidays/a.csv": [
            "1,2011-03-01,NA",
            "2,2011-03-01,Bell Day",
            "3,2011-03-01,Boat Day",
        ],
    }
    input_dir = write_files(tmp_path / "in", files)
    for _ in range(2):
        rows = collect_sorted_rows(
            ingestion.final_dataset_from_files(spark, input_dir, output_dir)
        )
    assert [(*row[:2], *row[-6:]) for row in rows] == [
        (timestamp_at(0), 2, "Clear ", None, 1, 1, 1, True),
        (timestamp_at(1), 1, None, None, None, None, None, True),
    ]
    assert (
        spark.read.csv(f"{output_dir}/final_dataset_from_files", header=True).count()
        == 2
    )
    [quarantined_row] = Workspace(spark, output_dir).read("quarantined_trips").collect()
    assert quarantined_row.file_path.endswith("trips/a.csv")
