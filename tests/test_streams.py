"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallywheel.models.store import ModelStore
from tallywheel.plans import ingestion
from tallywheel.plans.releases import Releases
from tallywheel.sources.workspace import Workspace
from tallywheel.streaming.corrections import corrected_hourly_stream
from tallywheel.streaming.counts import (
    hourly_rentals_stream,
    location_demand_stream,
    quarantined_trip_lines,
    trip_file_stream,
)
from tallywheel.streaming.refresh import refresh_on_new_data
from tallywheel.streaming.windows import watermarked_hourly_stream
from tests.awkward_tables import timestamp_at, build_edge_case_tables
from tests.plain_fits import ridge_predictions, rmse, split_chronologically
from tests.support import (
    query_duckdb,
    assert_same_table,
    features_as_of,
    append_raw_file,
    collect_sorted_rows,
    run_statement,
    stopping_before_commit,
    write_raw_tables,
)

TRIP_TABLES = ["registered_trips", "direct_trips"]


def find_commit_files(output_dir):
    return set(Path(output_dir).rglob("_COMMIT.json"))


def test_stream_ingests_new_file_with_old_modification_time(
    spark, tmp_path, output_dir
):
    input_dir = write_raw_tables(
        tmp_path / "in", direct_trips=[(1, timestamp_at(0), 1, 1)]
    )
    hourly_rentals_stream(spark, input_dir, output_dir)
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(
        append_raw_file(input_dir, "direct_trips", [(2, timestamp_at(0), 1, 1)]),
        (one_year_ago, one_year_ago),
    )
    assert collect_sorted_rows(hourly_rentals_stream(spark, input_dir, output_dir)) == [
        (timestamp_at(0), 0, 2, 2)
    ]


def test_file_stream_quarantines_same_rows_as_batch_load(
    spark, awkward_dir, output_dir
):
    trip_file_stream(spark, awkward_dir, output_dir)
    ingestion.read_trip_files(spark, awkward_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    assert collect_sorted_rows(
        quarantined_trip_lines(workspace).read()
    ) == collect_sorted_rows(workspace.read("quarantined_trips"))


def test_late_trips_are_accepted_until_watermark_closes_window(
    spark, tmp_path, output_dir, caplog
):
    direct = [(hour, timestamp_at(hour), 1, 1) for hour in (0, 90, 100)]
    registered = [(0, timestamp_at(101), 1, 1)]
    input_dir = write_raw_tables(
        tmp_path / "in", direct_trips=direct, registered_trips=registered
    )
    watermarked_hourly_stream(spark, input_dir, output_dir, lateness="1 day")
    append_raw_file(
        input_dir,
        "registered_trips",
        [(1, timestamp_at(0, 30), 1, 1), (2, timestamp_at(90, 30), 1, 1)],
    )
    counts_df = watermarked_hourly_stream(
        spark, input_dir, output_dir, lateness="1 day"
    )
    assert collect_sorted_rows(counts_df) == [
        (timestamp_at(0), 1),
        (timestamp_at(90), 2),
        (timestamp_at(100), 1),
        (timestamp_at(101), 1),
    ]
    assert caplog.text.count("rows for 1 closed windows came too late") == 1


def test_faster_source_does_not_advance_watermark_past_slower_source(
    spark, small_dir, tmp_path, caplog
):
    input_dir = write_raw_tables(tmp_path)
    for name, num_files in {"registered_trips": 8, "direct_trips": 2}.items():
        trips = sorted(
            collect_sorted_rows(
                query_duckdb(small_dir, f"FROM {name} WHERE datetime IS NOT NULL")
            ),
            key=lambda trip: trip[1],
        )
        for i in range(num_files):
            path = append_raw_file(
                input_dir,
                name,
                trips[i * len(trips) // num_files : (i + 1) * len(trips) // num_files],
            )
            os.utime(path, (1e9 + i, 1e9 + i))
    assert_same_table(
        watermarked_hourly_stream(spark, input_dir, files_per_batch=1),
        run_statement(small_dir, "hourly_rentals"),
    )
    assert "too late" not in caplog.text


def test_corrected_counts_reflect_added_and_deleted_trip_files(
    spark, tmp_path, output_dir
):
    tables = build_edge_case_tables()
    second_batch = {name: tables[name][::2] for name in (*TRIP_TABLES, "trip_updates")}
    input_dir = write_raw_tables(
        tmp_path / "in", **tables | {name: tables[name][1::2] for name in second_batch}
    )
    corrected_hourly_stream(spark, input_dir, output_dir)
    new_files = [
        append_raw_file(input_dir, name, rows) for name, rows in second_batch.items()
    ]
    assert_same_table(
        corrected_hourly_stream(spark, input_dir, output_dir),
        run_statement(input_dir, "corrected_location_counts"),
    )
    new_files[0].unlink()
    assert_same_table(
        corrected_hourly_stream(spark, input_dir, output_dir),
        run_statement(input_dir, "corrected_location_counts"),
    )


def test_refreshed_models_outperform_mean_and_ridge_baselines(
    spark, medium_dir, tmp_path
):
    table_names = (*TRIP_TABLES, "trip_updates", "weather", "holidays")
    tables = {
        name: collect_sorted_rows(query_duckdb(medium_dir, f"FROM {name}"))
        for name in table_names
    }
    summaries = refresh_on_new_data(spark, medium_dir).collect()
    assert len(summaries) == 3
    for summary in summaries:
        features = features_as_of(
            summary.data_version, tables, tmp_path / str(summary.data_version)
        )
        split_pdf = split_chronologically(features.to_pandas().sort_values("row_no"))
        y_train, y_test = (
            split_pdf.total_count[split_pdf.split == name] for name in ("train", "test")
        )
        assert summary.rmse_test <= 0.7 * rmse(y_test, y_train.mean())
        assert summary.rmse_test < rmse(
            y_test, ridge_predictions(split_pdf, "raw")[y_test.index]
        )


def test_each_data_version_is_released_exactly_once(
    spark, tmp_path, output_dir, monkeypatch
):
    tables = build_edge_case_tables()
    updates = tables.pop("trip_updates")
    input_dir = write_raw_tables(tmp_path / "in", **tables)
    assert refresh_on_new_data(spark, input_dir, output_dir).isEmpty()

    append_raw_file(
        input_dir, "trip_updates", [update for update in updates if update[1] == 1]
    )
    with stopping_before_commit(monkeypatch, "versions"), pytest.raises(
        StreamingQueryException, match="stopped for"
    ):
        refresh_on_new_data(spark, input_dir, output_dir)
    first_summary = collect_sorted_rows(
        refresh_on_new_data(spark, input_dir, output_dir)
    )
    append_raw_file(
        input_dir, "trip_updates", [update for update in updates if update[1] > 1]
    )
    summary = collect_sorted_rows(refresh_on_new_data(spark, input_dir, output_dir))
    assert summary[:1] == first_summary

    releases = Releases(Workspace(spark, output_dir))
    commit_files = find_commit_files(output_dir)
    releases_by_version = {
        release.facts["data_version"]: release
        for release in releases.versions.history()
    }
    model_records = [
        version.facts for version in ModelStore(spark, output_dir).versions.history()
    ][::-1]
    assert (
        [record["data_version"] for record in model_records]
        == [row[0] for row in summary]
        == [1, 2, 3, 5]
    )
    rentals_by_version = collect_sorted_rows(
        run_statement(input_dir, "hourly_rentals_by_version")
    )
    for row, record in zip(summary, model_records):
        version = row[0]
        counts = [
            count
            for data_version, _, count in rentals_by_version
            if data_version == version
        ]
        features = features_as_of(
            version, build_edge_case_tables(), tmp_path / str(version)
        )
        expected_sizes = (
            sum(counts),
            len(counts),
            len(features),
            int(0.8 * len(features)),
        )
        assert row == (version, *expected_sizes, record["metrics"]["rmse_test"])
        assert_same_table(
            releases.tables(releases_by_version[version]).read("engineered_features"),
            features,
        )

    assert (
        collect_sorted_rows(refresh_on_new_data(spark, input_dir, output_dir))
        == summary
    )
    assert find_commit_files(output_dir) == commit_files
    append_raw_file(input_dir, "trip_updates", updates)
    assert (
        collect_sorted_rows(refresh_on_new_data(spark, input_dir, output_dir))
        == summary
    )
    assert len(list(ModelStore(spark, output_dir).versions.history())) == len(
        model_records
    )
