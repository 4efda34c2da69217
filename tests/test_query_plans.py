"""Test the physical plan properties that allow jobs to scale with data volume."""

import re

import pytest
from pyspark.sql import functions as F

from tallywheel.operators.corrections import get_latest_updates
from tallywheel.plans import (
    audits,
    datasets,
    deliveries,
    locations,
    preparation,
    serving,
    survival,
)
from tallywheel.sources.csv_exports import (
    TRIP_EXPORT,
    extract_export_lines,
    parse_lines,
)
from tallywheel.sources.raw import RawTables
from tests.awkward_tables import timestamp_at
from tests.support import collect_sorted_rows, settings, write_raw_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_preparation_reads_one_trip_column_and_shuffles_only_partial_counts(
    spark, small_dir, plan_of
):
    plan = plan_of(datasets.build_prepared_dataset(spark, small_dir))
    assert plan.count("ReadSchema: struct<datetime:timestamp_ntz>") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_weather_and_holidays_are_not_broadcast_above_threshold(
    spark, small_dir, plan_of
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in plan_of(
            datasets.build_prepared_dataset(spark, small_dir)
        )


def test_location_windows_share_one_shuffle(spark, small_dir, plan_of):
    for df in (
        datasets.build_split_features(spark, small_dir, locations.SERIES),
        locations.location_lag_skew(spark, small_dir),
        locations.location_naive_forecast_metrics(spark, small_dir),
    ):
        assert plan_of(df).count("Exchange hashpartitioning") == 2


def test_location_features_require_one_sort(spark, small_dir, plan_of):
    assert (
        plan_of(
            datasets.build_split_features(spark, small_dir, locations.SERIES)
        ).count("- Sort [")
        == 1
    )


def test_location_partition_count_scales_with_trip_volume(spark, tmp_path, monkeypatch):
    input_dir = write_raw_tables(
        tmp_path,
        direct_trips=[(n, timestamp_at(n % 10), 1, n // 10) for n in range(2000)],
    )
    expected = collect_sorted_rows(
        datasets.build_prepared_dataset(spark, input_dir, locations.SERIES)
    )
    monkeypatch.setattr(datasets, "TRIPS_PER_TASK", 50)
    prepared_df = datasets.build_prepared_dataset(spark, input_dir, locations.SERIES)
    assert (
        prepared_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3 * 50
    )
    assert collect_sorted_rows(prepared_df) == expected


def test_file_kind_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(
        parse_lines(
            extract_export_lines(
                RawTables(spark, small_dir).read("raw_files"), TRIP_EXPORT
            ),
            TRIP_EXPORT,
        )
    )
    assert "EqualTo(file_kind,trips)" in plan
    assert "Exchange" not in plan


def test_latest_updates_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(get_latest_updates(RawTables(spark, small_dir).read("trip_updates")))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        preparation.citywide_clock_lags,
        audits.time_order_check,
        audits.repeated_trips,
        deliveries.data_version_changes,
        locations.location_coverage_gaps,
        serving.request_history_lookup,
        survival.survival_roc_curve,
        survival.survival_roc_auc,
    ],
)
def test_ordered_jobs_avoid_global_windows_cross_joins_and_python_udfs(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert not re.search(
        r"Sort .*\n.*Exchange SinglePartition|CartesianProduct|NestedLoop|Python", plan
    )


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_trips_are_numbered_across_multiple_partitions(spark, tmp_path):
    trips = [(0, timestamp_at(50), 1, 1)] * 6000 + [
        (n, timestamp_at(n % 100), 1, 1) for n in range(1, 2001)
    ]
    numbered_df = preparation.trip_time_index(
        spark, write_raw_tables(tmp_path, direct_trips=trips)
    )
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(trips) / 4
    )
