from datetime import date
from math import sqrt
from pathlib import Path

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from tallywheel.models.store import ModelStore
from tallywheel.models.trees import TreeModel
from tallywheel.plans import monitoring, serving
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import TableNotFound, Workspace
from tests.awkward_tables import timestamp_at, build_edge_case_tables
from tests.plain_fits import split_chronologically
from tests.support import (
    features_as_of,
    make_lag_offset_model,
    collect_sorted_rows,
    write_raw_tables,
)


def test_reproduces_production_run_after_later_deliveries(
    spark, awkward_dir, tmp_path, output_dir
):
    actual = collect_sorted_rows(
        monitoring.reproduce_production_run(spark, awkward_dir, output_dir)
    )
    rows = split_chronologically(
        features_as_of(1, build_edge_case_tables(), tmp_path)
        .to_pandas()
        .sort_values("row_no")
    )
    assert [row[:6] for row in actual] == [
        (
            name,
            1,
            len(group),
            group.total_count.sum(),
            group.datetime.min(),
            group.datetime.max(),
        )
        for name, group in rows.groupby("split")
    ]
    assert all(
        recomputed == pytest.approx(recorded, rel=1e-9)
        for *_, recorded, recomputed in actual
    )

    paths_before = set(Path(output_dir).rglob("*"))
    assert (
        collect_sorted_rows(
            monitoring.verify_production_model(spark, awkward_dir, output_dir)
        )
        == actual
    )
    assert set(Path(output_dir).rglob("*")) == paths_before


def test_missing_data_version_is_reported_in_error(spark, awkward_dir, output_dir):
    store = ModelStore(spark, output_dir)
    store.promote(store.register(make_lag_offset_model(0.0), {"data_version": 2}))
    with pytest.raises(TableNotFound, match="Data version 2"):
        monitoring.verify_production_model(spark, awkward_dir, output_dir)


def test_compares_served_predictions_with_actual_rentals(spark, tmp_path, output_dir):
    # The model predicts the lag supplied in the request. Actual rental counts are 2, 0 and 1 at hours 0, 1 and 800.
    request_inputs = [
        (timestamp_at(0, 10), 3.0),
        (timestamp_at(0, 50), 2.0),
        (timestamp_at(1), 2.0),
        (timestamp_at(800), 5.0),
        (timestamp_at(801), 9.0),
        (timestamp_at(1), -1.0),
    ]
    requests = [
        (request_id, timestamp_at(0), time, "clear", None, lag, 0.0)
        for request_id, (time, lag) in enumerate(request_inputs)
    ]
    trips = [
        (trip_id, timestamp_at(hour, 5), 1, 1)
        for trip_id, hour in enumerate([0, 0, 800])
    ]
    input_dir = write_raw_tables(
        tmp_path / "in", direct_trips=trips, prediction_requests=requests + requests[:1]
    )
    store = ModelStore(spark, output_dir)
    store.promote(
        store.register(
            make_lag_offset_model(0.0), {"trained_until": str(timestamp_at(1))}
        )
    )
    serving.score_requests(spark, input_dir, output_dir)

    assert collect_sorted_rows(
        monitoring.served_prediction_accuracy(spark, input_dir, output_dir)
    ) == [
        (
            date(2011, 3, 1),
            False,
            3,
            *map(pytest.approx, (4 / 3, 7 / 3, sqrt(5 / 3), 1, -7 / 8)),
        ),
        (date(2011, 4, 1), True, 1, 1, 5, 4, 4, None),
    ]
    comparison_df = Workspace(spark, output_dir).read("compared_predictions")
    assert collect_sorted_rows(comparison_df.select("request_id", "actual")) == [
        (0, 2),
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_equivalent_requests_are_scored_once_and_all_counted(
    spark, tmp_path, monkeypatch
):
    # The lags are distinct but all exceed the training range, so every request reaches the same leaves.
    requests = [
        (
            request_id,
            timestamp_at(0),
            timestamp_at(100),
            "clear",
            None,
            1e6 + request_id,
            2e6 + request_id,
        )
        for request_id in range(500)
    ]
    input_dir = write_raw_tables(
        tmp_path, **build_edge_case_tables() | {"prediction_requests": requests}
    )
    original_predict = TreeModel.predict
    row_counts = []
    monkeypatch.setattr(
        TreeModel,
        "predict",
        lambda model, df: row_counts.append(df.count()) or original_predict(model, df),
    )
    assert collect_sorted_rows(
        monitoring.deploy_and_measure_accuracy(spark, input_dir).select("request_count")
    ) == [(500,)]
    assert row_counts[-1] == 1


def test_scores_requests_without_calling_gbt_transform(spark, tmp_path, monkeypatch):
    requests = [
        (
            request_id,
            timestamp_at(0),
            timestamp_at(100),
            "clear",
            None,
            float(request_id),
            float(request_id % 7),
        )
        for request_id in range(50)
    ]
    input_dir = write_raw_tables(
        tmp_path, **build_edge_case_tables() | {"prediction_requests": requests}
    )
    monkeypatch.setattr(
        GBTRegressionModel,
        "transform",
        lambda *_: pytest.fail("The trees were walked."),
    )
    assert collect_sorted_rows(
        monitoring.deploy_and_measure_accuracy(spark, input_dir).select("request_count")
    ) == [(50,)]


def test_training_and_evaluation_share_one_trip_scan(spark, awkward_dir, monkeypatch):
    expected_reads = (
        RawTables(spark, awkward_dir).trips().dropna(subset=["datetime"]).count()
    )
    original_trips = RawTables.trips
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda time: rows_read.add(int(time is not None)) or True, "boolean"
    )
    monkeypatch.setattr(
        RawTables,
        "trips",
        lambda raw: original_trips(raw).where(count_reads_udf("datetime")),
    )
    assert not monitoring.deploy_and_measure_accuracy(spark, awkward_dir).isEmpty()
    assert rows_read.value == expected_reads


@pytest.mark.parametrize(
    "job", [monitoring.reproduce_production_run, monitoring.deploy_and_measure_accuracy]
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
