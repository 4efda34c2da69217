import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallywheel.cli import jobs, main
from tallywheel.models.store import CANDIDATE, PRODUCTION, ModelNotFound, ModelStore
from tallywheel.plans import demand_models, serving
from tallywheel.plans.releases import Releases, rebuild_all_outputs
from tallywheel.sources.workspace import Workspace
from tallywheel.streaming import scoring
from tests.awkward_tables import timestamp_at, build_edge_case_tables
from tests.plain_fits import feature_rows
from tests.support import (
    assert_same_table,
    append_raw_file,
    make_lag_offset_model,
    collect_sorted_rows,
    run_statement,
    stopping_before_commit,
    write_raw_tables,
)


@pytest.fixture
def store(spark, output_dir):
    return ModelStore(spark, output_dir)


def test_register_updates_candidate_and_only_promote_updates_production(
    spark, output_dir, store
):
    assert [
        store.register(make_lag_offset_model(offset), {}) for offset in (1.0, 2.0)
    ] == [1, 2]
    assert store.aliases() == {CANDIDATE: 2}
    store.promote()
    store.register(make_lag_offset_model(3.0), {})
    assert ModelStore(spark, output_dir).aliases() == {CANDIDATE: 3, PRODUCTION: 2}
    store.promote(1)
    assert store.load(PRODUCTION).model == make_lag_offset_model(1.0)


@pytest.mark.parametrize("unknown", [0, 2, "7", "staging"])
def test_unknown_version_raises_and_preserves_aliases(store, unknown):
    store.register(make_lag_offset_model(0.0), {})
    store.promote()
    for action in (store.load, store.promote):
        with pytest.raises(ModelNotFound):
            action(unknown)
    assert store.aliases() == {CANDIDATE: 1, PRODUCTION: 1}


def test_predict_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="lag_1h, conditions"):
        make_lag_offset_model(0.0).predict(spark.range(1))


def test_releases_are_atomic_and_retain_previous_versions(
    spark, awkward_dir, empty_dir, output_dir, store, monkeypatch
):
    releases = Releases(Workspace(spark, output_dir))
    with stopping_before_commit(monkeypatch, "releases"), pytest.raises(
        InterruptedError
    ):
        rebuild_all_outputs(spark, awkward_dir, output_dir)
    assert releases.versions.latest() is None
    assert store.aliases() == {}

    summary_df = rebuild_all_outputs(spark, awkward_dir, output_dir)
    first_release = releases.versions.latest()
    assert_same_table(
        summary_df.drop("run_id"), run_statement(awkward_dir, "stage_extents")
    )
    assert {row.run_id for row in summary_df.collect()} == {
        store.load(CANDIDATE).record["run_id"]
    }

    no_model_summary_df = rebuild_all_outputs(spark, empty_dir, output_dir)
    assert_same_table(
        no_model_summary_df.drop("run_id"), run_statement(empty_dir, "stage_extents")
    )
    assert_same_table(
        releases.tables(first_release).read("final_dataset"),
        run_statement(awkward_dir, "final_dataset"),
    )
    assert (
        releases.versions.latest().facts["data_version"]
        != first_release.facts["data_version"]
    )
    assert store.aliases() == {CANDIDATE: 1}


@pytest.mark.parametrize("job", [serving.score_requests, scoring.score_requests_stream])
def test_scoring_requires_production_model(spark, awkward_dir, output_dir, store, job):
    store.register(make_lag_offset_model(0.0), {})
    with pytest.raises(ModelNotFound, match=PRODUCTION):
        job(spark, awkward_dir, output_dir)


def test_serving_predictions_match_training_for_same_features(
    spark, awkward_dir, tmp_path, output_dir
):
    rows = feature_rows(awkward_dir).query("conditions in ('clear', 'clouds', 'rain')")
    equivalent_requests = [
        (
            1000 + row.row_no,
            row.datetime,
            row.datetime + timedelta(weeks=50, minutes=17),
            row.conditions.replace("rain", "heavy_rain"),
            bool(row.is_holiday) or None,
            float(row.lag_1h),
            float(row.lag_168h),
        )
        for row in rows.itertuples()
    ]
    input_dir = write_raw_tables(tmp_path / "in", **build_edge_case_tables())
    append_raw_file(input_dir, "prediction_requests", equivalent_requests)

    predictions = collect_sorted_rows(
        serving.deploy_and_score_requests(spark, input_dir, output_dir)
    )
    assert [row[0] for row in predictions] == [
        row[0]
        for row in collect_sorted_rows(run_statement(input_dir, "request_features"))
    ]
    assert {row[3:] for row in predictions} == {("hourly_demand", "1", PRODUCTION)}
    assert all(count == max(0, round(raw)) for _, raw, count, *_ in predictions)
    assert_same_table(
        Workspace(spark, output_dir).read("rejected_requests"),
        run_statement(input_dir, "request_validation"),
    )

    training_predictions = dict(
        collect_sorted_rows(
            demand_models.train_demand_model(spark, input_dir).select(
                "row_no", "predicted"
            )
        )
    )
    assert {row[0] - 1000: row[1] for row in predictions if row[0] > 1000} == {
        n: training_predictions[n] for n in rows.row_no
    }

    streamed_df = scoring.deploy_and_score_requests_stream(spark, input_dir)
    assert collect_sorted_rows(
        streamed_df.select("request_id", "raw_prediction")
    ) == sorted({row[:2] for row in predictions})


def test_stream_scores_requests_exactly_once_across_restarts(
    spark, tmp_path, output_dir, store, monkeypatch
):
    requests = build_edge_case_tables()["prediction_requests"]
    [overflow_id] = {request[0] for request in requests if request[5] == 1e300}
    input_dir = write_raw_tables(
        tmp_path / "in", prediction_requests=requests[:40] + requests[-4:]
    )
    store.promote(store.register(make_lag_offset_model(-0.5), {}))
    initial_predictions = collect_sorted_rows(
        scoring.score_requests_stream(spark, input_dir, output_dir)
    )
    assert {row[3:] for row in initial_predictions} == {(2.5, 2, "1")}

    append_raw_file(input_dir, "prediction_requests", requests[20:])
    store.promote(store.register(make_lag_offset_model(-9.0), {}))
    with stopping_before_commit(monkeypatch, "live_predictions"), pytest.raises(
        StreamingQueryException
    ):
        scoring.score_requests_stream(spark, input_dir, output_dir)
    predictions = collect_sorted_rows(
        scoring.score_requests_stream(spark, input_dir, output_dir)
    )

    valid_ids = {
        row[0]
        for row in collect_sorted_rows(run_statement(input_dir, "request_features"))
    }
    assert [row[0] for row in predictions] == sorted(valid_ids - {overflow_id})
    assert predictions[:40] == initial_predictions
    assert {row[4:] for row in predictions[40:]} == {(0, "2")}
    rejected_df = scoring.rejected_requests(Workspace(spark, output_dir)).read()
    validation_errors = collect_sorted_rows(
        run_statement(input_dir, "request_validation")
    )
    assert collect_sorted_rows(rejected_df) == sorted(
        [*validation_errors, (overflow_id, "raw_prediction", "out_of_range")]
    )


def test_stream_reads_each_micro_batch_once(
    spark, awkward_dir, output_dir, store, monkeypatch
):
    store.promote(store.register(make_lag_offset_model(0.0), {}))
    original_start = DataStreamWriter.start
    queries = []
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    scoring.score_requests_stream(spark, awkward_dir, output_dir)
    [query] = queries
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        build_edge_case_tables()["prediction_requests"]
    )


def test_stream_writes_predictions_without_intermediate_checkpoint(
    spark, tmp_path, output_dir, store, monkeypatch
):
    requests = [
        (
            request_id,
            timestamp_at(0),
            timestamp_at(1),
            "clear",
            None,
            float(request_id),
            0.0,
        )
        for request_id in range(30)
    ]
    input_dir = tmp_path / "in"
    store.promote(store.register(make_lag_offset_model(0.0), {}))
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed_columns = set()
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )
    for batch in (requests[:20], requests[10:] * 2):
        append_raw_file(input_dir, "prediction_requests", batch)
        predictions_df = scoring.score_requests_stream(
            spark, str(input_dir), output_dir
        )
    assert collect_sorted_rows(
        predictions_df.select("request_id", "predicted_total_count")
    ) == [(request_id, request_id) for request_id in range(30)]
    assert "raw_prediction" not in checkpointed_columns


def test_log_model_overflow_rejects_only_affected_requests(
    spark, medium_dir, output_dir, store
):
    demand_models.train_demand_model(spark, medium_dir, output_dir, recipe="ridge_log")
    store.promote()
    workspace = Workspace(spark, output_dir)
    valid_ids = {
        row[0]
        for row in collect_sorted_rows(run_statement(medium_dir, "request_features"))
    }
    results = [
        (
            serving.score_requests(spark, medium_dir, output_dir),
            workspace.read(serving.REJECTED),
        ),
        (
            scoring.score_requests_stream(spark, medium_dir, output_dir),
            scoring.rejected_requests(workspace).read(),
        ),
    ]
    for predictions_df, rejected_df in results:
        overflow_ids = {
            row.request_id
            for row in rejected_df.filter("reason = 'out_of_range'").collect()
        }
        assert 0 < len(overflow_ids) < len(valid_ids) / 20
        assert {
            row.request_id for row in predictions_df.collect()
        } == valid_ids - overflow_ids


def test_cli_lists_and_runs_jobs(spark, awkward_dir, output_dir, capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(jobs())
    for name in ("hourly_rentals", "class_flag_check"):
        assert main(["run", name, "--input", awkward_dir, "--output", output_dir]) == 0
        assert_same_table(
            Workspace(spark, output_dir).read(name), run_statement(awkward_dir, name)
        )


def test_cli_passes_options_only_to_jobs_that_accept_them(
    spark, empty_dir, output_dir, capsys
):
    options = ["--input", empty_dir, "--output", output_dir, "--years", "2020"]
    assert main(["run", "hour_coverage_gaps", *options]) == 0
    assert {
        gap.gap_hours
        for gap in Workspace(spark, output_dir).read("hour_coverage_gaps").collect()
    } == {366 * 24}
    assert main(["run", "hourly_rentals", *options]) == 1
    assert "hourly_rentals doesn't take --years" in capsys.readouterr().err


def test_cli_promotes_and_lists_models(output_dir, store, capsys):
    assert main(["promote", "--output", output_dir]) == 1
    assert "has no version 'candidate'" in capsys.readouterr().err
    for offset in (1.0, 2.0):
        store.register(make_lag_offset_model(offset), {"offset": offset})
    assert main(["promote", "--output", output_dir, "--version", "1"]) == 0
    assert main(["models", "--output", output_dir]) == 0
    assert list(map(json.loads, capsys.readouterr().out.splitlines()[1:])) == [
        {"version": 2, "aliases": [CANDIDATE], "offset": 2.0},
        {"version": 1, "aliases": [PRODUCTION], "offset": 1.0},
    ]
