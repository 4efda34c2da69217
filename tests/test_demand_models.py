"""Evaluate the demand models on held-out hours. Pass ``--full-size`` to train with the full number of trees."""

from dataclasses import asdict

import numpy as np
import pytest

from tallywheel.cli import jobs
from tallywheel.models.demand import BOOSTED, DEFAULT_RECIPE_NAME, RECIPES, Recipe
from tallywheel.models.store import CANDIDATE, ModelStore
from tallywheel.operators.features import CATEGORY_COL, MODEL_FEATURES
from tallywheel.plans import demand_models
from tallywheel.sources.workspace import Workspace
from tests.awkward_tables import timestamp_at
from tests.plain_fits import (
    fit_baseline_model,
    compute_regression_metrics,
    feature_rows,
    ridge_predictions,
    rmse,
)
from tests.support import collect_sorted_rows, write_raw_tables

MODELLING_JOBS = [
    name for name, job in jobs().items() if job.__module__ == demand_models.__name__
]


@pytest.fixture(scope="module")
def rows(medium_dir):
    return feature_rows(medium_dir)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(spark, str(tmp_path_factory.mktemp("trained")))


@pytest.fixture(scope="module")
def boosted(spark, medium_dir, store):
    return to_sorted_pandas(
        demand_models.train_demand_model(spark, medium_dir, store.output_dir)
    )


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("row_no", ignore_index=True)


def split_metric_columns(split):
    return [f"{split}_rows", f"rmse_{split}", f"mae_{split}", f"r2_{split}"]


def assert_beats_simple_models(scored_df, features_df):
    assert scored_df[["row_no", "datetime", "split"]].equals(
        features_df[["row_no", "datetime", "split"]]
    )
    assert scored_df.actual.equals(features_df.total_count)
    assert (
        scored_df.predicted.groupby(
            [features_df[name] for name in (*MODEL_FEATURES, CATEGORY_COL)]
        )
        .nunique()
        .max()
        == 1
    )

    train, test = (scored_df[scored_df.split == split] for split in ("train", "test"))
    assert rmse(train.actual, train.predicted) < rmse(train.actual, train.actual.mean())
    assert rmse(test.actual, test.predicted) <= 0.7 * rmse(
        test.actual, train.actual.mean()
    )
    assert rmse(test.actual, test.predicted) < rmse(
        test.actual, ridge_predictions(features_df, "raw")[test.index]
    )


def test_boosted_model_beats_mean_and_ridge_baselines(boosted, rows):
    assert_beats_simple_models(boosted, rows)


def test_training_registers_candidate_with_metadata(boosted, store):
    candidate = store.load(CANDIDATE)
    assert store.aliases() == {CANDIDATE: 1}
    assert (
        candidate.record["features"]
        == list(candidate.model.input_schema)
        == [*MODEL_FEATURES, CATEGORY_COL]
    )
    assert candidate.record["data_version"]
    hyperparameters = {
        "trees": 600,
        "max_depth": 6,
        "learning_rate": 0.05,
        "row_share": 0.9,
        "feature_share": 0.9,
        "seed": 0,
    }
    assert hyperparameters.items() <= asdict(BOOSTED).items()
    assert candidate.record["parameters"] == asdict(
        RECIPES[DEFAULT_RECIPE_NAME].learner
    )
    assert (
        candidate.model.regressor.ensembles[0].getNumTrees
        == candidate.record["parameters"]["trees"]
    )
    assert candidate.record["trained_until"] == str(
        boosted.datetime[boosted.split == "train"].max()
    )
    for split, split_df in boosted.groupby("split"):
        recorded_metrics = [
            candidate.record["metrics"][key] for key in split_metric_columns(split)
        ]
        assert recorded_metrics == pytest.approx(
            [
                len(split_df),
                *compute_regression_metrics(split_df.actual, split_df.predicted),
            ]
        )


def test_random_forest_beats_baselines_and_predicts_within_training_range(
    spark, medium_dir, rows, output_dir
):
    scored_df = to_sorted_pandas(
        demand_models.random_forest_demand(spark, medium_dir, output_dir)
    )
    assert_beats_simple_models(scored_df, rows)
    train = scored_df[scored_df.split == "train"]
    assert scored_df.predicted.between(train.actual.min(), train.actual.max()).all()
    stored_metrics = Workspace(spark, output_dir).read("random_forest_metrics").first()
    assert stored_metrics.rmse_train == pytest.approx(
        rmse(train.actual, train.predicted)
    )


def test_comparison_ranks_models_and_matches_individual_fits(
    spark, medium_dir, rows, boosted
):
    comparison_df = (
        demand_models.demand_model_comparison(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .set_index("model")
    )
    assert list(comparison_df.sort_values("rmse_test").place) == list(range(1, 11))

    reference_predictions = {
        "linear_baseline": fit_baseline_model(medium_dir)[1],
        "boosted_default_log": rows.assign(predicted=boosted.predicted),
        **{
            f"ridge_{target}": rows.assign(predicted=ridge_predictions(rows, target))
            for target in ("raw", "log")
        },
    }
    for model, scored_df in reference_predictions.items():
        for split, split_df in scored_df.groupby("split"):
            reported_metrics = comparison_df.loc[model, split_metric_columns(split)]
            assert list(reported_metrics) == pytest.approx(
                [
                    len(split_df),
                    *compute_regression_metrics(
                        split_df.total_count, split_df.predicted
                    ),
                ]
            )

    tree_models = comparison_df[comparison_df.index.str.match("boosted|random_forest")]
    train, test = (rows.total_count[rows.split == split] for split in ("train", "test"))
    assert len(tree_models) == 7
    assert (tree_models.rmse_train < rmse(train, train.mean())).all()
    assert (tree_models.rmse_test <= 0.7 * rmse(test, train.mean())).all()


def test_diagnostics_match_trained_model_predictions(
    spark, medium_dir, boosted, output_dir
):
    test = boosted[boosted.split == "test"]
    expected = [
        (
            hour,
            len(hour_df),
            *map(
                pytest.approx,
                (
                    hour_df.actual.mean(),
                    hour_df.predicted.mean(),
                    residuals.mean(),
                    residuals.std(),
                ),
            ),
        )
        for hour, hour_df in test.groupby(test.datetime.dt.hour)
        for residuals in [hour_df.actual - hour_df.predicted]
    ]
    assert (
        collect_sorted_rows(
            demand_models.demand_model_residuals_by_hour(spark, medium_dir, output_dir)
        )
        == expected
    )
    stored_df = to_sorted_pandas(
        Workspace(spark, output_dir).read("demand_model_test_predictions")
    )
    assert list(stored_df.predicted) == list(test.predicted)

    first_week = collect_sorted_rows(
        demand_models.demand_model_first_test_week(spark, medium_dir)
    )
    assert first_week == [
        (n, row.datetime, row.actual, row.predicted)
        for n, row in enumerate(test[:168].itertuples(), 1)
    ]


@pytest.mark.usefixtures("boosted")
def test_feature_importance_uses_stored_model_and_ranks_lag_1h_first(
    spark, medium_dir, rows, store, monkeypatch
):
    monkeypatch.delattr(Recipe, "fit")
    importance_df = demand_models.demand_feature_importance(
        spark, medium_dir, store.output_dir
    )
    ranking = importance_df.toArrow().to_pandas().sort_values("place")
    one_hot_features = {
        f"conditions={category}" for category in rows.conditions[rows.split == "train"]
    }
    assert set(ranking.feature) == {*MODEL_FEATURES, *one_hot_features}
    assert ranking.feature.iloc[0] == "lag_1h"
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert list(ranking.is_top_ten) == [
        rank <= 10 for rank in range(1, len(ranking) + 1)
    ]


@pytest.mark.parametrize("name", [*MODELLING_JOBS, "model_store_promotion"])
def test_single_hour_of_data_returns_empty_result(spark, tmp_path, name):
    trips = [(1, timestamp_at(0), 1, 1)]
    weather = [(1, timestamp_at(0), "clear", 1.0, 1.0, 1.0, 1.0)]
    assert jobs()[name](
        spark, write_raw_tables(tmp_path, direct_trips=trips, weather=weather)
    ).isEmpty()
