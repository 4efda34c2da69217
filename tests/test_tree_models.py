import math
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from tallywheel.models import grid
from tallywheel.models.demand import DemandModel
from tallywheel.models.normal_equations import solve
from tallywheel.models.store import load_model, save_model
from tallywheel.models.trees import (
    FEATURES_COL,
    WEIGHT_COL,
    Boosting,
    Forest,
    TreeModel,
    aggregate_weighted_rows,
)
from tallywheel.operators.frames import create_small_df
from tallywheel.session import run_concurrently
from tests.plain_fits import rmse
from tests.support import collect_sorted_rows, settings

NUMERIC = ["x", "y", "constant"]
LEARNERS = {
    "boosting": Boosting(trees=8, learning_rate=0.6),
    "forest": Forest(trees=5, max_depth=10, trees_per_group=3),
}

parametrize_ensembles = pytest.mark.parametrize("name", LEARNERS)


@pytest.fixture(scope="module")
def sample(spark):
    """Return train and test sets with a smooth target, an offset for one category and Gaussian noise (std 0.3)."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 24, 4000)
    y = rng.random(4000)
    label = rng.choice(list("abc"), 4000)
    target = (
        3 * np.sin(x / 4) + 4 * y * y + 2 * (label == "b") + rng.normal(0, 0.3, 4000)
    )
    rows = list(
        zip(
            range(4000),
            x.tolist(),
            y.tolist(),
            [1] * 4000,
            label.tolist(),
            target.tolist(),
        )
    )
    schema = "id int, x int, y double, constant int, label string, target double"
    return create_small_df(spark, rows[:3000], schema), create_small_df(
        spark, rows[3000:], schema
    )


@pytest.fixture(scope="module")
def models(spark, sample):
    return dict(
        zip(
            LEARNERS,
            run_concurrently(
                spark, lambda learner: fit(learner, sample[0]), LEARNERS.values()
            ),
        )
    )


def fit(learner, df, numeric_cols=NUMERIC):
    return learner.fit(df, numeric_cols, "label", "target")


def predictions(model, df):
    return np.array(
        collect_sorted_rows(model.predict(df).select("id", "target", "predicted"))
    ).T[1:]


@parametrize_ensembles
def test_ensembles_approach_noise_floor_and_are_independent_of_partitioning(
    spark, sample, models, name
):
    train_df, test_df = sample
    actual, predicted = predictions(models[name], test_df)
    assert rmse(actual, predicted) < 0.45 < 0.2 * actual.std()

    refit_args = [
        (LEARNERS[name], train_df.orderBy("y").repartition(5)),
        (replace(LEARNERS[name], seed=1), train_df),
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_model, reseeded_model = run_concurrently(
            spark, lambda args: fit(*args), refit_args
        )
    assert np.array_equal(
        predictions(repartitioned_model, test_df.repartition(3))[1], predicted
    )
    assert not np.array_equal(predictions(reseeded_model, test_df)[1], predicted)


def test_boosted_trees_have_configured_depth_and_varied_root_splits(
    spark, sample, models
):
    [gbt_model] = models["boosting"].ensembles
    assert [tree.depth for tree in gbt_model.trees] == [6] * 8
    assert len({tree.toDebugString.splitlines()[1] for tree in gbt_model.trees}) > 4

    gains = {name: gain for name, _, gain in models["boosting"].split_gains(spark)}
    actual, predicted = predictions(models["boosting"], sample[0])
    assert sum(gains.values()) == pytest.approx(
        len(actual) * (actual.var() - rmse(actual, predicted) ** 2), rel=0.15
    )
    assert gains["constant"] == 0
    assert gains["label=b"] > 10 * gains["label=c"]


def test_forest_trees_use_distinct_bootstrap_samples(spark, models, output_dir):
    models["forest"].save(output_dir)
    roots_df = (
        spark.read.parquet(f"{output_dir}/trees-*/data")
        .filter("nodeData.id = 0")
        .select("nodeData.prediction")
    )
    assert roots_df.count() == roots_df.distinct().count() == 5


def test_rejects_forest_too_large_to_broadcast(sample):
    with pytest.raises(ValueError, match="min_leaf_rows"):
        fit(Forest(trees=10_000), sample[0])


@parametrize_ensembles
def test_save_load_round_trip_preserves_predictions(
    spark, sample, models, name, output_dir
):
    model = DemandModel(models[name], False, {"x": "int"})
    save_model(spark, model, output_dir)
    assert np.array_equal(
        predictions(load_model(spark, output_dir), sample[1]),
        predictions(model, sample[1]),
    )


def test_each_boosting_step_shrinks_residual_by_learning_rate(spark):
    # The first stump fits the large effect of x, leaving the small effect of y for the remaining stumps.
    df = spark.sql(
        "SELECT id, id % 2 AS x, id DIV 50 AS y, 'a' AS label, 99D * x + 10 * y AS target FROM range(100)"
    )
    learner = Boosting(
        trees=7, max_depth=1, learning_rate=0.25, row_share=1.0, feature_share=1.0
    )
    actual, predicted = predictions(fit(learner, df, ["x", "y"]), df)
    assert np.abs(actual - predicted) == pytest.approx(5 * 0.75**6, abs=1e-5)


@pytest.fixture
def repetitive(spark):
    """Return 6,000 rows with only 30 distinct feature combinations, each with multiple target values."""
    features = "id % 5 AS x, id % 3 AS y, if(id % 2 = 0, 'a', NULL) AS label"
    return spark.sql(
        f"SELECT id, {features}, ln(1 + x * x + 3 * y + id % 14) AS target FROM range(6000)"
    )


def test_weighted_aggregation_preserves_row_counts_regardless_of_partitioning(
    repetitive,
):
    feature_cols = ["x", "y", "label"]
    weighted_df = aggregate_weighted_rows(repetitive, feature_cols, "target", 50)
    assert weighted_df.count() == 6000 / 50
    assert collect_sorted_rows(
        weighted_df.groupBy(*feature_cols).sum(WEIGHT_COL)
    ) == collect_sorted_rows(repetitive.groupBy(*feature_cols).count())
    assert collect_sorted_rows(
        aggregate_weighted_rows(repetitive.repartition(7), feature_cols, "target", 50)
    ) == collect_sorted_rows(weighted_df)


def test_boosting_on_weighted_rows_matches_unaggregated_fit(
    spark, repetitive, output_dir
):
    learner = Boosting(
        trees=3, max_depth=2, learning_rate=0.5, row_share=1.0, feature_share=1.0
    )
    baseline_model, weighted_model = (
        fit(replace(learner, min_draws=draws), repetitive, ["x", "y"])
        for draws in (None, 120)
    )
    assert predictions(weighted_model, repetitive)[1] == pytest.approx(
        predictions(baseline_model, repetitive)[1], abs=1e-9
    )
    assert weighted_model.split_gains(spark) == [
        (*feature_usage, pytest.approx(gain))
        for *feature_usage, gain in baseline_model.split_gains(spark)
    ]

    weighted_model.save(output_dir)
    roots_df = (
        spark.read.parquet(f"{output_dir}/trees-0/data")
        .select("nodeData.*")
        .filter("id = 0")
    )
    assert (
        collect_sorted_rows(roots_df.selectExpr("rawCount", "impurityStats[0]"))
        == [(120, 6000)] * 3
    )


@parametrize_ensembles
def test_predict_many_deduplicates_inputs_before_scoring(
    repetitive, models, name, monkeypatch
):
    df = repetitive.union(repetitive).selectExpr("*", "1 AS constant")
    model = DemandModel(models[name], True, dict(df.select(*NUMERIC, "label").dtypes))
    expected = collect_sorted_rows(model.predict(df))
    original_predict = TreeModel.predict
    input_counts = []
    monkeypatch.setattr(
        TreeModel,
        "predict",
        lambda self, input_df: input_counts.append(input_df.count())
        or original_predict(self, input_df),
    )
    assert collect_sorted_rows(model.predict_many(df)) == expected
    assert input_counts == [30]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("name", "cells_per_key", "keys"), [("boosting", 2**63 - 1, 1), ("forest", 500, 2)]
)
def test_predict_by_cell_is_exact_at_and_around_split_thresholds(
    spark, models, name, cells_per_key, keys, output_dir, monkeypatch
):
    monkeypatch.setattr(grid, "MAX_CELLS_PER_KEY", cells_per_key)
    fitted_model = DemandModel(models[name], True, {"x": "double"})
    save_model(spark, fitted_model, output_dir)
    loaded_model = load_model(spark, output_dir)
    assert len(loaded_model.regressor.grid.keys) == keys

    def build_boundary_values(thresholds):
        near_thresholds = [
            math.nextafter(threshold, direction)
            for threshold in thresholds
            for direction in (-math.inf, threshold, math.inf)
        ]
        return [*near_thresholds, 0.0, -0.0, 1e300, math.inf, -math.inf, math.nan]

    xs, ys = (
        build_boundary_values(loaded_model.regressor.grid.cuts[feature])
        for feature in "xy"
    )
    points = [
        (xs[n % len(xs)], y, label)
        for n, y in enumerate(ys * 2)
        for label in ("a", "b", "c", "snow", None)
    ]
    schema = "id int, constant int, x double, y double, label string"
    df = create_small_df(
        spark, [(n, n % 3, *point) for n, point in enumerate(points)] * 2, schema
    )
    by_row_df = fitted_model.predict(df)
    by_cell_df = loaded_model.predict(df, by_cell=True)
    assert by_cell_df.dtypes == by_row_df.dtypes
    assert collect_sorted_rows(
        by_cell_df.select("id", "predicted")
    ) == collect_sorted_rows(by_row_df.select("id", "predicted"))


def predict_by_tree_traversal(model, df):
    """Return the predictions Spark ML computes by traversing each boosted tree."""
    [gbt_model] = model.ensembles
    scored_df = gbt_model.transform(df.withColumn(FEATURES_COL, model.inputs.vector()))
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            scored_df.select("id", gbt_model.getPredictionCol())
        )
    ]


def test_leaf_lookup_matches_tree_traversal_at_and_around_split_thresholds(
    spark, models
):
    model = models["boosting"]
    special_values = [0.0, -0.0, 1e300, math.inf, -math.inf, math.nan]
    xs, ys = (
        [
            math.nextafter(threshold, direction)
            for threshold in thresholds
            for direction in (-math.inf, threshold, math.inf)
        ]
        + special_values
        for thresholds in (model.leaves.cuts[0], model.leaves.cuts[1])
    )
    points = [(x, y) for x in xs for y in ys]
    labels = np.random.default_rng(0).choice(["a", "b", "c", "snow", None], len(points))
    schema = "id int, x double, y double, constant int, label string, target double"
    df = create_small_df(
        spark,
        [(n, *point, 1, labels[n], 0.0) for n, point in enumerate(points)],
        schema,
    )
    assert predictions(model, df)[1] == pytest.approx(
        predict_by_tree_traversal(model, df), abs=1e-12
    )


@pytest.mark.parametrize(("depth", "is_indexed"), [(6, True), (7, False)])
def test_all_leaves_of_full_tree_are_reachable(spark, depth, is_indexed):
    df = spark.sql(
        f"SELECT id, id AS x, 'a' AS label, double(id) AS target FROM range({2**depth})"
    )
    model = fit(
        Boosting(trees=1, max_depth=depth, row_share=1.0, feature_share=1.0), df, ["x"]
    )
    assert (model.leaves is not None) == is_indexed
    assert predictions(model, df)[1].tolist() == list(range(2**depth))


def test_predict_by_cell_handles_trees_without_splits_or_categories(spark, output_dir):
    schema = "id int, x double, label string, target double"
    model = fit(
        Boosting(trees=2),
        create_small_df(spark, [(1, 2.0, None, 7.0)] * 20, schema),
        ["x"],
    )
    save_model(spark, DemandModel(model, False, {"x": "double"}), output_dir)
    loaded_model = load_model(spark, output_dir)
    unseen_df = create_small_df(
        spark, [(1, -1e300, "snow", 0.0), (2, 1e300, None, 0.0)], schema
    )
    assert collect_sorted_rows(
        loaded_model.predict(unseen_df, by_cell=True).select("id", "predicted")
    ) == [(1, 7.0), (2, 7.0)]
    assert loaded_model.predict(unseen_df.limit(0), by_cell=True).isEmpty()


@pytest.mark.parametrize("learner", [Boosting(trees=3), Forest(trees=3)], ids=LEARNERS)
def test_constant_target_is_predicted_for_unseen_inputs(spark, learner):
    schema = "id int, x double, label string, target double"
    model = fit(
        learner, create_small_df(spark, [(1, 2.0, "a", 7.0)] * 20, schema), ["x"]
    )
    unseen_df = create_small_df(
        spark, [(1, -1e300, "snow", 0.0), (2, 1e300, None, 0.0)], schema
    )
    assert predictions(model, unseen_df)[1].tolist() == [7.0, 7.0]


def test_forest_trained_on_single_row_predicts_its_target(spark):
    df = create_small_df(
        spark, [(1, 2.0, "a", 7.0)], "id int, x double, label string, target double"
    )
    assert predictions(fit(Forest(trees=20), df, ["x"]), df)[1].tolist() == [7.0]


def test_task_helpers_unpickle_without_package_installed(tmp_path):
    loader_script = "import pickle, sys; sys.modules['tallywheel'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(solve),
        cwd=tmp_path,
        check=True,
    )


def test_leaf_index_unpickles_without_package_installed(models, tmp_path):
    loader_script = "import pickle, sys; sys.modules['tallywheel'] = None; pickle.load(sys.stdin.buffer)"
    pickled_index = cloudpickle.dumps(models["boosting"].leaves)
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=pickled_index,
        cwd=tmp_path,
        check=True,
    )
