"""Jobs that train, compare and diagnose demand models using a chronological train/test split."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.clock import HOURS_PER_WEEK
from tallywheel.models.demand import (
    BASELINE_RECIPE,
    DEFAULT_RECIPE_NAME,
    RECIPES,
    RIDGE,
    DemandModel,
    Recipe,
)
from tallywheel.models.encoding import NotEnoughData, OneHot, Scaler
from tallywheel.models.linear import predict_per_series
from tallywheel.models.store import ModelStore
from tallywheel.operators.features import (
    CATEGORY_COL,
    MODEL_FEATURES,
    select_baseline_rows,
    engineer_features,
)
from tallywheel.operators.frames import alias_columns, create_small_df, union_with_label
from tallywheel.operators.metrics import (
    ACTUAL,
    PREDICTED,
    regression_metrics,
    residual_summary,
    split_metrics,
)
from tallywheel.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    filter_split,
    with_chronological_split,
)
from tallywheel.plans import datasets
from tallywheel.plans.guards import empty_if_untrainable
from tallywheel.plans.preparation import read_or_build_final_dataset
from tallywheel.schemas import DEMAND, LOCATION, TIME
from tallywheel.session import run_concurrently, materialize, materialize_as_table
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace

TOP_FEATURE_COUNT = 10

PREDICTION_COLUMNS = (SPLIT, ACTUAL, PREDICTED)
PREDICTION_SCHEMA = "split string, actual bigint, predicted double"
HOURLY_PREDICTION_SCHEMA = f"row_no bigint, datetime timestamp_ntz, {PREDICTION_SCHEMA}"
TERMS_SCHEMA = "term string, coefficient double"
WEEK_SCHEMA = "test_row_no int, datetime timestamp_ntz, actual bigint, predicted double"
SPLIT_METRICS_SCHEMA = (
    "train_rows bigint, test_rows bigint, rmse_train double, rmse_test double, "
    "mae_train double, mae_test double, r2_train double, r2_test double"
)
IMPORTANCE_SCHEMA = "feature string, split_count bigint, gain double, importance double, place int, is_top_ten boolean"


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its train and test predictions, and the run metadata."""

    model: DemandModel
    scored: DataFrame
    record: dict[str, Any]


def train(recipe: Recipe, split_df: DataFrame, **facts: Any) -> TrainingRun:
    """Fit and evaluate a recipe. ``facts`` is extra metadata recorded with the settings, split sizes and metrics."""
    model = recipe.fit(split_df)
    predictions = materialize(model.score(split_df).drop(*model.input_schema))
    metrics = split_metrics(predictions).first().asDict()
    facts["trained_until"] = (
        filter_split(predictions, TRAIN).agg(F.max(TIME).cast("string")).first()[0]
    )
    return TrainingRun(
        model,
        predictions,
        {"run_id": uuid.uuid4().hex, **recipe.describe(), "metrics": metrics, **facts},
    )


def train_serving_model(split_df: DataFrame, **facts: Any) -> TrainingRun:
    """Train the model used for serving."""
    return train(RECIPES[DEFAULT_RECIPE_NAME], split_df, **facts)


def train_candidate(
    store: ModelStore, recipe: Recipe, input_dir: str, split_df: DataFrame
) -> TrainingRun:
    """Train a model and register it with a fingerprint of its raw source files."""
    data_version = RawTables(store.spark, input_dir).fingerprint(
        datasets.DEMAND_SOURCES
    )
    run = train(recipe, split_df, data_version=data_version)
    store.register(run.model, run.record)
    return run


def _metrics_table(run: TrainingRun) -> DataFrame:
    return create_small_df(
        run.scored.sparkSession,
        [list(run.record["metrics"].values())],
        SPLIT_METRICS_SCHEMA,
    )


def _baseline_split(prepared_df: DataFrame) -> DataFrame:
    return with_chronological_split(select_baseline_rows(prepared_df))


def _coefficients_table(spark: SparkSession, model: DemandModel) -> DataFrame:
    return create_small_df(spark, list(model.regressor.terms().items()), TERMS_SCHEMA)


def _load_or_train_model(
    workspace: Workspace, input_dir: str, split_df: DataFrame
) -> DemandModel:
    """Load the stored boosted model that matches the current recipe and raw files, or fit one if none exists."""
    recipe = RECIPES[DEFAULT_RECIPE_NAME]
    store = ModelStore(workspace.spark, workspace.path)
    data_version = RawTables(workspace.spark, input_dir).fingerprint(
        datasets.DEMAND_SOURCES
    )
    for version in store.versions.history():
        if {
            **recipe.describe(),
            "data_version": data_version,
        }.items() <= version.facts.items():
            return store.load(version.number).model
    return recipe.fit(split_df)


def _score_test_rows(model: DemandModel, split_df: DataFrame) -> DataFrame:
    return model.score(filter_split(split_df, TEST)).select(
        "row_no", TIME, "hour", ACTUAL, PREDICTED
    )


def _first_test_week(model: DemandModel, split_df: DataFrame) -> DataFrame:
    test_row_no = F.col("row_no") - filter_split(split_df, TRAIN).count()
    first_week_df = _score_test_rows(model, split_df).filter(
        test_row_no <= HOURS_PER_WEEK
    )
    return first_week_df.select(
        test_row_no.cast("int").alias("test_row_no"), TIME, ACTUAL, PREDICTED
    )


@empty_if_untrainable(
    "split string, row_count bigint, rmse double, mae double, r2 double"
)
def linear_baseline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate an OLS baseline on calendar and weather features; also write its coefficients and test predictions."""
    workspace = datasets.create_tracking_workspace(spark, input_dir, output_dir)
    split_df = _baseline_split(read_or_build_final_dataset(workspace, input_dir))
    model = BASELINE_RECIPE.fit(split_df)
    predictions = model.score(split_df)
    reports = {
        "metrics": regression_metrics(predictions, [SPLIT]),
        "coefficients": _coefficients_table(spark, model),
        "test_predictions": filter_split(predictions, TEST).select(
            "row_no", TIME, ACTUAL, PREDICTED
        ),
    }
    return workspace.within("linear_baseline").write_all(reports)["metrics"]


@empty_if_untrainable(TERMS_SCHEMA)
def linear_baseline_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the baseline's intercept and coefficients, in rentals per unit, so their signs can be checked."""
    return _coefficients_table(
        spark,
        BASELINE_RECIPE.fit(
            _baseline_split(datasets.build_prepared_dataset(spark, input_dir))
        ),
    )


@empty_if_untrainable(
    "hour int, row_count bigint, mean_residual double, std_residual double"
)
def baseline_residuals_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the baseline's test residuals by hour of day to show where it over- or underpredicts."""
    split_df = _baseline_split(datasets.build_prepared_dataset(spark, input_dir))
    predictions = _score_test_rows(BASELINE_RECIPE.fit(split_df), split_df)
    return residual_summary(predictions, "hour").drop("mean_actual", "mean_predicted")


@empty_if_untrainable(WEEK_SCHEMA)
def baseline_first_test_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return actual demand and the baseline's predictions for the first 168 test rows."""
    split_df = _baseline_split(datasets.build_prepared_dataset(spark, input_dir))
    return _first_test_week(BASELINE_RECIPE.fit(split_df), split_df)


@empty_if_untrainable(
    f"row_no bigint, split string, {' double, '.join(MODEL_FEATURES)} double, condition_flags array<int>"
)
def scaled_model_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise the numeric features and one-hot encode the weather condition, fitting both on the training set."""
    split_df = datasets.build_split_features(spark, input_dir)
    scaler = Scaler.fit(filter_split(split_df, TRAIN), MODEL_FEATURES)
    encoder = OneHot.fit(filter_split(split_df, TRAIN), CATEGORY_COL)
    return split_df.select(
        "row_no",
        SPLIT,
        *alias_columns(scaler.scaled()),
        encoder.flags().alias("condition_flags"),
    )


@empty_if_untrainable(f"target string, row_no bigint, {PREDICTION_SCHEMA}")
def ridge_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit ridge regression on raw and log demand, and score every row with both models."""
    split_df = datasets.build_split_features(spark, input_dir)
    targets = ("raw", "log")
    predictions = run_concurrently(
        spark,
        lambda target: RECIPES[f"ridge_{target}"].fit(split_df).score(split_df),
        targets,
    )
    return union_with_label("target", dict(zip(targets, predictions))).select(
        "target", "row_no", *PREDICTION_COLUMNS
    )


@empty_if_untrainable(HOURLY_PREDICTION_SCHEMA)
def random_forest_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the random forest (the fallback for boosted trees), write its metrics and return its predictions."""
    run = train(
        RECIPES["random_forest"], datasets.build_split_features(spark, input_dir)
    )
    Workspace(spark, output_dir).write("random_forest_metrics", _metrics_table(run))
    return run.scored.select("row_no", TIME, *PREDICTION_COLUMNS)


@empty_if_untrainable(HOURLY_PREDICTION_SCHEMA)
def train_demand_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    recipe: str = DEFAULT_RECIPE_NAME,
) -> DataFrame:
    """Train the demand model, register it as the candidate with its run metadata, and return its predictions.

    Defaults to the boosted model on log demand. ``recipe`` can name any other entry in ``RECIPES``.
    """
    store = ModelStore(spark, Workspace(spark, output_dir).path)
    run = train_candidate(
        store,
        RECIPES[recipe],
        input_dir,
        datasets.build_split_features(spark, input_dir),
    )
    return run.scored.select("row_no", TIME, *PREDICTION_COLUMNS)


def demand_model_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the baseline and every recipe concurrently, and rank them by test RMSE."""
    prepared_df = materialize(datasets.build_prepared_dataset(spark, input_dir))
    split_df = with_chronological_split(engineer_features(prepared_df))
    experiments = {name: (recipe, split_df) for name, recipe in RECIPES.items()}
    experiments["linear_baseline"] = (BASELINE_RECIPE, _baseline_split(prepared_df))

    def train_and_evaluate(name: str) -> dict[str, Any] | None:
        try:
            return {"model": name, **train(*experiments[name]).record["metrics"]}
        except NotEnoughData:
            return None

    results = filter(None, run_concurrently(spark, train_and_evaluate, experiments))
    ranking = sorted(results, key=lambda result: (result["rmse_test"], result["model"]))
    rows = [(*result.values(), rank) for rank, result in enumerate(ranking, 1)]
    comparison_df = create_small_df(
        spark, rows, f"model string, {SPLIT_METRICS_SCHEMA}, place int"
    )
    return Workspace(spark, output_dir).write(
        "demand_model_comparison", comparison_df.orderBy("place")
    )


@empty_if_untrainable(
    "hour int, row_count bigint, mean_actual double, mean_predicted double, mean_residual double, std_residual double"
)
def demand_model_residuals_by_hour(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the boosted model's test residuals by hour of day; also write its test predictions."""
    workspace = Workspace(spark, output_dir)
    split_df = datasets.build_split_features(spark, input_dir)
    predictions = _score_test_rows(
        _load_or_train_model(workspace, input_dir, split_df), split_df
    )
    return residual_summary(
        workspace.write("demand_model_test_predictions", predictions), "hour"
    )


@empty_if_untrainable(WEEK_SCHEMA)
def demand_model_first_test_week(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return actual demand and the boosted model's predictions for the first 168 test rows."""
    workspace = Workspace(spark, output_dir)
    split_df = datasets.build_split_features(spark, input_dir)
    first_week_df = _first_test_week(
        _load_or_train_model(workspace, input_dir, split_df), split_df
    )
    return workspace.write("demand_model_first_test_week", first_week_df)


@empty_if_untrainable(IMPORTANCE_SCHEMA)
def demand_feature_importance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the boosted model's encoded features by split gain and flag the top ten.

    ``gain`` is the reduction in squared error on log demand from a feature's splits. ``importance`` is the feature's
    share of the total gain.
    """
    workspace = Workspace(spark, output_dir)
    gains = _load_or_train_model(
        workspace, input_dir, datasets.build_split_features(spark, input_dir)
    ).regressor.split_gains(spark)
    total_gain = sum(gain for _, _, gain in gains) or 1.0
    ranking = enumerate(sorted(gains, key=lambda entry: (-entry[2], entry[0])), 1)
    rows = [
        (name, n, gain, gain / total_gain, rank, rank <= TOP_FEATURE_COUNT)
        for rank, (name, n, gain) in ranking
    ]
    return workspace.write(
        "demand_feature_importance", create_small_df(spark, rows, IMPORTANCE_SCHEMA)
    )


def _location_split(spark: SparkSession, input_dir: str) -> DataFrame:
    split_df = datasets.build_split_features(spark, input_dir, [LOCATION])
    return materialize_as_table(
        split_df.select(
            LOCATION, "row_no", TIME, SPLIT, DEMAND, *MODEL_FEATURES, CATEGORY_COL
        )
    )


def location_ridge_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge model per location, write the scaling parameters and coefficients, and return the metrics."""
    split_df = _location_split(spark, input_dir)
    fitted_models = RIDGE.fit_each(
        filter_split(split_df, TRAIN), MODEL_FEATURES, CATEGORY_COL, DEMAND, LOCATION
    )
    models_with_features = fitted_models.withColumn(
        "features", F.lit(list(MODEL_FEATURES))
    )
    models = Workspace(spark, output_dir).write(
        "location_ridge_models", models_with_features
    )
    predictions = predict_per_series(
        split_df, models, MODEL_FEATURES, CATEGORY_COL, LOCATION
    ).withColumnRenamed(DEMAND, ACTUAL)
    return split_metrics(predictions, [LOCATION]).drop("r2_train", "r2_test")


@empty_if_untrainable(f"location_id bigint, row_no bigint, {PREDICTION_SCHEMA}")
def pooled_location_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one boosted model on all locations' hourly data, save it with its metrics, and return its predictions."""
    workspace = Workspace(spark, output_dir)
    store = ModelStore(spark, workspace.path, "pooled_location_demand")
    run = train_candidate(
        store,
        RECIPES[DEFAULT_RECIPE_NAME],
        input_dir,
        _location_split(spark, input_dir),
    )
    workspace.write("pooled_location_metrics", _metrics_table(run))
    return run.scored.select(LOCATION, "row_no", *PREDICTION_COLUMNS)
