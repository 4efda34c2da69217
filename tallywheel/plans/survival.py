"""Clean passenger data, and train and evaluate survival classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywheel.models.encoding import NotEnoughData
from tallywheel.models.logistic import (
    PROBABILITY_COL,
    THRESHOLD,
    LogisticModel,
    Patterns,
    DescentStep,
    run_gradient_descent,
    fit_regularized,
)
from tallywheel.operators import metrics
from tallywheel.operators.frames import nullify_non_finite, create_small_df
from tallywheel.operators.passengers import (
    FEATURES,
    LABEL,
    clean,
    filter_labelled,
    filter_trainable,
    with_features,
)
from tallywheel.operators.splits import (
    COPIES,
    SPLIT,
    TEST,
    TRAIN,
    expand_counted_rows,
    filter_split,
    stratified_counts,
)
from tallywheel.plans.datasets import passengers, create_tracking_workspace
from tallywheel.plans.guards import empty_if_untrainable
from tallywheel.plans.ingestion import read_passenger_files
from tallywheel.plans.passenger_reports import MEASURES
from tallywheel.sources.workspace import Workspace

CLEANED = "clean_passengers"
MODEL = "survival_model"
SPLIT_SEED = 42
CLASS_NAMES = ("died", "survived")
HEADLINE_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# Default fixed-coefficient model for the scoring and evaluation jobs.
SCORECARD = LogisticModel.unscaled(
    1.5, {"sex": -2.5, "age": -1 / 32, "first_class": 2.0, "second_class": 1.0}
)

SCORED_SCHEMA = f"{' int, '.join(FEATURES)} int, survived int, split string, probability double, predicted int"
NEW_SCORED_SCHEMA = (
    f"file_id bigint, {' int, '.join(FEATURES)} int, probability double, predicted int"
)
HISTORY_SCHEMA = "iteration int, loss double, bias double, " + ", ".join(
    f"w_{name} double" for name in FEATURES
)
COMPARISON_SCHEMA = "term string, regularized_weight double, descent_weight double"


def _load_split(workspace: Workspace, input_dir: str) -> DataFrame:
    """Return the split shared by both classifiers, as row frequencies, from the latest ``clean_passengers`` output."""
    cleaned_df = workspace.read_or_build(
        CLEANED, lambda: clean(passengers(workspace.spark, input_dir))
    )
    return stratified_counts(filter_trainable(cleaned_df), LABEL, SPLIT_SEED)


def _build_training_patterns(spark: SparkSession, input_dir: str) -> Patterns:
    return Patterns.of(
        filter_trainable(clean(passengers(spark, input_dir))), FEATURES, LABEL
    )


def _history_table(spark: SparkSession, steps: Sequence[DescentStep]) -> DataFrame:
    rows = [
        (iteration, loss, model.bias, *model.weights)
        for iteration, (loss, model) in enumerate(steps, 1)
    ]
    return create_small_df(spark, rows, HISTORY_SCHEMA)


def _compare_weights(
    spark: SparkSession, regularized_model: LogisticModel, descent_model: LogisticModel
) -> DataFrame:
    rows = [
        (term, weight, descent_model.terms()[term])
        for term, weight in regularized_model.terms().items()
    ]
    return create_small_df(spark, rows, COMPARISON_SCHEMA)


def _test_sweep(model: LogisticModel, counts_df: DataFrame) -> metrics.ThresholdSweep:
    return metrics.ThresholdSweep.of_counts(
        model.predict(filter_split(counts_df, TEST)), LABEL, PROBABILITY_COL, COPIES
    )


def _compare_metrics(regularized_df: DataFrame, descent_df: DataFrame) -> DataFrame:
    def unpivot_metrics(metrics_df: DataFrame, value_col: str) -> DataFrame:
        return metrics_df.unpivot([], list(HEADLINE_METRICS), "metric", value_col)

    return unpivot_metrics(regularized_df, "regularized").join(
        unpivot_metrics(descent_df, "descent"), "metric"
    )


def clean_passengers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean passenger data for modelling, write it as CSV and record the row counts before and after."""
    workspace = create_tracking_workspace(spark, input_dir, output_dir, ["passengers"])
    raw_df = passengers(spark, input_dir)
    observation = Observation()
    cleaned_df = workspace.write(
        CLEANED, clean(raw_df).observe(observation, F.count("*").alias("rows")), "csv"
    )
    counts_df = create_small_df(
        spark,
        [(raw_df.count(), observation.get["rows"])],
        "rows_before bigint, rows_after bigint",
    )
    workspace.write("clean_passenger_counts", counts_df)
    return cleaned_df


def stratified_split(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the cleaned passengers 80/20, stratified by label, and write each split's size and survival rate."""
    counts_df = stratified_counts(
        filter_trainable(clean(passengers(spark, input_dir))), LABEL, SPLIT_SEED
    )
    row_count = F.sum(COPIES)
    survivor_count = F.sum(F.col(COPIES) * F.col(LABEL))
    summary_df = counts_df.groupBy(SPLIT).agg(
        row_count.alias("row_count"),
        (survivor_count / row_count).alias("survival_rate"),
    )
    Workspace(spark, output_dir).write("stratified_split_sides", summary_df)
    return expand_counted_rows(counts_df)


@empty_if_untrainable(SCORED_SCHEMA)
def survival_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the regularised classifier, write its weights and test reports, and score every passenger."""
    workspace = create_tracking_workspace(spark, input_dir, output_dir, ["passengers"])
    counts_df = _load_split(workspace, input_dir)
    model = fit_regularized(
        Patterns.of_counts(filter_split(counts_df, TRAIN), FEATURES, LABEL)
    )
    sweep = _test_sweep(model, counts_df)
    summary_df = sweep.summary(THRESHOLD)
    metrics_df = create_small_df(spark, summary_df.collect(), summary_df.schema.toDDL())
    workspace.within("survival_classifier").write_all(
        {
            "weights": model.as_table(spark),
            "test_metrics": metrics_df,
            "roc_curve": sweep.curve(),
            "confusion_matrix": metrics.confusion_matrix(metrics_df),
            "class_report": metrics.class_report(metrics_df, *CLASS_NAMES),
        }
    )
    return expand_counted_rows(model.predict(counts_df))


@empty_if_untrainable(SCORED_SCHEMA)
def survival_gradient_descent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the classifier with batch gradient descent and score every passenger.

    Also writes the weights, training history and test metrics. If the training set contains both classes,
    writes the weight and metric differences from a regularised fit on the same split.
    """
    workspace = create_tracking_workspace(spark, input_dir, output_dir, ["passengers"])
    counts_df = _load_split(workspace, input_dir)
    patterns = Patterns.of_counts(filter_split(counts_df, TRAIN), FEATURES, LABEL)
    steps = run_gradient_descent(patterns)
    model = steps[-1].model
    report_workspace = workspace.within("survival_gradient_descent")
    metrics_df = report_workspace.write_all(
        {
            "weights": model.as_table(spark),
            "history": _history_table(spark, steps),
            "test_metrics": lambda: _test_sweep(model, counts_df).summary(THRESHOLD),
        }
    )["test_metrics"]
    with suppress(NotEnoughData):
        regularized_model = fit_regularized(patterns)
        weight_comparison_df = _compare_weights(spark, regularized_model, model)
        metric_comparison_df = _compare_metrics(
            _test_sweep(regularized_model, counts_df).summary(THRESHOLD), metrics_df
        )
        report_workspace.write_all(
            {
                "weight_differences": weight_comparison_df.selectExpr(
                    "*", "descent_weight - regularized_weight AS difference"
                ),
                "metric_differences": metric_comparison_df.selectExpr(
                    "*", "descent - regularized AS difference"
                ),
            }
        )
    return expand_counted_rows(model.predict(counts_df))


def score_landed_passengers(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Score the passenger exports with the stored classifier. No training data is required.

    Invalid lines and rows with missing features are quarantined. Fails if no classifier is stored.
    """
    workspace = Workspace(spark, output_dir)
    model = LogisticModel.from_table(workspace.read(MODEL))
    features_df = with_features(read_passenger_files(spark, input_dir, output_dir))
    missing_features = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in FEATURES)
    )
    tables = {
        "new_passenger_predictions": model.predict(
            features_df.select("file_id", *FEATURES).filter(missing_features == "")
        ),
        "rejected_passengers": features_df.withColumn(
            "lacking", missing_features
        ).filter(missing_features != ""),
    }
    return workspace.write_all(tables)["new_passenger_predictions"]


@empty_if_untrainable(NEW_SCORED_SCHEMA)
def score_new_passengers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the regularised classifier on all cleaned passengers, save it with its scaler, and score the exports."""
    workspace = Workspace(spark, output_dir)
    workspace.write(
        MODEL,
        fit_regularized(_build_training_patterns(spark, input_dir)).as_table(spark),
    )
    return score_landed_passengers(spark, input_dir, workspace.path)


@empty_if_untrainable(HISTORY_SCHEMA)
def gradient_descent_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the loss and weights at each iteration of gradient descent on all cleaned passengers."""
    return _history_table(
        spark, run_gradient_descent(_build_training_patterns(spark, input_dir))
    )


@empty_if_untrainable(COMPARISON_SCHEMA)
def survival_weight_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the weights of the regularised and gradient descent models, both fitted on all cleaned passengers."""
    patterns = _build_training_patterns(spark, input_dir)
    return _compare_weights(
        spark, fit_regularized(patterns), run_gradient_descent(patterns)[-1].model
    )


def _read_scorable_passengers(
    spark: SparkSession, input_dir: str, model: LogisticModel
) -> DataFrame:
    feature_cols = model.scaler.columns
    return nullify_non_finite(
        passengers(spark, input_dir).select(*feature_cols, LABEL)
    ).dropna(subset=feature_cols)


def _confusion_counts(
    spark: SparkSession, input_dir: str, model: LogisticModel
) -> DataFrame:
    return metrics.confusion_counts(
        model.predict(
            filter_labelled(_read_scorable_passengers(spark, input_dir, model))
        ),
        LABEL,
    )


def score_passengers(
    spark: SparkSession, input_dir: str, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Predict the survival probability and class for every passenger with no missing features."""
    return model.predict(_read_scorable_passengers(spark, input_dir, model))


def logistic_loss_and_gradient(
    spark: SparkSession, input_dir: str, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Compute a model's mean cross-entropy loss and gradient for one batch training step."""
    return model.loss_and_gradient(
        filter_labelled(_read_scorable_passengers(spark, input_dir, model)), LABEL
    )


def survival_decision_metrics(
    spark: SparkSession, input_dir: str, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Compute a model's confusion counts, accuracy, precision, recall and F1."""
    return metrics.decision_metrics(_confusion_counts(spark, input_dir, model))


def survival_class_report(
    spark: SparkSession, input_dir: str, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Report a model's per-class and average precision, recall and F1."""
    return metrics.class_report(
        _confusion_counts(spark, input_dir, model), *CLASS_NAMES
    )


def survival_roc_curve(
    spark: SparkSession, input_dir: str, score: str = "fare"
) -> DataFrame:
    """Compute the ROC curve, using each distinct value of the ``score`` column as a threshold."""
    return metrics.roc_curve(passengers(spark, input_dir), LABEL, score)


def survival_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of age, family size and fare as individual predictors of survival."""
    return metrics.roc_auc(passengers(spark, input_dir), LABEL, MEASURES)


def approx_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate ``survival_roc_auc`` using sketches, for high-cardinality scores."""
    return metrics.estimate_roc_auc(passengers(spark, input_dir), LABEL, MEASURES)
