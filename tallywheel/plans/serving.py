"""Batch scoring of prediction requests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.numeric import whole_count
from tallywheel.models.demand import DEFAULT_RECIPE_NAME, RECIPES
from tallywheel.models.store import PRODUCTION, ModelStore, StoredModel
from tallywheel.operators.metrics import PREDICTED
from tallywheel.operators.requests import (
    build_model_inputs,
    compare_observed_lags,
    rejection_reasons,
)
from tallywheel.plans import datasets
from tallywheel.plans.demand_models import train_candidate
from tallywheel.session import cached
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace

PREDICTIONS = "predictions"
REJECTED = "rejected_requests"


def _read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return RawTables(spark, input_dir).read("prediction_requests")


@contextmanager
def answering(
    requests: DataFrame, stored: StoredModel, keep: Sequence[str] = ("request_id",)
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Score the requests once, and yield the predictions and rejection reasons.

    A request is rejected if it is invalid or its prediction is too large to represent as a rental count.
    """
    scored_df = stored.model.predict(build_model_inputs(requests, keep), by_cell=True)
    outputs_df = scored_df.select(*keep, F.col(PREDICTED).alias("raw_prediction"))
    count = whole_count(F.col("raw_prediction"))
    model_metadata = {
        "model_name": F.lit(stored.name),
        "model_version": F.lit(str(stored.version)),
    }
    with cached(outputs_df):
        predictions_df = outputs_df.filter(count.isNotNull()).withColumns(
            {"predicted_total_count": count, **model_metadata}
        )
        out_of_range_df = outputs_df.filter(count.isNull()).select(
            "request_id", F.lit("raw_prediction"), F.lit("out_of_range")
        )
        yield predictions_df, rejection_reasons(requests).union(
            out_of_range_df.distinct()
        )


def deploy_new_model(workspace: Workspace, input_dir: str) -> None:
    """Train the demand model and promote it directly to production."""
    store = ModelStore(workspace.spark, workspace.path)
    train_candidate(
        store,
        RECIPES[DEFAULT_RECIPE_NAME],
        input_dir,
        datasets.build_split_features(workspace.spark, input_dir),
    )
    store.promote()


def request_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the requests and write all rejection reasons."""
    return Workspace(spark, output_dir).write(
        REJECTED, rejection_reasons(_read_requests(spark, input_dir))
    )


def request_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build model features from the valid requests, using the same transformations as training."""
    return build_model_inputs(_read_requests(spark, input_dir))


def request_history_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each request's caller-supplied lags with the actual values in the trip history."""
    return compare_observed_lags(
        _read_requests(spark, input_dir), datasets.build_hourly_counts(spark, input_dir)
    )


def score_requests(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Score valid requests with the production model and quarantine the rest. Fails if no production model exists."""
    production_model = ModelStore(spark, output_dir).load(PRODUCTION)
    requests_df = _read_requests(spark, input_dir)
    with answering(requests_df, production_model) as (predictions_df, rejected_df):
        tables = {
            PREDICTIONS: predictions_df.withColumn("model_alias", F.lit(PRODUCTION)),
            REJECTED: rejected_df,
        }
        return Workspace(spark, output_dir).write_all(tables)[PREDICTIONS]


def deploy_and_score_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the demand model, promote it to production and score the requests."""
    workspace = Workspace(spark, output_dir)
    deploy_new_model(workspace, input_dir)
    return score_requests(spark, input_dir, workspace.path)
