"""Jobs that monitor the production model's training reproducibility and prediction accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.clock import hour_number, hour_start
from tallywheel.models.encoding import NotEnoughData
from tallywheel.models.store import PRODUCTION, ModelStore
from tallywheel.operators.corrections import (
    VERSION_COL,
    counts_at_version,
    build_hourly_changelog,
)
from tallywheel.operators.features import engineer_features
from tallywheel.operators.metrics import ACTUAL, PREDICTED, regression_metrics
from tallywheel.operators.splits import SPLIT, TRAIN, with_chronological_split
from tallywheel.plans import datasets, serving
from tallywheel.plans.deliveries import delivered_updates
from tallywheel.plans.demand_models import train_serving_model
from tallywheel.plans.guards import empty_if_untrainable
from tallywheel.schemas import DEMAND, TIME
from tallywheel.session import cached, materialize_as_table
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import TableNotFound, Workspace

REPRODUCTION_SCHEMA = (
    "split string, data_version int, row_count bigint, trip_total bigint, first_hour timestamp_ntz, "
    "last_hour timestamp_ntz, recorded_rmse double, recomputed_rmse double"
)
ACCURACY_SCHEMA = (
    "month date, after_training boolean, request_count bigint, mean_actual double, mean_predicted double, "
    "rmse double, mae double, r2 double"
)


def _features_as_of_version(
    workspace: Workspace, raw: RawTables, version: int | str | None
) -> DataFrame:
    """Rebuild the features and train/test split as of a data version from the raw trips and stored updates."""
    update_log = delivered_updates(workspace).read()
    if (
        not isinstance(version, int)
        or update_log.filter(F.col(VERSION_COL) == version).isEmpty()
    ):
        raise TableNotFound(
            f"Data version {version} cannot be restored: {workspace.path} holds no such delivery."
        )
    counts = counts_at_version(
        build_hourly_changelog(
            raw.trips(), update_log.filter(F.col(VERSION_COL) <= version)
        ),
        version,
    )
    return with_chronological_split(
        engineer_features(datasets.enrich_hourly_counts(counts, raw))
    )


def verify_production_model(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Restore the data version the production model was trained on and re-evaluate the model on it.

    The recorded and recomputed RMSE should match. Does not modify ``output_dir``.
    """
    production = ModelStore(spark, output_dir).load(PRODUCTION)
    version = production.record.get(VERSION_COL)
    split_df = _features_as_of_version(
        Workspace(spark, output_dir), RawTables(spark, input_dir), version
    )
    recorded_metrics = production.record["metrics"]
    summary_aggs = {
        "trip_total": F.sum(ACTUAL),
        "first_hour": F.min(TIME),
        "last_hour": F.max(TIME),
    }
    return regression_metrics(
        production.model.score(split_df), [SPLIT], **summary_aggs
    ).select(
        SPLIT,
        F.lit(version).alias(VERSION_COL),
        "row_count",
        *summary_aggs,
        F.when(F.col(SPLIT) == TRAIN, recorded_metrics["rmse_train"])
        .otherwise(recorded_metrics["rmse_test"])
        .alias("recorded_rmse"),
        F.col("rmse").alias("recomputed_rmse"),
    )


@empty_if_untrainable(REPRODUCTION_SCHEMA)
def reproduce_production_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deploy a model trained on the first data version, ingest later versions, then verify it from storage alone."""
    raw = RawTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    updates = raw.read("trip_updates")
    update_log = delivered_updates(workspace)
    if (first_version := updates.agg(F.min(VERSION_COL)).first()[0]) is None:
        raise NotEnoughData("No data version has been delivered.")

    update_log.append(
        updates.filter(F.col(VERSION_COL) == first_version), unless_stored=["update_id"]
    )
    run = train_serving_model(
        _features_as_of_version(workspace, raw, first_version),
        data_version=first_version,
    )
    store = ModelStore(spark, workspace.path)
    store.promote(store.register(run.model, run.record))
    update_log.append(
        updates.filter(F.col(VERSION_COL) > first_version), unless_stored=["update_id"]
    )
    return verify_production_model(spark, input_dir, workspace.path)


def served_prediction_accuracy(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Compare served predictions with actual rentals by month, to show when retraining is due.

    Requests are deduplicated by id. Hours without trips count as zero rentals, and hours outside the recorded history
    are excluded. ``after_training`` flags the hours after the training cutoff of the model that made the predictions.
    """
    workspace = Workspace(spark, output_dir)
    served_df = workspace.read(serving.PREDICTIONS)
    model_version_row = served_df.select("model_version").first() or [PRODUCTION]
    trained_until = (
        ModelStore(spark, output_dir)
        .find(model_version_row[0])
        .facts.get("trained_until")
    )

    hourly_df = datasets.build_hourly_counts(spark, input_dir)
    actuals = materialize_as_table(
        hourly_df.select(hour_number(F.col(TIME)).alias("hour_no"), DEMAND)
    )
    is_in_range = F.col("hour_no").between(
        *actuals.agg(F.min("hour_no"), F.max("hour_no")).first()
    )
    requests = RawTables(spark, input_dir).read("prediction_requests")
    requests_in_range = requests.select(
        "request_id", hour_number(F.col("target_time")).alias("hour_no")
    ).filter(is_in_range)
    predictions = served_df.select(
        "request_id", F.col("predicted_total_count").alias(PREDICTED)
    )
    joined_df = requests_in_range.dropDuplicates(["request_id"]).join(
        predictions.dropDuplicates(["request_id"]), "request_id"
    )
    predictions_with_actuals = joined_df.join(actuals, "hour_no", "left").select(
        "request_id",
        hour_start(F.col("hour_no")).alias(TIME),
        F.coalesce(DEMAND, F.lit(0)).alias(ACTUAL),
        PREDICTED,
    )

    period_cols = {
        "month": F.trunc(F.col(TIME).cast("date"), "month"),
        "after_training": F.col(TIME) > F.lit(trained_until).cast("timestamp_ntz"),
    }
    comparison_df = workspace.write(
        "compared_predictions", predictions_with_actuals
    ).withColumns(period_cols)
    report = regression_metrics(
        comparison_df,
        list(period_cols),
        mean_actual=F.avg(ACTUAL),
        mean_predicted=F.avg(PREDICTED),
    )
    return workspace.write(
        "served_prediction_accuracy",
        report.withColumnRenamed("row_count", "request_count"),
    )


@empty_if_untrainable(ACCURACY_SCHEMA)
def deploy_and_measure_accuracy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and promote the demand model, score the requests with it, and report prediction accuracy."""
    workspace_path = Workspace(spark, output_dir).path
    # Cache the hourly counts so that training and evaluation share a single scan of the trips.
    with cached(datasets.build_hourly_counts(spark, input_dir)):
        serving.deploy_and_score_requests(spark, input_dir, workspace_path)
        return served_prediction_accuracy(spark, input_dir, workspace_path)
