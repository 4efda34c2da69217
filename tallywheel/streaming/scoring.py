"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywheel.models.store import PRODUCTION, ModelStore
from tallywheel.plans.serving import answering, deploy_new_model
from tallywheel.session import materialize, materialize_as_table
from tallywheel.sources.partitioned_table import PartitionedTable, by_id_range
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace
from tallywheel.streaming.batches import process_available_batches

REQUEST_ID = "request_id"
RESPONSES_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, target_time timestamp_ntz, "
    "raw_prediction double, predicted_total_count bigint, model_version string"
)
REJECTIONS_SCHEMA = "request_id bigint, field_name string, reason string"


def rejected_requests(workspace: Workspace) -> PartitionedTable:
    """Return the table of requests rejected by ``score_requests_stream``, with their rejection reasons."""
    folder = workspace.folder("live_rejected_requests")
    return PartitionedTable(
        workspace.spark, folder, REJECTIONS_SCHEMA, by_id_range(REQUEST_ID)
    )


def score_requests_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming request exactly once, with the model that is in production when the stream starts.

    Requests are deduplicated against the stored predictions, so a duplicate is detected even months later. The
    lookup reads only the id range partitions of the current batch.
    """
    workspace = Workspace(spark, output_dir)
    production_model = ModelStore(spark, output_dir).load(PRODUCTION)
    predictions = PartitionedTable(
        spark,
        workspace.folder("live_predictions"),
        RESPONSES_SCHEMA,
        by_id_range(REQUEST_ID),
    )
    rejections = rejected_requests(workspace)

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        passthrough_cols = [REQUEST_ID, "received_at", "target_time"]
        with answering(
            materialize_as_table(requests.distinct()),
            production_model,
            passthrough_cols,
        ) as (scored_df, rejected_df):
            rejections.append(
                materialize(rejected_df), batch_id, unless_stored=[REQUEST_ID]
            )
            predictions.append(scored_df, batch_id, unless_stored=[REQUEST_ID])

    process_available_batches(
        RawTables(spark, input_dir).stream("prediction_requests", files_per_batch),
        predictions.path,
        score_batch,
    )
    return predictions.read()


def deploy_and_score_requests_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the demand model, promote it to production and use it to score the request stream."""
    workspace = Workspace(spark, output_dir)
    deploy_new_model(workspace, input_dir)
    return score_requests_stream(spark, input_dir, workspace.path)
