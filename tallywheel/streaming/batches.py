"""Micro-batch processing of a stream's currently available data."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

REPORT_INTERVAL_SECONDS = 5

log = logging.getLogger(__name__)


def process_available_batches(
    stream: DataFrame,
    table_path: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each new micro-batch and its id, then stop. It is not called if there are no new files.

    The checkpoint is stored under ``table_path``, the target table's folder, so that the two are copied, moved or
    deleted together. An interrupted batch is replayed with the same id, so ``handler`` must be idempotent. Logs a
    warning for each batch in which a watermark drops rows.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{table_path}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        _await_and_log_dropped_rows(query)
    finally:
        query.stop()


def _await_and_log_dropped_rows(query: StreamingQuery) -> None:
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped and progress.batchId > last_logged_batch_id:
                log.warning(
                    "Batch %d: rows for %d closed windows came too late to count.",
                    progress.batchId,
                    dropped,
                )
                last_logged_batch_id = progress.batchId
