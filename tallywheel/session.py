"""Spark session setup, shared scratch storage and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallywheel.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three settings reduce per-query overhead, since the modelling jobs run many short queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession with the library defaults. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("tallywheel").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, on shared storage that survives executor loss."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tallywheel-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique run path under the shared directory."""
    return f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new temporary path for an intermediate result. It is deleted on application exit."""
    path = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    Files(spark, path).create_until_exit(path)
    return f"{path}/content"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. It must be deterministic, as lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that an executor failure cannot change or lose the result."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet, which is slightly slower to write and much faster to reread.

    Spark also gets size statistics for join planning. Below the session's broadcast threshold, it broadcasts the
    table and avoids shuffling the other side; otherwise it shuffles both sides.
    """
    path = scratch_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
