"""What a modelling job does when its input is too short to train on."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallywheel.models.encoding import NotEnoughData
from tallywheel.operators.frames import create_small_df

Job = Callable[..., DataFrame]

log = logging.getLogger(__name__)


def empty_if_untrainable(schema: str) -> Callable[[Job], Job]:
    """Let a job log a warning and return no rows of its usual columns, instead of failing."""

    def decorate(job: Job) -> Job:
        @wraps(job)
        def guarded(spark: SparkSession, *args, **options) -> DataFrame:
            try:
                return job(spark, *args, **options)
            except NotEnoughData as problem:
                log.warning("%s has no result: %s", job.__name__, problem)
                return create_small_df(spark, [], schema)

        return guarded

    return decorate
