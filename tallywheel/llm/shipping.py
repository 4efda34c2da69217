"""Broadcasting compiled lookup structures to the executors."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object with its class definition, which a plain broadcast would require executors to import.

    Each Python worker deserializes it once and caches it across tasks. The caller is responsible for limiting its size.
    """
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload:
    """A wrapper around pickled bytes that unpickles to the original object."""

    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (self._content,)
