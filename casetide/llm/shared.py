"""Broadcast a model of bounded size to the executors."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class SelfContainedBroadcast[T]:
    """A broadcast variable that also serialises its value's code, so executors do not need the package installed.

    Each Python worker deserialises the value once and caches it across tasks.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
