"""Eager shuffle cleanup for multi-step jobs, so only one step's shuffle files are on disk at a time."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from casemart.storage.scratch import Scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory on shared storage for intermediate tables, and delete it on exit.

    A materialized step is never recomputed, even after executor loss. Within this context Spark is therefore set to
    delete each step's shuffle files as soon as it finishes, instead of waiting for garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
