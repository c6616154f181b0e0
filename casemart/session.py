"""Spark session defaults for these jobs. Any session works, but these settings reduce job startup time."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # One load generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression doubles the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """A builder with the library's settings. Master, memory and `spark.checkpoint.dir` are the cluster's to give."""
    return SparkSession.builder.appName("casemart").config(map=SPARK_CONFIG)
