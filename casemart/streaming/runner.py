"""Shared helpers for the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casemart.model import EXTRACT_SCHEMA
from casemart.storage.store import Batch, TableStore


def read_extract_stream(
    spark: SparkSession, source_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw notifications from Parquet files as they arrive under `source_dir`."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source_dir)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count so streams started in this block use `count` state stores."""
    config_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def start_foreach_batch_query(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, Batch], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `process_batch` must be idempotent, as the last batch may replay after a crash.

    The checkpoint is kept inside the store so that it cannot be paired with another store's tables.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Batch(f"stream {name}", batch_id)
            )
        )
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
