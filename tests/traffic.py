"""Test helpers for measuring shuffle volume and generating synthetic data."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2

from casemart.model import SOURCE_ORDER, TEXT_COLUMNS
from tests.awkward_data import write_empty_dataset
from tests.support import write_parquet_extract

# Total size of the long names in `write_long_text_dataset`. Only the frequent ones fit under the broadcast threshold.
LONG_TEXT_BYTES = 10_000_000
LONG_TEXT_THRESHOLD = 150_000
MULTI_BLOCK_ROW_COUNT = 12_000


@dataclass
class TrafficMetrics:
    rows: int = 0
    bytes: int = 0
    rows_per_task: float = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[TrafficMetrics]:
    """Collect shuffle metrics for the Spark jobs run inside the `with` block.

    Records the total rows and bytes written, and the highest average rows read per task in any stage.
    The metrics are populated only after the block exits.
    """
    spark_context = spark.sparkContext
    job_tag = uuid4().hex
    metrics = TrafficMetrics()
    spark_context.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        spark_context.removeJobTag(job_tag)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    job_ids = spark_context._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        job_stage_id
        for job_id in job_ids
        for job_stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = spark_context._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.bytes += stage.shuffleWriteBytes()
            metrics.rows_per_task = max(
                metrics.rows_per_task,
                stage.shuffleReadRecords() / max(stage.numTasks(), 1),
            )


def noise(seed: Column, length: int = 1024) -> Column:
    """Generate deterministic pseudo-random text from `seed` that resists shuffle compression."""
    return concat(
        *(sha2(concat_ws(":", lit(i), seed), 512) for i in range(length // 128))
    )


def generate_synthetic_extract(
    spark: SparkSession, n_rows: int, **values: Column
) -> DataFrame:
    """Generate synthetic notifications. `values` maps columns to expressions over `id`; other text columns are null."""
    columns = (
        values.get(name, lit(None)).cast("string").alias(name) for name in TEXT_COLUMNS
    )
    return spark.range(1, n_rows + 1, numPartitions=1).select(
        col("id").alias(SOURCE_ORDER), *columns
    )


def write_long_text_dataset(data_dir: Path) -> str:
    """Write a dataset of synthetic notifications with long rapid test names: 100 frequent and 100 rare values."""
    rng = random.Random(5)
    rapid_test_names = [rng.randbytes(500).hex() for _ in range(200)]
    rows = (
        {
            "tipo_teste_rapido": name,
            "municipio": "Linhares",
            "bairro": "Centro",
            "data_notificacao": f"202{i % 4}-3-4",
        }
        for i, name in enumerate(rapid_test_names[:100] * 99 + rapid_test_names[100:])
    )
    write_empty_dataset(data_dir)
    write_parquet_extract(data_dir / "notifications.parquet", rows)
    return str(data_dir)


def write_multi_block_dataset(data_dir: Path) -> str:
    """Write a dataset of synthetic notifications in 300 locations, with source order values spanning many blocks."""
    rows = (
        {
            SOURCE_ORDER: i * 5000,
            "municipio": "Linhares",
            "bairro": f"Rua {i % 300}",
            "data_notificacao": f"2022-{i % 13}-4",
        }
        for i in range(MULTI_BLOCK_ROW_COUNT)
    )
    write_empty_dataset(data_dir)
    write_parquet_extract(data_dir / "notifications.parquet", rows)
    return str(data_dir)
