"""Tests for a streaming load and read-back with more rows than a single task should sort."""

from casemart.model import EXTRACT_SCHEMA, FACT_KEY, LOCATION
from casemart.operators import sizing
from casemart.plans.export import with_natural_keys
from casemart.streaming.load import load_available_and_reconcile
from tests.support import column
from tests.traffic import MULTI_BLOCK_ROW_COUNT, shuffled, write_multi_block_dataset


def test_streaming_load_and_read_back_limit_rows_per_task(
    spark, warehouse, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", 4000)
    monkeypatch.setattr(sizing, "TASK_ROWS", MULTI_BLOCK_ROW_COUNT // 4, raising=False)
    folder = write_multi_block_dataset(tmp_path)

    with shuffled(spark) as shuffle_metrics:
        load_available_and_reconcile(
            warehouse,
            spark.readStream.schema(EXTRACT_SCHEMA).parquet(f"{folder}/notifications*"),
        )
        location_keys = column(
            with_natural_keys(warehouse.star()), LOCATION.natural_key, FACT_KEY
        )

    assert location_keys == [
        f"LINHARES|RUA {i % 300}" for i in range(MULTI_BLOCK_ROW_COUNT)
    ]
    assert 0 < shuffle_metrics.rows_per_task <= MULTI_BLOCK_ROW_COUNT / 2
