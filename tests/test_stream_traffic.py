"""Tests for the shuffle volume of a streaming load with a dimension that is too large to broadcast."""

import pyarrow.parquet as pq

from casemart.model import EXAM, EXTRACT_SCHEMA, FACT_KEY
from casemart.plans.export import with_natural_keys
from casemart.streaming.load import load_available_and_reconcile
from tests.support import column
from tests.traffic import (
    LONG_TEXT_BYTES,
    LONG_TEXT_THRESHOLD,
    shuffled,
    write_long_text_dataset,
)


def test_streaming_load_round_trips_without_shuffling_all_text(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", LONG_TEXT_THRESHOLD)
    data_dir = write_long_text_dataset(tmp_path)
    rapid_test_names = pq.read_table(f"{data_dir}/notifications.parquet")[
        "tipo_teste_rapido"
    ].to_pylist()

    with shuffled(spark) as metrics:
        load_available_and_reconcile(
            warehouse,
            spark.readStream.schema(EXTRACT_SCHEMA).parquet(
                f"{data_dir}/notifications*"
            ),
        )
        natural_keys = column(
            with_natural_keys(warehouse.star()), EXAM.natural_key, FACT_KEY
        )

    assert [key.rpartition("|")[2] for key in natural_keys] == [
        name.upper() for name in rapid_test_names
    ]
    assert metrics.rows >= len(rapid_test_names) and metrics.bytes < LONG_TEXT_BYTES / 4
