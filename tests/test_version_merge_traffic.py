"""Tests for merging a few SCD Type 2 versions into a large location dimension, using synthetic locations."""

from pyspark.sql.functions import col, lit, when

from casemart.dimensions.history import merge_versions
from casemart.model import (
    HISTORY_START,
    LOCATION,
    OPEN_END_DATE,
    REGION,
    REGION_TRANSFER,
)
from casemart.operators import lookup
from tests.support import collect_sorted_rows
from tests.traffic import noise, shuffled

N_PLACES, N_MOVED, LENGTH = 2000, 3, 1024
EXPECTED = [(i, 1, i >= N_MOVED) for i in range(N_PLACES)] + [
    (N_PLACES + i, 2, True) for i in range(N_MOVED)
]


def run_version_merge(spark) -> list[tuple]:
    versions_df = spark.range(N_PLACES + N_MOVED).select(
        col("id").alias(LOCATION.key),
        *(lit("X").alias(name) for name in (*LOCATION.attributes, "estado")),
        when(col("id") < N_PLACES, "SUL").otherwise("NORTE").alias(REGION),
        noise(col("id") % N_PLACES, LENGTH).alias(LOCATION.natural_key),
    )
    scd_defaults = {
        "data_inicio": HISTORY_START,
        "data_fim": OPEN_END_DATE,
        "versao": 1,
        "flg_atual": True,
    }
    is_existing = col(LOCATION.key) < N_PLACES
    existing_df = versions_df.filter(is_existing).withColumns(
        {name: lit(value) for name, value in scd_defaults.items()}
    )
    merged_df = merge_versions(
        existing_df, versions_df.filter(~is_existing), [REGION_TRANSFER]
    )
    return collect_sorted_rows(merged_df, LOCATION.key, "versao", "flg_atual")


def test_unchanged_locations_are_not_shuffled(spark, no_broadcast):
    with shuffled(spark) as metrics:
        assert run_version_merge(spark) == EXPECTED
    assert 0 < metrics.bytes < N_PLACES * LENGTH / 10


def test_key_filter_false_positives_are_not_dropped_or_duplicated(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(lookup, "_FILTER_BITS", 8)
    assert run_version_merge(spark) == EXPECTED
