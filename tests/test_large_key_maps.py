"""Tests for attaching foreign keys from key maps that are too large to broadcast. Data is synthetic."""

import pytest
from pyspark.sql.functions import col, count, when

from casemart.dimensions.members import attach_foreign_keys
from casemart.model import CLINICAL, EXAM, FACT_KEY, SOURCE_ORDER
from casemart.operators.numbering import RunningSums
from tests.support import collect_sorted_rows
from tests.traffic import noise, shuffled

USED_DIMENSIONS = (CLINICAL, EXAM)


def build_rows_and_key_maps(spark, order_expr):
    """Build rows and key maps. 90% of rows share nine keys; the rest have unique keys, the last of which is unmapped."""
    member_key = when(col("id") % 10 == 0, col("id")).otherwise(col("id") % 10)
    df = spark.range(1, 3001).select(
        order_expr.alias(SOURCE_ORDER),
        *(noise(member_key, 128).alias(d.natural_key) for d in USED_DIMENSIONS)
    )
    members_df = (
        spark.range(1, 3000)
        .groupBy(member_key.alias("key"))
        .agg(count("*").alias("n_rows"))
    )
    key_map_df = members_df.select("key", noise(col("key"), 128), "n_rows")
    return df, {
        d: spark.createDataFrame(key_map_df.toArrow()).toDF(
            d.key, d.natural_key, "n_rows"
        )
        for d in USED_DIMENSIONS
    }


def get_expected_key(row_id: int) -> int:
    return -1 if row_id == 3000 else row_id % 10 or row_id


def test_foreign_keys_and_row_ids_are_assigned_in_one_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 8000)
    df, key_maps = build_rows_and_key_maps(spark, col("id") * 1000)

    with shuffled(spark) as shuffle_metrics:
        keyed_df = attach_foreign_keys(
            df, key_maps, RunningSums.of_rows(df, SOURCE_ORDER, FACT_KEY)
        )
        actual = collect_sorted_rows(
            keyed_df, FACT_KEY, *(d.foreign_key for d in USED_DIMENSIONS)
        )

    assert actual == [
        (i, get_expected_key(i), get_expected_key(i)) for i in range(1, 3001)
    ]
    assert 3000 <= shuffle_metrics.rows < 2 * 3000


@pytest.mark.parametrize("threshold", [-1, 8000])
def test_rows_with_duplicate_source_order_get_correct_keys(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df, key_maps = build_rows_and_key_maps(spark, col("id") % 7)
    keyed_df = attach_foreign_keys(
        df,
        {
            dimension: key_map_df.drop("n_rows")
            for dimension, key_map_df in key_maps.items()
        },
    )
    assert keyed_df.columns == [SOURCE_ORDER, *(d.foreign_key for d in USED_DIMENSIONS)]
    assert collect_sorted_rows(keyed_df) == sorted(
        (i % 7, get_expected_key(i), get_expected_key(i)) for i in range(1, 3001)
    )
