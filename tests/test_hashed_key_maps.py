"""Tests for joining complete key maps by hash when their natural keys are too large to broadcast. Data is synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from casemart.dimensions.members import attach_foreign_keys
from casemart.model import LOCATION, SOURCE_ORDER, REGION
from tests.support import collect_sorted_rows
from tests.traffic import noise, shuffled

EXPECTED = [(i, i % 200) for i in range(3000)]


def build_keyed_rows(spark):
    """Build 3,000 rows with foreign keys from a key map of 100 locations, each in two regions."""
    key = col("id") % 200
    member_columns = (
        noise(key % 100, 128).alias(LOCATION.natural_key),
        (key < 100).cast("string").alias(REGION),
    )
    key_map_df = spark.range(200).select(
        key.alias(LOCATION.key), *member_columns, lit(15).alias("n_rows")
    )
    df = spark.range(3000).select(col("id").alias(SOURCE_ORDER), *member_columns)
    return attach_foreign_keys(
        df, {LOCATION: spark.createDataFrame(key_map_df.toArrow())}, complete=True
    )


def test_broadcasting_hashes_avoids_shuffling_input_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 8000)
    with shuffled(spark) as shuffle_metrics:
        assert collect_sorted_rows(build_keyed_rows(spark)) == EXPECTED
    assert shuffle_metrics.rows < 300


def test_hash_collisions_are_resolved_by_natural_key(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", 8000)
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 16
    )
    assert collect_sorted_rows(build_keyed_rows(spark)) == EXPECTED
