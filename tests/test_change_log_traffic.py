"""Tests for change log shuffle size when only a few locations are reclassified. All locations are synthetic."""

from pyspark.sql.functions import col, concat, lit, upper, when

from casemart.model import LOCATION
from casemart.plans.upkeep import LOCATION_CHANGES_TABLE, DimensionUpdate
from tests.support import collect_sorted_rows
from tests.traffic import noise, shuffled


def test_only_locations_with_multiple_versions_are_shuffled(
    spark, warehouse, no_broadcast
):
    n_locations, name_length = 2000, 1024
    members_df = spark.range(n_locations + 3).select(
        lit(LOCATION.table).alias("dimension"),
        concat(lit("SERRA|"), upper(noise(col("id") % n_locations, name_length))).alias(
            "natural_key"
        ),
        when(col("id") < n_locations, "SUL").otherwise("NORTE").alias("region"),
        col("id").alias("member_key"),
        (col("id") + 1).alias("n_rows"),
        lit(True).alias("is_new"),
    )
    transaction = warehouse.begin()

    with shuffled(spark) as shuffle_metrics:
        DimensionUpdate(transaction).log_changes(members_df)
    transaction.commit("log")

    logged_changes = collect_sorted_rows(
        warehouse.read(LOCATION_CHANGES_TABLE),
        "old_key",
        "old_facts",
        "new_key",
        "new_facts",
    )
    assert logged_changes == [
        (i, i + 1, n_locations + i, n_locations + i + 1) for i in range(3)
    ]
    assert 0 < shuffle_metrics.bytes < n_locations * name_length / 10
