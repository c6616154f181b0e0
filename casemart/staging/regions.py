"""Health region lookup for notifications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from casemart.functions.codegen import isolate_codegen
from casemart.functions.dates import parse_date
from casemart.functions.text import clean
from casemart.model import (
    HEALTH_REGIONS,
    NOTIFIED,
    SOURCE_ORDER,
    OTHER_REGIONS,
    REGION,
    REGIONS_SCHEMA,
    RegionTransfer,
)
from casemart.operators.literals import create_local_dataframe
from casemart.operators.lookup import Lookup, join_lookups
from casemart.staging.rules import LoadRules


def default_regions(spark: SparkSession) -> DataFrame:
    """Return the built-in municipality-to-region lookup table."""
    rows = [
        (municipality, region)
        for region, municipalities in HEALTH_REGIONS.items()
        for municipality in municipalities
    ]
    return create_local_dataframe(spark, rows, REGIONS_SCHEMA)


def select_with_region(
    extract_df: DataFrame,
    regions: DataFrame | None,
    *columns: Column,
    rules: LoadRules = LoadRules()
) -> DataFrame:
    """Select `src_order` and `columns`, and add `regional_saude` by looking up the municipality in `regions`.

    Uses the built-in lookup table if `regions` is None. Unmatched municipalities default to `OTHER_REGIONS`.
    A transferred municipality gets the region of the latest transfer effective on the notification date.
    """
    regions = default_regions(extract_df.sparkSession) if regions is None else regions
    # Deduplicate on the join key so that a repeated municipality does not duplicate its notifications.
    deduplicated_df = regions.coalesce(1).groupBy("municipio").agg(F.max(REGION))
    region_lookup = Lookup(
        deduplicated_df.toDF("_municipality", "_listed"), ["_municipality"], "left"
    )

    def is_effective(transfer: RegionTransfer) -> Column:
        if transfer.dates_as_text:
            return clean("_notified") >= transfer.cutover.isoformat()
        return parse_date("_notified", rules.date_layouts) >= transfer.cutover

    transfer_conditions = {
        transfer: col("_municipality") == transfer.municipality
        for transfer in rules.all_transfers
    }
    post_cutover_regions = (
        when(applies & is_effective(transfer), transfer.after)
        for transfer, applies in reversed(transfer_conditions.items())
    )
    pre_cutover_regions = (
        when(applies, transfer.before)
        for transfer, applies in transfer_conditions.items()
        if transfer.before
    )
    # Project first to keep the raw columns out of the join.
    lookup_columns = (
        clean("municipio").alias("_municipality"),
        col(NOTIFIED.column).alias("_notified"),
    )
    projected_df = extract_df.select(SOURCE_ORDER, *columns, *lookup_columns)
    return (
        join_lookups(projected_df, region_lookup, row_id=SOURCE_ORDER)
        .withColumn(
            REGION,
            isolate_codegen(
                coalesce(
                    *post_cutover_regions,
                    *pre_cutover_regions,
                    "_listed",
                    lit(OTHER_REGIONS)
                )
            ),
        )
        .drop("_municipality", "_notified", "_listed")
    )
