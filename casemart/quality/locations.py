"""Integrity checks for the SCD Type 2 location dimension and the facts that reference it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    max_by,
    row_number,
    when,
)

from casemart.dimensions.history import KEY, PLACE
from casemart.dimensions.star import Star
from casemart.model import (
    FACT_KEY,
    LOCATION,
    MISSING,
    REGION,
    REGION_TRANSFER,
    RegionTransfer,
)
from casemart.operators.lookup import Lookup, join_lookups
from casemart.operators.reshape import unpivot_flags
from casemart.storage.scratch import materialize


def find_history_violations(
    locations: DataFrame, transfer: RegionTransfer = REGION_TRANSFER
) -> DataFrame:
    """Return one row per location and SCD Type 2 violation.

    The violations are `current` (not exactly one current row), `numbering` (versions are not 1 to n), `overlap`
    (validity ranges overlap) and `inverted` (a transferred location's old region starts after its new one).
    """
    valid_from = col("data_inicio")
    valid_to = col("data_fim")
    location_window = Window.partitionBy(PLACE)
    preceding_window = location_window.orderBy(valid_from, KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def region_start(region: str) -> Column:
        return when(
            (col("municipio") == transfer.municipality) & (col(REGION) == region),
            valid_from,
        )

    violation_flags = (
        locations.filter(col(KEY) != MISSING)
        .withColumn(
            "misnumbered",
            col("versao") != row_number().over(location_window.orderBy("versao")),
        )
        .withColumn(
            "overlaps",
            (valid_from <= valid_to)
            & (valid_from <= F.max(valid_to).over(preceding_window)),
        )
        .groupBy(PLACE)
        .agg(
            count("*").alias("n_versions"),
            (count_if("flg_atual") != 1).alias("current"),
            bool_or("misnumbered").alias("numbering"),
            bool_or("overlaps").alias("overlap"),
            (
                F.max(region_start(transfer.before))
                > F.min(region_start(transfer.after))
            ).alias("inverted"),
        )
    )
    return unpivot_flags(violation_flags, [PLACE, "n_versions"], "fault").select(
        PLACE, "fault", "n_versions"
    )


def facts_outside_validity(star: Star) -> DataFrame:
    """Return facts whose location version was not valid on the notification date, with the correct as-of version."""
    notification_date = col("data")
    is_valid = notification_date.between(col("data_inicio"), col("data_fim"))
    locations = star.locations
    invalid_facts = (
        star.with_locations(locations.filter(col(KEY) != MISSING))
        .facts_with("data", PLACE, "data_inicio", "data_fim")
        .filter(~is_valid)
        .select(FACT_KEY, notification_date, LOCATION.foreign_key, PLACE)
    )
    version_lookup = Lookup(
        locations.select(PLACE, KEY, REGION, "data_inicio", "data_fim"), [PLACE]
    )
    if not version_lookup.is_small:
        invalid_facts = materialize(invalid_facts)
    valid_key = when(is_valid, col(KEY))
    return (
        join_lookups(invalid_facts, version_lookup, row_id=FACT_KEY)
        .groupBy(FACT_KEY, notification_date.alias("notified_on"), LOCATION.foreign_key)
        .agg(
            F.max(valid_key).alias("as_of_key"),
            max_by(REGION, valid_key).alias("as_of_region"),
        )
    )
