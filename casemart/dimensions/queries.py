"""Read-only queries that inspect a data folder's stored dimensions and preview the effect of loading its extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemart.dataset import Dataset
from casemart.dimensions.history import (
    PLACE,
    find_reclassifications,
    get_version_changes,
)
from casemart.dimensions.members import (
    assign_surrogate_keys,
    attach_foreign_keys,
    compute_dimension_growth,
    collect_key_usage,
    match_members,
    build_stored_key_map,
)
from casemart.model import DIMENSIONS, LOCATION, SOURCE_ORDER
from casemart.quality.locations import find_history_violations
from casemart.staging.conform import select_member_keys
from casemart.storage.scratch import materialize


def surrogate_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each notification's stored dimension keys, using -1 for members not yet in the warehouse."""
    dataset = Dataset(spark, folder)
    key_maps = {
        dimension: build_stored_key_map(dataset.stored(dimension.table), dimension)
        for dimension in DIMENSIONS
    }
    keyed_df = attach_foreign_keys(
        select_member_keys(dataset.extract(), dataset.regions()), key_maps
    )
    return keyed_df.select(
        SOURCE_ORDER, *(dimension.foreign_key for dimension in DIMENSIONS)
    )


def dimension_growth_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how many members a load would add to each dimension, along with the next surrogate key."""
    dataset = Dataset(spark, folder)
    stored_tables = {
        dimension: dataset.stored(dimension.table) for dimension in DIMENSIONS
    }
    return compute_dimension_growth(
        select_member_keys(dataset.extract(), dataset.regions()), stored_tables
    )


def location_reclassifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored locations that the extract assigns to a new health region, with their old and new keys."""
    dataset = Dataset(spark, folder)
    stored_df = dataset.stored(LOCATION.table)
    matched_df = materialize(
        match_members(
            select_member_keys(dataset.extract(), dataset.regions(), [LOCATION]),
            {LOCATION: stored_df},
        )
    )
    return find_reclassifications(
        assign_surrogate_keys(
            matched_df, collect_key_usage({LOCATION.table: stored_df})
        ),
        stored_df,
    )


def location_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all location version changes as stored. `flawed` marks locations with inconsistent history."""
    stored_df = Dataset(spark, folder).stored(LOCATION.table)
    invalid_df = (
        find_history_violations(stored_df)
        .select(PLACE, lit(True).alias("flawed"))
        .distinct()
    )
    return (
        get_version_changes(stored_df)
        .join(invalid_df.hint("merge"), PLACE, "left")
        .fillna(False, "flawed")
    )
