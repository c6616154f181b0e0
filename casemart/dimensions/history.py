"""SCD Type 2 history for locations, with one version per health region a location has belonged to.

A location has at most one row per region, so windows partitioned by location stay small at any data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from casemart.model import (
    HISTORY_START,
    LOCATION,
    MISSING,
    OPEN_END_DATE,
    REGION,
    REGION_TRANSFER,
    SCHEMAS,
    RegionTransfer,
)
from casemart.operators.lookup import bitmap_anti_join, bitmap_semi_join
from casemart.operators.sizing import exceeds_broadcast_threshold

KEY, PLACE = LOCATION.key, LOCATION.natural_key
HISTORY_COLUMNS = ("data_inicio", "data_fim", "versao", "flg_atual")


def with_scd2_columns(
    versions_df: DataFrame, transfers: Sequence[RegionTransfer]
) -> DataFrame:
    """Set the version number, effective dates and current flag. The input must include all rows of its locations.

    Versions are ordered by surrogate key, except that transfer destination regions sort last, each effective from
    its cutover date. This makes history independent of the order in which the regions were first seen. A region
    change with no matching transfer uses the cutover date of the built-in transfer.
    """
    cutover = coalesce(
        *(
            when(
                (col("municipio") == transfer.municipality)
                & (col(REGION) == transfer.after),
                transfer.cutover,
            )
            for transfer in reversed(transfers)
        )
    )
    window = Window.partitionBy(PLACE).orderBy(cutover.asc_nulls_first(), KEY)
    version = row_number().over(window)
    change_date = coalesce(cutover, lit(REGION_TRANSFER.cutover))
    next_start = lead(change_date).over(window)
    return versions_df.withColumns(
        {
            "data_inicio": when(version == 1, HISTORY_START).otherwise(change_date),
            "data_fim": coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE)),
            "versao": version,
            "flg_atual": next_start.isNull(),
        }
    )


def get_affected_rows(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the stored rows of locations that have a new version."""
    keys_df = new_df.select(PLACE)
    candidates_df = (
        bitmap_semi_join(stored_df, keys_df, [PLACE])
        if exceeds_broadcast_threshold(keys_df)
        else stored_df
    )
    return candidates_df.join(keys_df, PLACE, "left_semi")


def get_unaffected_rows(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the stored rows of locations with no new version. Only rows passing the bitmap filter are shuffled."""
    keys_df = new_df.select(PLACE)
    if not exceeds_broadcast_threshold(keys_df):
        return stored_df.join(keys_df, PLACE, "left_anti")
    false_positives_df = bitmap_semi_join(stored_df, keys_df, [PLACE]).join(
        keys_df, PLACE, "left_anti"
    )
    return bitmap_anti_join(stored_df, keys_df, [PLACE]).unionByName(false_positives_df)


def rebuild_affected_history(
    stored_df: DataFrame | None,
    versions_df: DataFrame,
    transfers: Sequence[RegionTransfer],
) -> DataFrame:
    """Return the stored and new rows of the locations in `versions_df`, with their SCD2 columns recomputed."""
    if stored_df is not None:
        versions_df = (
            get_affected_rows(stored_df, versions_df)
            .drop(*HISTORY_COLUMNS)
            .unionByName(versions_df)
        )
    return with_scd2_columns(versions_df, transfers).select(
        *SCHEMAS[LOCATION.table].names
    )


def merge_versions(
    stored_df: DataFrame, new_df: DataFrame, transfers: Sequence[RegionTransfer]
) -> DataFrame:
    """Merge new versions into the full dimension, recomputing history only for the affected locations."""
    return rebuild_affected_history(stored_df, new_df, transfers).unionByName(
        get_unaffected_rows(stored_df, new_df)
    )


def repair_history(
    stored_df: DataFrame, transfers: Sequence[RegionTransfer]
) -> DataFrame:
    """Recompute every location's history and flag `changed` rows. Keys are preserved, so facts are unaffected."""
    history = struct(*HISTORY_COLUMNS)
    snapshot_df = stored_df.withColumn("_before", history)
    is_default = col(KEY) == MISSING
    repaired_df = with_scd2_columns(
        snapshot_df.filter(~is_default), transfers
    ).unionByName(snapshot_df.filter(is_default))
    return repaired_df.withColumn("changed", history != col("_before")).drop("_before")


def find_reclassifications(members_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new members of locations that already have a current stored row, with that row's key and region."""
    current_df = (
        stored_df.filter("flg_atual")
        .groupBy(PLACE)
        .agg(F.max(KEY).alias("old_key"), max_by(REGION, KEY).alias("old_region"))
    )
    new_df = members_df.filter(
        col("is_new") & (col("dimension") == LOCATION.table)
    ).select(
        col("natural_key").alias(PLACE),
        col("region").alias("new_region"),
        col("member_key").alias("new_key"),
        "n_rows",
    )
    return new_df.join(current_df, PLACE).select(
        PLACE, "new_region", "new_key", "old_key", "old_region", "n_rows"
    )


def get_version_changes(locations_df: DataFrame, **extra_columns: str) -> DataFrame:
    """Return one row per pair of consecutive location versions, sequenced by version number and surrogate key.

    Each row has `old_` and `new_` columns for the key, the region and each entry in `extra_columns`.
    """
    window = Window.partitionBy(PLACE).orderBy("versao", KEY)
    tracked_columns = {"key": KEY, "region": REGION, **extra_columns}
    return locations_df.select(
        PLACE,
        *(
            lag(column).over(window).alias(f"old_{name}")
            for name, column in tracked_columns.items()
        ),
        *(col(column).alias(f"new_{name}") for name, column in tracked_columns.items()),
        col("data_inicio").alias("changed_on"),
    ).filter(col("old_key").isNotNull())


def filter_multi_version_locations(
    stored_df: DataFrame | None, members_df: DataFrame
) -> tuple[DataFrame | None, DataFrame]:
    """Prefilter both inputs to locations that will have multiple versions after the merge.

    The result may include other rows. All rows of a location are kept or dropped together, and only hashes are shuffled.
    """
    if not exceeds_broadcast_threshold(members_df):
        return stored_df, members_df
    members_df = members_df.filter(col("dimension") == LOCATION.table).withColumn(
        "_place", xxhash64("natural_key")
    )
    versions_df = members_df.filter("is_new").select("_place")
    if stored_df is not None:
        stored_df = stored_df.withColumn("_place", xxhash64(PLACE))
        versions_df = versions_df.union(stored_df.select("_place"))
    multi_version_df = versions_df.groupBy("_place").count().filter(col("count") > 1)

    def prefilter(df: DataFrame) -> DataFrame:
        return bitmap_semi_join(df, multi_version_df, ["_place"]).drop("_place")

    return None if stored_df is None else prefilter(stored_df), prefilter(members_df)


def get_load_version_changes(history_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return version changes where the load added either version, with the load's fact count for each version."""
    loaded_df = members_df.filter(col("dimension") == LOCATION.table).select(
        "natural_key", "region", "n_rows", "is_new"
    )
    versioned_df = history_df.filter((col("versao") > 1) | ~col("flg_atual"))
    counts_df = versioned_df.join(
        loaded_df.toDF(PLACE, REGION, "n_rows", "is_new").hint("merge"),
        [PLACE, REGION],
        "left",
    )
    changes_df = get_version_changes(
        counts_df.fillna(0, "n_rows"), facts="n_rows", added="is_new"
    )
    return changes_df.filter(col("old_added") | col("new_added")).drop(
        "old_added", "new_added"
    )


def with_current_region(locations_df: DataFrame) -> DataFrame:
    """Add `current_region` from the location's current row with the highest key, defaulting to the row's own region."""
    current_region = max_by(REGION, when(col("flg_atual"), col(KEY))).over(
        Window.partitionBy(PLACE)
    )
    return locations_df.withColumn("current_region", coalesce(current_region, REGION))
