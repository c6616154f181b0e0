"""Data mart of precomputed municipality dashboards, so filtered queries avoid scanning the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, pmod, when

from casemart.dimensions.star import Star
from casemart.plans.warehouse import Warehouse
from casemart.reports.dashboard import dashboard
from casemart.reports.views import EACH_MUNICIPALITY, FILTER_COLUMN, StarView
from casemart.storage.freshness import read_derived_table
from casemart.storage.store import TableStore

MART_TABLE = "municipality_dashboards"

# Partition by hash bucket, because municipality names are free text and may not be valid directory names.
_NUM_BUCKETS = 16


def _bucket_id(municipality: Column) -> Column:
    return pmod(crc32(municipality.cast("binary")), lit(_NUM_BUCKETS))


def build_mart(warehouse: Warehouse, star: Star | None = None) -> DataFrame:
    """Overwrite the mart with the dashboard cells of every municipality and return the stored cells."""
    return warehouse.derive(
        MART_TABLE, _build_partitioned_cells, star, partition_by=["folder"]
    ).drop("folder")


def read_mart(
    store: TableStore, municipality: str, allow_stale: bool = False
) -> DataFrame:
    """Read one municipality's cells using partition pruning. Reject a stale mart unless `allow_stale` is set."""
    normalized_name = lit(municipality.strip().upper())
    predicate = (col("folder") == _bucket_id(normalized_name)) & (
        col("municipio") == normalized_name
    )
    return (
        read_derived_table(store, MART_TABLE, allow_stale)
        .filter(predicate)
        .drop("folder")
    )


def _build_partitioned_cells(star: Star) -> DataFrame:
    # The municipality has its own column here, so the outcome panel needs no municipality axis.
    is_outcome = col("panel") == "outcome"
    cells = dashboard(StarView(star, EACH_MUNICIPALITY)).select(
        col(FILTER_COLUMN).alias("municipio"),
        "panel",
        when(is_outcome, col("col_label"))
        .otherwise(col("row_label"))
        .alias("row_label"),
        when(is_outcome, "").otherwise(col("col_label")).alias("col_label"),
        "value",
        _bucket_id(col(FILTER_COLUMN)).alias("folder"),
    )
    return cells.repartition(_NUM_BUCKETS, "folder").sortWithinPartitions(
        "folder", "municipio"
    )
