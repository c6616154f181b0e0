"""Refresh the tables derived from the fact table."""

from functools import partial

from casemart.operators.concurrency import run_concurrently
from casemart.plans.export import FLAT_TABLE, export_flat
from casemart.plans.summary import SUMMARY_TABLE, build_summary
from casemart.plans.warehouse import Warehouse
from casemart.reports.mart import MART_TABLE, build_mart
from casemart.storage.freshness import is_stale

BUILDERS = {
    MART_TABLE: build_mart,
    SUMMARY_TABLE: build_summary,
    FLAT_TABLE: export_flat,
}


def find_stale_tables(warehouse: Warehouse) -> list[str]:
    """The stored derived tables that are behind the facts. Only the latest commit file is read."""
    version = warehouse.latest()
    return [
        table for table in BUILDERS if table in version and is_stale(version, table)
    ]


def refresh_derived(warehouse: Warehouse) -> list[str]:
    """Rebuild the stale tables and return their names. If none are stale, no table data is read or written."""
    stale_tables = find_stale_tables(warehouse)
    run_concurrently(
        warehouse.spark,
        *(partial(BUILDERS[table], warehouse) for table in stale_tables)
    )
    return stale_tables
