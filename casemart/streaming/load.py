"""Streaming loads into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casemart.errors import ReconciliationError
from casemart.model import FACT_TABLE
from casemart.plans.load import append, audit
from casemart.plans.upkeep import initialize
from casemart.plans.warehouse import Warehouse
from casemart.quality.totals import Reconciliation
from casemart.staging.rules import LoadRules
from casemart.streaming.runner import start_foreach_batch_query


def load_stream(
    warehouse: Warehouse,
    notifications_df: DataFrame,
    regions: DataFrame | None = None,
    every: str | None = None,
    rules: LoadRules = LoadRules(),
) -> StreamingQuery:
    """Append each micro-batch as a separate audited load.

    The batch number is committed atomically with the facts, so a replayed batch is detected and skipped.
    """
    return start_foreach_batch_query(
        notifications_df,
        warehouse,
        "load",
        partial(append, warehouse, regions=regions, rules=rules),
        every,
    )


def load_available_and_reconcile(
    warehouse: Warehouse, notifications_df: DataFrame, regions: DataFrame | None = None
) -> Reconciliation:
    """Load all available data, then reconcile the full fact table against the cumulative control totals."""
    load_stream(warehouse, notifications_df, regions).awaitTermination()
    if FACT_TABLE not in warehouse.latest():
        initialize(warehouse)
    result = audit(warehouse)
    if not result.ok:
        raise ReconciliationError(f"The facts at {warehouse.root} are {result}")
    return result
