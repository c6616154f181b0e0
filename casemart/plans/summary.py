"""A summary table by municipality and month, updated incrementally from batches without rescanning the facts.

The summary tracks its processed batches separately, so the same batch can be both loaded as facts and merged here,
in either order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from casemart.dimensions.calendar import get_calendar_range, in_calendar
from casemart.dimensions.star import Star
from casemart.functions.cases import measure_columns_by_label, indicator
from casemart.functions.dates import parse_date, year_month
from casemart.functions.text import clean
from casemart.model import CALENDAR_TABLE, CONFIRMED_CASES, DEATHS, NOTIFIED
from casemart.plans.warehouse import Warehouse
from casemart.staging.rules import LoadRules
from casemart.storage.freshness import includes_batch, record_batch
from casemart.storage.store import Batch, TableStore

SUMMARY_TABLE = "monthly_summary"

_KEYS = ("municipio", "ano_mes")
_MEASURES = (CONFIRMED_CASES, DEATHS)
_METRIC_COLUMNS = ("total", *(measure.label for measure in _MEASURES))


def build_summary(warehouse: Warehouse, star: Star | None = None) -> DataFrame:
    """Build the summary from all facts, overwriting any existing one. It covers the batches loaded so far."""

    def aggregate_facts(source_star: Star) -> DataFrame:
        totals_df = source_star.totals(
            _KEYS, {"total": lit(1), **measure_columns_by_label(*_MEASURES)}
        )
        return totals_df.withColumn("action", lit("inserted"))

    return warehouse.derive(SUMMARY_TABLE, aggregate_facts, star)


def merge_batch(
    store: TableStore, extract: DataFrame, batch: Batch, rules: LoadRules = LoadRules()
) -> DataFrame:
    """Upsert a batch of raw notifications into the summary, unless already merged, and return the summary.

    `action` records the latest batch's effect on each row: `inserted`, `updated` or `kept`. As in a full rebuild, only
    dates within the stored calendar's range are counted.
    """
    change = store.begin()
    existing_df = store.read(SUMMARY_TABLE, change.base)
    if includes_batch(change.base, SUMMARY_TABLE, batch):
        return existing_df
    # Drop undated rows after the aggregation; filtering before it would parse every date twice.
    notification_date = parse_date(NOTIFIED.column, rules.date_layouts)
    is_in_calendar = in_calendar(
        notification_date, get_calendar_range(change.stored(CALENDAR_TABLE))
    )
    incoming_df = extract.select(
        clean("municipio").alias("municipio"),
        when(is_in_calendar, year_month(notification_date)).alias("ano_mes"),
        is_in_calendar.cast("int").alias("total"),
        *(indicator(measure).alias(measure.label) for measure in _MEASURES),
        lit(True).alias("in_batch"),
    )
    action = (
        when(bool_and("in_batch"), "inserted")
        .when(bool_or("in_batch"), "updated")
        .otherwise("kept")
    )
    merged_df = change.replace(
        SUMMARY_TABLE,
        existing_df.select(*_KEYS, *_METRIC_COLUMNS, lit(False).alias("in_batch"))
        .unionByName(incoming_df)
        .groupBy(*_KEYS)
        .agg(
            *(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS),
            action.alias("action"),
        )
        .filter(col("total") > 0),
    )
    record_batch(change, batch, SUMMARY_TABLE)
    change.commit(f"merge {batch.name} into summary")
    return merged_df
