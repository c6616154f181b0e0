"""Running aggregates over a stream of notifications.

These aggregations deliberately have no watermark: a notification may arrive months late and must still be counted.
State is one row per municipality, or per region and month, so it does not grow with stream volume. They write totals
rather than increments, which makes batch replays idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, last_day, when
from pyspark.sql.streaming import StreamingQuery

from casemart.dimensions.calendar import get_calendar_range, in_calendar
from casemart.functions.cases import measure_sums, percent
from casemart.functions.dates import parse_date, year_month
from casemart.functions.text import clean
from casemart.model import (
    CALENDAR_END,
    CALENDAR_START,
    CALENDAR_TABLE,
    MEASURES,
    NOTIFIED,
    REGION,
    REGISTERED,
)
from casemart.operators.reshape import sum_by
from casemart.staging.conform import measure_columns
from casemart.staging.regions import select_with_region
from casemart.staging.rules import LoadRules
from casemart.storage.store import Batch, TableStore
from casemart.streaming.runner import start_foreach_batch_query, state_partitions

KPI_TABLE = "municipality_kpis"
MONTHLY_TABLE = "monthly_region_counts"

_MONTHLY_DETAIL_TABLE = "monthly_region_detail"
# Use few partitions: the state has only a few hundred rows, and each state store writes files on every batch.
_STATE_PARTITIONS = 4


def track_kpis(
    store: TableStore, notifications_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish each municipality's KPI counts and case fatality rate after every micro-batch."""
    kpis_df = (
        notifications_df.select(
            clean("municipio").alias("municipio"), *measure_columns()
        )
        .groupBy("municipio")
        .agg(count("*").alias("total"), *measure_sums(*MEASURES))
        .withColumn("fatality_pct", percent("deaths", "confirmed"))
    )
    with state_partitions(notifications_df.sparkSession, _STATE_PARTITIONS):
        return start_foreach_batch_query(
            kpis_df,
            store,
            "kpis",
            lambda batch_df, _: store.save(KPI_TABLE, batch_df),
            every,
            "complete",
        )


def track_months(
    store: TableStore,
    notifications_df: DataFrame,
    regions: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain notification counts by region and month, including how many were registered in a later month.

    Only dates covered by the store's calendar are published. Rows dated after the default calendar are aggregated
    separately by day, so they are retained and appear in the first batch after the calendar is extended.
    """
    notified_date = parse_date(NOTIFIED.column)
    registered_date = parse_date(REGISTERED.column)
    is_late = registered_date > last_day(notified_date)
    date_columns = {
        "ano_mes": when(notified_date >= CALENDAR_START, year_month(notified_date)),
        "notified_beyond": when(notified_date > CALENDAR_END, notified_date),
        "registered_beyond": when(
            is_late & (registered_date > CALENDAR_END), registered_date
        ),
    }
    group_keys = (REGION, *date_columns)
    count_columns = ("n", "registered_late")
    columns = (
        column.alias(name)
        for name, column in (date_columns | {"is_late": is_late}).items()
    )
    monthly_counts_df = (
        select_with_region(
            notifications_df, regions, *columns, rules=LoadRules().as_of(store.latest())
        )
        .groupBy(*group_keys)
        .agg(count("ano_mes").alias("n"), count_if("is_late").alias("registered_late"))
        .filter(col("n") > 0)
    )

    def upsert(updates_df: DataFrame, batch: Batch) -> None:
        change = store.begin()
        if (existing_df := change.stored(_MONTHLY_DETAIL_TABLE)) is not None:
            # Counts never decrease, so the maximum for each key is the latest value.
            updates_df = (
                existing_df.unionByName(updates_df)
                .groupBy(*group_keys)
                .agg(*(F.max(name).alias(name) for name in count_columns))
            )
        calendar_range = get_calendar_range(
            store.read(CALENDAR_TABLE, change.base)
            if CALENDAR_TABLE in change.base
            else None
        )

        def is_null_or_in_calendar(date_column: str) -> Column:
            return isnull(date_column) | in_calendar(col(date_column), calendar_range)

        in_calendar_df = change.replace(_MONTHLY_DETAIL_TABLE, updates_df).filter(
            is_null_or_in_calendar("notified_beyond")
        )
        late_count = when(
            is_null_or_in_calendar("registered_beyond"), col("registered_late")
        ).otherwise(0)
        change.replace(
            MONTHLY_TABLE,
            sum_by(
                in_calendar_df,
                [REGION, "ano_mes"],
                {"n": col("n"), "registered_late": late_count},
            ),
        )
        change.commit("update months", batch)

    with state_partitions(notifications_df.sparkSession, _STATE_PARTITIONS):
        return start_foreach_batch_query(
            monthly_counts_df, store, "months", upsert, every, "update"
        )
