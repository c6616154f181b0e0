"""Nowcast the final notification counts of recent days by adjusting for reporting delays.

Observed delays are right-truncated: a long delay can only be observed for an old notification, which biases the
average downwards. The reverse-time hazard estimator corrects for this (Lawless, "Adjustments for reporting delays and
the prediction of occurred but not reported events", 1994). Among notifications at least d days old and registered
within d days, the hazard is the fraction registered on exactly day d.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    greatest,
    lit,
    product,
    stack,
    when,
)

from casemart.dimensions.calendar import DEFAULT_DATE_RANGE, DateRange, in_calendar
from casemart.functions.dates import parse_date
from casemart.model import NOTIFIED, REGISTERED
from casemart.operators.literals import create_local_dataframe

# Smoothing term added to each denominator, so one outlier among the few oldest records cannot inflate every estimate.
_PRIOR_ROWS = 30


def nowcast(
    extract: DataFrame,
    cutoff: date,
    days: int = 28,
    date_range: DateRange = DEFAULT_DATE_RANGE,
) -> DataFrame:
    """Estimate the final notification count for each of the last `days` days up to `cutoff`.

    `seen` is the count registered by the cut-off, `estimate` the predicted final count, and `actual` the count in the
    full extract. The estimate uses only rows notified and registered by the cut-off.

    The extract is aggregated to one row per lag in days, so the unpartitioned windows are bounded by the calendar's
    `date_range`. Dates outside that range are treated as data entry errors, so it must include the cut-off.
    """
    if not date_range[0] <= cutoff <= date_range[1]:
        raise ValueError(
            f"The cut-off {cutoff} lies outside the calendar; pass the span of an extended one."
        )
    notified = col(NOTIFIED.event)
    registered = col(REGISTERED.event)
    date_pair_counts = (
        extract.groupBy(NOTIFIED.column, REGISTERED.column)
        .count()
        .select(
            *(
                parse_date(role.column).alias(role.event)
                for role in (NOTIFIED, REGISTERED)
            ),
            "count",
        )
    )
    actual_count = when(
        in_calendar(notified, date_range)
        & in_calendar(registered, date_range)
        & (notified <= cutoff),
        col("count"),
    )
    observed_count = when(registered <= cutoff, actual_count)
    age_days = datediff(lit(cutoff), notified)
    delay_days = greatest(datediff(registered, notified), lit(0))
    null_long = lit(None).cast("long")
    count_columns = ("seen", "actual", "arrived")
    events = date_pair_counts.select(
        stack(
            lit(2),
            *(age_days, observed_count, actual_count, null_long),
            *(delay_days, null_long, null_long, observed_count),
        ).alias("lag", *count_columns)
    ).dropna(how="all", subset=count_columns)
    output_lags = create_local_dataframe(
        extract.sparkSession, [(lag,) for lag in range(days)], "lag int"
    )
    counts_by_lag = (
        events.unionByName(output_lags, allowMissingColumns=True)
        .groupBy("lag")
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
        )
    )

    at_risk = F.sum(col("arrived") - col("seen")).over(Window.orderBy("lag")) + col(
        "seen"
    )
    longer_lags_window = Window.orderBy(desc("lag")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        counts_by_lag.withColumn("hazard", col("arrived") / (at_risk + _PRIOR_ROWS))
        .withColumn(
            "completeness",
            coalesce(product(1 - col("hazard")).over(longer_lags_window), lit(1.0)),
        )
        .filter(col("lag") < days)
        .select(
            date_sub(lit(cutoff), col("lag")).alias("day"),
            "seen",
            "actual",
            (col("seen") / col("completeness")).alias("estimate"),
        )
    )
