"""Time series reports on the epidemic.

Facts are aggregated first, so every window runs over days, weeks or delays and is bounded by the calendar size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    try_divide,
    unix_date,
    when,
)

from casemart.dimensions.star import Star
from casemart.functions.cases import measure_columns_by_label, percent
from casemart.functions.dates import week_start
from casemart.model import (
    CLOSED,
    CONFIRMED_CASES,
    DIED,
    NEGATIVE,
    POSITIVE,
    REGION,
    REGISTERED,
    TEST_RESULT_COLUMNS,
)
from casemart.operators.reshape import fill_missing_days


def epidemic_curve(star: Star) -> DataFrame:
    """Return daily confirmed cases per municipality, with a seven-day moving average and a running total."""
    daily_counts = star.totals(
        ["municipio", "data"], measure_columns_by_label(CONFIRMED_CASES)
    ).withColumnRenamed("data", "day")
    daily_window = Window.partitionBy("municipio").orderBy("day")
    return fill_missing_days(daily_counts, "municipio", ["confirmed"]).select(
        "*",
        (F.sum("confirmed").over(daily_window.rowsBetween(-6, 0)) / 7).alias("avg_7d"),
        F.sum("confirmed").over(daily_window).alias("cumulative"),
    )


def case_backlog(star: Star) -> DataFrame:
    """Count the confirmed cases opened, closed and still open per region and day.

    The closing date is clamped to be no earlier than the opening date. A case stays open if its closing date is not in
    the calendar. Each case is represented by open and close events rather than one row per day it is open.
    """
    cases = star.facts_with(REGION, "data").filter(col(CONFIRMED_CASES.column) == 1)
    closing_date = when(col("closed_on").isNotNull(), greatest("data", "closed_on"))
    daily_counts = (
        star.join_calendar(cases, CLOSED, {"data": "closed_on"})
        .unpivot(
            REGION,
            [col("data").alias("opened"), closing_date.alias("closed")],
            "event",
            "day",
        )
        .filter(col("day").isNotNull())
        .groupBy(REGION, "day")
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
    )
    still_open = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy(REGION).orderBy("day")
    )
    filled_counts = fill_missing_days(
        daily_counts, REGION, ["opened", "closed"], star.span
    )
    return filled_counts.withColumn("still_open", still_open)


def delay_percentiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Summarise the delay in days from notification to registration, closure and death, per municipality.

    Percentiles are exact and computed from a histogram. Negative delays are counted but excluded from the statistics.
    """
    stages = (REGISTERED, CLOSED, DIED)
    cases = star.facts_with("municipio", "data")
    for stage in stages:
        cases = star.join_calendar(cases, stage, {"data": stage.column})
    delay, n = col("delay"), col("n")
    histogram = (
        cases.unpivot(
            "municipio",
            [datediff(s.column, "data").alias(s.event) for s in stages],
            "stage",
            "delay",
        )
        .filter(delay.isNotNull())
        .groupBy("municipio", "stage", "delay")
        .agg(count_if(delay < 0).alias("negative"), count_if(delay >= 0).alias("n"))
    )
    stage_window = Window.partitionBy("municipio", "stage")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum(n).over(stage_window.orderBy(delay)),
            "in_all": F.sum(n).over(stage_window),
        }
    )
    return cumulative_counts.groupBy("municipio", "stage").agg(
        F.sum("negative").alias("negative"),
        F.sum(n).alias("n"),
        try_divide(F.sum(n * delay), F.sum(n)).alias("mean_days"),
        *(
            F.min(
                when((n > 0) & (col("so_far") * 100 >= col("in_all") * p), delay)
            ).alias(f"p{p}")
            for p in percentiles
        ),
    )


def weekly_positivity(star: Star) -> DataFrame:
    """Return the weekly positivity rate per region and test type, along with the previous week's rate."""
    result = col("result")
    previous_week_window = (
        Window.partitionBy(REGION, "test_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        star.facts_with(REGION, "data", *TEST_RESULT_COLUMNS)
        .withColumn("week_start", week_start(col("data")))
        .unpivot(
            [REGION, "week_start"], list(TEST_RESULT_COLUMNS), "test_name", "result"
        )
        .filter(result.isin(POSITIVE, NEGATIVE))
        .groupBy(REGION, "week_start", "test_name")
        .agg(count("*").alias("tested"), count_if(result == POSITIVE).alias("positive"))
        .withColumn("pct", percent("positive", "tested"))
        .withColumn("previous_pct", F.max("pct").over(previous_week_window))
    )
