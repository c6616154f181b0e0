"""Breakdowns of cases and deaths by region, neighbourhood and comorbidity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    col,
    count,
    desc,
    first,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)

from casemart.dimensions.history import with_current_region
from casemart.dimensions.star import Star
from casemart.functions.cases import measure_columns_by_label, measure_sums, percent
from casemart.model import (
    COMORBIDITIES,
    CONFIRMED_CASES,
    DEATHS,
    KPI_MEASURES,
    NO,
    REGION,
    UNKNOWN,
    YES,
)

ALL = "*"


def region_rollup(star: Star) -> DataFrame:
    """Roll up KPI counts by region, municipality and month; `level` is the number of grouping keys in each row."""
    group_cols = (REGION, "municipio", "ano_mes")
    metrics = {"total": lit(1), **measure_columns_by_label(*KPI_MEASURES)}
    # A rollup replicates its input once per level, so pre-aggregate the facts to the finest grain first.
    base_totals = star.totals(group_cols, metrics)
    level = (len(group_cols) - bit_count(grouping_id())).alias("level")
    return (
        base_totals.rollup(*group_cols)
        .agg(level, *(F.sum(metric).alias(metric) for metric in metrics))
        .select(
            "level",
            *group_cols,
            *metrics,
            percent("deaths", "confirmed").alias("fatality_pct"),
        )
        .fillna(ALL)
    )


def restated_regions(star: Star) -> DataFrame:
    """Aggregate yearly metrics by each fact's recorded region and its location's current region."""
    return (
        star.with_locations(with_current_region(star.locations))
        .totals(
            ["ano", REGION, "current_region"],
            {"total": lit(1), **measure_columns_by_label(CONFIRMED_CASES, DEATHS)},
        )
        .withColumnRenamed(REGION, "recorded_region")
    )


def leading_neighbourhoods(star: Star, top: int = 5) -> DataFrame:
    """Return each municipality's `top` known neighbourhoods by confirmed cases, with their share of its cases."""
    # The municipality subtotal is ranked with its neighbourhoods, at position 0. The ranking then needs only a row
    # limit, which Spark applies in each task before the shuffle, however many neighbourhoods a municipality has.
    rank_window = Window.partitionBy("municipio").orderBy(
        desc("confirmed"), asc_nulls_first("bairro")
    )
    return (
        star.totals(
            ["municipio", "bairro"], measure_columns_by_label(CONFIRMED_CASES, DEATHS)
        )
        .filter((col("municipio") != UNKNOWN) & (col("bairro") != UNKNOWN))
        .groupingSets([["municipio", "bairro"], ["municipio"]], "municipio", "bairro")
        .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))
        .filter(col("confirmed") > 0)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top + 1)
        .withColumn("pct", percent("confirmed", first("confirmed").over(rank_window)))
        .filter(col("bairro").isNotNull())
        .select(
            "municipio",
            "bairro",
            (col("rank") - 1).alias("position"),
            "confirmed",
            "deaths",
            "pct",
        )
    )


def comorbidity_risk(star: Star) -> DataFrame:
    """Compute the fatality risk ratio of confirmed cases with versus without each comorbidity, per age band."""

    def sum_metrics(answer: str, suffix: str) -> list[Column]:
        return [
            F.sum(when(col("answer") == answer, col(metric)).otherwise(0)).alias(
                f"{metric}_{suffix}"
            )
            for metric in ("cases", "deaths")
        ]

    fatality_rates = {
        suffix: try_divide(f"deaths_{suffix}", f"cases_{suffix}")
        for suffix in ("with", "without")
    }
    return (
        star.facts_with("faixa_etaria", *COMORBIDITIES)
        .filter(col(CONFIRMED_CASES.column) == 1)
        .groupBy("faixa_etaria", *COMORBIDITIES)
        .agg(count("*").alias("cases"), *measure_sums(DEATHS))
        .unpivot(
            ["faixa_etaria", "cases", "deaths"],
            list(COMORBIDITIES),
            "comorbidity",
            "answer",
        )
        .groupBy("faixa_etaria", "comorbidity")
        .agg(*sum_metrics(YES, "with"), *sum_metrics(NO, "without"))
        .withColumn(
            "risk_ratio", try_divide(fatality_rates["with"], fatality_rates["without"])
        )
    )
