"""KPI parity checks between the raw extract and the star schema built from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from casemart.dimensions.members import (
    KeyUsage,
    assign_surrogate_keys,
    attach_foreign_keys,
    build_key_map,
    match_members,
    build_new_member_rows,
)
from casemart.dimensions.star import Star
from casemart.model import FACT_KEY, FACT_TABLE, KPI_MEASURES, LOCATION, SOURCE_ORDER
from casemart.reports.standard import kpi_summary
from casemart.reports.views import EACH_MUNICIPALITY, FILTER_COLUMN, RawView, StarView
from casemart.staging.conform import select_member_keys, measure_columns
from casemart.storage.scratch import materialize

_METRIC_COLUMNS = ("total", *(measure.label for measure in KPI_MEASURES))


def compare_kpis(extract: DataFrame, star: Star) -> DataFrame:
    """Return each municipality's raw and star schema KPI counts, and whether they `agree`.

    Raw values are not trimmed, so the difference shows how many rows the raw counts miss due to whitespace padding.
    """

    def select_kpis(view, prefix: str) -> DataFrame:
        metrics = (
            col(metric).alias(f"{prefix}_{metric}") for metric in _METRIC_COLUMNS
        )
        return kpi_summary(view).select(col(FILTER_COLUMN).alias("municipio"), *metrics)

    raw_kpis = select_kpis(RawView(extract, EACH_MUNICIPALITY), "raw")
    joined = (
        select_kpis(StarView(star, EACH_MUNICIPALITY), "star")
        .join(raw_kpis, "municipio", "left")
        .fillna(0)
    )
    raw_cols, star_cols = (
        [f"{prefix}_{metric}" for metric in _METRIC_COLUMNS]
        for prefix in ("raw", "star")
    )
    interleaved_cols = (
        column for pair in zip(raw_cols, star_cols, strict=True) for column in pair
    )
    return joined.select(
        "municipio",
        *interleaved_cols,
        (array(*raw_cols) == array(*star_cols)).alias("agree"),
    )


def build_location_star(extract: DataFrame, regions: DataFrame | None = None) -> Star:
    """Build a minimal star schema for KPI counts using the load logic: locations, and facts with measures."""
    staged = materialize(
        select_member_keys(extract, regions, [LOCATION], measure_columns())
    )
    matched = materialize(match_members(staged, {LOCATION: None}))
    members = materialize(assign_surrogate_keys(matched, {LOCATION.table: KeyUsage()}))
    facts = attach_foreign_keys(
        staged, {LOCATION: build_key_map(members, LOCATION)}
    ).withColumnRenamed(SOURCE_ORDER, FACT_KEY)
    return Star.of(
        {FACT_TABLE: facts, LOCATION.table: build_new_member_rows(members, LOCATION)}
    )
