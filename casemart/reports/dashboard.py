"""Standard reports combined into one long-format table of cells: `panel`, `row_label`, `col_label` and `value`.

Running the reports separately would scan and join the notifications once per report. Instead, each notification is
mapped to its cell in every panel, and a single aggregation computes them all.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    count,
    elt,
    explode,
    inline,
    isnull,
    lit,
    nullif,
    shiftleft,
    struct,
    try_element_at,
    when,
)

from casemart.functions.cases import measure_columns_by_label, percent
from casemart.model import (
    COMORBIDITIES,
    DIED_OF_DISEASE,
    FEMALE,
    KPI_MEASURES,
    MALE,
    YES,
)
from casemart.operators.reshape import sum_by
from casemart.reports.standard import (
    OPTIONAL_DATES,
    TOP_MUNICIPALITIES,
    filter_top_municipalities,
)
from casemart.reports.views import FILTER_COLUMN, WHOLE_STATE, View


class Breakdown(NamedTuple):
    """A panel grouped by one or two attributes.

    It counts the notifications that meet the `where` condition, or gives the percentage of them that also meet
    `rate_of`. Both are condition names from `_build_conditions`.
    """

    panel: str
    row: str
    column: str | None = None
    where: str | None = None
    rate_of: str | None = None


class ScalarMetric(NamedTuple):
    """A single cell that is always emitted. Its value is an expression over the per-flag notification counts."""

    panel: str
    label: str
    value: Column


BREAKDOWNS = (
    Breakdown("month", "ano_mes"),
    Breakdown("pyramid", "faixa_etaria", "sexo", where="in_pyramid"),
    Breakdown("outcome", "municipio", "evolucao"),
    Breakdown("race", "raca_cor", "sexo"),
    Breakdown(
        "rapid_test",
        "tipo_teste_rapido",
        "resultado_teste_rapido",
        where="has_rapid_test",
    ),
    Breakdown(
        "hospital",
        "faixa_etaria",
        where="has_hospital_answer",
        rate_of="was_hospitalised",
    ),
    Breakdown("worker", "profissional_saude"),
)

_AXES = {
    axis
    for breakdown in BREAKDOWNS
    for axis in (breakdown.row, breakdown.column)
    if axis
}
_ATTRIBUTES = (*sorted(_AXES), "ficou_internado", *COMORBIDITIES)
_LABELS = ("panel", "row_label", "col_label")
_CELL_SCHEMA = "struct<panel string, row_label string, col_label string, value double>"


def dashboard(view: View) -> DataFrame:
    """Compute the dashboard's KPIs and eight charts for each filter."""
    kpis = [
        ScalarMetric("kpi", name, col(name))
        for name in ("total", *(m.label for m in KPI_MEASURES))
    ]
    fatality_rate = ScalarMetric("kpi", "fatality_pct", percent("deaths", "confirmed"))
    # The pyramid has exactly two sides, so other spellings of either sex are excluded.
    pyramid_sexes = col("sexo").isin(MALE, FEMALE)
    return _cells(
        view,
        [*kpis, fatality_rate],
        measure_columns_by_label(*KPI_MEASURES),
        pyramid_sexes,
    )


def standard_report(view: View) -> DataFrame:
    """Compute the ten standard reports for each filter: table shape, missing values and the eight charts."""
    metrics = [
        ScalarMetric("shape", "rows", col("total")),
        ScalarMetric("missing", "evolucao", col("no_outcome")),
    ]
    metrics += [
        ScalarMetric("missing", view.date_column(role), col(name))
        for name, role in OPTIONAL_DATES.items()
    ]
    if view.n_columns is not None:
        metrics.append(ScalarMetric("shape", "columns", lit(view.n_columns)))
    flags = {
        name: col("evolucao").isNotNull() & view.lacks_date(role)
        for name, role in OPTIONAL_DATES.items()
    }
    flags["no_outcome"] = ~view.is_known("evolucao")
    return _cells(view, metrics, flags, pyramid_sexes=view.says("sexo", MALE, FEMALE))


def _build_conditions(view: View, pyramid_sexes: Column) -> dict[str, Column]:
    return {
        "in_pyramid": view.says("evolucao", DIED_OF_DISEASE) & pyramid_sexes,
        "has_rapid_test": view.is_known("tipo_teste_rapido"),
        "has_hospital_answer": view.is_known("ficou_internado"),
        "was_hospitalised": view.says("ficou_internado", YES),
    }


def _cells(
    view: View,
    metrics: Sequence[ScalarMetric],
    flags: Mapping[str, Column],
    pyramid_sexes: Column,
) -> DataFrame:
    """Compute the cells of the breakdowns and the scalar `metrics`, which use counts of the boolean `flags`."""
    comorbidities = (
        ScalarMetric("comorbidity", label, col(f"has_{c}"))
        for c, label in view.comorbidity_labels.items()
    )
    metrics = [*metrics, *comorbidities]
    flags = {
        "total": lit(1),
        **flags,
        **{f"has_{column}": view.says(column, YES) for column in COMORBIDITIES},
    }
    bitmask = sum(
        shiftleft(coalesce(flag.cast("int"), lit(0)), bit)
        for bit, flag in enumerate(flags.values())
    )
    flagged = view.rows(*_ATTRIBUTES).withColumns(
        _build_conditions(view, pyramid_sexes) | {"marks": bitmask}
    )
    counts = _unpack_bitmask_counts(
        view, _count_by_cell_and_bitmask(flagged), list(flags)
    )
    if WHOLE_STATE in view.filters:
        is_outcome = col("panel").eqNullSafe("outcome")
        counts = filter_top_municipalities(
            counts, view, "row_label", TOP_MUNICIPALITIES, among=is_outcome
        )

    breakdown_cell = struct(
        *_LABELS, coalesce(col("hits") / col("n") * 100, col("n")).alias("value")
    )
    metric_cells = (
        struct(lit(m.panel), lit(m.label), lit(""), m.value).cast(_CELL_SCHEMA)
        for m in metrics
    )
    cells = when(isnull("panel"), array(*metric_cells)).otherwise(array(breakdown_cell))
    # A fact without a classification counts towards its municipality's rank, but has no outcome to display.
    return counts.select(FILTER_COLUMN, inline(cells)).filter(
        col("col_label").isNotNull()
    )


def _count_by_cell_and_bitmask(df: DataFrame) -> DataFrame:
    """Count notifications (`n`) by cell and `bits`. This is the only aggregate over notification-level rows.

    For rate panels, `bits` indicates whether the row is in the numerator. An extra panel with no name or labels
    holds the flag bitmask.
    """
    panel = col("panel")
    flags_panel = len(BREAKDOWNS) + 1
    row_labels = (
        when(col(b.where), col(b.row)) if b.where else col(b.row) for b in BREAKDOWNS
    )
    col_labels = (col(b.column) if b.column else lit("") for b in BREAKDOWNS)
    hits = (
        when(panel == i, col(b.rate_of).cast("int"))
        for i, b in enumerate(BREAKDOWNS, start=1)
        if b.rate_of
    )
    # Spark's fast hash map does not support null keys, so group on sentinels and convert them to null afterwards.
    group_cols = {
        "row_label": elt(panel, *row_labels, lit("")),
        "col_label": elt(panel, *col_labels, lit("")),
        "bits": coalesce(when(panel == flags_panel, col("marks")), *hits, lit(-1)),
    }
    decoded_cols = {
        "panel": try_element_at(
            lit([breakdown.panel for breakdown in BREAKDOWNS]), panel
        ),
        **{
            label: when(panel != flags_panel, col(label))
            for label in ("row_label", "col_label")
        },
        "bits": nullif("bits", lit(-1)),
    }
    return (
        df.withColumn("panel", explode(lit(list(range(1, flags_panel + 1)))))
        .withColumns(group_cols)
        .filter(col("row_label").isNotNull())
        .groupBy(FILTER_COLUMN, *_LABELS, "bits")
        .agg(count("*").alias("n"))
        .withColumns(decoded_cols)
    )


def _unpack_bitmask_counts(
    view: View, counts: DataFrame, flags: Sequence[str]
) -> DataFrame:
    """Return one row per cell with its `n` and `hits`, plus an unlabelled row of flag counts for every filter."""
    n, bits = col("n"), col("bits")
    sums = {
        "n": n,
        "hits": n * bits,
        **{flag: n * bit_get(bits, lit(bit)) for bit, flag in enumerate(flags)},
    }
    with_all_filters = counts.unionByName(
        view.filter_table(counts.sparkSession), allowMissingColumns=True
    )
    return sum_by(
        with_all_filters.repartition(FILTER_COLUMN), [FILTER_COLUMN, *_LABELS], sums
    ).fillna(0, list(flags))
