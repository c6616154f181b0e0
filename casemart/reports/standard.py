"""Standard reports, one table each. Every report takes a raw or star view and returns results per filter."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lit, when

from casemart.functions.cases import measure_columns_by_label, percent
from casemart.functions.text import first_number
from casemart.model import (
    CLOSED,
    DIAGNOSED,
    DIED,
    DIED_OF_DISEASE,
    FEMALE,
    KPI_MEASURES,
    MALE,
    REGISTERED,
    YES,
)
from casemart.operators.reshape import (
    fill_empty_cells,
    position,
    percent_of_total,
    pivot_to_matrix,
)
from casemart.reports.views import FILTER_COLUMN, WHOLE_STATE, View

TOP_MUNICIPALITIES = 5
OPTIONAL_DATES = {
    "no_registration": REGISTERED,
    "no_diagnosis": DIAGNOSED,
    "no_closure": CLOSED,
    "no_death_date": DIED,
}


def kpi_summary(view: View) -> DataFrame:
    """Return KPI counts and the case fatality rate, which can exceed 100% as deaths include unconfirmed cases."""
    counts = _aggregate_by_filter(
        view, {"total": lit(1), **measure_columns_by_label(*KPI_MEASURES)}
    )
    return counts.withColumn("fatality_pct", percent("deaths", "confirmed"))


def table_shape(view: View) -> DataFrame:
    """Return the notification count and, for the raw extract, the column count."""
    return _aggregate_by_filter(view, {"n_rows": lit(1)}).withColumn(
        "n_columns", lit(view.n_columns).cast("int")
    )


def missing_profile(view: View) -> DataFrame:
    """Count missing values for each optional date and for the outcome."""
    missing_dates = {
        name: view.lacks_date(role) for name, role in OPTIONAL_DATES.items()
    }
    return _aggregate_by_filter(
        view,
        {"n_rows": lit(1), **missing_dates, "no_outcome": ~view.is_known("evolucao")},
        ["evolucao"],
    )


def monthly_notifications(view: View) -> DataFrame:
    """Count notifications per month. Months with no notifications are omitted."""
    return _counts(view, "ano_mes").select("*", position(FILTER_COLUMN, "ano_mes"))


def death_pyramid(view: View) -> DataFrame:
    """Count deaths from the disease by age band and sex. `male_signed` is negated so it plots on the left."""
    died = view.says("evolucao", DIED_OF_DISEASE)
    sex = col("sexo")
    deaths_by_sex = {"male": died & (sex == MALE), "female": died & (sex == FEMALE)}
    return (
        view.totals(["faixa_etaria"], deaths_by_sex, using=["sexo", "evolucao"])
        .filter(col("male") + col("female") > 0)
        .select("*", (-col("male")).alias("male_signed"), _age_band_rank())
    )


def comorbidity_counts(view: View) -> DataFrame:
    """Count notifications per comorbidity, ranked by ascending count. A notification may report several."""
    labels = view.comorbidity_labels
    totals = _aggregate_by_filter(
        view,
        {label: view.says(column, YES) for column, label in labels.items()},
        list(labels),
    )
    return totals.unpivot(FILTER_COLUMN, None, "comorbidity", "n").select(
        "*", position(FILTER_COLUMN, "n", "comorbidity")
    )


def top_municipality_outcomes(view: View, top: int = TOP_MUNICIPALITIES) -> DataFrame:
    """Count outcomes for the `top` known municipalities by notification count, or for the selected municipality."""
    counts = view.totals(["municipio", "evolucao"], {"n": lit(1)}, keep_unmatched=True)
    top_counts = filter_top_municipalities(
        counts.repartition(FILTER_COLUMN), view, "municipio", top
    )
    cells = fill_empty_cells(
        top_counts.dropna(subset="evolucao"),
        FILTER_COLUMN,
        ["municipio", "position"],
        "evolucao",
    )
    return cells.select(FILTER_COLUMN, "municipio", "evolucao", "n", "position")


def race_by_sex(view: View) -> DataFrame:
    """Count notifications by race and sex, including unknown values."""
    return fill_empty_cells(
        _counts(view, "raca_cor", "sexo"), FILTER_COLUMN, ["raca_cor"], "sexo"
    )


def rapid_test_results(view: View) -> DataFrame:
    """Count rapid tests by type and result, excluding unknown test types."""
    type_column = "tipo_teste_rapido"
    result_column = "resultado_teste_rapido"
    return fill_empty_cells(
        _counts(view, type_column, result_column).filter(view.is_known(type_column)),
        FILTER_COLUMN,
        [type_column],
        result_column,
    )


def hospitalisation_rate(view: View) -> DataFrame:
    """Return the hospitalisation rate per age band, among notifications with a known hospitalisation status."""
    indicators = {
        "hospitalised": view.says("ficou_internado", YES),
        "total": view.is_known("ficou_internado"),
    }
    return (
        view.totals(["faixa_etaria"], indicators, using=["ficou_internado"])
        .filter(col("total") > 0)
        .select("*", percent("hospitalised", "total").alias("pct"), _age_band_rank())
    )


def health_worker_share(view: View) -> DataFrame:
    """Count notifications by health worker status, ranked by descending share."""
    counts = _counts(view, "profissional_saude")
    return counts.select(
        "*",
        percent_of_total("n", FILTER_COLUMN),
        position(FILTER_COLUMN, desc("n"), "profissional_saude"),
    )


def pivot_crosstab(crosstab: DataFrame) -> DataFrame:
    """Pivot one of the three crosstab reports from long to wide format, with one column per distinct label."""
    _, row, column, *_ = crosstab.columns
    return pivot_to_matrix(crosstab, [FILTER_COLUMN, row], column)


def filter_top_municipalities(
    counts: DataFrame,
    view: View,
    municipality_column: str,
    top: int,
    among: Column | None = None,
) -> DataFrame:
    """Rank municipalities by total `n` as `position`. For the statewide filter, keep only the `top` known ones.

    Only rows matching `among` count towards the ranking; all other rows are kept.
    """
    is_candidate = lit(True) if among is None else among
    is_exempt = ~is_candidate | (col(FILTER_COLUMN) != WHOLE_STATE)
    municipality_total = F.sum(when(is_candidate, col("n"))).over(
        Window.partitionBy(FILTER_COLUMN, municipality_column)
    )
    return (
        counts.filter(is_exempt | view.is_known(municipality_column))
        .withColumn("_size", municipality_total)
        .withColumn(
            "position",
            dense_rank().over(
                Window.partitionBy(FILTER_COLUMN).orderBy(
                    desc("_size"), municipality_column
                )
            ),
        )
        .filter(is_exempt | (col("position") <= top))
        .drop("_size")
    )


def _aggregate_by_filter(
    view: View, sums: Mapping[str, Column], using: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `sums` per filter, returning zeros for filters that match no notifications."""
    totals = view.totals([], sums, using)
    return (
        view.filter_table(totals.sparkSession)
        .join(totals, FILTER_COLUMN, "left")
        .fillna(0)
        if view.filters
        else totals
    )


def _counts(view: View, *group_columns: str) -> DataFrame:
    return view.totals(group_columns, {"n": lit(1)})


def _age_band_rank() -> Column:
    return position(FILTER_COLUMN, first_number("faixa_etaria"), "faixa_etaria")
