"""Report queries over a data folder's stored warehouse or, where indicated, its raw extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casemart.dataset import Dataset
from casemart.model import SOURCE_ORDER
from casemart.operators.sizing import spread
from casemart.reports import breakdowns, standard, trends
from casemart.reports.dashboard import dashboard, standard_report
from casemart.reports.mart import build_mart
from casemart.reports.views import FILTER_COLUMN, WHOLE_STATE, RawView, StarView

# Default filters: the whole state, and its largest municipality written as unnormalized user input.
LARGEST_MUNICIPALITY = " serra "
FILTERS = (WHOLE_STATE, LARGEST_MUNICIPALITY)
# Reports with a fixed set of metrics return zeros for a filter that matches no rows.
FILTERS_WITH_NO_MATCH = (*FILTERS, "nowhere")


def _load_star_view(
    spark: SparkSession, folder: str, municipalities: str | Sequence[str]
) -> StarView:
    return StarView(Dataset(spark, folder).star(), municipalities)


def star_dashboard(
    spark: SparkSession, folder: str, municipality: str = WHOLE_STATE
) -> DataFrame:
    """Compute all dashboard panels from the star schema."""
    return dashboard(_load_star_view(spark, folder, municipality)).drop(FILTER_COLUMN)


def raw_dashboard(
    spark: SparkSession, folder: str, municipality: str = WHOLE_STATE
) -> DataFrame:
    """Compute all dashboard panels directly from the raw extract."""
    return dashboard(
        RawView(spread(Dataset(spark, folder).extract(), SOURCE_ORDER), municipality)
    ).drop(FILTER_COLUMN)


def star_municipality_report(
    spark: SparkSession, folder: str, municipality: str = LARGEST_MUNICIPALITY
) -> DataFrame:
    """Compute the ten standard reports for one municipality from the star schema."""
    return standard_report(_load_star_view(spark, folder, municipality)).drop(
        FILTER_COLUMN
    )


def raw_municipality_report(
    spark: SparkSession, folder: str, municipality: str = LARGEST_MUNICIPALITY
) -> DataFrame:
    """Compute the ten standard reports for one municipality directly from the raw extract."""
    return standard_report(
        RawView(Dataset(spark, folder).extract(), municipality)
    ).drop(FILTER_COLUMN)


def municipality_dashboard_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute and store the dashboard of every municipality."""
    dataset = Dataset(spark, folder)
    return build_mart(dataset.empty_warehouse(), dataset.star())


def kpi_summary(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS_WITH_NO_MATCH
) -> DataFrame:
    """Compute KPI counts and the case fatality rate."""
    return standard.kpi_summary(_load_star_view(spark, folder, filters))


def table_shape(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS_WITH_NO_MATCH
) -> DataFrame:
    """Count the rows and columns of the raw extract."""
    return standard.table_shape(RawView(Dataset(spark, folder).extract(), filters))


def missing_profile(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS_WITH_NO_MATCH
) -> DataFrame:
    """Count facts with missing dates or a missing outcome."""
    return standard.missing_profile(_load_star_view(spark, folder, filters))


def comorbidity_counts(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS_WITH_NO_MATCH
) -> DataFrame:
    """Count notifications that report each of the six comorbidities."""
    return standard.comorbidity_counts(_load_star_view(spark, folder, filters))


def monthly_notifications(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Count notifications per month."""
    return standard.monthly_notifications(_load_star_view(spark, folder, filters))


def death_pyramid(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Count deaths from the disease by age band and sex."""
    return standard.death_pyramid(_load_star_view(spark, folder, filters))


def top_municipality_outcomes(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Count outcomes in the top five municipalities by notifications, or in a selected municipality."""
    return standard.top_municipality_outcomes(_load_star_view(spark, folder, filters))


def race_by_sex(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Count notifications by race and sex."""
    return standard.race_by_sex(_load_star_view(spark, folder, filters))


def rapid_test_results(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Count rapid tests by type and result."""
    return standard.rapid_test_results(_load_star_view(spark, folder, filters))


def outcome_matrix(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Pivot the top municipalities' outcome counts into one column per observed outcome."""
    return standard.pivot_crosstab(top_municipality_outcomes(spark, folder, filters))


def hospitalisation_rate(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Compute the hospitalisation rate of notified cases per age band."""
    return standard.hospitalisation_rate(_load_star_view(spark, folder, filters))


def health_worker_share(
    spark: SparkSession, folder: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Break down notifications by whether the patient is a health worker."""
    return standard.health_worker_share(_load_star_view(spark, folder, filters))


def region_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up notifications, cases and deaths by region, municipality and month, with subtotals at every level."""
    return breakdowns.region_rollup(Dataset(spark, folder).star())


def region_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Show how yearly metrics shift between regions when history is restated under each location's current region."""
    return breakdowns.restated_regions(Dataset(spark, folder).star())


def top_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbourhoods by confirmed cases in each municipality."""
    return breakdowns.leading_neighbourhoods(Dataset(spark, folder).star())


def comorbidity_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fatality rates of confirmed cases with and without each comorbidity, per age band."""
    return breakdowns.comorbidity_risk(Dataset(spark, folder).star())


def daily_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each municipality's epidemic curve."""
    return trends.epidemic_curve(Dataset(spark, folder).star())


def open_cases_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each region's daily backlog of confirmed cases that are notified but not yet closed."""
    return trends.case_backlog(Dataset(spark, folder).star())


def case_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of the delay from notification to registration, closure and death, per municipality."""
    return trends.delay_percentiles(Dataset(spark, folder).star())


def weekly_test_positivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly positivity rate by test type and region."""
    return trends.weekly_positivity(Dataset(spark, folder).star())
