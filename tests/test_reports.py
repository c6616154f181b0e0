"""Tests for the standard reports on the example rows, using both the raw and star schema views."""

import pytest

from casemart import RawView, StarView, Warehouse, dashboard, refresh, standard_report
from casemart.dataset import Dataset
from casemart.model import DATE_ROLES, TEXT_COLUMNS, UNKNOWN
from casemart.reports import standard
from casemart.reports.breakdowns import leading_neighbourhoods
from casemart.reports.mart import build_mart, read_mart
from casemart.reports.views import FILTER_COLUMN
from tests.awkward_data import make_edge_case_notifications, clean_value
from tests.support import (
    EXAMPLE_ROWS,
    column,
    create_extract_df,
    get_physical_plan,
    collect_sorted_rows,
)


def build_star(spark, tmp_path_factory, rows):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    refresh(warehouse, create_extract_df(spark, rows))
    return warehouse.star()


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return build_star(spark, tmp_path_factory, EXAMPLE_ROWS)


@pytest.fixture(scope="module")
def extract(spark):
    return create_extract_df(spark, EXAMPLE_ROWS)


@pytest.fixture(scope="module")
def views_of_clean_data(spark, tmp_path_factory):
    """Return raw and star views of rows with no padding, lowercase text, missing values or invalid dates."""
    rows = [
        {
            name: clean_value(row.get(name)).replace(UNKNOWN, "OUTRO")
            for name in TEXT_COLUMNS
        }
        | {role.column: f"2021-{i % 12 + 1:02}-15" for role in DATE_ROLES}
        for i, row in enumerate(make_edge_case_notifications(200))
    ]
    filters = ["", "serra", "nowhere"]
    return RawView(create_extract_df(spark, rows), filters), StarView(
        build_star(spark, tmp_path_factory, rows), filters
    )


@pytest.mark.parametrize(
    "report",
    [
        standard.kpi_summary,
        standard.missing_profile,
        standard.monthly_notifications,
        standard.death_pyramid,
        standard.comorbidity_counts,
        standard.top_municipality_outcomes,
        standard.race_by_sex,
        standard.rapid_test_results,
        standard.hospitalisation_rate,
        standard.health_worker_share,
        dashboard,
    ],
)
def test_raw_and_star_reports_match_on_clean_data(views_of_clean_data, report):
    raw_view, star_view = views_of_clean_data
    assert (
        collect_sorted_rows(report(raw_view).replace("Pulmao", "Pulmão"))
        == collect_sorted_rows(report(star_view))
        != []
    )


def test_kpi_summary_per_municipality_filter(star):
    assert collect_sorted_rows(
        standard.kpi_summary(StarView(star, ["", " serra ", "SERRA", "nowhere"]))
    ) == [
        ("", 8, 5, 4, 2, 80.0),
        ("NOWHERE", 0, 0, 0, 0, 0.0),
        ("SERRA", 2, 2, 1, 1, 50.0),
    ]


def test_raw_filter_does_not_match_padded_values(star, extract):
    assert collect_sorted_rows(standard.table_shape(StarView(star, "serra"))) == [
        ("SERRA", 2, None)
    ]
    assert collect_sorted_rows(standard.table_shape(RawView(extract, "serra"))) == [
        ("SERRA", 1, 41)
    ]


def test_only_raw_monthly_counts_include_invalid_dates(star, extract):
    expected_counts = [("2020-06", 2), ("2020-12", 1), ("2021-01", 2)]
    assert (
        collect_sorted_rows(
            standard.monthly_notifications(StarView(star)), "ano_mes", "n"
        )
        == expected_counts
    )
    raw_counts = collect_sorted_rows(
        standard.monthly_notifications(RawView(extract)), "ano_mes", "n"
    )
    assert raw_counts == [("2019-12", 1), *expected_counts, ("2021-02", 1)]


def test_age_bands_are_in_numeric_order(star):
    assert collect_sorted_rows(
        standard.death_pyramid(StarView(star)),
        "position",
        "faixa_etaria",
        "male_signed",
        "female",
    ) == [
        (1, "10 A 19 ANOS", 0, 1),
        (2, "60 A 69 ANOS", -1, 0),
        (3, UNKNOWN, -1, 0),
    ]
    assert column(standard.hospitalisation_rate(StarView(star)), "pct", "position") == [
        50,
        0,
        100,
        0,
        100,
        0,
    ]


def test_pivot_crosstab_returns_wide_format(star):
    pivoted_df = standard.pivot_crosstab(
        standard.top_municipality_outcomes(StarView(star), top=2)
    )
    assert pivoted_df.columns == [
        FILTER_COLUMN,
        "municipio",
        "CURA",
        UNKNOWN,
        "ÓBITO PELO COVID-19",
    ]
    assert collect_sorted_rows(pivoted_df) == [
        ("", "ANCHIETA", 1, 1, 1),
        ("", "SERRA", 1, 0, 1),
    ]


def test_filters_by_unknown_municipality(star):
    outcomes_df = standard.top_municipality_outcomes(StarView(star, "Não Informado"))
    assert collect_sorted_rows(outcomes_df, "municipio", "n") == [(UNKNOWN, 1)]


def test_filter_without_matches_returns_zero_counts(star, extract):
    assert set(
        collect_sorted_rows(dashboard(StarView(star, "nowhere")), "panel", "value")
    ) == {("kpi", 0), ("comorbidity", 0)}
    cells = set(
        collect_sorted_rows(
            standard_report(RawView(extract, "nowhere")), "panel", "value"
        )
    )
    assert cells == {("shape", 0), ("shape", 41), ("missing", 0), ("comorbidity", 0)}


def test_read_mart_prunes_partitions_by_municipality(spark, folders, star, warehouse):
    build_mart(warehouse, Dataset(spark, folders["awkward"]).star())
    assert collect_sorted_rows(
        read_mart(warehouse, "a/b=c").filter("row_label = 'total'"), "municipio"
    ) == [("A/B=C",)]

    build_mart(warehouse, star)
    mart_df = read_mart(warehouse, " serra ")
    assert read_mart(warehouse, "a/b=c").isEmpty()
    assert collect_sorted_rows(mart_df, "panel", "value") == collect_sorted_rows(
        dashboard(StarView(star, "serra")), "panel", "value"
    )
    assert "PartitionFilters: [isnotnull(folder" in get_physical_plan(mart_df)


def test_query_plans_scan_only_required_data(spark, folders, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    stored_star = Dataset(spark, folders["sample"]).star()
    assert get_physical_plan(dashboard(StarView(stored_star))).count("stored_fato") == 1
    assert "Partial" in get_physical_plan(leading_neighbourhoods(stored_star))
    plan = get_physical_plan(standard.race_by_sex(StarView(stored_star, "serra")))
    assert "ReadSchema: struct<fk_localidade:bigint,fk_paciente:bigint>" in plan
    assert "EqualTo(municipio,SERRA)" in plan
    assert "stored_clinico" not in plan


def iter_plan_nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(i))


def test_large_location_join_shuffles_prefiltered_facts_without_string_columns(
    spark, folders, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    stored_star = Dataset(spark, folders["sample"]).star()
    expected = collect_sorted_rows(standard_report(StarView(stored_star, "serra")))
    unused_locations_df = spark.range(10**6, 2 * 10**6).selectExpr(
        "id AS sk_localidade", "'SERRA' AS municipio"
    )
    large_star = stored_star.with_locations(
        stored_star.locations.unionByName(unused_locations_df, allowMissingColumns=True)
    )

    report_df = standard_report(StarView(large_star, "serra"))

    nodes = iter_plan_nodes(report_df._jdf.queryExecution().executedPlan())
    (shuffle,) = (
        node
        for node in nodes
        if node.nodeName() == "Exchange" and "fk_clinico" in node.schema().toDDL()
    )
    assert "STRING" not in shuffle.schema().toDDL()
    assert "LeftSemi" in shuffle.toString()
    assert collect_sorted_rows(report_df) == expected


def test_municipality_filter_prunes_fact_partitions(star):
    def get_scanned_files(facts_df) -> set[tuple]:
        return set(collect_sorted_rows(facts_df.selectExpr("input_file_name()")))

    assert get_scanned_files(
        star.with_locations(star.locations, ["SERRA"]).facts
    ) < get_scanned_files(star.facts)
    assert "PartitionFilters: [((storage_cluster" in get_physical_plan(
        standard.kpi_summary(StarView(star, "serra"))
    )
