"""Tests for warehouse loading and maintenance."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from casemart import (
    Batch,
    Deliveries,
    Warehouse,
    append,
    audit,
    initialize,
    load_deliveries,
    refresh,
)
from casemart.dataset import Dataset
from casemart.errors import MissingInputError, NotAQueryError, ReconciliationError
from casemart.model import (
    AGE,
    CALENDAR_TABLE,
    FACT_KEY,
    FACT_TABLE,
    LOCATION,
    OPEN_END_DATE,
    REGION,
    SCHEMAS,
    TEXT_COLUMNS,
)
from casemart.plans.export import flatten
from casemart.plans.load import QUARANTINE_TABLE, REJECTED_FILES_TABLE, history
from casemart.plans.summary import build_summary, merge_batch
from casemart.plans.upkeep import extend_calendar, repair_locations, update_dimensions
from casemart.quality.keys import check_primary_keys
from casemart.quality.locations import find_history_violations
from casemart.quality.totals import ControlTotals
from casemart.staging.conform import conform
from tests.awkward_data import make_edge_case_notifications, clean_value
from tests.support import (
    EXAMPLE_ROWS,
    column,
    create_extract_df,
    format_text_lines,
    collect_sorted_rows,
    write_text,
)

EXAMPLE_TOTALS = ControlTotals(
    rows=8, confirmed=5, deaths=4, other_deaths=1, recovered=2
)


def read_all_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {table: collect_sorted_rows(warehouse.read(table)) for table in SCHEMAS}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("worked")))
    assert (
        refresh(warehouse, create_extract_df(spark, EXAMPLE_ROWS[::-1])).facts
        == EXAMPLE_TOTALS
    )
    return warehouse


def test_example_rows_produce_expected_facts(worked):
    facts_df = worked.read(FACT_TABLE)
    assert column(facts_df, "fk_localidade", FACT_KEY) == [0, 0, 1, 2, 3, 4, 5, 6]
    assert column(facts_df, AGE, FACT_KEY) == [25, 65, 7, 18, -1, 0, -1, -1]
    expected_date_keys = [
        20200615,
        20200620,
        20201231,
        20210101,
        -1,
        20191231,
        -1,
        20210115,
    ]
    assert collect_sorted_rows(facts_df, FACT_KEY, "fk_tempo_notificacao") == list(
        enumerate(expected_date_keys, start=1)
    )


def test_example_rows_produce_expected_location_history(worked):
    start = date(2020, 1, 1)
    cutover = date(2021, 1, 1)
    columns = (
        LOCATION.key,
        LOCATION.natural_key,
        REGION,
        "data_inicio",
        "data_fim",
        "versao",
        "flg_atual",
    )
    assert collect_sorted_rows(worked.read(LOCATION.table), *columns)[:6] == [
        (-1, "N/A", "NÃO INFORMADO", date(1900, 1, 1), OPEN_END_DATE, 1, True),
        (0, "SERRA|CENTRO", "METROPOLITANA", start, OPEN_END_DATE, 1, True),
        (1, "ANCHIETA|CENTRO", "SUL", start, date(2020, 12, 31), 1, False),
        (2, "ANCHIETA|CENTRO", "METROPOLITANA", cutover, OPEN_END_DATE, 2, True),
        (3, "ANCHIETA|PRAIA", "METROPOLITANA", start, OPEN_END_DATE, 1, True),
        (4, "LINHARES|CENTRO", "NORTE", start, OPEN_END_DATE, 1, True),
    ]


def test_all_tables_have_expected_schemas_and_valid_primary_keys(worked):
    assert {table: worked.read(table).schema for table in SCHEMAS} == SCHEMAS
    assert set(collect_sorted_rows(check_primary_keys(worked.star()), "ok")) == {
        (True,)
    }
    assert worked.read(CALENDAR_TABLE).count() == 2558


@pytest.mark.usefixtures("no_broadcast")
def test_attributes_round_trip_through_star_schema_without_broadcast(spark, warehouse):
    rows = sorted(make_edge_case_notifications(200), key=lambda row: row["src_order"])
    refresh(warehouse, create_extract_df(spark, rows))
    attributes = TEXT_COLUMNS[TEXT_COLUMNS.index("municipio") :]
    expected = [
        (i, *(clean_value(row.get(name)) for name in attributes))
        for i, row in enumerate(rows, start=1)
    ]
    assert (
        collect_sorted_rows(flatten(warehouse.star()), FACT_KEY, *attributes)
        == expected
    )


def test_refresh_is_idempotent(spark, warehouse, worked):
    initialize(warehouse)
    for _ in range(2):
        refresh(warehouse, create_extract_df(spark, EXAMPLE_ROWS))
        assert read_all_tables(warehouse) == read_all_tables(worked)
    assert audit(warehouse).source == EXAMPLE_TOTALS


def test_ordered_appends_match_full_load_and_skip_replayed_batches(
    spark, warehouse, worked
):
    assert append(
        warehouse, create_extract_df(spark, EXAMPLE_ROWS[:3]), Batch("first")
    ).ok
    assert append(
        warehouse, create_extract_df(spark, EXAMPLE_ROWS[3:]), Batch("second")
    ).ok
    assert (
        append(warehouse, create_extract_df(spark, EXAMPLE_ROWS[:3]), Batch("first"))
        is None
    )

    assert read_all_tables(warehouse) == read_all_tables(worked)
    assert audit(warehouse).source == audit(warehouse).facts == EXAMPLE_TOTALS
    assert collect_sorted_rows(history(warehouse), "version", "batch.name", "rows") == [
        (1, "first", 3),
        (2, "second", 5),
    ]


def test_location_history_is_independent_of_batch_order(spark, warehouse, worked):
    append(warehouse, create_extract_df(spark, EXAMPLE_ROWS[3:]), Batch("late rows"))
    assigned_keys = set(
        collect_sorted_rows(
            warehouse.read(LOCATION.table), LOCATION.key, LOCATION.natural_key, REGION
        )
    )
    append(warehouse, create_extract_df(spark, EXAMPLE_ROWS[:3]), Batch("early rows"))

    locations_df = warehouse.read(LOCATION.table)
    assert collect_sorted_rows(locations_df.drop(LOCATION.key)) == collect_sorted_rows(
        worked.read(LOCATION.table).drop(LOCATION.key)
    )
    assert assigned_keys <= set(
        collect_sorted_rows(locations_df, LOCATION.key, LOCATION.natural_key, REGION)
    )


def test_batch_is_counted_once_in_facts_and_summary_in_either_order(spark, warehouse):
    extract_df = create_extract_df(spark, EXAMPLE_ROWS[:1])

    def merge_and_get_total(batch_name: str) -> int:
        return merge_batch(warehouse, extract_df, Batch(batch_name)).first().total

    append(warehouse, extract_df, Batch("summarised"))
    build_summary(warehouse, warehouse.star())
    assert merge_and_get_total("summarised") == 1
    assert (
        merge_and_get_total("merged first") == merge_and_get_total("merged first") == 2
    )
    assert append(warehouse, extract_df, Batch("merged first")).ok
    assert append(warehouse, extract_df, Batch("loaded first")).ok
    assert merge_and_get_total("loaded first") == audit(warehouse).facts.rows == 3


class PartialWriteWarehouse(Warehouse):
    def write_folder(self, table, df, partition_by=()):
        folder = super().write_folder(table, df.limit(2), partition_by)
        if table == FACT_TABLE:
            raise OSError("disk full")
        return folder


class RowDroppingWarehouse(Warehouse):
    def write_folder(self, table, df, partition_by=()):
        filtered_df = df.filter(f"{FACT_KEY} != 6") if table == FACT_TABLE else df
        return super().write_folder(table, filtered_df, partition_by)


def test_failed_or_unreconciled_load_is_not_committed(spark, warehouse, worked):
    refresh(warehouse, create_extract_df(spark, EXAMPLE_ROWS[:3]))
    tables_before = read_all_tables(warehouse)
    extract_df = create_extract_df(spark, EXAMPLE_ROWS)

    with pytest.raises(OSError, match="disk full"):
        refresh(PartialWriteWarehouse(spark, warehouse.root), extract_df)
    with pytest.raises(
        ReconciliationError,
        match="rows 7 of 8, confirmed 5 of 5, deaths 4 of 4, other_deaths 0 of 1",
    ):
        refresh(RowDroppingWarehouse(spark, warehouse.root), extract_df)
    assert read_all_tables(warehouse) == tables_before

    refresh(warehouse, extract_df)
    assert read_all_tables(warehouse) == read_all_tables(worked)


def test_loading_csv_files_matches_loading_dataframe(warehouse, worked, tmp_path):
    # The unclosed quote and the file with a missing column are synthetic errors.
    write_text(
        tmp_path / "in" / "1.csv", [*format_text_lines(EXAMPLE_ROWS[:5]), '"unclosed']
    )
    write_text(
        tmp_path / "in" / "2.csv", format_text_lines(EXAMPLE_ROWS, TEXT_COLUMNS[:-1])
    )
    write_text(
        tmp_path / "in" / "3.csv",
        format_text_lines(EXAMPLE_ROWS[5:], [*reversed(TEXT_COLUMNS), "Extra"]),
    )

    assert (
        load_deliveries(warehouse, str(tmp_path / "in"), batch=Batch("monday")).source
        == EXAMPLE_TOTALS
    )
    assert (
        load_deliveries(warehouse, str(tmp_path / "in"), batch=Batch("monday")) is None
    )

    assert read_all_tables(warehouse) == read_all_tables(worked)
    assert collect_sorted_rows(
        warehouse.read(REJECTED_FILES_TABLE), "missing_columns"
    ) == [("ViagemInternacional",)]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE_TABLE), "line_no", "fault"
    ) == [(7, "broken")]


def test_load_without_valid_files_preserves_existing_facts(worked, tmp_path):
    write_text(
        tmp_path / "narrow.csv", format_text_lines(EXAMPLE_ROWS, TEXT_COLUMNS[:-1])
    )
    with pytest.raises(MissingInputError, match="stored facts were kept"):
        load_deliveries(worked, str(tmp_path))
    assert audit(worked).facts == EXAMPLE_TOTALS


def test_generated_load_methods_stay_below_jit_size_limit(spark, folders, configure):
    configure("spark.sql.adaptive.enabled", "false")
    dataset = Dataset(spark, folders["sample"])
    lines_df = Deliveries(
        dataset.delivered_lines().withColumn("src_order", col("line_no"))
    ).judged_lines()
    for staged_df in (
        conform(dataset.extract()),
        conform(lines_df, more=[col("is_record"), col("fault")]),
    ):
        code = spark._jvm.PythonSQLUtils.explainString(
            staged_df._jdf.queryExecution(), "codegen"
        )
        assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_repeated_maintenance_creates_no_new_commit(spark, folders):
    dataset = Dataset(spark, folders["awkward"])
    warehouse = dataset.warehouse()
    initialize(warehouse)
    update_dimensions(warehouse, dataset.extract(), dataset.regions())
    version = warehouse.latest()

    initialize(warehouse)
    members_df = update_dimensions(warehouse, dataset.extract(), dataset.regions())

    assert members_df.filter("is_new").isEmpty()
    assert warehouse.latest() == version


def test_location_repair_fixes_all_violations_and_is_idempotent(spark, folders):
    warehouse = Dataset(spark, folders["awkward"]).warehouse()
    assert not repair_locations(warehouse).filter("changed").isEmpty()
    assert find_history_violations(warehouse.read(LOCATION.table)).isEmpty()
    assert repair_locations(warehouse).filter("changed").isEmpty()


def test_extending_calendar_includes_later_facts_in_reports(spark, warehouse):
    refresh(warehouse, create_extract_df(spark, [{"data_notificacao": "2027-01-05"}]))
    assert warehouse.star().facts_with("ano_mes").isEmpty()
    extend_calendar(warehouse, date(2027, 12, 31))
    assert collect_sorted_rows(warehouse.star().facts_with("ano_mes"), "ano_mes") == [
        ("2027-01",)
    ]
    assert warehouse.read(CALENDAR_TABLE).count() == 2558 + 365


def test_sql_binds_parameters_as_values(worked):
    statement = "SELECT count(*) FROM fato_notificacoes JOIN DIM_LOCALIDADE ON fk_localidade = sk_localidade"
    counts = {
        value: worked.sql(
            f"{statement} WHERE municipio = ? AND idade_anos > ?;", [value, 30]
        ).first()[0]
        for value in (
            "SERRA",
            "serra",
            "SERRA' OR '1'='1",
            "\\' OR true --",
            "${x}{0}?",
        )
    }
    assert list(counts.values()) == [1, 0, 0, 0, 0]


def test_sql_preserves_order_braces_and_comments_and_leaves_no_views(spark, worked):
    statement = "WITH f AS (FROM fato_notificacoes) SELECT idade_anos, '{a}' FROM f ORDER BY 1 DESC -- oldest first"
    assert [tuple(row) for row in worked.sql(statement).collect()[:2]] == [
        (65, "{a}"),
        (25, "{a}"),
    ]
    assert collect_sorted_rows(worked.sql("SELECT '{a}', ?", [1])) == [("{a}", 1)]
    assert spark.sql("SHOW VIEWS").isEmpty()


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO dim_exame SELECT * FROM dim_exame",
        "WITH x AS (FROM dim_exame) INSERT OVERWRITE dim_exame FROM x",
        "DROP TABLE dim_exame",
        "SELECT 1; DROP TABLE dim_exame",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_sql_rejects_non_query_statements(worked, statement):
    with pytest.raises(NotAQueryError):
        worked.sql(statement)


def test_missing_warehouse_error_includes_path(warehouse):
    with pytest.raises(MissingInputError, match="No warehouse found at .*warehouse"):
        warehouse.star()
