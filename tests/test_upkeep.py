"""Tests for malformed extracts, custom load rules and keeping tables in sync with the facts. All rows are synthetic."""

from datetime import date

import pytest

from casemart import (
    Batch,
    DateLayout,
    LoadRules,
    RegionTransfer,
    StarView,
    append,
    load_extract,
    refresh,
)
from casemart.dataset import Dataset
from casemart.errors import MalformedExtractError, StaleTableError
from casemart.model import FACT_KEY, FACT_TABLE, LOCATION, OPEN_END_DATE, REGION
from casemart.plans.derived import refresh_derived, find_stale_tables
from casemart.plans.load import QUARANTINE_TABLE
from casemart.plans.summary import SUMMARY_TABLE, build_summary, merge_batch
from casemart.plans.upkeep import (
    LOCATION_CHANGES_TABLE,
    backfill_orphans,
    extend_calendar,
    initialize,
)
from casemart.reports import standard
from casemart.reports.mart import MART_TABLE, build_mart, read_mart
from casemart.streaming.figures import MONTHLY_TABLE, track_months
from casemart.streaming.runner import read_extract_stream
from tests.support import (
    EXAMPLE_ROWS,
    column,
    create_extract_df,
    format_text_lines,
    collect_sorted_rows,
    write_parquet_extract,
    write_text,
)


def test_malformed_records_fail_strict_load_and_are_quarantined_otherwise(
    warehouse, tmp_path
):
    header, first_record, second_record = format_text_lines(
        [{"bairro": "Rua A\nCentro"}, {"bairro": "Praia"}]
    )
    path = write_text(
        tmp_path / "extract.csv",
        [header, first_record, f"{second_record};surplus", "", second_record, '"cut'],
    )

    with pytest.raises(
        MalformedExtractError, match="line 4 of .*extract.csv has more fields"
    ):
        load_extract(warehouse, path)
    assert warehouse.latest().number == 0

    result = load_extract(warehouse, path, strict=False)
    assert (result.facts.rows, result.quarantined) == (2, 2)
    assert collect_sorted_rows(
        warehouse.star().facts_with("bairro"), FACT_KEY, "bairro"
    ) == [(1, "RUA A\nCENTRO"), (2, "PRAIA")]
    quarantined = collect_sorted_rows(
        warehouse.read(QUARANTINE_TABLE), "line_no", "fault", "line_text"
    )
    assert quarantined == [
        (4, "long", f"{second_record};surplus"),
        (7, "broken", '"cut'),
    ]


def test_date_layouts_apply_per_load_and_region_transfers_persist(spark, warehouse):
    def create_notifications_df(*dates: str | None):
        return create_extract_df(
            spark,
            [
                {
                    "municipio": "Linhares",
                    "bairro": "X",
                    "data_notificacao": notified_on,
                }
                for notified_on in dates
            ],
        )

    cutover = date(2022, 7, 1)
    rules = LoadRules(
        (DateLayout.of("dd.MM.yyyy"),),
        (RegionTransfer("LINHARES", cutover, "CENTRAL"),),
    )
    result = refresh(
        warehouse,
        create_notifications_df("1.7.2022", "30.06.2022", "2023-01-01", None),
        rules=rules,
    )
    assert str(result).endswith("; 1 unreadable in data_notificacao")
    append(warehouse, create_notifications_df("2023-01-01"), Batch("later"))

    facts_df = warehouse.star().facts_with(REGION)
    assert column(facts_df, "fk_tempo_notificacao", FACT_KEY) == [
        20220701,
        20220630,
        -1,
        -1,
        20230101,
    ]
    assert column(facts_df, REGION, FACT_KEY) == [
        "CENTRAL",
        "NORTE",
        "NORTE",
        "NORTE",
        "CENTRAL",
    ]
    assert collect_sorted_rows(
        warehouse.read(LOCATION.table), "data_inicio", "data_fim", REGION, "flg_atual"
    )[1:] == [
        (date(2020, 1, 1), date(2022, 6, 30), "NORTE", False),
        (cutover, OPEN_END_DATE, "CENTRAL", True),
    ]
    change_log = collect_sorted_rows(warehouse.read(LOCATION_CHANGES_TABLE))
    assert change_log == [("LINHARES|X", 1, "NORTE", 3, 0, "CENTRAL", 1, cutover, 0)]


def test_derived_tables_are_stale_until_they_cover_every_load(spark, warehouse, caplog):
    def get_mart_total(**kwargs) -> float:
        return (
            read_mart(warehouse, "serra", **kwargs)
            .filter("row_label = 'total'")
            .first()
            .value
        )

    batch_df = create_extract_df(spark, EXAMPLE_ROWS[:1])
    refresh(warehouse, create_extract_df(spark, EXAMPLE_ROWS))
    build_mart(warehouse)
    build_summary(warehouse)
    assert find_stale_tables(warehouse) == []

    append(warehouse, batch_df, Batch("monday"))
    assert find_stale_tables(warehouse) == [MART_TABLE, SUMMARY_TABLE]
    with pytest.raises(StaleTableError, match="behind the facts"):
        get_mart_total()
    assert get_mart_total(allow_stale=True) == 2 and "behind the facts" in caplog.text

    merge_batch(warehouse, batch_df, Batch("monday"))
    assert refresh_derived(warehouse) == [MART_TABLE] and get_mart_total() == 3
    version = warehouse.latest()
    assert refresh_derived(warehouse) == [] and warehouse.latest() == version

    refresh(warehouse, batch_df)
    assert find_stale_tables(warehouse) == [MART_TABLE, SUMMARY_TABLE]


def test_merged_streamed_and_rebuilt_monthly_counts_match_after_extending_calendar(
    spark, warehouse, tmp_path
):
    rows = [
        {
            "municipio": "Serra",
            "data_notificacao": "2027-01-05",
            "data_cadastro": "2027-02-01",
        }
    ]

    def run_monthly_stream(file_name: str) -> list[tuple]:
        write_parquet_extract(tmp_path / "landing" / file_name, rows)
        track_months(
            warehouse, read_extract_stream(spark, str(tmp_path / "landing"))
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(MONTHLY_TABLE), "ano_mes", "n", "registered_late"
        )

    initialize(warehouse)
    build_summary(warehouse)
    assert run_monthly_stream("before") == []
    extend_calendar(warehouse, date(2027, 12, 31))
    assert find_stale_tables(warehouse) == [SUMMARY_TABLE]

    assert run_monthly_stream("after") == [("2027-01", 2, 2)]
    extract_df = create_extract_df(spark, rows * 2)
    batch = Batch("2027")
    assert collect_sorted_rows(
        merge_batch(warehouse, extract_df, batch), "ano_mes", "total"
    ) == [("2027-01", 2)]
    append(warehouse, extract_df, batch)
    assert collect_sorted_rows(build_summary(warehouse), "ano_mes", "total") == [
        ("2027-01", 2)
    ]


def test_reports_count_all_facts_after_orphan_backfill(spark, folders):
    warehouse = Dataset(spark, folders["awkward"]).warehouse()
    version_before = warehouse.latest()
    n_facts = warehouse.read(FACT_TABLE).count()

    def count_reported_facts() -> int:
        return sum(
            n
            for (n,) in collect_sorted_rows(
                standard.race_by_sex(StarView(warehouse.star())), "n"
            )
        )

    assert count_reported_facts() < n_facts
    assert backfill_orphans(warehouse) and count_reported_facts() == n_facts
    assert backfill_orphans(warehouse) == {}
    assert warehouse.latest().folders[FACT_TABLE] == version_before.folders[FACT_TABLE]
