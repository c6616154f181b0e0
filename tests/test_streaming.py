"""Restart and crash recovery tests for the streaming jobs."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from casemart import Warehouse
from casemart.model import FACT_KEY, FACT_TABLE, LOCATION, REGION
from casemart.operators.literals import create_local_dataframe
from casemart.quality.totals import ControlTotals
from casemart.streaming.announcements import ANNOUNCEMENTS_TABLE, announce_new_locations
from casemart.streaming.figures import (
    KPI_TABLE,
    MONTHLY_TABLE,
    track_kpis,
    track_months,
)
from casemart.streaming.ingest import (
    FILE_TOTALS_TABLE,
    STAGED_RECORDS_TABLE,
    start_delivery_ingestion,
)
from casemart.streaming.load import load_available_and_reconcile, load_stream
from casemart.streaming.runner import read_extract_stream
from tests.support import (
    EXAMPLE_ROWS,
    format_text_lines,
    collect_sorted_rows,
    write_parquet_extract,
    write_text,
)


class CrashBeforePublishWarehouse(Warehouse):
    def publish(self, version):
        raise OSError("staged crash")


class CrashAfterPublishWarehouse(Warehouse):
    def publish(self, version):
        super().publish(version)
        raise OSError("staged crash")


def crash_before_and_after_publish(warehouse: Warehouse, start_query) -> None:
    """Fail a query's next micro-batch twice: first before, then after its tables are published."""
    for warehouse_cls in (CrashBeforePublishWarehouse, CrashAfterPublishWarehouse):
        with pytest.raises(StreamingQueryException, match="staged crash"):
            start_query(
                warehouse_cls(warehouse.spark, warehouse.root)
            ).awaitTermination()


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def stream(spark, landing):
    return read_extract_stream(spark, str(landing))


def test_facts_are_loaded_exactly_once_after_crash(warehouse, landing, stream):
    assert load_available_and_reconcile(warehouse, stream).facts == ControlTotals()
    write_parquet_extract(landing / "1.parquet", EXAMPLE_ROWS[:3])
    crash_before_and_after_publish(
        warehouse, lambda failing_warehouse: load_stream(failing_warehouse, stream)
    )
    write_parquet_extract(landing / "2.parquet", EXAMPLE_ROWS[3:])

    assert load_available_and_reconcile(warehouse, stream).source == ControlTotals(
        8, 5, 4, 1, 2
    )
    facts = collect_sorted_rows(
        warehouse.read(FACT_TABLE), FACT_KEY, LOCATION.foreign_key
    )
    assert facts == list(enumerate([0, 0, 1, 2, 3, 4, 5, 6], start=1))
    assert collect_sorted_rows(warehouse.read(LOCATION.table), LOCATION.key) == [
        (key,) for key in range(-1, 7)
    ]


def test_no_file_is_staged_twice(warehouse, landing):
    def start_ingestion(store):
        return start_delivery_ingestion(store, str(landing), col("_metadata.file_name"))

    write_text(landing / "b.csv", format_text_lines(EXAMPLE_ROWS[:2]))
    crash_before_and_after_publish(warehouse, start_ingestion)
    write_text(landing / "a.csv", format_text_lines(EXAMPLE_ROWS[2:4]))
    write_text(landing / "c.csv", ["Municipio", "SERRA"])
    start_ingestion(warehouse).awaitTermination()

    assert collect_sorted_rows(
        warehouse.read(FILE_TOTALS_TABLE),
        "file_id",
        "accepted",
        "n_rows",
        "confirmed",
        "deaths",
    ) == [
        ("a.csv", True, 2, 2, 1),
        ("b.csv", True, 2, 2, 1),
        ("c.csv", False, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(warehouse.read(STAGED_RECORDS_TABLE), "municipio")
        == [("ANCHIETA",)] * 2 + [("SERRA",)] * 2
    )


def test_kpis_are_published_per_batch_and_accumulate_across_restarts(
    warehouse, landing, stream
):
    write_parquet_extract(landing / "1.parquet", EXAMPLE_ROWS[:1])
    track_kpis(warehouse, stream).awaitTermination()
    assert collect_sorted_rows(warehouse.read(KPI_TABLE)) == [
        ("SERRA", 1, 1, 0, 0, 1, 0.0)
    ]

    write_parquet_extract(landing / "2.parquet", EXAMPLE_ROWS[1:3])
    crash_before_and_after_publish(
        warehouse, lambda failing_warehouse: track_kpis(failing_warehouse, stream)
    )
    track_kpis(warehouse, stream).awaitTermination()
    assert collect_sorted_rows(warehouse.read(KPI_TABLE)) == [
        ("ANCHIETA", 1, 1, 0, 0, 1, 0.0),
        ("SERRA", 2, 2, 1, 0, 1, 50.0),
    ]


def test_late_record_updates_monthly_counts_after_far_future_record(
    warehouse, landing, stream
):
    def write_landing_file(file_name, *date_pairs):
        rows = [
            {
                "municipio": "Alegre",
                "data_notificacao": notified_on,
                "data_cadastro": registered_on,
            }
            for notified_on, registered_on in date_pairs
        ]
        write_parquet_extract(landing / file_name, rows)

    write_landing_file(
        "1", ("2020-03-01", "2020-03-31"), ("2026-12-31", None), ("2202-01-01", None)
    )
    track_months(warehouse, stream).awaitTermination()
    write_landing_file(
        "2", ("2020-03-31", "2020-04-01"), ("2020-03-02", "2202-01-01"), (None, None)
    )
    crash_before_and_after_publish(
        warehouse, lambda failing_warehouse: track_months(failing_warehouse, stream)
    )
    track_months(warehouse, stream).awaitTermination()

    assert collect_sorted_rows(warehouse.read(MONTHLY_TABLE)) == [
        ("SUL", "2020-03", 3, 1),
        ("SUL", "2026-12", 1, 0),
    ]


def test_each_new_location_is_announced_once(spark, warehouse, landing, stream):
    existing_rows = [("SERRA|CENTRO", "METROPOLITANA"), ("ANCHIETA|CENTRO", "SUL")]
    locations_df = create_local_dataframe(
        spark, existing_rows, f"{LOCATION.natural_key} string, {REGION} string"
    )

    write_parquet_extract(landing / "1.parquet", EXAMPLE_ROWS[:4])
    crash_before_and_after_publish(
        warehouse,
        lambda failing_warehouse: announce_new_locations(
            failing_warehouse, stream, locations_df
        ),
    )
    write_parquet_extract(
        landing / "2.parquet", [{**EXAMPLE_ROWS[3], "src_order": 9}, EXAMPLE_ROWS[4]]
    )
    announce_new_locations(warehouse, stream, locations_df).awaitTermination()

    assert collect_sorted_rows(warehouse.read(ANNOUNCEMENTS_TABLE)) == [
        ("ANCHIETA|CENTRO", "METROPOLITANA", "new_region", 4),
        ("ANCHIETA|PRAIA", "METROPOLITANA", "new_place", 5),
    ]
