"""Tests that every built-in query with an exact result matches its DuckDB reference SQL."""

from functools import partial

import pytest

from casemart.catalog import PACKAGES, discover_queries
from casemart.operators.concurrency import run_concurrently
from casemart.portable_sql import load_statements
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
STATEMENTS = {
    name: sql for package in PACKAGES for name, sql in load_statements(package).items()
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folders, name):
    def check_query(folder: str) -> None:
        result_df = QUERIES[name](spark, folder)
        assert_matches_sql(result_df, STATEMENTS[name], folder)
        plan = get_physical_plan(result_df)
        assert not any(
            operator in plan
            for operator in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "EvalPython",
            )
        )

    run_concurrently(
        spark, *(partial(check_query, folder) for folder in folders.values())
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "names",
    [list(STATEMENTS)[i : i + 4] for i in range(0, len(STATEMENTS), 4)],
    ids="+".join,
)
def test_queries_match_reference_sql_without_broadcast(spark, folders, names):
    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folders["awkward"]),
            STATEMENTS[name],
            folders["awkward"],
        )

    run_concurrently(spark, *(partial(check_query, name) for name in names))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_reference_sql_run_on_empty_tables(spark, folders, name):
    expected_row_counts = {"approx_dimension_sizes": 5, "late_report_nowcast": 28}
    assert QUERIES[name](spark, folders["empty"]).count() == expected_row_counts.get(
        name, 0
    )
