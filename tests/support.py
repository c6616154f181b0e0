"""Helpers for building small test inputs and comparing results. All notifications here are synthetic."""

from collections import Counter
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from casemart.model import (
    AGE_TEXT,
    EXTRACT_SCHEMA,
    HEADER_NAMES,
    SOURCE_ORDER,
    TEXT_COLUMNS,
)

_EXAMPLE_COLUMNS = (
    "data_notificacao",
    "municipio",
    "bairro",
    "classificacao",
    "evolucao",
    "sexo",
    "faixa_etaria",
    AGE_TEXT,
    "ficou_internado",
)
_DIED = "Óbito pelo COVID-19"
_DIED_OTHERWISE = "Óbito por outras causas"

# Eight notifications whose expected results were calculated by hand.
EXAMPLE_ROWS = [
    {SOURCE_ORDER: order, **dict(zip(_EXAMPLE_COLUMNS, values, strict=True))}
    for order, *values in [
        (
            1,
            "2020-06-15",
            "SERRA",
            "Centro",
            "Confirmados",
            "Cura",
            "F",
            "20 a 29 anos",
            "25 anos, 3 meses",
            "Não",
        ),
        (
            2,
            "2020-06-20",
            " serra ",
            "CENTRO ",
            "confirmados",
            _DIED,
            "M",
            "60 a 69 anos",
            "65ANOS",
            "Sim",
        ),
        (
            3,
            "2020-12-31",
            "ANCHIETA",
            "Centro",
            "Confirmados",
            "Cura",
            "M",
            "5 a 9 anos",
            "7 anos",
            "Não",
        ),
        (
            4,
            "2021-01-01",
            "ANCHIETA",
            "Centro",
            "Confirmados",
            _DIED,
            "F",
            "10 a 19 anos",
            "18 anos",
            "Sim",
        ),
        (5, None, "ANCHIETA", "Praia", "Suspeito", None, None, None, None, None),
        (
            6,
            "2019-12-31",
            "LINHARES",
            "Centro",
            "Descartados",
            _DIED_OTHERWISE,
            "F",
            "0 a 4 anos",
            "7 meses",
            "-",
        ),
        (
            7,
            "2021-02-30",
            "IBATIBA",
            None,
            "Descartados",
            _DIED,
            "I",
            "0 a 4 anos",
            "1 mês",
            "Sim",
        ),
        (8, "2021-01-15", None, None, "Confirmados", _DIED, "m", None, "45", "Não"),
    ]
]


def build_extract_table(rows: Iterable[dict]) -> pa.Table:
    """Build an extract as an Arrow table. Missing columns are null, and `src_order` defaults to the 1-based row number."""
    numbered_rows = [
        {SOURCE_ORDER: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(EXTRACT_SCHEMA))


def create_extract_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(build_extract_table(rows))


def write_parquet_extract(path: Path, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_extract_table(rows), path)
    return str(path)


def format_text_lines(rows: Iterable[dict], columns=TEXT_COLUMNS) -> list[str]:
    """Format the header and rows of a semicolon-delimited source file. Non-required columns keep their names."""

    def format_field(value: str | None) -> str:
        needs_quotes = value and any(char in value for char in ';"\n')
        return '"{}"'.format(value.replace('"', '""')) if needs_quotes else value or ""

    header = ";".join(HEADER_NAMES.get(column, column) for column in columns)
    return [
        header,
        *(
            ";".join(format_field(row.get(column)) for column in columns)
            for row in rows
        ),
    ]


def write_text(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode("latin-1"))
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [value for _, value in collect_sorted_rows(df, order_by, name)]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the query, ignoring row order."""

    def normalize_value(value):
        return (
            tuple(value)
            if isinstance(value, list)
            else f"{value:.9g}" if isinstance(value, float) else value
        )

    def to_row_counts(table: pa.Table) -> Counter:
        return Counter(
            tuple(map(normalize_value, row.values())) for row in table.to_pylist()
        )

    actual = result_df.toArrow()
    expected = connect_duckdb(folder).sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    extra = to_row_counts(actual) - to_row_counts(expected)
    missing = to_row_counts(expected) - to_row_counts(actual)
    assert (
        not extra and not missing
    ), f"{folder}: surplus {extra.most_common(3)}, lacking {missing.most_common(3)}"


def group_by_label(
    labelled_items: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Group (item, label) pairs into one set of items per label."""
    groups = {}
    for item, label in labelled_items:
        groups.setdefault(label, set()).add(item)
    return set(map(frozenset, groups.values()))


def brute_force_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
