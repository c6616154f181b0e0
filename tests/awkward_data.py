"""Edge-case datasets for the query tests. All values, including the corrupted ones, are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from casemart.dataset import STORED_TABLES
from casemart.functions.text import WHITE_SPACE
from casemart.model import (
    AGE,
    AGE_TEXT,
    DATE_ROLES,
    DIMENSIONS,
    EXTRACT_SCHEMA,
    FACT_COUNT,
    FACT_KEY,
    FACT_TABLE,
    LOCATION,
    MEASURES,
    OPEN_END_DATE,
    SOURCE_ORDER,
    REGIONS_SCHEMA,
    SCHEMAS,
    TEST_RESULT_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN,
)
from tests.support import format_text_lines

_FILE_SCHEMAS = {
    "notifications": to_arrow_schema(EXTRACT_SCHEMA),
    "later_entries": to_arrow_schema(EXTRACT_SCHEMA),
    "health_regions": to_arrow_schema(REGIONS_SCHEMA),
    "csv_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line_bytes": pa.binary()}
    ),
    "csv_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "received_on": pa.date32(),
            "declared_rows": pa.int64(),
        }
    ),
    **{name: to_arrow_schema(SCHEMAS[table]) for table, name in STORED_TABLES.items()},
}

_MISSING_VALUES = [
    None,
    "",
    " \t",
    "\xa0",
    "Não Informado",
    "NÃO INFORMADO",
    "NA",
    " NA",
]
_VALID_DATES = [
    "2020-01-01",
    "2020-12-31",
    "2021-01-01",
    "2021-1-8",
    "2022-01-30",
    "2024-02-29",
    "2026-12-31",
]
_EDGE_CASE_DATES = [
    "2021/3/4",
    "04/03/2021",
    "25/12/2020",
    "\t2021-03-04 9:5:59\xa0",
    "2019-12-31",
    "2027-01-01",
    "1202-1-1",
]
_INVALID_DATES = [
    "2021-02-29",
    "2021-03-04 24:00:00",
    "2021-03-04T10:00:00",
    "13/13/2021",
    "21-03-04",
    "2021-03",
    "ontem",
]
_EDGE_CASE_NAMES = ["A|B", "A", "a/b=c", "Z", "😷"]
_LONG_ADDRESS = 'beco "azul"; km 4\\5 | ' * 120
_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        (role.column for role in DATE_ROLES),
        _VALID_DATES * 3 + _EDGE_CASE_DATES + _INVALID_DATES,
    ),
    **dict.fromkeys(TEST_RESULT_COLUMNS, ["Positivo", "negativo ", "Inconclusivo"]),
    AGE_TEXT: [
        "34 anos, 2 meses",
        "72ANOS",
        "3 meses e 40\xa0anos",
        "7 meses",
        "1 mês",
        "45",
        "99999999999 anos",
    ],
    "municipio": ["SERRA"] * 4
    + ["Serra", " serra", "ANCHIETA", "anchieta\t", "Vitória", *_EDGE_CASE_NAMES],
    "bairro": [
        "Centro",
        "CENTRO\x85",
        "Centr",
        "Cêntro",
        "B|C",
        "C",
        "\\",
        "\\|",
        "'",
        _LONG_ADDRESS,
        _LONG_ADDRESS + "x",
    ],
    "faixa_etaria": [
        "5 a 9 anos",
        "10 a 19 anos",
        "10 a 14 anos",
        "40 anos ou mais",
        "idoso",
        "1000 ou mais",
    ],
    "sexo": ["M", "F", "m", "f", "M ", "I"],
    "raca_cor": ["Parda", "parda", "Indígena"],
    "tipo_teste_rapido": ["Antígeno", "Anticorpo"],
    "classificacao": ["Confirmados", "confirmados", " Confirmados", "Descartados"],
    "evolucao": [
        "Cura",
        "cura ",
        "Óbito pelo COVID-19",
        "Obito pelo COVID-19",
        "Óbito por outras causas",
        "Transf. x",
    ],
}
_FLAG_VALUES = ["Não"] * 6 + ["Sim", "sim", " Sim", "Ignorado"]
_DATE_KEYS = [20200101, 20201231, 20210101, 20210108, 20210301, 20261231] * 2 + [
    -1,
    0,
    20191231,
    20210230,
    20270101,
]


def clean_value(value: str | None) -> str:
    return (value or "").strip(WHITE_SPACE).upper() or UNKNOWN


def build_natural_key(values) -> str:
    return "|".join(
        clean_value(value).replace("\\", "\\\\").replace("|", "\\|") for value in values
    )


def make_edge_case_notifications(count: int, seed: int = 0) -> list[dict]:
    """Generate unordered rows, including duplicates, with `src_order` values spanning the full int64 range."""
    rng = random.Random(seed)
    rows = [
        {
            name: rng.choice(
                _MISSING_VALUES
                if rng.random() < 0.1
                else _VALUES_BY_COLUMN.get(name, _FLAG_VALUES)
            )
            for name in TEXT_COLUMNS
        }
        for _ in range(count)
    ]
    lowercase_row = {name: value and value.lower() for name, value in rows[0].items()}
    rows += [rows[0], rows[0], lowercase_row, {}, {}, dict.fromkeys(TEXT_COLUMNS, "")]
    source_orders = [
        -(2**63),
        2**63 - 1,
        2**41,
        *rng.sample(range(-(10**6), 10**6), len(rows) - 3),
    ]
    return [
        {**row, SOURCE_ORDER: order}
        for row, order in zip(rows, source_orders, strict=True)
    ]


def _make_stored_tables(
    rng: random.Random, notifications: list[dict]
) -> dict[str, list[dict]]:
    """Build dimensions with no default rows, surrogate key gaps and invalid SCD2 history, and facts with orphan keys."""
    tables = {}
    for dimension in DIMENSIONS:
        members = sorted(
            {
                tuple(clean_value(row.get(name)) for name in dimension.attributes)
                for row in notifications[:70]
            }
        )
        rows = [
            {
                **dict(zip(dimension.attributes, member, strict=True)),
                dimension.natural_key: build_natural_key(member),
            }
            for member in members
        ]
        if dimension is LOCATION:
            rows = [
                {
                    **row,
                    "regional_saude": region,
                    "estado": "ES",
                    "data_inicio": rng.choice([date(2020, 1, 1), date(2021, 1, 1)]),
                    "data_fim": rng.choice(
                        [date(2020, 12, 31), date(2021, 1, 1), OPEN_END_DATE]
                    ),
                    "versao": rng.choice([1, 1, 2, 3]),
                    "flg_atual": rng.random() < 0.7,
                }
                for row in rows
                for region in rng.sample(
                    ["METROPOLITANA", "SUL", "OUTRAS REGIONAIS"],
                    rng.choice([1, 1, 2, 3]),
                )
            ]
        surrogate_keys = [-7, *rng.sample(range(len(rows) + 8), len(rows) - 1)]
        tables[dimension.table] = [
            {**row, dimension.key: key}
            for row, key in zip(rows, surrogate_keys, strict=True)
        ]
    tables[FACT_TABLE] = [
        {
            FACT_KEY: 2**33 + 3 * i,
            **{role.foreign_key: rng.choice(_DATE_KEYS) for role in DATE_ROLES},
            **{
                dim.foreign_key: rng.randrange(-2, len(tables[dim.table]) + 8)
                for dim in DIMENSIONS
            },
            AGE: rng.randrange(-1, 100),
            FACT_COUNT: 1,
            **{measure.column: rng.randrange(2) for measure in MEASURES},
        }
        for i in range(600)
    ]
    return {STORED_TABLES[table]: rows for table, rows in tables.items()}


def _make_delivered_lines(notifications: list[dict]) -> list[dict]:
    malformed_lines = ["", '"open', 'a;"closed"late;b', '"a""', 'in"side;""']
    malformed_lines += [";", " ", "a\rb;c\r", "x;" * 60, '"NA";Null;\xff']
    reordered_columns = ["Extra", *reversed(TEXT_COLUMNS), "sexo", "", "Extra"]
    header, *records = format_text_lines(notifications[:20])
    lines_by_file = {
        -3: [
            *format_text_lines(notifications[20:40], reordered_columns),
            *malformed_lines,
        ],
        2: [header.replace("Sexo", '"Sexo"'), *malformed_lines, *records, records[0]],
        10: [header.replace("Sexo", "sexo").replace("Febre", "Febre "), *records],
        11: [header],
        12: ['"' + header, records[0]],
        13: ["", header, records[0]],
        14: [None, header, records[0]],
        15: ["\xef\xbb\xbf" + header, *records],
        2**40: [header, None, None, records[1], None, records[2]],
    }
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "line_bytes": line.encode("latin-1", "replace"),
        }
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def _make_later_entries(notifications: list[dict]) -> list[dict]:
    """Generate resubmissions of existing cases with additional date formats, plus new cases."""
    dates = [
        "04.03.2021",
        "2021-03-04t9:0:0",
        "12/25/2020",
        "31.2.2021",
        "2021-03-04T24:00:00",
        "4.3.21",
    ]
    resubmitted_rows = [
        {**row, "data_cadastro": dates[i % len(dates)]}
        for i, row in enumerate(notifications[:30])
    ]
    return [
        {**row, SOURCE_ORDER: 7 * (50 - i)}
        for i, row in enumerate(
            resubmitted_rows + make_edge_case_notifications(40, seed=9)
        )
    ]


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in _FILE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_dataset(output_dir: Path) -> str:
    return _write_tables(output_dir, {})


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> str:
    notifications = make_edge_case_notifications(300, seed)
    for row, notification_date in zip(
        notifications[100:],
        ["2022-07-01", "2022-06-30", None, "1/7/2031"],
        strict=False,
    ):
        row.update(
            municipio="Linhares", bairro="Centro", data_notificacao=notification_date
        )
    for row, address in zip(
        notifications[110:],
        ["Rua A\nCentro", 'a, "b"\r\n, c', "km 4; casa 2"],
        strict=False,
    ):
        row.update(municipio="SERRA", bairro=address)
    regions = {"SERRA": "METROPOLITANA", "ANCHIETA": "SUL", "A|B": "NORTE"}
    declared_row_counts = {-3: 26, 2: 5, 10: 99, 11: None, 77: 0}
    return _write_tables(
        output_dir,
        {
            "notifications": notifications,
            "later_entries": _make_later_entries(notifications),
            "health_regions": [
                {"municipio": name, "regional_saude": region}
                for name, region in regions.items()
            ],
            "csv_lines": _make_delivered_lines(notifications),
            "csv_files": [
                {
                    "file_id": file_id,
                    "file_name": f"{file_id}.csv",
                    "received_on": date(2021, 1, 1),
                    "declared_rows": n,
                }
                for file_id, n in declared_row_counts.items()
            ],
            **_make_stored_tables(random.Random(seed), notifications),
        },
    )
