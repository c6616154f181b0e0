"""Tests for reading text files from disk. All content, including malformed lines, is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import col

from casemart import Deliveries, read_extract, read_ordered_extract
from casemart.errors import MalformedExtractError, MissingInputError
from casemart.model import SOURCE_ORDER, TEXT_COLUMNS
from casemart.sources import lines
from tests.support import (
    EXAMPLE_ROWS,
    column,
    format_text_lines,
    collect_sorted_rows,
    write_parquet_extract,
    write_text,
)

EDGE_CASE_VALUES = [
    'a;"b"',
    'in"side',
    "back\\slash\\",
    "São José\xa0",
    " NA",
    "Null",
    "\x85",
    "NA",
    "n/a",
    "",
]
EXPECTED_PARSED_VALUES = [*EDGE_CASE_VALUES[:-3], None, None, None]


def file_name():
    return col("_metadata.file_name")


def places(neighbourhoods) -> list[dict]:
    return [{"municipio": "SERRA", "bairro": name} for name in neighbourhoods]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_text(tmp_path / "a.csv", format_text_lines(places(EDGE_CASE_VALUES)))
    write_text(
        tmp_path / "later" / "b c.csv",
        format_text_lines(places(["x"]), ["Extra", *reversed(TEXT_COLUMNS)]),
        "\r\n",
    )
    (tmp_path / "z.csv.gz").write_bytes(
        gzip.compress("\n".join(format_text_lines(places(["zé"]))).encode("latin-1"))
    )

    records_df = Deliveries.read(spark, str(tmp_path)).records()

    assert column(records_df, "bairro", SOURCE_ORDER) == [
        *EXPECTED_PARSED_VALUES,
        "x",
        "zé",
    ]
    assert set(
        collect_sorted_rows(
            records_df, "municipio", "data_notificacao", "viagem_internacional"
        )
    ) == {("SERRA", None, None)}


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    configure("spark.sql.files.openCostInBytes", 0)
    line_counts = {"a.csv": 700, "b.csv": 3, "c.csv": 300}
    for name, n_lines in line_counts.items():
        write_text(
            tmp_path / name,
            format_text_lines(
                places(str(line_no) for line_no in range(2, n_lines + 1))
            ),
        )

    records_df = Deliveries.read(spark, str(tmp_path), file_name()).records()

    expected = [
        (name, line_no, str(line_no))
        for name, n_lines in line_counts.items()
        for line_no in range(2, n_lines + 1)
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            records_df, SOURCE_ORDER, "file_id", "line_no", "bairro"
        )
    ] == expected


def test_rejected_files_and_malformed_lines_are_reported(spark, tmp_path):
    header, record = format_text_lines(places(["x"]))
    write_text(
        tmp_path / "good.csv",
        [header, "", '"não fecha', "2021-01-01;x", record + ";more", record],
    )
    write_text(
        tmp_path / "bad.csv",
        [header.replace("Sexo", "SEXO").replace("Bairro", "B"), record],
    )

    deliveries = Deliveries.read(spark, str(tmp_path), file_name())

    assert collect_sorted_rows(deliveries.refused_files()) == [
        ("bad.csv", "Bairro,Sexo")
    ]
    assert collect_sorted_rows(
        deliveries.faulty_lines(), "line_no", "fault", "n_fields", "line_bytes"
    ) == [
        (2, "empty", None, b""),
        (3, "broken", None, b'"n\xe3o fecha'),
        (4, "short", 2, b"2021-01-01;x"),
        (5, "long", 42, f"{record};more".encode()),
    ]
    assert collect_sorted_rows(deliveries.records(), "line_no") == [(4,), (5,), (6,)]


def test_large_quoted_field_is_not_truncated(spark, tmp_path):
    address = 'x";' * 200_000
    write_text(tmp_path / "a.csv", format_text_lines(places([address])))
    assert collect_sorted_rows(
        Deliveries.read(spark, str(tmp_path)).records(), "bairro"
    ) == [(address,)]


def test_text_extract_matches_equivalent_parquet_extract(spark, tmp_path):
    rows = [*EXAMPLE_ROWS, *places(EDGE_CASE_VALUES)]
    text_path = write_text(
        tmp_path / "extract.txt",
        format_text_lines(rows, ["Cod. Unidade", *reversed(TEXT_COLUMNS)]),
    )
    parquet_path = write_parquet_extract(
        tmp_path / "table" / "part-0", [*EXAMPLE_ROWS, *places(EXPECTED_PARSED_VALUES)]
    )

    assert read_extract(spark, text_path).columns == [
        "Cod. Unidade",
        *reversed(TEXT_COLUMNS),
    ]
    assert collect_sorted_rows(
        read_ordered_extract(spark, text_path)
    ) == collect_sorted_rows(read_ordered_extract(spark, parquet_path))
    assert read_extract(spark, str(tmp_path / "table")).count() == len(rows)


def test_text_extract_supports_quoted_newlines(spark, tmp_path):
    path = write_text(
        tmp_path / "extract.csv", format_text_lines(places(["duas\nlinhás", "uma"]))
    )
    assert column(read_ordered_extract(spark, path), "bairro", SOURCE_ORDER) == [
        "duas\nlinhás",
        "uma",
    ]


def test_multiline_parsing_across_partitions_matches_csv_reader(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    monkeypatch.setattr(lines, "BLOCK_LINES", 16)
    rng = random.Random(1)
    neighbourhoods = [
        "".join(rng.choices(['"', ";", "\n", "\r\n", "é"], k=rng.randrange(1, 9)))
        for _ in range(300)
    ]
    content = "\r\n".join(format_text_lines(places(neighbourhoods)))
    assert [
        row["Bairro"]
        for row in csv.DictReader(io.StringIO(content, newline=""), delimiter=";")
    ] == neighbourhoods
    write_text(tmp_path / "a.csv", [content, '"never closed', "still open"], "\r\n")
    write_text(tmp_path / "b.csv", format_text_lines(places(["next file"])))

    deliveries = Deliveries.read(spark, str(tmp_path), multiline=True)

    assert column(deliveries.records(), "bairro", SOURCE_ORDER) == [
        *neighbourhoods,
        "next file",
    ]
    assert collect_sorted_rows(
        deliveries.faulty_lines(), "line_no", "fault", "line_text"
    ) == [(content.count("\n") + 2, "broken", '"never closed\r\nstill open')]


def test_unclosed_quote_spanning_entire_block_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_LINES", 16)
    header, *records = format_text_lines(places(["x"] * 50))
    with pytest.raises(MalformedExtractError, match="is not closed within 16 lines"):
        read_extract(spark, write_text(tmp_path / "a.csv", [header, '"open', *records]))


def test_too_many_fields_error_includes_file_and_line_number(spark, tmp_path):
    header, record = format_text_lines(places(["x"]))
    with pytest.raises(
        MalformedExtractError, match="line 3 of .*a.csv has more fields"
    ):
        read_extract(
            spark, write_text(tmp_path / "a.csv", [header, record, f"{record};more"])
        )


def test_file_with_byte_order_mark_is_rejected(spark, tmp_path):
    content = "\n".join(format_text_lines(EXAMPLE_ROWS))
    (tmp_path / "a").write_bytes(content.encode("utf-8-sig"))
    (tmp_path / "b").write_bytes(f"{content}\r\n".encode("utf-8-sig"))
    (tmp_path / "c").write_bytes(content.encode("latin-1"))

    deliveries = Deliveries.read(spark, str(tmp_path), file_name())

    assert collect_sorted_rows(deliveries.refused_files()) == [
        ("a", "DataNotificacao"),
        ("b", "DataNotificacao"),
    ]
    assert set(collect_sorted_rows(deliveries.records(), "file_id")) == {("c",)}
    with pytest.raises(MalformedExtractError, match="byte order mark"):
        read_extract(spark, str(tmp_path / "a"))


def test_compressed_extract_with_byte_order_mark_is_rejected(spark, tmp_path):
    content = "\n".join(format_text_lines(EXAMPLE_ROWS))
    (tmp_path / "marked.gz").write_bytes(gzip.compress(content.encode("utf-8-sig")))
    (tmp_path / "plain.gz").write_bytes(gzip.compress(content.encode("latin-1")))

    assert read_extract(spark, str(tmp_path / "plain.gz")).count() == len(EXAMPLE_ROWS)
    with pytest.raises(MalformedExtractError, match="byte order mark"):
        read_extract(spark, str(tmp_path / "marked.gz"))


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No extract found at .*nothing"):
        read_extract(spark, str(tmp_path / "nothing"))
    with pytest.raises(MissingInputError, match="No folder of delivered files found"):
        Deliveries.read(spark, str(tmp_path / "nothing"))
    with pytest.raises(MissingInputError, match="lacks the columns DataNotificacao"):
        read_extract(
            spark,
            write_text(
                tmp_path / "narrow.csv", format_text_lines([], TEXT_COLUMNS[1:])
            ),
        )
