"""Small test corpora. All texts are synthetic, and the malformed ones are intentional."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "One",
    "  two   words\r\n",
    "12345 67.89 !!",
    "no\xa0break\u2003spaces \x1c are \x85 letters\x00 here",
    "ÉCOLE école Straße İstanbul 汉字 😷 \U0010ffff",
    "same line\nsame line\n\n \nsame line\nsame line \n",
    "<s> </s> <unk> <0x41> #*$%&|<>",
    "x" * 70_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def make_random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(2, 12))) for _ in range(n_words)
    ]


def make_documents_table(texts: Iterable[str | None], **columns: Iterable) -> pa.Table:
    """Build an Arrow table of documents with ids starting at 0. `columns` overrides default columns or adds new ones."""
    texts = list(texts)
    column_data = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    column_data |= columns
    schema_columns = {
        field.name: pa.array(
            column_data.pop(field.name, [None] * len(texts)), field.type
        )
        for field in DOCUMENTS_SCHEMA
    }
    return pa.table(
        schema_columns
        | {name: pa.array(values) for name, values in column_data.items()}
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, **columns))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names collide with intermediate and output columns, plus one with a dot in its name."""
    default_names = (
        "id",
        "row",
        "digest",
        "count",
        "label",
        "score",
        "hash",
        "size",
        "_0",
        "a.b",
    )
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in dict.fromkeys([*default_names, *extra_names])
        ),
    )


def read_sample_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
