"""Readers for the raw extract: one uncleaned row per notification, stored as Parquet or as text with a single schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, contains, lit, octet_length

from casemart.errors import MalformedExtractError, MissingInputError
from casemart.functions.text import quote_identifier
from casemart.model import HEADER_NAMES, SOURCE_ORDER, TEXT_COLUMNS
from casemart.sources.deliveries import Deliveries, raise_on_malformed_lines
from casemart.sources.file_order import number_in_file_order, add_source_metadata
from casemart.sources.lines import TEXT_OPTIONS, count_fields, strip_carriage_return
from casemart.sources.text_format import (
    BYTE_ORDER_MARK,
    ENCODING,
    QUOTE,
    SEPARATOR,
    null_if_token_sql,
)
from casemart.storage.filesystem import StoragePath
from casemart.storage.scratch import Scratch

_HEADER_TO_COLUMN = {name: column for column, name in HEADER_NAMES.items()}


def is_text_extract(spark: SparkSession, path: str) -> bool:
    """Return whether the first file contains text rather than Parquet. Raise if it has a UTF-8 byte order mark."""
    source = StoragePath(spark, path)
    first_file = source.first_data_file()
    if first_file is None:
        raise MissingInputError(f"No extract found at {source}.")
    if first_file.starts_with(BYTE_ORDER_MARK):
        raise MalformedExtractError(
            f"{first_file} starts with a UTF-8 byte order mark, but an extract must be Latin-1."
        )
    return not first_file.is_parquet_file()


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of the extract at `path`, using warehouse names for the required ones.

    Text files must share one header; otherwise use `Deliveries`. Line breaks in quoted fields are preserved.
    A record with invalid quoting or too many fields raises a `MalformedExtractError` that identifies it.
    """
    source = StoragePath(spark, path)
    if not is_text_extract(spark, path):
        return _require_columns(spark.read.parquet(path), TEXT_COLUMNS, source)

    csv_df = spark.read.csv(
        path,
        header=True,
        sep=SEPARATOR,
        encoding=ENCODING,
        escape=QUOTE,
        enforceSchema=False,
    )
    header = _require_columns(csv_df, HEADER_NAMES.values(), source).columns
    column_to_header = {_HEADER_TO_COLUMN.get(name, name): name for name in header}
    if _has_only_well_formed_lines(spark, path, len(header)):
        return csv_df.selectExpr(
            *(
                f"{null_if_token_sql(quote_identifier(name))} AS {quote_identifier(column)}"
                for column, name in column_to_header.items()
            )
        )
    deliveries = Deliveries.read(spark, path, multiline=True)
    raise_on_malformed_lines(deliveries.faulty_lines())
    deliveries.require_accepted()
    return deliveries.records(column_to_header).drop("file_id", "line_no")


def read_ordered_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract's required columns and `src_order`, which is derived from file order if absent."""
    extract = read_extract(spark, path)
    if SOURCE_ORDER not in extract.columns:
        extract = number_in_file_order(
            add_source_metadata(extract.select(*TEXT_COLUMNS)), Scratch(spark)
        )
    return extract.select(SOURCE_ORDER, *TEXT_COLUMNS)


def _has_only_well_formed_lines(spark: SparkSession, path: str, n_columns: int) -> bool:
    """Return whether every non-empty line is one well-formed record, so Spark's faster CSV reader is safe to use."""
    content = strip_carriage_return(col("value").cast("binary")).alias("line_bytes")
    lines = (
        spark.read.options(**TEXT_OPTIONS)
        .text(path)
        .select(content)
        .filter(octet_length("line_bytes") > 0)
    )
    is_well_formed = (count_fields() <= n_columns) & ~contains("line_bytes", lit(b"\r"))
    return lines.filter(~is_well_formed.eqNullSafe(True)).count() == 0


def _require_columns(
    extract: DataFrame, required: Iterable[str], source: StoragePath
) -> DataFrame:
    missing = sorted(set(required) - set(extract.columns))
    if missing:
        raise MissingInputError(
            f"The extract at {source} lacks the columns {', '.join(missing)}."
        )
    return extract
