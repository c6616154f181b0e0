"""Strict line-by-line parsing of delivered text files, each with its own header.

Spark's CSV reader applies one header to every file, silently repairs bad quoting and does not number lines.
Column order varies by sender and errors must be reported back to them, so this module parses lines
with built-in functions instead.
"""

from collections.abc import Mapping
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from casemart.errors import MalformedExtractError, MissingInputError
from casemart.functions.codegen import isolate_codegen
from casemart.functions.text import quote_identifier
from casemart.model import HEADER_NAMES
from casemart.operators.lookup import Lookup, join_lookups
from casemart.operators.reshape import sum_by
from casemart.sources.file_order import add_source_metadata
from casemart.sources.lines import (
    TEXT_OPTIONS,
    count_fields,
    has_parsable_fields,
    line_text,
    number_lines,
    split_fields,
)
from casemart.sources.text_format import null_if_token_sql
from casemart.storage.filesystem import StoragePath
from casemart.storage.scratch import Scratch

# Errors that make it impossible to map a line's values to columns.
MALFORMED_LINE_MESSAGES = {
    "broken": "has a quote that is not closed properly",
    "long": "has more fields than its header",
}


class Deliveries:
    """Delivered files as a table of lines: `file_id`, `line_no` (1 is the header) and Latin-1 `line_bytes`."""

    def __init__(self, lines: DataFrame, header_lines: DataFrame | None = None):
        """If provided, `header_lines` must hold line 1 of every file. It avoids scanning all lines for headers."""
        self.lines = lines
        self._first_lines = (
            lines.filter(col("line_no") == 1) if header_lines is None else header_lines
        )
        self._files = (
            lines.select("file_id").distinct()
            if header_lines is None
            else header_lines.select("file_id")
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        file_id: Column | None = None,
        scratch: Scratch | None = None,
        multiline: bool = False,
    ) -> "Deliveries":
        """Read all files under `folder`, ordered by `file_id` if given and by path otherwise.

        Each line is one record, unless `multiline` is set to allow line breaks in quoted fields.
        """
        StoragePath(spark, folder).require("folder of delivered files")
        scan = add_source_metadata(
            spark.read.options(**TEXT_OPTIONS).text(folder), file_id
        )
        return cls.from_scan(scan, scratch or Scratch(spark), multiline)

    @classmethod
    def from_scan(
        cls, scan: DataFrame, scratch: Scratch, multiline: bool = False
    ) -> "Deliveries":
        """Create an instance from a text scan that has the columns from `add_source_metadata`."""
        lines = number_lines(scan, scratch, multiline)
        return cls(lines, scratch.materialize(lines.filter(col("line_no") == 1)))

    def records(self, names: Mapping[str, str] = HEADER_NAMES) -> DataFrame:
        """Parse the records of every accepted file, resolving each column in `names` by its header name.

        Null tokens and missing trailing fields become null. Values are not trimmed or cast.
        """
        layouts = self._layouts(names).dropna(subset="indexes").drop("header_fields")
        lines_with_layout = join_lookups(
            self._body.filter(has_parsable_fields()),
            Lookup(layouts, ["file_id"]),
            row_id="line_no",
        )
        return _select_fields(
            lines_with_layout.withColumn("fields", split_fields()),
            names,
            *self._locators,
        )

    def judged_lines(self) -> DataFrame:
        """Parse every non-header line once, for both loading and validation.

        Rows where `is_record` is true have the columns of `records`. `fault` is the line's `faulty_lines` row, or null.
        """
        lines_with_layout = join_lookups(
            self._body,
            Lookup(self._layouts(HEADER_NAMES), ["file_id"], "left"),
            row_id="line_no",
        )
        parsed_lines = lines_with_layout.fillna(0, "header_fields").withColumn(
            "fields", when(has_parsable_fields(), split_fields())
        )
        is_record = (col("fields").isNotNull() & col("indexes").isNotNull()).alias(
            "is_record"
        )
        fault = isolate_codegen(
            when(
                _has_field_count_mismatch(), struct(*self._locators, *_error_columns())
            )
        ).alias("fault")
        lines_with_counts = parsed_lines.withColumn("n_fields", array_size("fields"))
        return _select_fields(
            lines_with_counts, HEADER_NAMES, *self._locators, is_record, fault
        )

    def check_headers(self) -> DataFrame:
        """Validate each file's header, reporting missing columns, extra columns and whether the file is accepted."""
        names = coalesce("names", array().cast("array<string>"))
        required = _name_array(*HEADER_NAMES.values())
        missing = array_except(required, names)
        return self._files.join(self._headers, "file_id", "left").select(
            "file_id",
            size(names).alias("n_columns"),
            array_join(sort_array(missing), ",").alias("missing_columns"),
            array_join(sort_array(array_except(names, required)), ",").alias(
                "extra_columns"
            ),
            (size(missing) == 0).alias("accepted"),
        )

    def refused_files(self) -> DataFrame:
        """Return the files rejected by header validation, with their missing columns."""
        return (
            self.check_headers()
            .filter(~col("accepted"))
            .select("file_id", "missing_columns")
        )

    def require_accepted(self) -> None:
        """Raise `MissingInputError` identifying a rejected file, if there is one."""
        if rejected_file := self.refused_files().first():
            raise MissingInputError(
                f"The extract at {rejected_file.file_id} lacks the columns {rejected_file.missing_columns}."
            )

    def faulty_lines(self) -> DataFrame:
        """Return lines that are `empty`, `broken` (invalid quoting), or `short` or `long` relative to their header."""
        header_field_counts = self._headers.select(
            "file_id", size("names").alias("header_fields")
        )
        lines_with_counts = self._body.withColumn("n_fields", count_fields())
        joined_df = join_lookups(
            lines_with_counts,
            Lookup(header_field_counts, ["file_id"], "left"),
            row_id="line_no",
        ).fillna(0, "header_fields")
        return joined_df.filter(_has_field_count_mismatch()).select(
            *self._locators, *_error_columns()
        )

    def check_declared_rows(self, manifest: DataFrame) -> DataFrame:
        """Reconcile each file's `declared_rows` in the senders' manifest with its actual record count."""
        counts = sum_by(
            self._body, ["file_id"], {"records": has_parsable_fields(), "n": lit(1)}
        )
        record_count = col("records")
        declared_count = col("declared_rows")
        status = (
            when(declared_count.isNull(), "undeclared")
            .when(record_count < declared_count, "fewer")
            .when(record_count > declared_count, "more")
            .otherwise("ok")
        )
        return (
            manifest.join(counts, "file_id", "left")
            .fillna(0, ["records", "n"])
            .select(
                "file_id",
                "file_name",
                declared_count,
                record_count,
                (col("n") - record_count).alias("skipped_lines"),
                status.alias("status"),
            )
        )

    @property
    def _body(self) -> DataFrame:
        return self.lines.filter(col("line_no") > 1)

    @property
    def _locators(self) -> list[str]:
        return [column for column in self.lines.columns if column != "line_bytes"]

    @cached_property
    def _headers(self) -> DataFrame:
        """The column names in each parsable header."""
        return self._first_lines.filter(has_parsable_fields()).select(
            "file_id", split_fields().alias("names")
        )

    def _layouts(self, names: Mapping[str, str]) -> DataFrame:
        """Return each header's field count and, if it has all required columns, the index of each of `names`."""
        requested, required = (
            _name_array(*columns.values()) for columns in (names, HEADER_NAMES)
        )
        indexes = transform(
            requested, lambda name: (array_position("names", name) - 1).cast("int")
        )
        valid_indexes = when(size(array_except(required, "names")) == 0, indexes)
        return self._headers.select(
            "file_id",
            size("names").alias("header_fields"),
            valid_indexes.alias("indexes"),
        )


def raise_on_malformed_lines(faulty_lines: DataFrame) -> None:
    """Raise `MalformedExtractError` for the first line with invalid quoting or too many fields, if any."""
    malformed_lines = faulty_lines.filter(
        col("fault").isin(*MALFORMED_LINE_MESSAGES)
    ).orderBy("file_id", "line_no")
    if line := malformed_lines.select(
        "file_id", "line_no", "fault", substring("line_text", 1, 60).alias("start")
    ).first():
        raise MalformedExtractError(
            f"The record at line {line.line_no} of {line.file_id} {MALFORMED_LINE_MESSAGES[line.fault]}: {line.start!r}. "
            "`load --quarantine` sets such records aside."
        )


@cache
def _name_array(*names: str) -> Column:
    return lit(list(names))


def _select_fields(
    lines: DataFrame, names: Mapping[str, str], *passthrough_columns: Column | str
) -> DataFrame:
    """Select `passthrough_columns` plus one column per entry in `names`, using each line's `fields` and `indexes`."""
    values = expr(f"transform(indexes, i -> {null_if_token_sql('get(fields, i)')})")
    field_exprs = (
        f"get(picked, {i}) AS {quote_identifier(column)}"
        for i, column in enumerate(names)
    )
    return lines.select(*passthrough_columns, values.alias("picked")).selectExpr(
        "* EXCEPT (picked)", *field_exprs
    )


def _has_field_count_mismatch() -> Column:
    return ~col("n_fields").eqNullSafe(col("header_fields"))


def _error_columns() -> list[Column | str]:
    fault = (
        when(octet_length("line_bytes") == 0, "empty")
        .when(col("n_fields").isNull(), "broken")
        .when(col("n_fields") < col("header_fields"), "short")
        .when(col("n_fields") > col("header_fields"), "long")
    )
    return [
        fault.alias("fault"),
        "n_fields",
        "header_fields",
        line_text().alias("line_text"),
        "line_bytes",
    ]
