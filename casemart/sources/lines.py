"""Line-level text parsing: read lines as `line_bytes`, merge multiline records and split them into fields."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count_if,
    decode,
    endswith,
    explode,
    floor,
    lead,
    least,
    length,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from casemart.errors import MalformedExtractError
from casemart.model import SOURCE_ORDER
from casemart.operators.lookup import Lookup, join_lookups
from casemart.operators.marks import add_cumulative_marker_count
from casemart.sources.file_order import number_in_file_order
from casemart.sources.text_format import BYTE_ORDER_MARK, ENCODING, QUOTE, SEPARATOR
from casemart.storage.scratch import COMPACT_CODEC, Scratch

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Each task tracks quote state in blocks of this many lines. A single record must not span an entire block.
BLOCK_LINES = 1 << 15

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_OPEN_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^;]*+)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN};)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"


def number_lines(
    scan: DataFrame, scratch: Scratch, multiline: bool = False
) -> DataFrame:
    """Return `file_id`, `line_no`, `src_order` and `line_bytes` for a text scan prepared by `add_source_metadata`.

    Lines may end in LF or CRLF. With `multiline`, line breaks in quoted fields are preserved and do not end the record.
    Spark strips the byte order mark (BOM), so it is restored when the file's unread bytes match its length.
    """
    raw_lines = scan.withColumn("line_bytes", col("value").cast("binary")).drop("value")
    content = col("line_bytes")
    lines = number_in_file_order(
        raw_lines, scratch, row_bytes=octet_length(content) + 1
    )
    # The last line may have no trailing line feed.
    had_bom = col("unread_bytes").isin(len(BYTE_ORDER_MARK), len(BYTE_ORDER_MARK) - 1)
    restored_content = when(had_bom, concat(lit(BYTE_ORDER_MARK), content)).otherwise(
        content
    )
    lines = lines.select(
        "file_id", "line_no", SOURCE_ORDER, restored_content.alias("line_bytes")
    )
    if multiline and not lines.filter(_ends_in_quotes()).isEmpty():
        lines = _merge_multiline_records(lines, scratch)
    return lines.withColumn("line_bytes", strip_carriage_return(content))


def strip_carriage_return(content: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return content.substr(
        lit(1), octet_length(content) - endswith(content, lit(b"\r")).cast("int")
    )


def line_text() -> Column:
    return decode("line_bytes", ENCODING)


def has_parsable_fields() -> Column:
    """Return whether a line is non-empty and has valid quoting."""
    return when(_has_quote(), line_text().rlike(_WELL_FORMED_LINE_PATTERN)).otherwise(
        octet_length("line_bytes") > 0
    )


def split_fields() -> Column:
    """Split a well-formed line into fields and unquote them."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith(QUOTE), replace(inner, lit(QUOTE * 2), lit(QUOTE))
        ).otherwise(field)

    return when(_has_quote(), transform(_split_raw_fields(), unquote)).otherwise(
        split(line_text(), SEPARATOR)
    )


def count_fields() -> Column:
    """Return a line's field count, or null if it is empty or has invalid quoting. Lines without quotes skip decoding."""
    content = col("line_bytes").cast("string")
    n_separators = octet_length(content) - octet_length(
        replace(content, lit(SEPARATOR))
    )
    return when(
        has_parsable_fields(),
        when(_has_quote(), size(_split_raw_fields())).otherwise(n_separators + 1),
    )


def _has_quote() -> Column:
    """Return whether a line contains a quote. Most do not, and can skip regex matching."""
    return contains("line_bytes", lit(QUOTE.encode(ENCODING)))


def _split_raw_fields() -> Column:
    """Split a well-formed line into fields without unquoting them."""
    return regexp_extract_all(
        concat(line_text(), lit(SEPARATOR)), lit(f"({_FIELD_PATTERN}){SEPARATOR}")
    )


def _ends_in_quotes() -> Column:
    """Return whether a line ends inside a quoted field, assuming it starts a record."""
    return _has_quote() & line_text().rlike(_ENDS_IN_QUOTES_PATTERN)


def _merge_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge lines into one row per record, keeping the first `line_no` and renumbering `src_order` by record.

    Only lines that may belong to a multiline record are grouped; the rest are just renumbered.
    """
    n_lines = lines.count()
    lines_with_counts = add_cumulative_marker_count(
        lines,
        SOURCE_ORDER,
        _find_continuation_lines(lines, n_lines, scratch),
        n_lines,
        scratch,
    )
    renumbered_lines = lines_with_counts.withColumn(
        SOURCE_ORDER, col(SOURCE_ORDER) - col("n_marks")
    )
    parts = sort_array(
        collect_list(struct("line_no", col("line_bytes").cast("string").alias("part")))
    )
    merged_records = (
        renumbered_lines.filter("is_near_mark")
        .groupBy("file_id", SOURCE_ORDER)
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(parts["part"], "\n").cast("binary").alias("line_bytes"),
        )
    )
    return (
        renumbered_lines.filter(~col("is_near_mark"))
        .select(*lines.columns)
        .unionByName(scratch.materialize(merged_records, COMPACT_CODEC))
    )


def _find_continuation_lines(
    lines: DataFrame, n_lines: int, scratch: Scratch
) -> DataFrame:
    """Return the `src_order` of each line that starts inside a quoted field.

    Quote state depends on all preceding lines, so each block is evaluated for both initial states, and a pass over one
    row per block resolves which applies. Only quotes and headers change the state, so other lines are skipped unless
    they are at a block boundary. Files remain split across tasks.
    """
    is_header = col("line_no") == 1
    source_order = col(SOURCE_ORDER)
    stays_in_quotes = ~_has_quote() | concat(lit(QUOTE), line_text()).rlike(
        _ENDS_IN_QUOTES_PATTERN
    )
    transitions = array(
        _ends_in_quotes(), when(is_header, _ends_in_quotes()).otherwise(stays_in_quotes)
    )
    tracked_lines = lines.filter(
        _has_quote() | is_header | (source_order % BLOCK_LINES).isin(0, BLOCK_LINES - 1)
    )
    line_transitions = tracked_lines.withColumns(
        {"block": floor(source_order / BLOCK_LINES), "leaves_open": transitions}
    )
    block_window = Window.partitionBy("block").orderBy(SOURCE_ORDER)
    segment_end = (
        least(
            lead(SOURCE_ORDER).over(block_window),
            (col("block") + 1) * BLOCK_LINES,
            lit(n_lines + 1),
        )
        - 1
    )
    line_states = scratch.materialize(
        _propagate_quote_state(
            line_transitions.drop("line_bytes"), block_window
        ).withColumn("until", segment_end)
    )

    end_states = array(
        *(
            col("leaves_open")[col("is_open")[initial_state].cast("int")]
            for initial_state in (0, 1)
        )
    )
    block_transitions = line_states.groupBy("block").agg(
        max_by(end_states, SOURCE_ORDER).alias("leaves_open")
    )
    block_states = _propagate_quote_state(
        block_transitions, Window.orderBy("block")
    ).select("block", col("is_open")[0].cast("int"))
    resolved_lines = join_lookups(
        line_states,
        Lookup(scratch.materialize(block_states.toDF("block", "case")), ["block"]),
        row_id=SOURCE_ORDER,
    )
    range_start = when(
        col("is_open")[col("case")] & ~is_header, source_order
    ).otherwise(source_order + 1)
    range_end = when(end_states[col("case")], col("until")).otherwise(source_order)

    continuation_counts = resolved_lines.groupBy("block", "file_id").agg(
        F.sum(range_end - range_start + 1).alias("n"), F.min("line_no").alias("line")
    )
    if (
        unclosed_block := continuation_counts.filter(col("n") == BLOCK_LINES)
        .orderBy("block")
        .first()
    ):
        raise MalformedExtractError(
            f"A quote that opens before line {unclosed_block.line} of {unclosed_block.file_id} "
            f"is not closed within {BLOCK_LINES} lines."
        )
    return resolved_lines.select(
        explode(when(range_start <= range_end, sequence(range_start, range_end))).alias(
            SOURCE_ORDER
        )
    )


def _propagate_quote_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `is_open`: whether each row starts inside quotes, indexed by the initial state (0 = outside, 1 = inside).

    `leaves_open` holds whether a row ends inside quotes, for the same two start states. If both entries match, the row
    resets the state; otherwise it keeps or toggles it. The state is thus the parity of the toggles since the last reset.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    open_from_outside = col("leaves_open")[0]
    open_from_inside = col("leaves_open")[1]
    toggle_count = col("flips")
    rows_with_counts = rows.withColumn(
        "flips", count_if(open_from_outside).over(preceding_window)
    )
    count_at_reset = F.max(
        when(open_from_outside == open_from_inside, toggle_count)
    ).over(preceding_window)
    is_open = array(
        *(
            (toggle_count - coalesce(count_at_reset, lit(-initial_state))) % 2 == 1
            for initial_state in (0, 1)
        )
    )
    return rows_with_counts.withColumn("is_open", is_open).drop("flips")
