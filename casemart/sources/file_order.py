"""Row numbering in source file order that keeps large files split across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from casemart.model import SOURCE_ORDER
from casemart.operators.lookup import Lookup, join_lookups
from casemart.operators.sizing import rebalance_small_input
from casemart.storage.scratch import COMPACT_CODEC, Scratch

_SPLIT_COLUMNS = ("_path", "_split_start")
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def add_source_metadata(scan: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Add the metadata columns required by `number_in_file_order` to a batch or streaming file scan.

    `file_id` is an expression over `_metadata` that identifies a file and sets its sort order; it defaults to the
    path. Files that share an id are treated as consecutive parts of one file, ordered by path.
    """
    path = col("_metadata.file_path")
    return scan.select(
        "*",
        (path if file_id is None else file_id).alias("file_id"),
        path.alias("_path"),
        col("_metadata.file_block_start").alias("_split_start"),
        when(~path.rlike(_COMPRESSED_FILE_PATTERN), col("_metadata.file_size")).alias(
            "_file_bytes"
        ),
    )


def number_in_file_order(
    scan: DataFrame, scratch: Scratch, row_bytes: Column | None = None
) -> DataFrame:
    """Number the rows from 1: `line_no` within each `file_id`, and `src_order` across all files.

    Each task assigns sequential ids as it reads, and an offset from the row counts of preceding splits converts them
    to row numbers. Rows are materialized between these steps because Spark may split the files differently on a second
    scan. Large inputs are never shuffled; the windows process one row per split.

    If `row_bytes` gives each row's size in its file, `unread_bytes` on the first row of an uncompressed file holds
    the number of bytes not accounted for by any row.
    """
    indexed_df = scan.withColumn("_seen", monotonically_increasing_id())
    staged_df = scratch.materialize(
        rebalance_small_input(indexed_df, "_seen"), COMPACT_CODEC
    )
    preceding_window = Window.orderBy("file_id", *_SPLIT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_offset(window) -> Column:
        return coalesce(F.sum("rows").over(window), lit(0)) + 1 - col("first_seen")

    split_stats = staged_df.groupBy("file_id", "_file_bytes", *_SPLIT_COLUMNS).agg(
        count("*").alias("rows"),
        F.min("_seen").alias("first_seen"),
        F.sum(lit(row_bytes).cast("long")).alias("bytes"),
    )
    split_offsets = split_stats.coalesce(1).select(
        *_SPLIT_COLUMNS,
        compute_offset(preceding_window.partitionBy("file_id")).alias("_in_file"),
        compute_offset(preceding_window).alias("_overall"),
        when(col("_split_start") == 0, col("first_seen")).alias("_first_of_file"),
        (col("_file_bytes") - F.sum("bytes").over(Window.partitionBy("_path"))).alias(
            "_unread"
        ),
    )
    return join_lookups(
        staged_df,
        Lookup(scratch.materialize(split_offsets), _SPLIT_COLUMNS),
        row_id="_seen",
    ).select(
        *(
            column
            for column in scan.columns
            if column not in (*_SPLIT_COLUMNS, "_file_bytes")
        ),
        (col("_seen") + col("_in_file")).alias("line_no"),
        (col("_seen") + col("_overall")).alias(SOURCE_ORDER),
        when(col("_seen") == col("_first_of_file"), col("_unread")).alias(
            "unread_bytes"
        ),
    )
