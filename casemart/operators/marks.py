"""Sparse markers on consecutively numbered rows, such as lines or facts.

Markers are stored as two-byte offsets in one row per block of ids, so millions of them can be broadcast without
shuffling the numbered rows. The rows are shuffled only if the markers are still too large to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    when,
)

from casemart.operators.lookup import Lookup, join_lookups
from casemart.operators.numbering import add_running_sums
from casemart.operators.reshape import union_all
from casemart.storage.scratch import Scratch

BLOCK_SIZE = 2048


def add_membership_flags(
    rows: DataFrame, id_col: str, scratch: Scratch, **marks: DataFrame
) -> DataFrame:
    """Add a boolean column for each named table of ids in `marks`, true if it contains the row's `id_col` value."""
    tagged_markers = union_all(
        ids.toDF(id_col).withColumn("_name", lit(name)) for name, ids in marks.items()
    )
    offsets = (
        collect_set(when(col("_name") == name, _offset(id_col))).alias(name)
        for name in marks
    )
    blocks = scratch.materialize(
        tagged_markers.groupBy(_block(id_col).alias("_block")).agg(*offsets)
    )
    flags = (
        array_contains(name, _offset(id_col)).eqNullSafe(True).alias(name)
        for name in marks
    )
    return _join_blocks(rows, id_col, blocks).select(*rows.columns, *flags)


def add_cumulative_marker_count(
    rows: DataFrame, id_col: str, marks: DataFrame, max_id: int, scratch: Scratch
) -> DataFrame:
    """Add `n_marks`, the number of `marks` at or below the row's `id_col`, which must be between 0 and `max_id`.

    `marks` has a single column and may contain duplicates. Also adds `is_near_mark`, which is true for marked rows
    and the rows immediately before them, but may include false positives.
    """
    marker_counts = marks.toDF(id_col).groupBy(id_col).count()
    running_count = F.sum("count").over(
        Window.partitionBy(_block(id_col)).orderBy(id_col)
    )
    marker_offsets = marker_counts.select(
        _block(id_col).alias("_block"),
        _offset(id_col).alias("offset"),
        running_count.alias("so_far"),
    )
    all_blocks = rows.sparkSession.range(max_id // BLOCK_SIZE + 1).toDF("_block")
    blocks = (
        marker_offsets.unionByName(all_blocks, allowMissingColumns=True)
        .groupBy("_block")
        .agg(
            sort_array(collect_list("offset")).alias("_offsets"),
            # Store counts only for blocks with duplicate markers. Otherwise, an offset's rank is its running count.
            when(
                F.max("so_far") > count("offset"), sort_array(collect_list("so_far"))
            ).alias("_counts"),
            coalesce(F.max("so_far"), lit(0)).alias("own"),
        )
    )
    blocks = add_running_sums(
        scratch.materialize(blocks), "_block", {"through": col("own")}
    )
    blocks = blocks.select(
        "_block", "_offsets", "_counts", (col("through") - col("own")).alias("_earlier")
    )

    offset = _offset(id_col)
    rank = size(
        F.filter("_offsets", lambda marker_offset: marker_offset <= col("_offset"))
    )
    is_near = array_contains("_offsets", offset) | array_contains(
        "_offsets", (offset + 1).cast("short")
    )
    return _join_blocks(
        rows.withColumn("_offset", offset), id_col, scratch.materialize(blocks)
    ).select(
        *rows.columns,
        (col("_earlier") + coalesce(get("_counts", rank - 1), rank)).alias("n_marks"),
        (is_near | (offset == BLOCK_SIZE - 1)).alias("is_near_mark"),
    )


def _join_blocks(rows: DataFrame, id_col: str, blocks: DataFrame) -> DataFrame:
    return join_lookups(
        rows.withColumn("_block", _block(id_col)),
        Lookup(blocks, ["_block"], "left"),
        row_id=id_col,
    )


def _block(id_col: str) -> Column:
    return shiftright(col(id_col).cast("long"), BLOCK_SIZE.bit_length() - 1)


def _offset(id_col: str) -> Column:
    return pmod(id_col, lit(BLOCK_SIZE)).cast("short")
