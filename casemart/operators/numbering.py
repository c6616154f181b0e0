"""Running sums and gap-free ids over a whole table, without a single-partition sort.

Rows are ordered by a unique 64-bit integer and partitioned into blocks by dropping its low bits. A row's running sum
is its sum within the block plus the total of all preceding blocks. Because the integers are unique, no block exceeds
2^18 rows, regardless of their distribution. No sampling is involved, so results are deterministic across task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from casemart.operators.literals import create_local_dataframe
from casemart.operators.sizing import estimate_size_bytes, repartition_by_row_count
from casemart.storage.scratch import materialize

BLOCK_BITS = 18
# Maximum number of block totals to sum on the driver. Beyond this, the totals are summed recursively in blocks.
MAX_BLOCKS_IN_MEMORY = 20_000
_CHEAP_PASS_BYTES = 64 * 1024 * 1024


def block_column_name(order_col: str) -> str:
    """Return the name of the column that `add_block_column` adds."""
    return f"_block_of_{order_col}"


def add_block_column(rows: DataFrame, order_col: str) -> DataFrame:
    """Add the block column if missing. Rows partitioned by it that retain it are summed without another shuffle."""
    block_col = block_column_name(order_col)
    return (
        rows
        if block_col in rows.columns
        else rows.withColumn(
            block_col, shiftright(rows[order_col].cast("long"), BLOCK_BITS)
        )
    )


class RunningSums:
    """Per-group running sums, including the current row, computed in two passes.

    The constructor runs the first pass, which reads only the required columns and computes `n_rows`. `order_col` must
    be unique within a group, the number of groups must be small, and order, group and summed values must be non-null.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_col: str,
        sums: Mapping[str, Column],
        within: Sequence[str] = (),
    ):
        self._order = order_col
        self._sums = sums
        self._within = list(within)
        self._block = block_column_name(order_col)
        by_block = self._in_blocks(rows).groupBy(*within, self._block)
        totals = by_block.agg(
            *(F.sum(name).alias(name) for name in sums), count("*").alias("_size")
        )
        # The totals are read again if there are too many for the driver. Materialize to avoid rescanning a large input.
        totals = (
            materialize(totals)
            if estimate_size_bytes(rows) > _CHEAP_PASS_BYTES
            else totals
        )
        self._starts, self.n_rows = self._block_starts(totals)

    @classmethod
    def of_rows(
        cls, rows: DataFrame, order_col: str, name: str, within: Sequence[str] = ()
    ) -> "RunningSums":
        """Create a running count, which numbers the rows from 1 without gaps."""
        return cls(rows, order_col, {name: lit(1)}, within)

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the running sums. `rows` must be the rows from the first pass, though unrelated columns may differ."""
        keys = [*self._within, self._block]
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        blocks = add_block_column(rows, self._order)
        if self._block not in rows.columns:
            blocks = repartition_by_row_count(blocks, self.n_rows, *keys)
        # Apply the window first so that a sort-merge join can reuse its ordering. Joining first would sort twice.
        block_sums = {name: F.sum(name).over(running_window) for name in self._sums}
        summed = blocks.withColumns(dict(self._sums)).withColumns(block_sums)
        sums = ((col(f"_before_{name}") + col(name)).alias(name) for name in self._sums)
        return summed.join(self._starts, keys, "left").select(*rows.columns, *sums)

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        return add_block_column(rows, self._order).withColumns(dict(self._sums))

    def _block_starts(self, totals: DataFrame) -> tuple[DataFrame, int]:
        """Return each block's offsets (the sums over preceding blocks in its group) and the total row count."""
        keys = [*self._within, self._block]
        output_cols = [*keys, *(f"_before_{name}" for name in self._sums)]
        collected_totals = totals.take(MAX_BLOCKS_IN_MEMORY + 1)
        blocks = [block[:-1] for block in collected_totals]
        if len(blocks) > MAX_BLOCKS_IN_MEMORY:
            sums = {f"_through_{name}": col(name) for name in self._sums}
            cumulative_df = add_running_sums(totals, self._block, sums, self._within)
            offsets_df = cumulative_df.select(
                *keys, *(col(name) - block_total for name, block_total in sums.items())
            )
            return offsets_df.toDF(*output_cols), totals.agg(F.sum("_size")).first()[0]
        if any(None in block for block in blocks):
            raise ValueError(
                f"Cannot order rows by {self._order}: it, a group column or a summed value is null."
            )

        offsets = []
        for _, group in groupby(
            sorted(blocks), key=lambda block: block[: len(self._within)]
        ):
            prefix_sums = [0] * len(self._sums)
            for block in group:
                offsets.append((*block[: len(keys)], *prefix_sums))
                prefix_sums = [
                    acc + block_total
                    for acc, block_total in zip(
                        prefix_sums, block[len(keys) :], strict=True
                    )
                ]
        offsets_df = create_local_dataframe(
            totals.sparkSession, offsets, totals.schema[:-1]
        )
        return offsets_df.toDF(*output_cols), sum(
            block[-1] for block in collected_totals
        )


def add_running_sums(
    rows: DataFrame,
    order_col: str,
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add one column per entry of `sums` with its running sum in the group, including the current row."""
    return RunningSums(rows, order_col, sums, within).add_to(rows)


def add_dense_ids(
    rows: DataFrame, order_col: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive ids as column `name`, in ascending order of `order_col` and starting at 1 in each group."""
    return RunningSums.of_rows(rows, order_col, name, within).add_to(rows)
