"""Aggregation, ranking and reshaping helpers.

The window functions here expect one row per label or per day, so apply them only to aggregated data.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from casemart.storage.scratch import materialize


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables with the same column names."""
    return reduce(DataFrame.unionByName, tables)


def sum_by(df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """Group by `keys` and compute the named sums. Booleans are summed as 0 or 1."""
    return df.groupBy(*keys).agg(
        *(F.sum(value.cast("long")).alias(name) for name, value in sums.items())
    )


def unpivot_flags(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Unpivot boolean columns into one row per true flag, with the `keys` and the flag's name in `output_col`."""
    true_flags = (when(col(flag), flag) for flag in df.columns if flag not in keys)
    return df.select(*keys, explode(array(*true_flags)).alias(output_col)).filter(
        col(output_col).isNotNull()
    )


def position(group_col: str, *order_cols: Column | str) -> Column:
    """Return a `position` column with the 1-based row number within each group."""
    return (
        row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_cols))
        .alias("position")
    )


def percent_of_total(count_col: str, group_col: str) -> Column:
    """Return a `pct` column with `count_col` as a percentage of the group total."""
    return (
        col(count_col) / F.sum(count_col).over(Window.partitionBy(group_col)) * 100
    ).alias("pct")


def fill_empty_cells(
    counts: DataFrame,
    group_col: str,
    index_cols: Sequence[str],
    pivot_col: str,
    value_col: str = "n",
) -> DataFrame:
    """Densify each group's crosstab, filling missing combinations of row and column labels with 0."""
    cells = map_from_entries(collect_list(struct(pivot_col, value_col)))
    return (
        counts.withColumn(
            "_labels",
            sort_array(collect_set(pivot_col).over(Window.partitionBy(group_col))),
        )
        .groupBy(group_col, *index_cols, "_labels")
        .agg(cells.alias("_cells"))
        .withColumn(pivot_col, explode("_labels"))
        .select(
            group_col,
            *index_cols,
            pivot_col,
            coalesce(try_element_at("_cells", pivot_col), lit(0)).alias(value_col),
        )
    )


def pivot_to_matrix(
    cells: DataFrame, index_cols: Sequence[str], pivot_col: str, value_col: str = "n"
) -> DataFrame:
    """Pivot to one column per distinct label, in sorted order, filling missing cells with 0."""
    # Materialize because a pivot reads its input twice, first to find the distinct labels.
    pivoted_df = materialize(cells).groupBy(*index_cols).pivot(pivot_col).sum(value_col)
    # Labels may contain dots or differ only in case, so use temporary column names to fill nulls.
    renamed_df = pivoted_df.toDF(
        *index_cols,
        *(f"_label_{i}" for i in range(len(pivoted_df.columns) - len(index_cols))),
    )
    return (
        renamed_df.fillna(0, renamed_df.columns[len(index_cols) :])
        .orderBy(*index_cols)
        .toDF(*pivoted_df.columns)
    )


def fill_missing_days(
    daily_df: DataFrame,
    group_col: str,
    count_cols: Sequence[str],
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Add a row with zero counts for each `day` missing from a group.

    The date range runs from the group's first day to its last, extended as needed to cover `period`.
    """
    day = col("day")
    day_window = Window.partitionBy(group_col).orderBy(day)
    start_date, end_date = (
        (least(day, lit(period[0])), greatest(day, lit(period[1])))
        if period
        else (day, day)
    )
    date_ranges = daily_df.withColumns(
        {
            "_from": when(lag(day).over(day_window).isNull(), start_date).otherwise(
                day
            ),
            "_to": coalesce(date_sub(lead(day).over(day_window), 1), end_date),
        }
    )
    return date_ranges.withColumn("_day", explode(sequence("_from", "_to"))).select(
        group_col,
        col("_day").alias("day"),
        *(
            when(col("_day") == day, col(count_col)).otherwise(0).alias(count_col)
            for count_col in count_cols
        ),
    )
