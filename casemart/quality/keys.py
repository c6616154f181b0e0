"""Primary and foreign key checks, since Parquet does not enforce constraints.

Facts are aggregated by key before any join, so skewed keys add no extra cost.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from casemart.dimensions.star import Star
from casemart.model import (
    CALENDAR_KEY,
    DATE_ROLES,
    DIMENSIONS,
    FACT_KEY,
    MISSING,
    PRIMARY_KEYS,
)
from casemart.operators.literals import create_local_dataframe
from casemart.operators.reshape import union_all


def _count_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n"))), lit(0))


def check_unique_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null and duplicate keys, with `ok` set if there are none."""
    has_null_key = array_contains(
        array(*(col(column).isNull() for column in key_cols)), True
    )
    is_duplicate = ~has_null_key & (col("n") > 1)
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("n"))
        .agg(
            _count_where(lit(True)).alias("n_rows"),
            _count_where(has_null_key).alias("null_rows"),
            count_if(is_duplicate).alias("repeated_keys"),
            _count_where(is_duplicate).alias("repeated_rows"),
        )
        .withColumn("ok", (col("null_rows") == 0) & (col("repeated_keys") == 0))
    )


def check_primary_keys(star: Star) -> DataFrame:
    """Run `check_unique_key` on the primary key of each warehouse table."""
    return union_all(
        check_unique_key(star.table(table), [key]).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key in PRIMARY_KEYS.items()
    )


def check_foreign_keys(star: Star) -> DataFrame:
    """Count default, matched and orphan facts for each foreign key. Reports drop the orphans."""
    date_keys = [role.foreign_key for role in DATE_ROLES]
    foreign_keys = date_keys + [dimension.foreign_key for dimension in DIMENSIONS]
    # The default key is valid for every foreign key. Including it also gives each one a row when there are no facts.
    default_keys = [(name, MISSING) for name in foreign_keys]
    key_dfs = [
        create_local_dataframe(
            star.facts.sparkSession, default_keys, "fk_column string, key long"
        ),
        star.days.select(explode(lit(date_keys)), CALENDAR_KEY),
        *(
            star.table(dimension.table).select(
                lit(dimension.foreign_key), dimension.key
            )
            for dimension in DIMENSIONS
        ),
    ]
    valid_keys = union_all(df.toDF("fk_column", "key") for df in key_dfs).withColumn(
        "n", lit(0)
    )
    fact_keys = star.facts.unpivot([], foreign_keys, "fk_column", "key").withColumn(
        "n", lit(1)
    )
    is_default = col("key") == MISSING
    exists = col("exists")
    return (
        fact_keys.unionByName(valid_keys)
        .groupBy("fk_column", "key")
        .agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("exists"))
        .groupBy("fk_column")
        .agg(
            _count_where(is_default).alias("default_facts"),
            _count_where(exists & ~is_default).alias("matched_facts"),
            _count_where(~exists).alias("orphan_facts"),
            count_if(~exists).alias("orphan_keys"),
        )
    )


def member_usage(star: Star) -> DataFrame:
    """Return each dimension member with the count and the min and max IDs of the facts that reference it."""
    join_keys = ["dimension", "member_key"]
    members = union_all(
        star.table(d.table).select(lit(d.table), d.key).toDF(*join_keys)
        for d in DIMENSIONS
    )
    usage = (
        star.facts.unpivot(
            FACT_KEY,
            [col(d.foreign_key).alias(d.table) for d in DIMENSIONS],
            *join_keys
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("facts"),
            F.min(FACT_KEY).alias("first_id"),
            F.max(FACT_KEY).alias("last_id"),
        )
    )
    return members.join(usage, join_keys, "left").fillna(0, "facts")


def count_calendar_usage(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a column per date role to the calendar, counting the facts that reference each date in that role."""
    events = [role.event for role in DATE_ROLES]
    usage = (
        facts.unpivot(
            [],
            [col(role.foreign_key).alias(role.event) for role in DATE_ROLES],
            "event",
            CALENDAR_KEY,
        )
        .groupBy(CALENDAR_KEY)
        .agg(*(count_if(col("event") == event).alias(event) for event in events))
    )
    return calendar.join(usage, CALENDAR_KEY, "left").fillna(0, events)


def build_table_inventory(star: Star, tables: Iterable[str]) -> DataFrame:
    """Count the columns, rows and default rows of each table."""
    return union_all(
        star.table(table).agg(
            lit(table).alias("table_name"),
            lit(len(star.table(table).columns)).alias("n_columns"),
            count("*").alias("n_rows"),
            count_if(col(PRIMARY_KEYS[table]) == MISSING).alias("default_rows"),
        )
        for table in tables
    )
