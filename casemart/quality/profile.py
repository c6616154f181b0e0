"""Data profiling and quality checks for the raw extract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    first,
    length,
    lit,
    nullif,
    regexp_extract,
    when,
)

from casemart.dimensions.calendar import DEFAULT_DATE_RANGE, DateRange, in_calendar
from casemart.functions.cases import age_in_years
from casemart.functions.dates import parse_date
from casemart.functions.keys import content_digest, raw_digest
from casemart.functions.text import clean, cleaned_value_in, strip_accents
from casemart.model import (
    AGE,
    AGE_TEXT,
    CLOSED,
    DATE_ROLES,
    DIED,
    DIED_OF_DISEASE,
    DIED_OF_OTHER_CAUSES,
    DIMENSIONS,
    NOTIFIED,
    SOURCE_ORDER,
    TEXT_COLUMNS,
    UNKNOWN,
)
from casemart.operators.literals import create_local_dataframe
from casemart.operators.reshape import (
    unpivot_flags,
    position,
    percent_of_total,
    union_all,
)
from casemart.operators.sizing import spread

CATEGORICAL_COLUMNS = tuple(
    name
    for dimension in DIMENSIONS
    for name in dimension.attributes
    if name != "bairro"
)

_COLUMN_GROUPS = 8


def _raw_value_counts(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`n`) per `column_name` and `raw` value, and add the cleaned `value`.

    Aggregating first means only distinct values are cleaned. Scanning the columns in groups increases parallelism
    without reading more from columnar files than a single scan would.
    """
    column_groups = [
        columns[i::_COLUMN_GROUPS] for i in range(min(_COLUMN_GROUPS, len(columns)))
    ]
    unpivoted = union_all(
        extract.unpivot([], list(group), "column_name", "raw")
        for group in column_groups
    )
    return (
        unpivoted.groupBy("column_name", "raw")
        .agg(count("*").alias("n"))
        .withColumn("value", clean("raw"))
    )


def _value_counts(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        _raw_value_counts(extract, columns)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )


def profile_columns(
    extract: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Profile each column: missing values, rows changed by cleaning, and exact distinct counts."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")))

    count_cols = ("null_rows", "unknown_rows", "changed_rows", "distinct_raw")
    profile = (
        _raw_value_counts(extract, columns)
        .groupBy("column_name", "value")
        .agg(
            count_where(col("raw").isNull()).alias("null_rows"),
            count_where(col("value") == UNKNOWN).alias("unknown_rows"),
            count_where(col("value") != col("raw")).alias("changed_rows"),
            count("raw").alias("distinct_raw"),
            F.max(length("raw")).alias("max_length"),
        )
        .groupBy("column_name")
        .agg(
            *(F.sum(column).alias(column) for column in count_cols),
            count("*").alias("distinct_clean"),
            F.max("max_length").alias("max_length"),
        )
    )
    column_names = create_local_dataframe(
        extract.sparkSession, [(column,) for column in columns], "column_name string"
    )
    return column_names.join(profile, "column_name", "left").fillna(0)


def frequencies(
    extract: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the count, percentage and rank (most frequent first) of each cleaned categorical value."""
    counts = _value_counts(extract, columns)
    return counts.select(
        "*",
        percent_of_total("n", "column_name"),
        position("column_name", desc("n"), "value"),
    )


def values_differing_in_accents(
    extract: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return cleaned values that differ from a more frequent `usual_value` only in their accents.

    Cleaning preserves accents, so a variant is treated as a separate value. For example, it may not count as a
    death, or may map to the fallback region.
    """
    variant_window = Window.partitionBy("column_name", strip_accents("value")).orderBy(
        desc("n"), "value"
    )
    most_frequent = {
        f"usual_{name}": first(name).over(variant_window) for name in ("value", "n")
    }
    return (
        _value_counts(extract, columns)
        .withColumns(most_frequent)
        .filter(col("value") != col("usual_value"))
    )


def ages_outside_band(extract: DataFrame) -> DataFrame:
    """Return notifications whose age is `too_young` or `too_old` for their age band, where both can be parsed."""
    pattern = r"\A(\d+) (?:A (\d+) ANOS|ANOS OU MAIS)\z"
    lower, upper = (
        nullif(regexp_extract("faixa_etaria", pattern, i), lit("")).cast("double")
        for i in (1, 2)
    )
    age = col(AGE)
    id_cols = [SOURCE_ORDER, AGE, "faixa_etaria"]
    parsed = extract.select(
        SOURCE_ORDER, age_in_years(AGE_TEXT), clean("faixa_etaria")
    ).toDF(*id_cols)
    violation_flags = parsed.withColumns(
        {"too_young": (age >= 0) & (age < lower), "too_old": age > upper}
    )
    return unpivot_flags(violation_flags, id_cols, "fault")


def repeated_records(extract: DataFrame) -> DataFrame:
    """Return groups of rows that are duplicates after cleaning, with counts of `copies` and distinct `raw_forms`.

    Rows are compared by SHA-256 digest, and duplicates are combined map-side before the shuffle.
    """
    digests = spread(extract, SOURCE_ORDER).select(
        SOURCE_ORDER,
        content_digest(TEXT_COLUMNS).alias("content"),
        raw_digest(TEXT_COLUMNS).alias("form"),
    )
    return (
        digests.groupBy("content")
        .agg(
            F.min(SOURCE_ORDER).alias("first_src_order"),
            F.max(SOURCE_ORDER).alias("last_src_order"),
            count("*").alias("copies"),
            count_distinct("form").alias("raw_forms"),
        )
        .filter(col("copies") > 1)
        .drop("content")
    )


def broken_date_rules(
    extract: DataFrame, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return one row per notification and violated date `rule`. `span` is the calendar's date range."""
    parsed = spread(extract, SOURCE_ORDER).select(
        SOURCE_ORDER,
        *(role.column for role in DATE_ROLES),
        *(parse_date(role.column).alias(role.event) for role in DATE_ROLES),
        cleaned_value_in("evolucao", DIED_OF_DISEASE, DIED_OF_OTHER_CAUSES).alias(
            "is_death"
        ),
    )
    is_unparseable = is_out_of_range = lit(False)
    for role in DATE_ROLES:
        is_unparseable |= when(
            col(role.event).isNull(), ~cleaned_value_in(role.column, UNKNOWN)
        )
        is_out_of_range |= ~in_calendar(col(role.event), span)
    has_death_date = col(DIED.event).isNotNull()
    violation_flags = parsed.select(
        SOURCE_ORDER,
        is_unparseable.alias("unreadable_date"),
        is_out_of_range.alias("outside_calendar"),
        (col(CLOSED.event) < col(NOTIFIED.event)).alias("closed_before_notified"),
        (col("is_death") & ~has_death_date).alias("death_without_date"),
        (has_death_date & ~col("is_death")).alias("date_without_death"),
    )
    return unpivot_flags(violation_flags, [SOURCE_ORDER], "rule")
