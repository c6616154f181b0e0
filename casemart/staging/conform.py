"""Conform raw text columns to the warehouse schema."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, concat, lit, sha2, unhex, when

from casemart.functions.cases import age_in_years, age_has_day_precision, indicator
from casemart.functions.codegen import isolate_codegen
from casemart.functions.dates import DateLayout, date_key, parse_date
from casemart.functions.keys import municipality_bucket, natural_key
from casemart.functions.text import clean, clean_columns, cleaned_value_in
from casemart.model import (
    AGE,
    AGE_TEXT,
    DATE_ROLES,
    DIMENSIONS,
    FACT_COUNT,
    MEASURES,
    MISSING,
    NOTIFIED,
    SOURCE_ORDER,
    TEXT_COLUMNS,
    UNKNOWN,
    DateRole,
    Dimension,
)
from casemart.operators.sizing import spread
from casemart.staging.regions import select_with_region
from casemart.staging.rules import LoadRules
from casemart.storage.store import CLUSTER_COLUMN

# Sentinel key for a date that is present but cannot be parsed. The fact row gets the missing key instead.
UNPARSABLE_DATE_KEY = -2
# Length of the truncated hash. The collision probability across ten billion cases is below 1e-18.
IDENTITY_BYTES = 16


def clean_extract(extract_df: DataFrame) -> DataFrame:
    """Normalize case, trim whitespace and standardize missing values in the extract's text columns."""
    return clean_columns(spread(extract_df, SOURCE_ORDER), TEXT_COLUMNS)


def date_key_columns() -> list[Column]:
    """Return a calendar key column for each date role."""
    return [
        date_key(parse_date(role.column)).alias(role.foreign_key) for role in DATE_ROLES
    ]


def natural_key_columns(dimensions: Sequence[Dimension] = DIMENSIONS) -> list[Column]:
    """Return a natural key column for each dimension."""
    return [_natural_key_column(dimension) for dimension in dimensions]


def measure_columns() -> list[Column]:
    """Return the additive measure columns for a notification."""
    return [
        lit(1).alias(FACT_COUNT),
        *(indicator(measure).alias(measure.column) for measure in MEASURES),
    ]


def case_identity_hash(rules: LoadRules) -> Column:
    """Hash the notification date, age, location and sex. Null if any is unknown or the age lacks day precision."""
    notified_date = parse_date(NOTIFIED.column, rules.date_layouts)
    identity_columns = (AGE_TEXT, "municipio", "bairro", "sexo")
    is_identifiable = ~array_contains(
        array(*map(clean, identity_columns)), UNKNOWN
    ) & age_has_day_precision(AGE_TEXT)
    digest = unhex(
        sha2(concat(notified_date.cast("string"), natural_key(identity_columns)), 256)
    )
    return isolate_codegen(when(is_identifiable, digest.substr(1, IDENTITY_BYTES)))


def select_member_keys(
    extract_df: DataFrame,
    regions: DataFrame | None = None,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    more: Sequence[Column] = (),
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Select `src_order`, the member keys for `dimensions`, and the extra columns in `more` from the extract.

    A member is identified by its natural key, plus the region in the versioned dimension.
    """
    columns = [*natural_key_columns(dimensions), *more]
    if any(dimension.versioned for dimension in dimensions):
        return select_with_region(
            spread(extract_df, SOURCE_ORDER), regions, *columns, rules=rules
        )
    return spread(extract_df, SOURCE_ORDER).select(SOURCE_ORDER, *columns)


def conform(
    extract_df: DataFrame,
    regions: DataFrame | None = None,
    rules: LoadRules = LoadRules(),
    more: Sequence[Column] = (),
) -> DataFrame:
    """Select the fact columns, with natural keys in place of surrogate keys, plus the extra columns in `more`."""
    return select_member_keys(
        extract_df,
        regions,
        more=[*_fact_columns(tuple(rules.date_layouts)), *more],
        rules=rules,
    )


@cache
def _fact_columns(date_layouts: tuple[DateLayout, ...]) -> tuple[Column, ...]:
    """Build the date key, age, measure and cluster columns. Cached because this takes thousands of JVM calls."""

    def build_date_key(role: DateRole) -> Column:
        fallback_key = when(cleaned_value_in(role.column, UNKNOWN), MISSING).otherwise(
            UNPARSABLE_DATE_KEY
        )
        return isolate_codegen(
            date_key(parse_date(role.column, date_layouts), fallback_key)
        ).alias(role.foreign_key)

    cluster = isolate_codegen(municipality_bucket(clean("municipio"))).alias(
        CLUSTER_COLUMN
    )
    return (
        *map(build_date_key, DATE_ROLES),
        age_in_years(AGE_TEXT).alias(AGE),
        *measure_columns(),
        cluster,
    )


@cache
def _natural_key_column(dimension: Dimension) -> Column:
    return natural_key(dimension.attributes).alias(dimension.natural_key)
