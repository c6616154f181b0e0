"""Column expressions for case ages, measures and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

from casemart.functions.codegen import isolate_codegen
from casemart.functions.text import WHITE_SPACE, clean, cleaned_value_in
from casemart.model import MISSING, Measure

_AGE_YEARS_PATTERN = rf"(?i)(?<!\d)(\d++)[{WHITE_SPACE}]*+ano"


def age_in_years(column: str) -> Column:
    """Whole years from text such as '34 anos, 2 meses'; 0 for months or days alone; otherwise -1."""
    text = col(column)
    years = nullif(regexp_extract(text, _AGE_YEARS_PATTERN, 1), lit("")).try_cast("int")
    is_infant = text.rlike("(?i)mes|dia") & ~text.rlike("(?i)ano")
    return isolate_codegen(coalesce(years, when(is_infant, 0), lit(MISSING)))


def age_has_day_precision(column: str) -> Column:
    """Check whether an age has day precision, which makes it nearly unique within a location. Never returns null."""
    return clean(column).contains("DIA")


def flag(column: str, expected_value: str) -> Column:
    """Return 1 if the raw column equals `expected_value` after cleaning, otherwise 0."""
    return isolate_codegen(cleaned_value_in(column, expected_value).cast("int"))


def indicator(measure: Measure) -> Column:
    """Compute a measure's 0/1 indicator from the raw extract."""
    return flag(measure.source, measure.value)


def measure_columns_by_label(*measures: Measure) -> dict[str, Column]:
    """Map each measure's report label to its fact column."""
    return {measure.label: col(measure.column) for measure in measures}


def measure_sums(*measures: Measure) -> list[Column]:
    """Build a sum for each measure, aliased to its report label and defaulting to 0 for empty input."""
    return [
        coalesce(F.sum(measure.column), lit(0)).alias(measure.label)
        for measure in measures
    ]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or 0 if `denominator` is 0."""
    return coalesce(try_divide(numerator, denominator) * 100, lit(0.0))
