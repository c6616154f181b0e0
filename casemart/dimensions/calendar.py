"""The daily calendar dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    upper,
    year,
)

from casemart.functions.dates import date_key, year_month
from casemart.model import CALENDAR_END, CALENDAR_KEY, CALENDAR_START, MISSING

# Inclusive start and end dates of a calendar.
DateRange = tuple[date, date]
DEFAULT_DATE_RANGE: DateRange = (CALENDAR_START, CALENDAR_END)


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build `dim_tempo` with one row per day from `start` to `end` inclusive. Weekdays start at Sunday = 0."""
    offsets_df = spark.range((end - start).days + 1, numPartitions=1)
    date_col = col("data")
    return offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias("data")
    ).select(
        date_key(date_col).alias(CALENDAR_KEY),
        date_col,
        year(date_col).alias("ano"),
        month(date_col).alias("mes"),
        upper(date_format(date_col, "MMMM")).alias("mes_nome"),
        dayofmonth(date_col).alias("dia"),
        (dayofweek(date_col) - 1).alias("dia_semana"),
        upper(date_format(date_col, "EEEE")).alias("dia_semana_nome"),
        quarter(date_col).alias("trimestre"),
        ceil(month(date_col) / 6).cast("int").alias("semestre"),
        year_month(date_col).alias("ano_mes"),
    )


def get_calendar_range(calendar_df: DataFrame | None) -> DateRange:
    """Return the date range of a stored calendar, or the default range if it is missing or has no dates."""
    if calendar_df is None:
        return DEFAULT_DATE_RANGE
    min_date, max_date = (
        calendar_df.filter(col(CALENDAR_KEY) != MISSING)
        .agg(F.min("data"), F.max("data"))
        .first()
    )
    return (min_date, max_date) if min_date else DEFAULT_DATE_RANGE


def in_calendar(date_col: Column, date_range: DateRange) -> Column:
    """Check whether a date is within the calendar's range. Returns null for a null date."""
    return date_col.between(*date_range)
