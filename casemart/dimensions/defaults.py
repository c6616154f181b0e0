"""Default (unknown member) rows, referenced by facts with no matching member, and inferred member rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import StringType

from casemart.model import (
    DEFAULT_DAY,
    DEFAULT_NATURAL_KEY,
    DIMENSIONS,
    MISSING,
    OPEN_END_DATE,
    PRIMARY_KEYS,
    SCHEMAS,
    STATE,
    UNKNOWN,
    Dimension,
)
from casemart.operators.literals import create_local_dataframe

INFERRED_PREFIX = "INFERRED:"

# Columns not listed here default to UNKNOWN for strings and 1 for numbers.
_DEFAULTS = {
    **dict.fromkeys(PRIMARY_KEYS.values(), MISSING),
    **{dimension.natural_key: DEFAULT_NATURAL_KEY for dimension in DIMENSIONS},
    "data": DEFAULT_DAY,
    "ano": DEFAULT_DAY.year,
    "ano_mes": f"{DEFAULT_DAY:%Y-%m}",
    "estado": STATE,
    "data_inicio": DEFAULT_DAY,
    "data_fim": OPEN_END_DATE,
    "flg_atual": True,
}


def build_default_row(spark: SparkSession, table: str) -> DataFrame:
    """Build the default row (key -1) for a dimension table."""
    return create_local_dataframe(
        spark, [list(_default_values(table).values())], SCHEMAS[table]
    )


def build_inferred_rows(keys_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a placeholder row per surrogate key in single-column `keys_df`, deriving its natural key from that key."""
    key = col(dimension.key)
    natural_key = when(key == MISSING, DEFAULT_NATURAL_KEY).otherwise(
        concat(lit(INFERRED_PREFIX), key)
    )
    values = _default_values(dimension.table) | {
        dimension.key: key,
        dimension.natural_key: natural_key,
    }
    return keys_df.toDF(dimension.key).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def _default_values(table: str) -> dict:
    return {
        f.name: _DEFAULTS.get(f.name, UNKNOWN if f.dataType == StringType() else 1)
        for f in SCHEMAS[table]
    }
