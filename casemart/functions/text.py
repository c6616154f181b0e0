"""Text cleaning and normalization functions."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, regexp_substr, translate

from casemart.functions.codegen import isolate_codegen
from casemart.model import UNKNOWN

# All Latin-1 whitespace characters. Spark's default `trim` does not remove tabs or non-breaking spaces.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# The form's standard answers make up most values in an extract. Matching them directly skips Unicode trimming and
# case mapping, which halves the cost of cleaning. This list only affects performance.
_COMMON_VALUES = ("Não", "Sim", "Não Informado")

_NON_NUMERIC_SORT_KEY = 999.0


def quote_identifier(column: str) -> str:
    """Quote a column name with backticks for use in Spark SQL."""
    return "`{}`".format(column.replace("`", "``"))


def _with_common_value_fast_path(value_sql: str, fallback_sql: str) -> Column:
    for common_value in reversed(_COMMON_VALUES):
        fallback_sql = f"if({value_sql} = '{common_value}', '{common_value.upper()}', {fallback_sql})"
    return expr(fallback_sql)


def clean(column: str, escaped: bool = False) -> Column:
    """Trim and uppercase a column, replacing null or blank values with `UNKNOWN`.

    If `escaped` is true, pipes and backslashes are escaped with a backslash, as in a natural key.
    """
    value_sql = quote_identifier(column)
    has_content = f"trim(LEADING '{WHITE_SPACE}' FROM {value_sql}) != ''"
    normalized_sql = f"upper(btrim({value_sql}, '{WHITE_SPACE}'))"
    if escaped:
        normalized_sql = rf"replace(replace({normalized_sql}, r'\', r'\\'), '|', r'\|')"
    return _with_common_value_fast_path(
        value_sql, f"if({has_content}, {normalized_sql}, '{UNKNOWN}')"
    )


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of `columns` with its cleaned values."""
    return df.withColumns(
        {column: isolate_codegen(clean(column)) for column in columns}
    )


def cleaned_value_in(column: str, *values: str) -> Column:
    """Check whether the cleaned column matches one of `values`. The result is never null."""
    return clean(column).isin(*values)


def upper(column: str) -> Column:
    """Uppercase a column without trimming whitespace."""
    return _with_common_value_fast_path(
        quote_identifier(column), f"upper({quote_identifier(column)})"
    )


def strip_accents(cleaned_col: str) -> Column:
    """Strip accents from Latin-1 letters in an already cleaned (uppercase) column."""
    decomposed = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in map(chr, range(0xC0, 0xDF))
    }
    base_letters = {
        letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1
    }
    return translate(cleaned_col, "".join(base_letters), "".join(base_letters.values()))


def first_number(label_col: str) -> Column:
    """Extract the first number as a sort key: '5 a 9 anos', then '10 a 19 anos', then labels without digits."""
    return coalesce(
        regexp_substr(label_col, lit(r"\d+")).cast("double"), lit(_NON_NUMERIC_SORT_KEY)
    )
