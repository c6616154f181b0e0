"""Column expressions for composite natural keys, row digests and hash buckets."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    greatest,
    lit,
    replace,
    sha2,
    split,
    unhex,
)

from casemart.functions.codegen import isolate_codegen
from casemart.functions.text import clean, quote_identifier

_COLUMNS_PER_METHOD = 8
# Do not change: the partition layout of stored tables depends on this value.
_MUNICIPALITY_BUCKETS = 8


def natural_key(columns: Sequence[str]) -> Column:
    """Concatenate the cleaned columns into a pipe-delimited natural key.

    Pipes and backslashes in values are escaped, so two rows share a key if and only if their cleaned values match.
    """
    values = [clean(column, escaped=True) for column in columns]
    chunks = (
        values[i : i + _COLUMNS_PER_METHOD]
        for i in range(0, len(values), _COLUMNS_PER_METHOD)
    )
    return concat_ws(
        "|", *(isolate_codegen(concat_ws("|", *chunk)) for chunk in chunks)
    )


def split_natural_key(key_column: str) -> Column:
    """Split a key built by `natural_key` back into an array of cleaned values."""
    # Cleaned values are uppercase, so lowercase letters are safe placeholders for backslash, pipe and delimiter.
    text = col(key_column)
    for old, new in (("\\\\", "b"), ("\\|", "v"), ("|", "s"), ("b", "\\"), ("v", "|")):
        text = replace(text, lit(old), lit(new))
    return split(text, "s")


def key_rarity(surrogate_key: str) -> Column:
    """Estimate a member's rarity. Keys are assigned in first-seen order, so frequent members tend to have low keys."""
    return greatest(col(surrogate_key), lit(0)) + 1.0


def content_digest(columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 digest of the cleaned columns, to compare wide rows without shuffling them."""
    return unhex(sha2(natural_key(columns), 256))


def raw_digest(columns: Sequence[str]) -> Column:
    """Compute a digest like `content_digest` over the raw values, treating null as distinct from any string."""
    # Bytes FE and FF never occur in valid UTF-8, so they are safe as the null marker and column delimiter.
    values_sql = ", ".join(
        f"coalesce({quote_identifier(column)}, string(X'FE'))" for column in columns
    )
    return unhex(sha2(expr(f"concat_ws(string(X'FF'), {values_sql})"), 256))


def municipality_bucket(municipality: Column) -> Column:
    """Return the partition bucket for a cleaned municipality name, hashed because free text may not be path-safe."""
    return (crc32(municipality.cast("binary")) % _MUNICIPALITY_BUCKETS).cast("int")


def get_municipality_buckets(municipalities: Sequence[str]) -> list[int]:
    """Return the sorted, distinct buckets that `municipality_bucket` assigns to the given cleaned names."""
    return sorted(
        {zlib.crc32(name.encode()) % _MUNICIPALITY_BUCKETS for name in municipalities}
    )
