"""Bit packing to reduce shuffle size. Even small values take eight bytes per column, so several are packed into one."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

Ranges = Mapping[str, tuple[int, int]]

# Leave the sign bit unused to prevent overflow.
_WORD_BITS = 63


@dataclass(frozen=True)
class _BitField:
    """A field's bit range in the packed column `word`. Null is encoded as 0, other values as `value - lowest + 1`."""

    field: StructField
    lowest: int
    word: str
    shift: int
    bits: int

    def packed(self) -> Column:
        encoded = col(self.field.name).cast("long") - self.lowest + 1
        return shiftleft(coalesce(encoded, lit(0)), self.shift)

    def unpacked(self) -> Column:
        encoded = shiftright(self.word, self.shift).bitwiseAND((1 << self.bits) - 1)
        return when(encoded > 0, encoded - 1 + self.lowest).cast(self.field.dataType)


def compute_value_ranges(*tables: DataFrame) -> Ranges:
    """Compute the min and max of each integer column across `tables` in one job, omitting all-null columns."""
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    )
    integer_cols = [
        field.name
        for field in combined_df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    ranges = (
        combined_df.agg(
            *(struct(F.min(name), F.max(name)) for name in integer_cols)
        ).first()
        if integer_cols
        else ()
    )
    return {
        name: tuple(bounds)
        for name, bounds in zip(integer_cols, ranges, strict=True)
        if bounds[0] is not None
    }


class BitPackingLayout:
    """A bit layout for the columns of `schema` listed in `ranges`. Each range must cover all values of its column."""

    def __init__(self, schema: StructType, ranges: Ranges):
        self._columns = schema.names
        self._slots: dict[str, _BitField] = {}
        word_index = shift = 0
        for field in (field for field in schema if field.name in ranges):
            min_value, max_value = ranges[field.name]
            bits = (max_value - min_value + 1).bit_length()
            if bits > _WORD_BITS:
                continue
            if shift + bits > _WORD_BITS:
                word_index, shift = word_index + 1, 0
            self._slots[field.name] = _BitField(
                field, min_value, f"_packed_{word_index}", shift, bits
            )
            shift += bits

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the columns in the layout with packed 64-bit columns."""
        slots_by_word = groupby(self._slots.values(), key=lambda slot: slot.word)
        packed_cols = [
            reduce(add, map(_BitField.packed, slots)).alias(word)
            for word, slots in slots_by_word
        ]
        return df.select(
            *packed_cols, *(name for name in self._columns if name not in self._slots)
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the original columns from the output of `pack`."""
        unpacked_cols = {
            name: slot.unpacked().alias(name) for name, slot in self._slots.items()
        }
        return df.select(*(unpacked_cols.get(name, name) for name in self._columns))
