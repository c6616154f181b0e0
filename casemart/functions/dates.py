"""Free-text date parsing and date helpers."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    date_sub,
    dayofmonth,
    lit,
    month,
    regexp_replace,
    substring,
    weekday,
    when,
    year,
)

from casemart.functions.codegen import isolate_codegen
from casemart.functions.text import WHITE_SPACE
from casemart.model import MISSING


class DateLayout(NamedTuple):
    """A date format, defined by a regex and an optional replacement that reorders its groups as year-month-day."""

    pattern: str
    as_iso: str | None = None

    @classmethod
    def of(cls, date_format: str) -> "DateLayout":
        """Build a layout from a format string such as `d.M.yyyy` or `yyyy-M-dTH:m:s`.

        Other characters match as case-insensitive literals. The year has four digits and other fields have one or two.
        Time fields are validated and then discarded.
        """
        tokens = [
            token[0] if token[0] in "MdHms" else token
            for token in re.findall("yyyy|MM?|dd?|HH?|mm?|ss?|.", date_format)
        ]
        date_fields = [token for token in tokens if token in _DATE_FIELDS]
        if sorted(date_fields) != sorted(_DATE_FIELDS):
            raise ValueError(
                f"The date layout {date_format!r} must have yyyy, M and d, once each."
            )
        pattern = "".join(
            _FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
        )
        return cls(
            f"(?iu:{pattern})",
            "-".join(f"${date_fields.index(field) + 1}" for field in _DATE_FIELDS),
        )


_YEAR_PATTERN = r"(?!0000)(\d{4})"
_DATE_FIELDS = ("yyyy", "M", "d")
_FIELD_PATTERNS = {
    "yyyy": _YEAR_PATTERN,
    "M": r"(\d\d?)",
    "d": r"(\d\d?)",
    "H": r"(?:[01]?\d|2[0-3])",
    "m": r"[0-5]?\d",
    "s": r"[0-5]?\d",
}
_TIME_PATTERN = "{H}:{m}:{s}".format_map(_FIELD_PATTERNS)

# Listed in priority order, so an ambiguous date like 04/03/2021 is parsed month first.
DATE_LAYOUTS = (
    DateLayout(rf"{_YEAR_PATTERN}-\d\d?-\d\d?(?: {_TIME_PATTERN})?"),
    DateLayout(rf"{_YEAR_PATTERN}/(\d\d?)/(\d\d?)", "$1-$2-$3"),
    DateLayout(rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}", "$3-$1-$2"),
    DateLayout(rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}", "$3-$2-$1"),
)


def parse_date(column: str, layouts: Sequence[DateLayout] = DATE_LAYOUTS) -> Column:
    """Parse the trimmed text with the first layout that fully matches and yields a valid date, or return null.

    Unlike chained `try_to_date` calls, this avoids an internal exception for each non-matching layout and is
    independent of the session time zone and parser policy.
    """
    text = btrim(column, lit(WHITE_SPACE))
    candidates = []
    for layout in layouts:
        anchored_pattern = rf"\A{layout.pattern}\z"
        iso_text = (
            regexp_replace(text, anchored_pattern, layout.as_iso)
            if layout.as_iso
            else text
        )
        candidates.append(when(text.rlike(anchored_pattern), iso_text.try_cast("date")))
    return isolate_codegen(coalesce(*candidates))


def date_key(date_col: Column, default: Column | int = MISSING) -> Column:
    """Convert a date to its integer yyyyMMdd calendar key, using `default` for nulls."""
    return coalesce(
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col),
        lit(default),
    )


def year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring(date_col.cast("string"), 1, 7)


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))
