"""Query facts and aggregates from the star schema, joining only the required dimension attributes."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from casemart.dimensions.calendar import DateRange, build_calendar, get_calendar_range
from casemart.errors import MissingInputError
from casemart.functions.keys import key_rarity
from casemart.model import (
    CALENDAR_KEY,
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    FREQUENT_KEYS_TABLE,
    LOCATION,
    MISSING,
    NOTIFIED,
    SCHEMAS,
    DateRole,
    Dimension,
)
from casemart.operators.lookup import (
    Lookup,
    join_lookups,
    measure_lookup_sizes,
    bitmap_semi_join,
)
from casemart.operators.reshape import sum_by

_ATTRIBUTE_TABLES = {
    **dict.fromkeys(SCHEMAS[CALENDAR_TABLE].names, CALENDAR_TABLE),
    **{
        attribute: dimension.table
        for dimension in DIMENSIONS
        for attribute in dimension.attributes
    },
}


def _attributes_for_table(table: str, attributes: Sequence[str]) -> tuple[str, ...]:
    """Return the attributes in `table`. Unmapped ones default to the location dimension, which callers may enrich."""
    return tuple(
        name
        for name in attributes
        if _ATTRIBUTE_TABLES.get(name, LOCATION.table) == table
    )


class Star:
    """A star schema with lazily loaded tables. `table_loader` returns a table by name, or None if it is missing.

    The optional `fact_loader` returns a superset of the given municipalities' facts without a full table scan.
    """

    def __init__(
        self,
        table_loader: Callable[[str], DataFrame | None],
        fact_loader: Callable[[Sequence[str]], DataFrame] | None = None,
    ):
        self._open_table = cache(table_loader)
        self._open_facts_of = fact_loader
        self._has_few_locations = False
        self._lookups: dict[tuple, Lookup] = {}

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Star":
        return cls(tables.get)

    def table(self, name: str) -> DataFrame:
        df = self._open_table(name)
        if df is None:
            raise MissingInputError(f"The warehouse has no table {name}.")
        return df

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def locations(self) -> DataFrame:
        return self.table(LOCATION.table)

    @property
    def days(self) -> DataFrame:
        """The stored calendar without its default row, or the default calendar if none is stored."""
        calendar_df = self._open_table(CALENDAR_TABLE)
        if calendar_df is None:
            return build_calendar(self.facts.sparkSession)
        return calendar_df.filter(col(CALENDAR_KEY) != MISSING)

    @property
    def span(self) -> DateRange:
        """The inclusive date range of the calendar."""
        return get_calendar_range(self._open_table(CALENDAR_TABLE))

    def with_locations(
        self, locations_df: DataFrame, municipalities: Sequence[str] = ()
    ) -> "Star":
        """Return a copy of this star schema with a filtered or enriched location dimension.

        If it is filtered to specific `municipalities`, pass them to prune the other facts before any shuffle.
        """
        overrides = {LOCATION.table: locations_df}
        if municipalities and self._open_facts_of:
            overrides[FACT_TABLE] = self._open_facts_of(municipalities)
        star = Star(
            lambda table: (
                overrides[table] if table in overrides else self._open_table(table)
            )
        )
        star._has_few_locations = bool(municipalities)
        return star

    def facts_with(self, *attributes: str, keep_unmatched: bool = False) -> DataFrame:
        """Join dimension attributes to the facts, matching both current and expired location versions.

        Calendar attributes, such as `data` or `ano_mes`, refer to the notification date. Only dimensions that
        supply a requested attribute are joined. Inner joins drop unmatched facts by default. With `keep_unmatched`,
        all dimensions except location are left-joined, so their attributes may be null.
        """
        return self._described(self.facts, attributes, keep_unmatched)

    def totals(
        self,
        group_by: Sequence[str],
        measures: Mapping[str, Column],
        using: Sequence[str] = (),
        keep_unmatched: bool = False,
    ) -> DataFrame:
        """Sum `measures` by the `group_by` attributes. `using` lists extra non-location attributes the measures need.

        The location dimension grows with the fact table. When it is too large to broadcast in full, facts for
        infrequent locations are pre-aggregated by location, so only partial sums are shuffled for the join.
        """
        location_attrs = _attributes_for_table(LOCATION.table, group_by)
        measure_lookup_sizes(self._lookups_for([*group_by, *using], keep_unmatched))
        if (
            not location_attrs
            or (location_lookup := self.lookup(LOCATION, location_attrs)).is_small
        ):
            return sum_by(
                self.facts_with(*group_by, *using, keep_unmatched=keep_unmatched),
                group_by,
                measures,
            )
        other_attrs = [name for name in group_by if name not in location_attrs]
        facts_df = (
            bitmap_semi_join(self.facts, location_lookup.table, location_lookup.on)
            if location_lookup.selective
            else self.facts
        )
        facts_df = self._described(facts_df, [*other_attrs, *using], keep_unmatched)
        is_common = location_lookup.is_common
        rare_df = facts_df if is_common is None else facts_df.filter(~is_common)
        partial_sums_df = sum_by(
            rare_df, [LOCATION.foreign_key, *other_attrs], measures
        )
        joined_df = partial_sums_df.join(
            location_lookup.table.hint("merge"), LOCATION.foreign_key
        )
        if is_common is not None:
            common_df = facts_df.filter(is_common).join(
                broadcast(location_lookup.table.filter(is_common)), LOCATION.foreign_key
            )
            joined_df = joined_df.unionByName(
                sum_by(common_df, group_by, measures), allowMissingColumns=True
            )
        return sum_by(joined_df, group_by, {name: col(name) for name in measures})

    def lookup(
        self, dimension: Dimension, attributes: Sequence[str], how: str = "inner"
    ) -> Lookup:
        """Return a lookup for joining dimension attributes to facts, memoized so its size is measured only once."""
        cache_key = (dimension, *attributes, how)
        if cache_key not in self._lookups:
            dimension_df = self.table(dimension.table)
            lookup_df = dimension_df.select(
                col(dimension.key).alias(dimension.foreign_key), *attributes
            )
            is_selective = (
                dimension is LOCATION and how == "inner" and self._has_few_locations
            )
            join_keys = [dimension.foreign_key]
            frequent_df = self._frequent_keys(dimension)
            rarity = None if is_selective else key_rarity(dimension.foreign_key)
            self._lookups[cache_key] = Lookup(
                lookup_df,
                join_keys,
                how,
                is_selective,
                whole=dimension_df,
                frequent=frequent_df,
                rarity=rarity,
            )
        return self._lookups[cache_key]

    def join_calendar(
        self,
        facts_df: DataFrame,
        role: DateRole,
        aliases: Mapping[str, str],
        how: str = "left",
    ) -> DataFrame:
        """Join calendar attributes for the given date role, renaming them according to `aliases`.

        The calendar is always broadcast because it has one row per day regardless of fact table size.
        """
        aliased_columns = (
            col(attribute).alias(alias) for attribute, alias in aliases.items()
        )
        calendar_df = self.days.select(
            col(CALENDAR_KEY).alias(role.foreign_key), *aliased_columns
        )
        return facts_df.join(broadcast(calendar_df), role.foreign_key, how)

    def _frequent_keys(self, dimension: Dimension) -> DataFrame | None:
        stored_df = self._open_table(FREQUENT_KEYS_TABLE)
        if stored_df is None:
            return None
        keys_df = stored_df.filter(col("dimension") == dimension.table)
        return keys_df.select(
            col("member_key").alias(dimension.foreign_key),
            col("facts").alias("count"),
            "share",
        )

    def _lookups_for(
        self, attributes: Sequence[str], keep_unmatched: bool
    ) -> list[Lookup]:
        return [
            self.lookup(
                dimension,
                columns,
                "left" if keep_unmatched and dimension is not LOCATION else "inner",
            )
            for dimension in DIMENSIONS
            if (columns := _attributes_for_table(dimension.table, attributes))
        ]

    def _described(
        self, facts_df: DataFrame, attributes: Sequence[str], keep_unmatched: bool
    ) -> DataFrame:
        """Join dimension attributes. The calendar is joined last to keep its strings out of large-dimension shuffles."""
        facts_df = join_lookups(
            facts_df, *self._lookups_for(attributes, keep_unmatched), row_id=FACT_KEY
        )
        calendar_aliases = {
            name: name for name in _attributes_for_table(CALENDAR_TABLE, attributes)
        }
        return (
            self.join_calendar(
                facts_df,
                NOTIFIED,
                calendar_aliases,
                "left" if keep_unmatched else "inner",
            )
            if calendar_aliases
            else facts_df
        )
