"""Self-contained fact exports for tools and warehouses that do not share the dimension tables."""

from pyspark.sql import DataFrame

from casemart.dimensions.star import Star
from casemart.model import (
    AGE,
    DATE_ROLES,
    DIMENSIONS,
    FACT_COUNT,
    FACT_KEY,
    MEASURES,
    REGION,
    UNKNOWN,
)
from casemart.operators.lookup import join_lookups
from casemart.operators.sizing import spread
from casemart.plans.warehouse import Warehouse

FLAT_TABLE = "flat_notifications"


def flatten(star: Star) -> DataFrame:
    """Denormalize the facts with their dates and attributes. Unmatched keys yield null dates or `UNKNOWN` text."""
    facts = spread(star.facts, FACT_KEY)
    for role in DATE_ROLES:
        facts = star.join_calendar(facts, role, {"data": role.column})
    dimension_cols = {
        d: [*d.attributes, REGION] if d.versioned else list(d.attributes)
        for d in DIMENSIONS
    }
    attributes = [name for names in dimension_cols.values() for name in names]
    joined_df = join_lookups(
        facts,
        *(star.lookup(d, names, "left") for d, names in dimension_cols.items()),
        row_id=FACT_KEY,
    )
    return joined_df.select(
        FACT_KEY,
        *(role.column for role in DATE_ROLES),
        *attributes,
        AGE,
        FACT_COUNT,
        *(measure.column for measure in MEASURES),
    ).fillna(UNKNOWN, attributes)


def export_flat(warehouse: Warehouse, star: Star | None = None) -> DataFrame:
    """Write the denormalized star schema, overwriting any previous export, and return the stored table."""
    return warehouse.derive(FLAT_TABLE, flatten, star)


def with_natural_keys(star: Star, facts: DataFrame | None = None) -> DataFrame:
    """Replace the facts' surrogate keys, which depend on load order, with natural keys.

    If provided, `facts` is used instead of `star.facts` and may have extra columns.
    """
    facts = star.facts if facts is None else facts
    dimension_cols = {
        d: [d.natural_key, REGION, "versao"] if d.versioned else [d.natural_key]
        for d in DIMENSIONS
    }
    replacements = {
        dimension.foreign_key: names for dimension, names in dimension_cols.items()
    }
    lookups = (
        star.lookup(dimension, names, "left")
        for dimension, names in dimension_cols.items()
    )
    joined_df = join_lookups(
        facts, *lookups, row_id=FACT_KEY, n_rows=star.facts.count()
    )
    return joined_df.select(
        *(
            name
            for column in facts.columns
            for name in replacements.get(column, [column])
        )
    )
