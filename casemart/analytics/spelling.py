"""Fuzzy matching of misspelt neighbourhood names, which would otherwise each become a separate location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from casemart.functions.text import clean
from casemart.model import LOCATION, SOURCE_ORDER, UNKNOWN
from casemart.operators.components import connected_components
from casemart.operators.edits import build_single_edit_edges
from casemart.operators.lookup import Lookup, join_lookups
from casemart.storage.scratch import materialize


def spelling_groups(extract: DataFrame) -> DataFrame:
    """Group each municipality's known neighbourhood names into connected components, linked at edit distance 1.

    Returns one row per name. `canonical` is the group's most frequent spelling, and `group_names` and `group_rows`
    are its name and row counts.
    """
    name_counts = materialize(
        extract.groupBy(*LOCATION.attributes)
        .agg(count("*").alias("n_rows"), F.min(SOURCE_ORDER).alias("name_id"))
        .groupBy(*(clean(column).alias(column) for column in LOCATION.attributes))
        .agg(F.sum("n_rows").alias("n_rows"), F.min("name_id").alias("name_id"))
    ).filter((col("municipio") != UNKNOWN) & (col("bairro") != UNKNOWN))
    edges = build_single_edit_edges(
        name_counts, "name_id", "bairro", within="municipio"
    )
    components = materialize(connected_components(name_counts, "name_id", edges))
    groups = components.groupBy("component").agg(
        F.min(struct(-col("n_rows"), "bairro"))["bairro"].alias("canonical"),
        count("*").alias("group_names"),
        F.sum("n_rows").alias("group_rows"),
    )
    return join_lookups(
        components, Lookup(groups, ["component"]), row_id="name_id"
    ).select("municipio", "bairro", "n_rows", "canonical", "group_names", "group_rows")
