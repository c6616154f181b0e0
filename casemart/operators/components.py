"""Connected components by iterative graph contraction.

Each iteration merges every node into its lowest-ranked neighbour and drops the resulting self-loops.
With a pseudo-random ranking, the graph shrinks by a constant factor per iteration, even if it is one
long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from casemart.operators.lookup import Lookup, join_lookups
from casemart.storage.scratch import Scratch

# Most near-duplicate clusters are star graphs, which collapse within a few iterations when ranked by id.
_ID_ORDERED_ITERATIONS = 3


def connected_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column holding the smallest node id in each node's connected component."""
    labels = compute_component_labels(edges, Scratch(nodes.sparkSession)).toDF(
        id_col, "component"
    )
    labelled = join_lookups(nodes, Lookup(labels, [id_col], "left"), row_id=id_col)
    return labelled.select(
        *nodes.columns, coalesce("component", id_col).alias("component")
    )


def compute_component_labels(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` that has an edge to another node with the smallest id in its `component`.

    `edges` has the bigint columns `a` and `b`. Each iteration is checkpointed to `scratch`, so losing an executor
    recomputes at most one iteration.
    """
    mappings = []
    edges = scratch.materialize(edges.select("a", "b").filter(col("a") != col("b")))
    while not edges.isEmpty():
        mapping = scratch.materialize(_find_min_neighbours(edges, step=len(mappings)))
        mappings.append(mapping)
        endpoint_lookups = [
            Lookup(mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        contracted = join_lookups(
            edges.withColumn("edge", xxhash64("a", "b")),
            *endpoint_lookups,
            row_id="edge",
        )
        edges = scratch.materialize(
            _deduplicate_edges(contracted.select("new_a", "new_b").toDF("a", "b"))
        )
    if not mappings:
        return edges.toDF("node", "component")

    # Compose the mappings in reverse order to keep all but the final join small.
    labels = mappings[-1]
    for previous_mapping in reversed(mappings[:-1]):
        labels = scratch.materialize(
            relabel_components(previous_mapping, labels, row_id="node")
        )
    if len(mappings) <= _ID_ORDERED_ITERATIONS:
        return labels
    return scratch.materialize(
        relabel_components(
            labels, labels.groupBy("component").agg(F.min("node")), row_id="node"
        )
    )


def relabel_components(
    df: DataFrame, label_mapping: DataFrame, row_id: str
) -> DataFrame:
    """Remap `component` using `label_mapping`, a table of old and new labels. Unmapped labels are unchanged."""
    joined = join_lookups(
        df,
        Lookup(label_mapping.toDF("component", "_into"), ["component"], "left"),
        row_id=row_id,
    )
    return joined.withColumn("component", coalesce("_into", "component")).select(
        *df.columns
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node in `edges` to the lowest-ranked of itself and its neighbours, using this iteration's ranking."""

    def rank(node_col: str):
        return (
            col(node_col)
            if step < _ID_ORDERED_ITERATIONS
            else xxhash64(lit(step), node_col)
        )

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("component")
    )
