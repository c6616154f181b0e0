"""Nearest neighbours by inner product, from one vantage-point tree per shard of the vectors.

Vectors are dealt to shards by a hash of their id, so a cluster of equal vectors fills no shard more than another.
Every block of queries meets every shard's tree, and the shards' best rows are merged.

A vector takes no part, as a query or as a candidate, if it or its id is null, if it is empty or zero, or if a component
is null or not finite. Vectors meet only others of their own length. A repeated row is a candidate each time, but
rows with one id ask one query, by the greatest of their vectors. Columns other than the id and the vector are ignored.
"""

from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from casemart.llm.batches import flat, prepare_workers
from casemart.llm.vantage_tree import KnnSearch, VantageTree
from casemart.storage.scratch import materialize

RELAXATION = 1.25
# A shard, or a block of queries, holds about this many components: 4 MB.
SHARD_COMPONENTS = 1 << 19

_TREE_SCHEMA = (
    "ids array<long>, vectors array<double>, vantages array<double>, shells array<double>, lengths array<double>, "
    "copy_ranks array<long>"
)


def build_index(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Index every usable vector. The result is a written table with one tree per row, and can be stored like any."""
    vectors = _filter_valid_vectors(rows, id_col, vector_col)
    sharded = vectors.withColumn(
        "shard", pmod(xxhash64("id"), _partition_count(vectors, shard_components))
    )
    prepare_workers(rows.sparkSession)
    trees = sharded.groupBy("dimension", "shard").applyInArrow(
        _build_tree, f"dimension int, shard long, {_TREE_SCHEMA}"
    )
    return materialize(trees)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Each query's `k` nearest rows found, or all if fewer: `query_id`, `rank` from 1, the row's id and `score`.

    The score is the inner product in double precision, and ties go to the smaller id. A row with the query's own id is
    no candidate. A `relaxation` of 1 makes the search exact; a larger one prunes more and may miss neighbours.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1.")
    usable = _filter_valid_vectors(queries, id_col, vector_col)
    asked = (
        usable.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )
    n_blocks = _partition_count(usable, block_components)
    n_shards = _lookup_by_dimension(index.groupBy("dimension").agg(F.max("shard") + 1))
    tile = ["dimension", "shard", "block"]
    trees = index.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    blocks = asked.withColumn("block", pmod(xxhash64("id"), n_blocks))
    blocks = blocks.withColumn("shard", explode(sequence(lit(0), n_shards - 1)))

    prepare_workers(index.sparkSession)
    met = trees.groupBy(*tile).cogroup(blocks.groupBy(*tile))
    found = met.applyInArrow(
        partial(_search_trees, k, relaxation), "query_id long, id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return found.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col).cast("array<double>")
    # Not-a-number is greater than infinity here, so one comparison rules out both.
    largest = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    has_no_null = array_contains(vector, float("inf")).isNotNull()
    return rows.filter(
        col(id_col).isNotNull() & (largest > 0) & (largest < float("inf")) & has_no_null
    ).select(
        col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )


def _partition_count(vectors: DataFrame, components: int) -> Column:
    """Into how many parts of about so many components the vectors of a row's dimension go."""
    return _lookup_by_dimension(
        vectors.groupBy("dimension").agg(ceil(F.sum("dimension") / components))
    )


def _lookup_by_dimension(numbers: DataFrame) -> Column:
    """A lookup by a row's dimension, from a table of one number for each length of vector; there is usually one."""
    pairs = (lit(value) for row in numbers.collect() for value in row)
    return try_element_at(create_map(*pairs).cast("map<int, long>"), col("dimension"))


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), flat(rows["vector"].combine_chunks())[0].reshape(
        rows.num_rows, -1
    )


def _build_tree(rows: pa.Table) -> pa.Table:
    tree = VantageTree.build(*_ids_and_vectors(rows))
    arrays = {name: [values.ravel()] for name, values in vars(tree).items()}
    return pa.table(
        {"dimension": rows["dimension"][:1], "shard": rows["shard"][:1], **arrays}
    )


def _search_trees(
    k: int, relaxation: float, trees: pa.Table, queries: pa.Table
) -> pa.Table:
    names = ["query_id", "id", "score"]
    if not trees.num_rows or not queries.num_rows:
        return pa.table(
            [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)], names
        )
    ids, vectors, vantages, *ranges, ranks = (
        trees[field.name][0].values.to_numpy() for field in fields(VantageTree)
    )
    vectors = vectors.reshape(len(ids), -1)
    shells, lengths = (values.reshape(-1, 2, 2) for values in ranges)
    tree = VantageTree(
        ids, vectors, vantages.reshape(-1, vectors.shape[1]), shells, lengths, ranks
    )
    query_ids, asked = _ids_and_vectors(queries)
    search = KnnSearch(tree, query_ids, asked, k, relaxation)
    query, place = np.nonzero(search.scores > -np.inf)
    return pa.table(
        [query_ids[query], search.ids[query, place], search.scores[query, place]], names
    )
