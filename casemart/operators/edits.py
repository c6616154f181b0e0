"""Matching of texts at edit distance 1 without pairwise comparisons.

A pattern is a text with a wildcard substituted for one character or inserted at one position. Two distinct texts are
at edit distance 1 if and only if they share a pattern. Each pattern is keyed by the hashes of the prefix and suffix
around its wildcard. These are XORs of one hash per character and position, so all patterns of a text can be computed
from cumulative XORs in time linear in its length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from casemart.operators.sizing import get_shuffle_partitions

# Two independent 64-bit hashes make the collision probability negligible at any practical number of patterns.
_HASH_SEEDS = (1, 2)


def build_single_edit_edges(
    texts: DataFrame, id_col: str, text_col: str, within: str
) -> DataFrame:
    """Return edges `a`, `b` with the same connectivity as the edit-distance-1 graph of each group's distinct texts.

    Texts that share a pattern are each linked to the minimum id among them. They differ in one character, so their
    number is bounded by the alphabet size.
    """
    # The explode multiplies the partition sizes, so set an explicit count to keep small partitions from being coalesced.
    positions = texts.repartition(get_shuffle_partitions(texts), id_col).select(
        col(id_col).alias("a"),
        length(text_col).alias("length"),
        *(xxhash64(lit(seed), within).alias(f"group_{seed}") for seed in _HASH_SEEDS),
        posexplode(array_append(split(text_col, ""), lit(""))).alias(
            "gap", "next_char"
        ),
    )
    prefix_window = (
        Window.partitionBy("a")
        .orderBy("gap")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    text_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_char(seed: int, position: Column) -> Column:
        return when(
            col("next_char") != "", xxhash64(lit(seed), position, "next_char")
        ).otherwise(0)

    def prefix_xor(value: Column) -> Column:
        return coalesce(bit_xor(value).over(prefix_window), lit(0))

    insertions, substitutions = [], []
    for seed in _HASH_SEEDS:
        forward_hash = hash_char(seed, col("gap"))
        backward_hash = hash_char(seed, col("gap") - col("length"))
        prefix_hash = prefix_xor(forward_hash).bitwiseXOR(col(f"group_{seed}"))
        suffix_hash = (
            bit_xor(backward_hash)
            .over(text_window)
            .bitwiseXOR(prefix_xor(backward_hash))
        )
        insertions.append(prefix_hash.bitwiseXOR(suffix_hash))
        substitutions.append(
            prefix_hash.bitwiseXOR(suffix_hash).bitwiseXOR(backward_hash)
        )

    patterns = positions.select(
        "a", array(array(*insertions), array(*substitutions)).alias("patterns")
    ).select("a", explode("patterns").alias("pattern"))
    min_id = F.min("a").over(
        Window.partitionBy(*(col("pattern")[i] for i in range(len(_HASH_SEEDS))))
    )
    return patterns.select("a", min_id.alias("b")).filter(col("a") != col("b"))
