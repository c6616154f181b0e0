"""Skew-aware joins between a large table and its lookup tables."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from casemart.operators.concurrency import run_concurrently
from casemart.operators.reshape import union_all
from casemart.operators.sizing import (
    build_broadcast_filter,
    is_much_larger,
    estimate_size_bytes,
    exceeds_task_row_limit,
    fits_broadcast,
    has_fixed_width,
    repartition_by_row_count,
    get_shuffle_partitions,
)

# Salt buckets are smaller than a partition so that they spread evenly across partitions. A key is hot if it
# fills more than one bucket, so the bucket count also bounds the number of hot keys per lookup.
_SALT_BUCKETS_PER_PARTITION = 8
# Sample size for hot key detection. It affects only how the join is balanced, not its result.
_SAMPLE_BYTES = 16 * 1024 * 1024
_MIN_SAMPLE_FRACTION = 0.001
# Bitmap filter size, packed 64 bits per row: at most 6 MB to broadcast, regardless of the number of keys.
_FILTER_BITS = 2**24


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with one or a few rows per join key. The key columns `on` have the same names on both sides.

    Set `selective` on an inner lookup if most input rows have no match. `known_large` skips the size check.
    If the table is a projection of `whole`, that is measured first, since its size applies to any projection.
    `frequent` supplies known frequent keys, with their `count` and `share` of the input rows, to avoid sampling.
    `rarity` is a positive expression of the key alone that tends to be low for frequent keys. If it is set, the
    lowest-rarity subset of a large table is broadcast, and only input rows with other keys are shuffled.
    """

    table: DataFrame
    on: Sequence[str]
    how: Literal["inner", "left"] = "inner"
    selective: bool = False
    known_large: bool = False
    whole: DataFrame | None = None
    frequent: DataFrame | None = None
    rarity: Column | None = None

    @cached_property
    def is_small(self) -> bool:
        tables = [self.table] if self.whole is None else [self.whole, self.table]
        return not self.known_large and any(map(fits_broadcast, tables))

    @cached_property
    def is_common(self) -> Column | None:
        """A predicate for the keys in the broadcastable subset of the table, or None if there is no such subset."""
        return (
            None
            if self.rarity is None
            else build_broadcast_filter(self.table, self.rarity)
        )

    @property
    def adds_text(self) -> bool:
        """Whether the join adds any variable-width columns."""
        return not all(
            has_fixed_width(field)
            for field in self.table.schema
            if field.name not in self.on
        )


def join_lookups(
    rows: DataFrame, *lookups: Lookup, row_id: str, n_rows: int = 0
) -> DataFrame:
    """Join `rows` to every lookup, using a broadcast join where size allows and a salted shuffle join otherwise.

    To minimize shuffled data, selective lookups prefilter the rows, and small lookups with variable-width columns are
    joined last. `row_id` is a column that varies among rows with the same key. Salting by it is deterministic, so a
    row goes to the same partition when a task is retried. If the row count `n_rows` is given, each shuffle uses
    enough partitions to sort each one in memory.
    """
    measure_lookup_sizes(lookups)
    small_lookups = [lookup for lookup in lookups if lookup.is_small]
    large_lookups = sorted(
        (lookup for lookup in lookups if not lookup.is_small),
        key=lambda lookup: lookup.adds_text,
    )
    if not large_lookups:
        return _apply_broadcast_joins(rows, small_lookups)

    for lookup in lookups:
        if lookup.selective:
            rows = bitmap_semi_join(rows, lookup.table, lookup.on)
    hot_keys = _find_hot_keys(rows, large_lookups)
    rows = _apply_broadcast_joins(
        rows, [lookup for lookup in small_lookups if not lookup.adds_text]
    )
    hybrid_joins = []
    for lookup, bucket_counts in zip(large_lookups, hot_keys, strict=True):
        if lookup.is_common is None:
            rows = _salted_join(rows, lookup, bucket_counts, row_id, n_rows)
        else:
            hybrid_joins.append((lookup, bucket_counts))
    rows = _apply_hybrid_joins(
        rows,
        sorted(hybrid_joins, key=lambda join: estimate_size_bytes(join[0].table)),
        row_id,
        n_rows,
    )
    return _apply_broadcast_joins(
        rows, [lookup for lookup in small_lookups if lookup.adds_text]
    )


def measure_lookup_sizes(lookups: Sequence[Lookup]) -> None:
    """Compute and cache `is_small` for the lookups concurrently instead of one job at a time."""
    if len(lookups) > 1:
        run_concurrently(
            lookups[0].table.sparkSession,
            *(partial(getattr, lookup, "is_small") for lookup in lookups),
        )


def bitmap_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a superset of the `rows` whose key occurs in `keys`, without shuffling `rows`.

    The keys are hashed into a fixed-size bitmap, so the false positive rate grows with the number of keys.
    """
    return _join_key_bitmap(rows, keys, on, "left_semi")


def bitmap_anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the `rows` that `bitmap_semi_join` filters out."""
    return _join_key_bitmap(rows, keys, on, "left_anti")


def _join_key_bitmap(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    bit_index = pmod(_key_hash(rows, on), lit(_FILTER_BITS))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bitmap = keys.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    is_set = (word_index == col("_filter_word")) & (
        bit_get("_filter_bits", bit_offset) == 1
    )
    return rows.join(broadcast(bitmap), is_set, how)


def prefilter_by_batch_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return a superset of the `stored` rows whose key occurs in `batch`.

    A stored table much larger than the batch is filtered during the scan, to avoid a full shuffle for a small batch.
    """
    return (
        bitmap_semi_join(stored, batch, [key])
        if is_much_larger(stored, batch)
        else stored
    )


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key cast to its types in `rows`, since equal keys of different types would hash differently."""
    return xxhash64(*(col(name).try_cast(rows.schema[name].dataType) for name in on))


def _apply_broadcast_joins(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    for lookup in lookups:
        rows = rows.join(broadcast(lookup.table), list(lookup.on), lookup.how)
    return rows


def _apply_hybrid_joins(
    rows: DataFrame,
    joins: Sequence[tuple[Lookup, dict[int, int]]],
    row_id: str,
    n_rows: int,
) -> DataFrame:
    """Use broadcast joins up to a row's first rare key and shuffle joins from there on. List the largest table last."""
    if not joins:
        return rows
    (first, _), *remaining_joins = joins
    rare = rows.filter(~first.is_common)
    n_rare = rare.count() if exceeds_task_row_limit(n_rows) else 0
    for lookup, bucket_counts in joins:
        rare = _salted_join(rare, lookup, bucket_counts, row_id, n_rare)
    common = _apply_hybrid_joins(
        rows.filter(first.is_common), remaining_joins, row_id, n_rows - n_rare
    )
    return common.join(
        broadcast(first.table.filter(first.is_common)), list(first.on), first.how
    ).unionByName(rare)


def _find_hot_keys(rows: DataFrame, lookups: Sequence[Lookup]) -> list[dict[int, int]]:
    """For each lookup, map the hash of each key that needs more than one salt bucket to its bucket count."""
    bucket_counts = [{} for _ in lookups]
    if rows.isStreaming:
        return bucket_counts
    has_stats = all(lookup.frequent is not None for lookup in lookups)
    stats = (_get_known_key_frequencies if has_stats else _probed_shares)(
        rows, lookups
    ).toDF("lookup", "key", "count", "share")
    n_buckets = least(
        ceil(col("share") * get_shuffle_partitions(rows) * _SALT_BUCKETS_PER_PARTITION),
        "count",
    )
    for index, key_hash, n in (
        stats.select("lookup", "key", n_buckets.alias("n"))
        .filter(col("n") > 1)
        .collect()
    ):
        bucket_counts[index][key_hash] = n
    return bucket_counts


def _get_known_key_frequencies(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Return the lookup index, key hash, row count and share of rows for each known frequent key."""
    hashed = (
        lookup.frequent.select(
            _key_hash(rows, lookup.on).alias("key"), "count", "share"
        )
        for lookup in lookups
    )
    return union_all(
        [
            keys.select(lit(index).alias("lookup"), "*")
            for index, keys in enumerate(hashed)
        ]
    )


def _probed_shares(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Like `_get_known_key_frequencies`, but for the keys that occur more than once in a sample of `rows`."""
    sample = rows.sample(
        min(
            max(
                _SAMPLE_BYTES / max(estimate_size_bytes(rows), 1), _MIN_SAMPLE_FRACTION
            ),
            1.0,
        ),
        seed=0,
    )
    counts = sample.select(
        posexplode(array(*(_key_hash(rows, lookup.on) for lookup in lookups)))
    )
    counts = counts.groupBy("pos", "col").count().filter(col("count") > 1)
    return counts.withColumn(
        "share", try_divide("count", sample.agg(count("*")).scalar())
    )


def _salted_join(
    rows: DataFrame,
    lookup: Lookup,
    bucket_counts: dict[int, int],
    row_id: str,
    n_rows: int,
) -> DataFrame:
    """Join on a salted key, spreading each hot key's rows across its buckets and replicating its lookup rows to each.

    The merge hint prevents Spark from broadcasting either side based on a compressed size estimate.
    """
    n_buckets = _salt_bucket_count(bucket_counts)

    def add_key_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", _key_hash(rows, lookup.on))

    salted = add_key_hash(rows).select(
        *rows.columns, pmod(F.hash(row_id), n_buckets).alias("_salt")
    )
    replicated = add_key_hash(lookup.table).select(
        *lookup.table.columns, explode(sequence(lit(0), n_buckets - 1)).alias("_salt")
    )
    join_keys = [*lookup.on, "_salt"]
    salted, replicated = (
        repartition_by_row_count(df, n_rows, *join_keys) for df in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), join_keys, lookup.how).drop("_salt")


def _salt_bucket_count(bucket_counts: dict[int, int]) -> Column:
    """Return the salt bucket count for `_key_hash`, rounded up to a power of two so that few IN checks are needed."""
    hashes_by_count = defaultdict(list)
    for key_hash, n in bucket_counts.items():
        hashes_by_count[1 << (n - 1).bit_length()].append(f"{key_hash}L")
    branches = (
        when(expr(f"_key_hash IN ({', '.join(hashes)})"), n)
        for n, hashes in hashes_by_count.items()
    )
    return coalesce(*branches, lit(1))
