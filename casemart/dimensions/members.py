"""Match an extract's dimension members to stored ones and assign surrogate keys to new members.

All dimensions are processed together in one long-format table of `dimension`, `natural_key` and `region` (empty for
unversioned dimensions), so the extract is scanned and aggregated once regardless of the number of dimensions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    element_at,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from casemart.functions.keys import key_rarity, split_natural_key
from casemart.model import (
    DIMENSIONS,
    MISSING,
    SOURCE_ORDER,
    PRIMARY_KEYS,
    REGION,
    STATE,
    Dimension,
)
from casemart.operators.concurrency import run_concurrently
from casemart.operators.literals import create_local_dataframe
from casemart.operators.lookup import Lookup, join_lookups, measure_lookup_sizes
from casemart.operators.numbering import (
    RunningSums,
    block_column_name,
    add_dense_ids,
    add_block_column,
)
from casemart.operators.packing import BitPackingLayout, Ranges, compute_value_ranges
from casemart.operators.reshape import union_all
from casemart.operators.sizing import (
    build_broadcast_filter,
    exceeds_task_row_limit,
    repartition_by_row_count,
)

MEMBER_COLUMNS = ("dimension", "natural_key", "region")
MEMBER_KEY_COLUMNS = ("dimension", "member_key")


@dataclass(frozen=True)
class KeyUsage:
    """Surrogate key statistics for a stored dimension. The defaults represent a missing or empty table."""

    rows: int = 0
    highest: int = MISSING
    has_default: bool = False

    @property
    def next_key(self) -> int:
        return max(self.highest, MISSING) + 1

    @property
    def has_members(self) -> bool:
        return self.rows > self.has_default


@dataclass(frozen=True)
class _SplitKeyMap:
    """The broadcastable part of a key map (`common`) and the resolved keys of the rows it does not cover (`found`).

    `n_rows` and `n_found` count all source rows and those in `found`. Both are 0 if the key map has no row counts.
    """

    common: DataFrame
    found: DataFrame
    n_rows: int
    n_found: int


def collect_key_usage(tables: Mapping[str, DataFrame | None]) -> dict[str, KeyUsage]:
    """Collect surrogate key statistics for the given dimension tables in a single job."""
    key_dfs = [
        df.select(lit(table).alias("table"), col(PRIMARY_KEYS[table]).alias("key"))
        for table, df in tables.items()
        if df is not None
    ]
    usage = dict.fromkeys(tables, KeyUsage())
    if key_dfs:
        summary_df = (
            union_all(key_dfs)
            .groupBy("table")
            .agg(F.count("*"), F.max("key"), bool_or(col("key") == MISSING))
        )
        usage.update(
            (table, KeyUsage(*stats)) for table, *stats in summary_df.collect()
        )
    return usage


def _member_columns(dimension: Dimension) -> list[Column]:
    return [
        lit(dimension.table).alias("dimension"),
        col(dimension.natural_key).alias("natural_key"),
        (col(REGION) if dimension.versioned else lit("")).alias("region"),
    ]


def explode_members(
    source_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Explode each source row into one row per dimension, with the member columns and `src_order`."""
    return source_df.select(
        inline(array(*(struct(*_member_columns(d)) for d in dimensions))), SOURCE_ORDER
    )


def match_members(
    source_df: DataFrame, stored_tables: Mapping[Dimension, DataFrame | None]
) -> DataFrame:
    """Return the distinct source members with `first_seen`, `n_rows` and `stored_key` (null for new members).

    One aggregation both deduplicates members and matches them to stored ones. This avoids a join and reduces a
    skewed member to one row per task before the shuffle. If a stored member has duplicates, the highest key is used.
    """
    members_df = explode_members(source_df, list(stored_tables)).withColumn(
        "stored_key", lit(None).cast("long")
    )
    for dimension, df in stored_tables.items():
        if df is not None:
            existing_df = df.select(
                *_member_columns(dimension), col(dimension.key).alias("stored_key")
            )
            members_df = members_df.unionByName(existing_df, allowMissingColumns=True)
    return (
        members_df.groupBy(*MEMBER_COLUMNS)
        .agg(
            F.min(SOURCE_ORDER).alias("first_seen"),
            F.count(SOURCE_ORDER).alias("n_rows"),
            F.max("stored_key").alias("stored_key"),
        )
        .filter(col("first_seen").isNotNull())
    )


def assign_surrogate_keys(
    matched_df: DataFrame, usage: Mapping[str, KeyUsage]
) -> DataFrame:
    """Add `member_key` and `is_new`. New members continue their dimension's key sequence in first-seen order."""
    next_keys = create_map(
        *(
            lit(item)
            for table, stats in usage.items()
            for item in (table, stats.next_key)
        )
    )
    stored_key = col("stored_key")
    ranked_df = add_dense_ids(
        matched_df.filter(stored_key.isNull()),
        "first_seen",
        "_rank",
        within=["dimension"],
    )
    new_df = ranked_df.withColumn(
        "member_key", col("_rank") - 1 + element_at(next_keys, col("dimension"))
    )
    existing_df = matched_df.filter(stored_key.isNotNull()).withColumn(
        "member_key", stored_key
    )
    columns = [
        *MEMBER_COLUMNS,
        "member_key",
        "n_rows",
        stored_key.isNull().alias("is_new"),
    ]
    return existing_df.select(columns).unionByName(new_df.select(columns))


def compute_dimension_growth(
    source_df: DataFrame, stored_tables: Mapping[Dimension, DataFrame | None]
) -> DataFrame:
    """Return each dimension's size and next key, with counts of source members, new members and rows using new ones."""
    usage = collect_key_usage(
        {dimension.table: df for dimension, df in stored_tables.items()}
    )
    sizes_df = create_local_dataframe(
        source_df.sparkSession,
        [(table, stats.rows, stats.next_key) for table, stats in usage.items()],
        "dimension string, stored_rows long, next_key long",
    )
    is_new = col("stored_key").isNull()
    growth_df = (
        match_members(source_df, stored_tables)
        .groupBy("dimension")
        .agg(
            F.count("*").alias("extract_members"),
            count_if(is_new).alias("new_members"),
            F.sum(when(is_new, col("n_rows"))).alias("rows_with_new"),
        )
    )
    return sizes_df.join(growth_df, "dimension", "left").fillna(0)


def build_key_map(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the natural-to-surrogate key map for one dimension, using its column names and including `n_rows`."""
    return members_df.filter(col("dimension") == dimension.table).select(
        col("member_key").alias(dimension.key),
        col("natural_key").alias(dimension.natural_key),
        *([col("region").alias(REGION)] if dimension.versioned else []),
        "n_rows",
    )


def build_stored_key_map(stored_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the highest surrogate key for each member of a stored dimension, including expired versions."""
    return stored_df.groupBy(*_identity_columns(dimension)).agg(
        F.max(dimension.key).alias(dimension.key)
    )


def build_new_member_rows(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build dimension rows for new members. SCD2 columns for a versioned dimension must be added separately."""
    values = split_natural_key(dimension.natural_key)
    return build_key_map(members_df.filter("is_new"), dimension).select(
        dimension.key,
        *(
            values[i].alias(attribute)
            for i, attribute in enumerate(dimension.attributes)
        ),
        *([REGION, lit(STATE).alias("estado")] if dimension.versioned else []),
        dimension.natural_key,
    )


def attach_foreign_keys(
    source_df: DataFrame,
    key_maps: Mapping[Dimension, DataFrame],
    numbering: RunningSums | None = None,
    complete: bool = False,
) -> DataFrame:
    """Replace each row's member-identifying columns with foreign keys, using -1 for unmatched members.

    Each key map must have one row per member. Regardless of map size, the rows are shuffled at most once, without
    their natural keys. An optional `numbering` by `src_order` reuses that shuffle. Set `complete` if the maps cover
    every source member: large maps are then joined on hashes instead of strings, provided no two members collide.
    When numbering a large input, an extra scan computes integer ranges so values can be bit-packed for the shuffle.
    """
    fk_maps = {
        d: keys.withColumnRenamed(d.key, d.foreign_key) for d, keys in key_maps.items()
    }
    ranges = {}
    if numbering and exceeds_task_row_limit(numbering.n_rows):
        ranges = compute_value_ranges(
            source_df.drop(SOURCE_ORDER),
            *(keys.select(d.foreign_key) for d, keys in fk_maps.items()),
        )
    small_lookups, large_maps = _split_broadcastable_maps(fk_maps)
    if (
        complete
        and large_maps
        and _hashes_are_unique(
            hashed_maps := {
                d: _with_member_hash(keys, d) for d, keys in large_maps.items()
            }
        )
    ):
        source_df = reduce(_with_member_hash, hashed_maps, source_df)
        hashed_lookups, large_maps = _split_broadcastable_maps(hashed_maps)
        small_lookups += hashed_lookups
    keyed_df = join_lookups(source_df, *small_lookups, row_id=SOURCE_ORDER).drop(
        *(column for lookup in small_lookups for column in lookup.on)
    )
    if large_maps:
        keyed_df = _join_large_key_maps(keyed_df, source_df, large_maps, ranges)
    elif numbering:
        keyed_df = _repartition_by_block(keyed_df, numbering.n_rows, ranges)
    keyed_df = keyed_df.fillna(
        MISSING, [dimension.foreign_key for dimension in key_maps]
    )
    return (numbering.add_to(keyed_df) if numbering else keyed_df).drop(
        block_column_name(SOURCE_ORDER)
    )


def _split_broadcastable_maps(
    key_maps: Mapping[Dimension, DataFrame],
) -> tuple[list[Lookup], dict[Dimension, DataFrame]]:
    """Split key maps into broadcastable lookups and maps that are too large to broadcast."""
    lookups = {
        d: Lookup(keys.drop("n_rows"), _join_columns(keys, d), "left")
        for d, keys in key_maps.items()
    }
    measure_lookup_sizes(list(lookups.values()))
    large_maps = {
        dimension: keys
        for dimension, keys in key_maps.items()
        if not lookups[dimension].is_small
    }
    return [lookup for lookup in lookups.values() if lookup.is_small], large_maps


def _with_member_hash(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Replace the member-identifying columns with a single hash, stored in the natural key column."""
    natural_key, *other_columns = _identity_columns(dimension)
    return rows.withColumn(natural_key, xxhash64(natural_key, *other_columns)).drop(
        *other_columns
    )


def _hashes_are_unique(hashed: Mapping[Dimension, DataFrame]) -> bool:
    hash_dfs = (
        keys.select(lit(d.table), d.natural_key).toDF("dimension", "hash")
        for d, keys in hashed.items()
    )
    return (
        union_all(hash_dfs)
        .groupBy("dimension", "hash")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def _repartition_by_block(rows: DataFrame, n_rows: int, ranges: Ranges) -> DataFrame:
    blocks_df = add_block_column(rows, SOURCE_ORDER)
    layout = BitPackingLayout(blocks_df.schema, ranges)
    return layout.unpack(
        repartition_by_row_count(
            layout.pack(blocks_df), n_rows, block_column_name(SOURCE_ORDER)
        )
    )


def _join_large_key_maps(
    rows: DataFrame,
    source_df: DataFrame,
    key_maps: Mapping[Dimension, DataFrame],
    ranges: Ranges,
) -> DataFrame:
    """Broadcast-join the most frequent members' keys. Resolve the rest separately and merge them in with a window.

    `rows` is `source_df` with additional columns. A member hash distinguishes rows with the same `src_order`.
    """
    foreign_keys = [dimension.foreign_key for dimension in key_maps]
    join_keys = [
        column
        for dimension, keys in key_maps.items()
        for column in _join_columns(keys, dimension)
    ]
    members_hash = F.hash(*join_keys)
    hashed_df = source_df.withColumn("_members", members_hash)
    splits = run_concurrently(
        rows.sparkSession,
        *(
            partial(_split_key_map_by_frequency, hashed_df, *item)
            for item in key_maps.items()
        ),
    )
    for dimension, split in zip(key_maps, splits, strict=True):
        rows = rows.join(
            broadcast(split.common), _join_columns(split.common, dimension), "left"
        )
    has_null_key = array_contains(array(*map(isnull, foreign_keys)), True)
    rows = rows.withColumns(
        {"_members": when(has_null_key, members_hash), "_is_row": lit(True)}
    ).drop(*join_keys)
    for split in splits:
        rows = rows.unionByName(split.found, allowMissingColumns=True)
    n_shuffle_rows = max(split.n_rows for split in splits) + sum(
        split.n_found for split in splits
    )
    blocks_df = _repartition_by_block(rows, n_shuffle_rows, ranges)
    source_row_window = (
        Window.partitionBy(block_column_name(SOURCE_ORDER))
        .orderBy(SOURCE_ORDER, "_members")
        .rangeBetween(0, 0)
    )
    resolved_keys = {
        key: coalesce(key, F.max(key).over(source_row_window)) for key in foreign_keys
    }
    return (
        blocks_df.withColumns(resolved_keys)
        .filter("_is_row")
        .drop("_members", "_is_row")
    )


def _split_key_map_by_frequency(
    hashed: DataFrame, dimension: Dimension, keys: DataFrame
) -> _SplitKeyMap:
    join_keys = _join_columns(keys, dimension)
    has_counts = "n_rows" in keys.columns
    is_common = build_broadcast_filter(
        keys, 1 / col("n_rows") if has_counts else key_rarity(dimension.foreign_key)
    )
    if is_common is None:
        is_common = lit(False)
    common_df = keys.filter(is_common).drop("n_rows")
    rare_df = keys.filter(~is_common)
    frequent_df = None
    n_rows = n_rare = 0
    if has_counts:
        counts = keys.agg(
            F.sum("n_rows"), F.sum(when(~is_common, col("n_rows")))
        ).first()
        n_rows, n_rare = (count or 0 for count in counts)
        frequent_df = rare_df.select(
            *join_keys,
            col("n_rows").alias("count"),
            (col("n_rows") / max(n_rare, 1)).alias("share"),
        )
    unmatched_df = hashed.select(SOURCE_ORDER, "_members", *join_keys).join(
        broadcast(common_df), join_keys, "left_anti"
    )
    lookup = Lookup(
        rare_df.drop("n_rows"), join_keys, known_large=True, frequent=frequent_df
    )
    return _SplitKeyMap(
        common_df,
        join_lookups(unmatched_df, lookup, row_id=SOURCE_ORDER, n_rows=n_rare).drop(
            *join_keys
        ),
        n_rows,
        n_rare,
    )


def count_facts_per_key(facts_df: DataFrame) -> DataFrame:
    """Count the facts referencing each `member_key` of each `dimension` in a single pass."""
    foreign_keys = (
        struct(lit(d.table), col(d.foreign_key).alias("key")) for d in DIMENSIONS
    )
    return (
        facts_df.select(inline(array(*foreign_keys)))
        .toDF(*MEMBER_KEY_COLUMNS)
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(F.count("*").alias("facts"))
    )


def _identity_columns(dimension: Dimension) -> list[str]:
    return (
        [dimension.natural_key, REGION]
        if dimension.versioned
        else [dimension.natural_key]
    )


def _join_columns(keys: DataFrame, dimension: Dimension) -> list[str]:
    return [column for column in _identity_columns(dimension) if column in keys.columns]
