"""Mix corpus sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. Each output slot gets a van der Corput point, which is mapped to a source using the cumulative
source weights. A source's n-th slot then takes its n-th block. The first 2^m points are exactly the multiples of 2^-m,
so every source gets exactly as many slots as it needs.

Only built-in DataFrame operations are used. Global sorts are limited to tables with one row per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from casemart.llm.batches import temp_column_name
from casemart.llm.words import WORD_PATTERN
from casemart.operators.lookup import Lookup, join_lookups
from casemart.storage.scratch import materialize

BLOCK_WORDS = 2048

# Prefix sums over a source's documents or slots use 2 ** _PART_BITS partitions, to avoid skew from a dominant source.
_PART_BITS = 10

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of sources.

    `documents` has one row per id and source: its `size` in words, and its source's `source_size` and `target`.
    `stream` has one row per document span within a block: the block's `slot`, the span's `offset` in the block, the
    document's id and source, and the span's `first_word` (zero-based) and `n_words`. Sorting by slot and offset gives
    the training order; slot numbers are not contiguous.
    """

    documents: DataFrame
    stream: DataFrame
    id_col: str
    source_col: str

    def usage(self) -> DataFrame:
        """Return `documents` with a `taken` column: the number of words sampled from each, including repeats."""
        key_cols = [self.id_col, self.source_col]
        combined = self.documents.unionByName(
            self.stream.select(*key_cols, "n_words"), allowMissingColumns=True
        )
        doc_stats = (
            F.max(name).alias(name) for name in ("size", "source_size", "target")
        )
        return combined.groupBy(*key_cols).agg(
            *doc_stats, coalesce(F.sum("n_words"), lit(0)).alias("taken")
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of `docs` as often as it is sampled, rounding the one partial document per source."""
        copies_col = temp_column_name()
        join_key = temp_column_name()
        doc_key = struct(
            col(self.id_col), col(self.source_col).cast("string").alias(self.source_col)
        )
        n_copies = F.round(try_divide("taken", "size")).cast("int")
        counts = (
            self.usage()
            .select(doc_key.alias(join_key), n_copies.alias(copies_col))
            .filter(col(copies_col) > 0)
        )
        joined = docs.withColumn(join_key, doc_key).join(
            counts.hint("shuffle_hash"), join_key
        )
        return joined.withColumn(
            copies_col, explode(sequence(lit(1), copies_col))
        ).drop(join_key, copies_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Plan a mix of `total_share` times the word count of `docs`, using each document at most `max_repeats` times.

    `weights` is either a mapping from source to weight (0 if absent) or a sequence cycled over the sorted sources. A
    source too small for its share is capped at its repeat limit, and the remainder is redistributed by weight. Each
    source contributes its target, rounded to whole words. The result is deterministic for a given input and seed.

    A null source is treated as a separate source and sorts last. A null text has size 0, and documents of size 0 are
    never sampled. Rows with the same id (including null) and source count as one document with their sizes summed.
    Other columns are ignored.
    """
    n_words = coalesce(
        regexp_count(col(text_col).cast("string"), lit(WORD_PATTERN)), lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(col(source_col).cast("string").alias("name")).alias("source")
    sizes = materialize(
        docs.groupBy(col(id_col).alias("id"), source).agg(F.sum(n_words).alias("size"))
    )
    sources = materialize(
        _with_quotas(
            _compute_source_targets(sizes, weights, total_share, max_repeats),
            block_words,
        )
    )
    documents = materialize(
        join_lookups(
            sizes,
            Lookup(sources.drop("first_block", "n_blocks"), ["source"]),
            row_id="id",
        )
    )

    key_cols = [col("id").alias(id_col), col("source.name").alias(source_col)]
    stream = _build_blocks(documents, block_words, seed).join(
        _slots(sources), ["source_no", "block"]
    )
    return Mix(
        documents.select(*key_cols, "size", "source_size", "target"),
        stream.select("slot", "offset", *key_cols, "first_word", "n_words"),
        id_col,
        source_col,
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if not isinstance(weights, Mapping):
        return lit(values)[col("source_no") % len(values)]
    matches = (
        when(col("source.name").eqNullSafe(name), w)
        for name, w in zip(weights, values, strict=True)
    )
    return coalesce(*matches, lit(0.0))


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, total_share: float, max_repeats: int
) -> DataFrame:
    """Return each source's index, size and target: its weight times a common level, capped at its repeat limit.

    This is a water-filling allocation. Sources saturate in order of limit / weight. Assuming that only the first k are
    saturated gives a lower bound on the level that is exact for some k, so the level is the maximum of those bounds.
    """
    source_no = row_number().over(Window.orderBy(asc_nulls_last("source.name"))) - 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", source_no)
    )
    weight = col("weight")
    limit = col("source_size").cast("double") * max_repeats
    saturation_order = Window.orderBy(
        try_divide(limit, weight).asc_nulls_last(), "source_no"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = F.sum("source_size").over(full_window) * total_share - (
        F.sum(limit).over(running_window) - limit
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    with_weights = sources.withColumn("weight", _source_weight(weights))
    with_levels = with_weights.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(limit, coalesce(weight * F.max("level").over(full_window), lit(0.0)))
    return with_levels.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `quota`, its `n_blocks`, and `first_block`, the block count of all preceding sources."""
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumn(
        "n_blocks", _int_div(col("quota") + block_words - 1, block_words)
    )
    return quotas.withColumn(
        "first_block",
        F.sum("n_blocks").over(Window.orderBy("source_no")) - col("n_blocks"),
    )


def _build_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that make up each source's blocks. Documents are reshuffled for every epoch."""
    size, quota, start, block = (
        col(name) for name in ("size", "quota", "start", "block")
    )
    last_epoch = _int_div(quota - 1, col("source_size"))
    epochs = documents.filter((size > 0) & (quota > 0)).withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    shuffled = epochs.withColumn("luck", xxhash64(lit(seed), "epoch", "id"))
    partition = shiftleft("epoch", _PART_BITS) + shiftrightunsigned(
        "luck", 64 - _PART_BITS
    )
    sampled = _with_exclusive_prefix_sum(
        shuffled.withColumn("part", partition), ["luck", "id"], size, "start"
    ).filter(start < quota)

    end = least(start + size, quota)
    overlapping_blocks = sequence(
        _int_div(start, block_words), _int_div(end - 1, block_words)
    )
    spans = sampled.withColumn("block", explode(overlapping_blocks))
    span_start = greatest(start, block * block_words)
    span_end = least(end, (block + 1) * block_words)
    return spans.withColumns(
        {
            "offset": span_start % block_words,
            "first_word": span_start - start,
            "n_words": span_end - span_start,
        }
    )


def _slots(sources: DataFrame) -> DataFrame:
    """Return each output `slot` with its source and, as `block`, its rank among that source's slots."""
    n_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 0
    bits = max(n_blocks - 1, 1).bit_length()
    partition_shift = max(bits - _PART_BITS, 0)
    slot = col("slot")
    point = col("point")
    first = col("first_block")
    # Reversing the bits of a slot number gives its van der Corput point, scaled by 2 ** bits.
    reversed_bits = sum(
        shiftleft(shiftright(slot, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        sources.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", reversed_bits)
    )

    # Bin the unit interval to turn the range join between points and sources into an equi-join.
    last = first + col("n_blocks") - 1
    bins = sequence(
        shiftright(first, partition_shift), shiftright(last, partition_shift)
    )
    ranges = sources.filter("n_blocks > 0").select(
        "source_no", first, "n_blocks", explode(bins).alias("cell")
    )
    binned_points = points.withColumn("cell", shiftright(point, partition_shift))
    matched = join_lookups(
        binned_points, Lookup(ranges, ["cell"]), row_id="slot"
    ).filter(point.between(first, last))
    source_slots = matched.select(
        "source_no", slot, shiftright(slot, partition_shift).alias("part")
    )
    return _with_exclusive_prefix_sum(source_slots, ["slot"], lit(1), "block").drop(
        "part"
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of the same source, ordered by `part` and then `order_by`."""
    totals = df.groupBy("source_no", "part").agg(F.sum(value).alias("total"))
    partition_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("part")
    ) - col("total")
    offsets = totals.select("source_no", "part", partition_offset.alias(output_col))
    window = (
        Window.partitionBy("source_no", "part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(offsets.hint("shuffle_hash"), ["source_no", "part"])
    return joined.withColumn(
        output_col, col(output_col) + F.sum(value).over(window) - value
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
