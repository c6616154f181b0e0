"""Find groups of near-duplicate documents with b-bit MinHash and verify them on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative, so exact copies are never compared.
2. Representatives with the same LSH band key share a bucket.
3. Each is compared with the pivot (smallest id) of each of its buckets. This connects most of any near-duplicate
   group, however large, in time linear in its size.
4. A bucket that still contains several connected components is split into bounded-size tiles, in which every
   cross-component pair is compared. No bucket is capped and no candidate is dropped.

Pairs are first filtered on their packed signatures. Texts are joined in only for pairs that may meet the threshold.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casemart.llm.batches import (
    Arrays,
    flat,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
    temp_column_name,
)
from casemart.llm.minhash import MinHash
from casemart.llm.steps import stepwise
from casemart.llm.words import mix64
from casemart.operators.components import compute_component_labels, relabel_components
from casemart.operators.lookup import Lookup, join_lookups, bitmap_semi_join
from casemart.storage.scratch import Scratch, materialize

# Documents per tile side: an approximate size for signature tiles, and an upper bound for text tiles.
TILE_SIDE = 1024
TEXT_TILE_SIDE = 192

_SET_KEY = ["set_hash", "second_set_hash"]
_MEMBERS_PER_BATCH = 1024
_LEFT_ROWS_PER_PASS = 128


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document id with `n_shingles`, `component_id` (the smallest id in its component) and a `kept` flag.

    Null texts and texts without words match nothing. Rows with the same id count as one document, represented by the
    text with the most shingles. Rows with a null id cannot be identified and are dropped. Ids must be integers. Other
    columns are ignored, and empty input gives an empty result.
    """
    return _compute_groups(docs, minhash, id_col, text_col).select(
        col("id").alias(id_col),
        "n_shingles",
        col("component").alias("component_id"),
        (col("id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Rows with a null id pass through."""
    key_cols = {
        temp_column_name(): col(id_col).cast("long"),
        temp_column_name(): xxhash64(col(text_col).cast("string")),
    }
    canonical = (
        _compute_groups(docs, minhash, id_col, text_col)
        .filter(col("id") == col("component"))
        .select("id", "digest")
    )
    matched = docs.withColumns(key_cols).join(
        canonical.toDF(*key_cols).hint("shuffle_hash"), list(key_cols), "left_semi"
    )
    return (
        matched.dropDuplicates(list(key_cols))
        .drop(*key_cols)
        .unionByName(docs.filter(isnull(id_col)))
    )


def _compute_groups(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        col(text_col).cast("string").alias("text"), col(id_col).cast("long").alias("id")
    )
    texts = texts.dropna(subset="id").withColumn("digest", xxhash64("text"))
    with stepwise(docs.sparkSession) as scratch:
        sketches = scratch.materialize(_compute_sketches(texts, minhash))
        first = min_by(struct("id", "digest", "signature", "bands"), "id").alias(
            "first"
        )
        representatives = (
            sketches.filter("n_shingles > 0")
            .groupBy(*_SET_KEY)
            .agg(first)
            .select(*_SET_KEY, "first.*")
        )
        representatives = scratch.materialize(representatives)

        def compute_merges(tiles: DataFrame) -> DataFrame:
            candidates = scratch.materialize(
                _filter_by_signature(
                    scratch.materialize(tiles), representatives, minhash
                )
            )
            return compute_component_labels(
                _verify_candidates(candidates, texts, minhash), scratch
            )

        members = _bucket_members(representatives, scratch)
        pivot_merges = compute_merges(_build_pivot_tiles(members))
        members = relabel_components(
            members.select("bucket", "id", col("id").alias("component")),
            pivot_merges,
            "bucket",
        )
        remaining_merges = compute_merges(
            _build_remaining_tiles(scratch.materialize(members), scratch)
        )

        labels = representatives.select(*_SET_KEY, col("id").alias("component"))
        for merges in (pivot_merges, remaining_merges):
            labels = scratch.materialize(relabel_components(labels, merges, "set_hash"))
        doc_keys = sketches.select("id", "digest", "n_shingles", *_SET_KEY)
        labelled = join_lookups(doc_keys, Lookup(labels, _SET_KEY, "left"), row_id="id")
        return materialize(
            labelled.withColumn("component", coalesce("component", "id")).drop(
                *_SET_KEY
            )
        )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per id with its shingle count, 128-bit shingle set fingerprint, signature and band keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            fingerprint = (
                np.diff(lengths_to_offsets(h.view(np.int64))[offsets])
                for h in (shingles, mix64(shingles))
            )
            minima = minhash.minima(shingles, offsets)
            packed = (
                _matrix_to_list_array(matrix)
                for matrix in (minhash.signatures(minima), minhash.bands(minima))
            )
            yield batch["id"], batch["digest"], np.diff(offsets), *fingerprint, *packed

    sketches = map_batches(
        texts,
        sketch_batches,
        "id long, digest long, n_shingles long, set_hash long, second_set_hash long,"
        " signature array<long>, bands array<long>",
    )
    largest = max_by(
        struct(*sketches.columns[1:]), struct("n_shingles", "digest")
    ).alias("fullest")
    return sketches.groupBy("id").agg(largest).select("id", "fullest.*")


def _bucket_members(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `bucket` and `id` for each member of a multi-member bucket, with the bucket's smallest id as `pivot`."""
    entries = representatives.select(explode("bands").alias("bucket"), "id")
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("pivot"), count("*").alias("n")
    )
    shared_buckets = scratch.materialize(buckets.filter(col("n") > 1).drop("n"))
    return scratch.materialize(
        join_lookups(
            entries, Lookup(shared_buckets, ["bucket"], selective=True), row_id="id"
        )
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per document, with the document on the left and the pivots of its buckets on the right."""
    pivots = (
        members.filter(col("id") != col("pivot"))
        .groupBy("id")
        .agg(collect_set("pivot").alias("pivots"))
    )
    tiles = pivots.select(
        col("id").alias("tile"), explode(array_append("pivots", col("id"))).alias("id")
    )
    is_left = col("id") == col("tile")
    return tiles.withColumns(
        {
            "component": col("id"),
            "bucket": lit(None).cast("long"),
            "is_left": is_left,
            "is_right": ~is_left,
        }
    )


def _build_remaining_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tiles covering every pair in a bucket, except the pairs within its largest component.

    Members outside that component are hashed into the first (outer) blocks, and members inside it into the remaining
    (inner) blocks. Each outer block is paired with itself and with every later block.
    """
    n = col("count")
    largest = max_by("component", struct(n, "component")).alias("largest")
    n_outer = ceil((F.sum(n) - F.max(n)) / TILE_SIDE).alias("n_outer")
    sizes = members.groupBy("bucket", "component").count()
    layout = sizes.groupBy("bucket").agg(
        largest, n_outer, ceil(F.max(n) / TILE_SIDE).alias("n_inner")
    )
    unresolved = scratch.materialize(layout.filter(col("n_outer") > 0))

    is_outer = col("component") != col("largest")
    outer = col("n_outer")
    inner = col("n_inner")
    block = when(is_outer, pmod(xxhash64("id"), outer)).otherwise(
        outer + pmod(xxhash64("id"), inner)
    )
    paired_blocks = sequence(lit(0), when(is_outer, outer + inner).otherwise(outer) - 1)
    replicated = join_lookups(
        members, Lookup(unresolved, ["bucket"]), row_id="id"
    ).withColumn("other", explode(paired_blocks))
    return replicated.select(
        xxhash64("bucket", least(block, "other"), greatest(block, "other")).alias(
            "tile"
        ),
        "id",
        "component",
        "bucket",
        (block <= col("other")).alias("is_left"),
        (block >= col("other")).alias("is_right"),
    )


def _filter_by_signature(
    tiles: DataFrame, representatives: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members of pairs that pass the signature filter, with their `partners`, split into smaller tiles."""
    members = join_lookups(
        tiles, Lookup(representatives.drop(*_SET_KEY), ["id"]), row_id="tile"
    )
    # Sort by side so that a small left side fits in one block and each right-side text is shuffled only once.
    by_side = sort_array(
        collect_list(struct("is_right", *members.drop("is_right").columns))
    )
    grouped = members.repartition("tile").groupBy("tile").agg(by_side.alias("members"))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in slice_batches(batches, _MEMBERS_PER_BATCH):
            rows = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            tile_indices = offsets_to_parent_indices(
                lengths_to_offsets(batch["members"].value_lengths())
            )
            left_rows = np.flatnonzero(rows["is_left"].to_numpy(zero_copy_only=False))
            chunks = np.split(
                left_rows,
                range(_LEFT_ROWS_PER_PASS, len(left_rows), _LEFT_ROWS_PER_PASS),
            )
            pairs = np.hstack(
                [
                    _find_candidate_pairs(minhash, rows, tile_indices, chunk)
                    for chunk in chunks
                ]
            )
            yield _build_text_tiles(rows, tile_indices, pairs, TEXT_TILE_SIDE)

    output_schema = (
        "tile long, id long, digest long, component long, partners array<long>"
    )
    return map_batches(grouped.select("members"), filter_batches, output_schema)


def _find_candidate_pairs(
    minhash: MinHash,
    rows: pa.RecordBatch,
    tile_indices: np.ndarray,
    left_rows: np.ndarray,
) -> np.ndarray:
    """Pair `left_rows` with the right side of their tiles and return the row indices of the pairs to verify."""
    ids = rows["id"].to_numpy()
    components = rows["component"].to_numpy()
    is_left, is_right = (
        rows[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    right_rows = np.flatnonzero(is_right)
    starts, ends = (
        np.searchsorted(tile_indices[right_rows], tile_indices[left_rows], side)
        for side in ("left", "right")
    )
    offsets = lengths_to_offsets(ends - starts)
    parents = offsets_to_parent_indices(offsets)
    left = left_rows[parents]
    right = right_rows[starts[parents] + np.arange(len(parents)) - offsets[parents]]

    is_reversed_pair = is_right[left] & is_left[right] & (ids[left] > ids[right])
    needs_comparison = (components[left] != components[right]) & ~is_reversed_pair
    left = left[needs_comparison]
    right = right[needs_comparison]
    signatures, bands = (
        flat(rows[name])[0].reshape(len(rows), -1) for name in ("signature", "bands")
    )
    signatures = signatures.view(np.uint64)
    is_candidate = (
        minhash.estimate(signatures[left], signatures[right]) >= minhash.least_estimate
    )
    left = left[is_candidate]
    right = right[is_candidate]
    if rows["bucket"].null_count:
        return np.array([left, right])
    # Deduplicate pairs that share several buckets by emitting them only from the first shared bucket.
    is_first_bucket = (
        bands[left, (bands[left] == bands[right]).argmax(axis=1)]
        == rows["bucket"].to_numpy()[left]
    )
    return np.array([left[is_first_bucket], right[is_first_bucket]])


def _build_text_tiles(
    rows: pa.RecordBatch, tile_indices: np.ndarray, pairs: np.ndarray, block_size: int
) -> Arrays:
    """Split each tile's paired members into blocks, and build a new tile for each block pair that has candidates."""
    paired_offsets = lengths_to_offsets(
        np.bincount(pairs.ravel(), minlength=len(rows)) > 0
    )
    block = (
        paired_offsets[:-1]
        - paired_offsets[np.searchsorted(tile_indices, tile_indices)]
    ) // block_size
    block_pairs = block[pairs].min(axis=0) << 16 | block[pairs].max(axis=0)
    member_keys, member_indices = np.unique(
        block_pairs * len(rows) + pairs, return_inverse=True
    )
    subtile_ids, row_indices = np.divmod(member_keys, len(rows))
    partner_ids = rows["id"].to_numpy()[
        pairs[1, np.argsort(member_indices[0], kind="stable")]
    ]
    partners = to_list_array(
        partner_ids,
        lengths_to_offsets(np.bincount(member_indices[0], minlength=len(row_indices))),
    )
    tile_ids = rows["tile"].to_numpy()[row_indices] ^ mix64(
        subtile_ids.view(np.uint64)
    ).view(np.int64)
    return (
        tile_ids,
        *rows.select(["id", "digest", "component"]).take(row_indices).columns,
        partners,
    )


class _Candidate(NamedTuple):
    tile: int
    id: int
    component: int
    partners: list[int]
    shingles: np.ndarray


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return component edges (`a`, `b`) verified on full shingle sets. Texts are shuffled per tile, not per pair."""
    text_lookup = Lookup(
        bitmap_semi_join(texts, candidates, ["id"]), ["id", "digest"], known_large=True
    )
    rows = join_lookups(candidates, text_lookup, row_id="tile").select(
        "text", "tile", "id", "component", "partners"
    )
    by_tile = rows.repartition("tile").sortWithinPartitions("tile")
    return map_batches(by_tile, partial(_compute_edges, minhash), "a long, b long")


def _compute_edges(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    def iter_candidates() -> Iterator[_Candidate]:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            yield from map(
                _Candidate,
                *(c.to_pylist() for c in batch.columns[1:]),
                np.split(shingles, offsets[1:-1]),
            )

    tiles = groupby(iter_candidates(), key=lambda candidate: candidate.tile)
    edges = {edge for _, tile in tiles for edge in _iter_spanning_edges(minhash, tile)}
    yield list(np.array(sorted(edges), np.int64).reshape(-1, 2).T)


def _iter_spanning_edges(
    minhash: MinHash, tile: Iterable[_Candidate]
) -> Iterator[tuple[int, int]]:
    """Compare a tile's pairs and return (component, root) edges, using union-find to skip already connected pairs."""
    members = {candidate.id: candidate for candidate in tile}
    parent = {}

    def find_root(component: int) -> int:
        root = component
        while root in parent:
            root = parent[component] = parent[root]
        return root

    for member in members.values():
        for partner in map(members.get, member.partners):
            member_root = find_root(member.component)
            partner_root = find_root(partner.component)
            if member_root != partner_root and minhash.are_similar(
                member.shingles, partner.shingles
            ):
                parent[max(member_root, partner_root)] = min(member_root, partner_root)
    return ((component, find_root(component)) for component in list(parent))


def _matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    return to_list_array(
        rows.ravel().view(np.int64), np.arange(len(rows) + 1) * rows.shape[1]
    )
