"""Repeated span removal using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted onto the set by the
same offset, smaller than the period. If only the short windows starting on the cover (anchors) are hashed, any two
occurrences of a long window still share an anchor at the same offset (Burkhardt and Kärkkäinen, "Fast lightweight
suffix array construction and checking", 2003). Only repeated anchors are extended to the long windows containing them.

Both steps count by hash, so even a span found in a third of all documents is partially aggregated to one row per task
before the shuffle, and occurrences are never compared pairwise. Only the candidates found to be unique are joined back
to each document. Each is the only row for its hash, which avoids a skewed join on frequent hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, xxhash64

from casemart.llm.batches import (
    Arrays,
    flat,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    temp_column_name,
    with_batch_columns,
)
from casemart.llm.steps import stepwise
from casemart.llm.words import Words, range_coverage_mask, window_hashes
from casemart.storage.scratch import materialize

WINDOW_WORDS = 50

# Perfect difference sets keyed by period: every difference modulo the period occurs between two of the residues.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Shorter anchors would match by chance, wasting work on extending false positives.
_MIN_ANCHOR_WORDS = 10


@dataclass(frozen=True)
class _DifferenceCover:
    """Selects anchors for windows of `width` words, using the largest period that meets the minimum anchor length."""

    width: int

    @property
    def period(self) -> int:
        return max(
            (p for p in DIFFERENCE_COVERS if self.width - p + 1 >= _MIN_ANCHOR_WORDS),
            default=1,
        )

    @property
    def anchor_width(self) -> int:
        return self.width - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return a mask of the words that start an anchor."""
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return on_cover[words.positions % self.period] & words.begins_window(
            self.anchor_width
        )

    def extensions(self, words: Words, unique_anchors: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that start a full window containing a repeated anchor."""
        repeated_anchors = np.flatnonzero(
            _unmark_positions(self.anchors(words), unique_anchors, words)
        )
        earliest_starts = repeated_anchors - np.minimum(
            words.positions[repeated_anchors], self.period - 1
        )
        return range_coverage_mask(
            len(words), earliest_starts, repeated_anchors + 1
        ) & words.begins_window(self.width)


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of `window_words` words that occurs more than once, within or across documents.

    Duplicates are detected on the original input and all occurrences are removed. Each word is removed with its
    trailing whitespace; the rest of the text is unchanged. Adds or replaces `n_words` (before removal), `n_removed`
    and `removed_spans` (zero-based, half-open word ranges). Windows are compared by 128-bit hash.

    No rows are dropped. Null text stays null and has zero words. Duplicate rows count as repeats.
    Ids must be integers, but may be null or non-unique.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    cover = _DifferenceCover(window_words)
    text = col(text_col).cast("string")
    row_col, digest_col, unique_anchors_col, unique_windows_col = (
        temp_column_name() for _ in range(4)
    )
    join_keys = {
        row_col: coalesce(col(id_col).cast("long"), xxhash64(text)),
        digest_col: F.hash(text),
    }
    keyed = docs.withColumns(join_keys)

    def join_positions(
        df: DataFrame, positions: DataFrame, output_col: str
    ) -> DataFrame:
        return df.join(
            positions.toDF(row_col, digest_col, output_col).hint("shuffle_hash"),
            [row_col, digest_col],
            "left",
        )

    location_schema = "row long, digest int, position int"
    with stepwise(docs.sparkSession):
        anchors = map_batches(
            keyed.select(text, row_col, digest_col),
            partial(_hash_anchors, cover),
            f"hash long, {location_schema}",
        )
        keyed = join_positions(
            keyed, materialize(_unique_positions(anchors, "hash")), unique_anchors_col
        )
        windows = map_batches(
            keyed.select(text, row_col, digest_col, unique_anchors_col),
            partial(_hash_extended_windows, cover),
            f"hash long, second_hash long, {location_schema}",
        )
        keyed = join_positions(
            keyed,
            materialize(_unique_positions(windows, "hash", "second_hash")),
            unique_windows_col,
        )

    schema = f"`{text_col}` string, n_words long, n_removed long, removed_spans array<struct<start int, end int>>"
    deduplicated = with_batch_columns(
        keyed,
        [text, col(unique_anchors_col), col(unique_windows_col)],
        partial(_remove_repeated_words, cover),
        schema,
    )
    return deduplicated.drop(
        row_col, digest_col, unique_anchors_col, unique_windows_col
    )


def _unique_positions(hashed: DataFrame, *hash_cols: str) -> DataFrame:
    """Collect, for each document, the positions whose hash occurs exactly once in the corpus."""
    location_aggs = (F.min(name).alias(name) for name in ("row", "digest", "position"))
    unique = (
        hashed.groupBy(*hash_cols)
        .agg(count("*").alias("n"), *location_aggs)
        .filter(col("n") == 1)
    )
    # Repartition first: each task has few positions per document, so map-side aggregation would not help.
    return (
        unique.repartition("row", "digest")
        .groupBy("row", "digest")
        .agg(collect_list("position").alias("unique"))
    )


def _unmark_positions(
    mask: np.ndarray, positions: pa.ListArray, words: Words
) -> np.ndarray:
    """Set `mask` to False, in place, at the word positions listed for each text."""
    values, offsets = flat(positions)
    mask[values + np.repeat(words.offsets[:-1], np.diff(offsets))] = False
    return mask


def _locate_windows(batch: pa.RecordBatch, words: Words, starts: np.ndarray) -> Arrays:
    text_indices = words.owners[starts]
    return (
        batch.column(1).take(text_indices),
        batch.column(2).take(text_indices),
        words.positions[starts],
    )


def _hash_anchors(
    cover: _DifferenceCover, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    for batch in slice_batches(batches):
        words = Words(batch.column(0))
        starts = np.flatnonzero(cover.anchors(words))
        yield window_hashes(words.hashes, cover.anchor_width)[starts].view(
            np.int64
        ), *_locate_windows(batch, words, starts)


def _hash_extended_windows(
    cover: _DifferenceCover, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    for batch in slice_batches(batches):
        words = Words(batch.column(0))
        starts = np.flatnonzero(cover.extensions(words, batch.column(3)))
        hashes = (
            window_hashes(words.hashes, cover.width, variant)[starts].view(np.int64)
            for variant in (0, 1)
        )
        yield *hashes, *_locate_windows(batch, words, starts)


def _remove_repeated_words(
    cover: _DifferenceCover,
    texts: pa.Array,
    unique_anchors: pa.ListArray,
    unique_windows: pa.ListArray,
) -> Arrays:
    words = Words(texts)
    repeat_starts = np.flatnonzero(
        _unmark_positions(
            cover.extensions(words, unique_anchors), unique_windows, words
        )
    )
    is_removed = range_coverage_mask(
        len(words), repeat_starts, repeat_starts + cover.width
    )

    continues_span = is_removed[1:] & is_removed[:-1] & (words.positions[1:] > 0)
    first_word_idx = np.flatnonzero(
        is_removed & ~np.concatenate([[False], continues_span])
    )
    last_word_idx = np.flatnonzero(
        is_removed & ~np.concatenate([continues_span, [False]])
    )
    ranges = pa.StructArray.from_arrays(
        [words.positions[first_word_idx], words.positions[last_word_idx] + 1],
        ["start", "end"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(first_word_idx, words.offsets).astype(np.int32), ranges
    )
    cleaned_texts = pc.if_else(
        texts.is_valid(), _delete_word_spans(words, first_word_idx, last_word_idx), None
    )
    return cleaned_texts, words.counts, words.sum_by_text(is_removed), spans


def _delete_word_spans(
    words: Words, first_word_idx: np.ndarray, last_word_idx: np.ndarray
) -> pa.Array:
    """Return the texts with the given inclusive word spans and their trailing whitespace removed."""
    text_indices = words.owners[first_word_idx]
    text_ends = words.text_offsets[1:] - 1
    starts = words.starts[first_word_idx]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[last_word_idx + 1],
        text_ends[text_indices],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        keep_mask[start:end] = False
    lengths = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(text_indices, ends - starts, len(text_ends)).astype(np.int64)
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(words.data[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.string(), len(text_ends), buffers)
