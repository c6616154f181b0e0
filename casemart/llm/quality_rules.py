"""Quality filtering with two hard thresholds, followed by boosted trees over document statistics.

The trees have monotonic constraints, so more symbols, capitals or repetition can never increase a document's score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit

from casemart.llm.batches import Arrays, flat, with_batch_columns
from casemart.llm.boosting import BoostingSettings, Forest, fit_forest
from casemart.llm.sampling import sample_labelled_rows
from casemart.llm.words import (
    GOLDEN_GAMMA,
    Words,
    range_coverage_mask,
    span_hashes,
    window_hashes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_TRAINING_ROWS = 50_000

# Maps each character-count statistic to the characters it counts.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_sentence_marks": b".!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)

# Each feature is (numerator, optional denominator, monotonic constraint).
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_sentence_marks", "n_words", 0),
    ("n_digits", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)


def with_document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the `STATISTICS` columns, computed over the full text. Null or empty text yields zeros.

    `word_chars` counts the code points in words. Lines are split on line feeds, and blank lines are ignored.
    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts the words in any three-word
    window that occurs more than once, including its first occurrence.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_batch_columns(
        docs, [col(text_col).cast("string")], _compute_statistics, schema
    )


def train_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the trees on a sample of at most `max_rows` labelled rows of `statistics` (1 = good, 0 = bad).

    Null labels are ignored. With no labels every document scores 0.5, so only the hard thresholds reject documents.
    """
    sample = sample_labelled_rows(
        statistics.select(id_col, _feature_array()), labels, label_col, id_col, max_rows
    ).toArrow()
    features = _as_matrix(sample["features"].combine_chunks())
    return fit_forest(
        features,
        sample["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
        settings,
    )


def apply_quality_rules(
    statistics: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """Add or replace `score` (model output), `base_failed` (failed a hard threshold) and `kept` (final decision).

    `kept` is true if a document has at least 50 words, at most half of them repeated, and scores at least `threshold`.
    Null and empty texts therefore always fail. No rows are dropped.
    """
    scored = with_batch_columns(
        statistics,
        [_feature_array()],
        lambda features: [forest.probabilities(_as_matrix(features))],
        "score double",
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (col("score") >= threshold)}
    )


def _feature_array():
    ratios = (
        col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)
        for numerator, denominator, _ in FEATURES
    )
    return array(*ratios).alias("features")


def _as_matrix(features: pa.ListArray) -> np.ndarray:
    return flat(features)[0].reshape(-1, len(FEATURES))


def _compute_statistics(texts: pa.Array) -> Arrays:
    words = Words(texts)
    bytes_by_text = np.split(words.data, words.text_offsets[1:-1])
    byte_counts = np.array([np.bincount(text, minlength=256) for text in bytes_by_text])
    # Count code points by subtracting UTF-8 continuation bytes, which only occur inside words.
    word_chars = words.sum_by_text(words.ends - words.starts) - byte_counts[
        :, 0x80:0xC0
    ].sum(axis=1)
    char_counts = (
        byte_counts[:, list(chars)].sum(axis=1)
        for chars in _COUNTED_CHARACTERS.values()
    )
    line_hashes, line_text_indices = _hash_nonblank_lines(words)
    n_lines = np.bincount(line_text_indices, minlength=len(texts))
    n_dup_lines = np.bincount(
        line_text_indices[_find_duplicate_pairs(line_hashes, line_text_indices)[1]],
        minlength=len(texts),
    )

    starts = np.flatnonzero(words.begins_window(REPEAT_WINDOW))
    pairs = _find_duplicate_pairs(
        window_hashes(words.hashes, REPEAT_WINDOW)[starts], words.owners[starts]
    )
    repeat_starts = starts[np.concatenate(pairs)]
    n_repeat_words = words.sum_by_text(
        range_coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW)
    )
    n_dup_words = np.bincount(
        words.owners[_find_duplicate_pairs(words.hashes, words.owners)[1]],
        minlength=len(texts),
    )
    return (
        words.counts,
        word_chars,
        *char_counts,
        n_lines,
        n_dup_lines,
        n_repeat_words,
        words.counts - n_dup_words,
    )


def _hash_nonblank_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every line that contains a word."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    return (
        span_hashes(words.data, starts, ends),
        np.searchsorted(words.text_offsets, starts, "right") - 1,
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking duplicates within each text; `n` equal items yield `n - 1` pairs."""
    keys = hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    sorted_keys = keys[order]
    matches = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    return order[matches], order[matches + 1]
