"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram vector binds its letter vectors by rotating each according
to its position and multiplying them element-wise. A text profile bundles (sums) its trigram vectors, and a language
prototype bundles its text profiles. Each text is assigned the language whose prototype has the highest cosine
similarity (Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casemart.llm.batches import Arrays, map_batches, slice_batches, with_batch_columns
from casemart.llm.words import GOLDEN_GAMMA, mix64

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

_WORD_SEPARATOR = ord(" ")
# Block sizes for the dense texts x trigrams and trigrams x dimensions matrices.
_TEXTS_PER_BLOCK, _TRIGRAMS_PER_BLOCK = 1024, 512
# Prototypes are summed as integers so the result does not depend on how the corpus is partitioned.
_WEIGHT_SCALE = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-norm prototype vector per language, in the order of `languages`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Train one prototype per language from labelled texts, weighting all texts equally regardless of length.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Each task emits
    one partial sum per language, so a dominant language does not skew the shuffle.
    """
    labelled_df = docs.select(
        col(text_col).cast("string").alias("text"), col(language_col).cast("string")
    )
    partial_sums_df = map_batches(
        labelled_df.dropna(),
        partial(_sum_by_language, dimensions),
        "language string, component int, total long",
    )
    totals_df = partial_sums_df.groupBy("language", "component").agg(
        F.sum("total").alias("total")
    )
    table = totals_df.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
    if table.num_rows > MAX_LANGUAGES * dimensions:
        raise ValueError(
            f"Column {language_col} has over {MAX_LANGUAGES} values, so it does not hold languages."
        )
    table = table.sort_by([("language", "ascending"), ("component", "ascending")])
    prototypes = table["total"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageProfiles(
        tuple(table["language"].unique().to_pylist()), _normalize_rows(prototypes)
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity between the full text and that language, floored at 0.

    Null texts and texts without letters get `und` and 0, as do all texts if `profiles` is empty. Ties resolve to the
    language that sorts first. All rows are preserved, and existing `lang_pred` and `score` columns are replaced.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_batch_columns(
        docs,
        [col(text_col).cast("string")],
        lambda texts: _nearest_language(profiles_bc.value, texts),
        "lang_pred string, score double",
    )


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate a random +1/-1 vector per letter, seeded by its code point so no alphabet has to be stored."""
    counters = np.arange(-(-dimensions // 64), dtype=np.uint64)
    bits = mix64(
        ((code_points.astype(np.uint64)[:, None] << 32) + counters) * GOLDEN_GAMMA
    )
    return (
        np.unpackbits(bits.view(np.uint8), axis=1, count=dimensions).view(np.int8) * 2
        - 1
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to the word separator."""
    table = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


class _Trigrams:
    """Letter trigrams for a batch of texts, as parallel arrays `text`, `trigram` and `weight`, sorted by trigram.

    The weight is the square root of the count, rounded up, so a single repeated word cannot dominate the profile.
    """

    def __init__(self, texts: pa.Array):
        padded = [
            f" {(text or b'').decode(errors='replace')} "
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        letters = _case_folding_table()[
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        ]
        offsets = np.cumsum([0, *map(len, padded)])
        mask = letters != _WORD_SEPARATOR
        mask[1:] |= mask[:-1].copy()
        mask[offsets[:-1]] = True
        letters = letters[mask]
        text_idx = np.repeat(np.arange(len(padded), dtype=np.uint16), np.diff(offsets))[
            mask
        ]

        is_used = np.bincount(letters) > 0
        self._alphabet = np.flatnonzero(is_used)
        radix = len(self._alphabet)
        codes = (np.cumsum(is_used) - 1).astype(
            np.min_scalar_type(max(radix**3 * len(padded), 1 << 16))
        )[letters]
        keys = ((codes[:-2] * radix + codes[1:-1]) * radix + codes[2:]) * len(
            padded
        ) + text_idx[2:]
        keys, counts = np.unique(
            keys[text_idx[:-2] == text_idx[2:]], return_counts=True
        )
        self._distinct, self.trigram = np.unique(
            keys // len(padded), return_inverse=True
        )
        self.text = (keys % len(padded)).astype(np.intp)
        self.weight = np.ceil(np.sqrt(counts))

    def bundle(
        self, groups: np.ndarray, weights: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Accumulate each entry's weighted trigram vector into the row of `out` indexed by `groups`."""
        vectors = letter_vectors(self._alphabet, out.shape[1])
        rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
        for start in range(0, len(self._distinct), _TRIGRAMS_PER_BLOCK):
            block = self._distinct[start : start + _TRIGRAMS_PER_BLOCK]
            first, second, third = np.unravel_index(block, [len(vectors)] * 3)
            trigram_vectors = rotated[0][first] * rotated[1][second] * rotated[2][third]
            entries = slice(*np.searchsorted(self.trigram, [start, start + len(block)]))
            flat_idx = groups[entries] * len(block) + self.trigram[entries] - start
            weight_matrix = np.bincount(
                flat_idx, weights[entries], len(out) * len(block)
            ).reshape(len(out), -1)
            out += weight_matrix.astype(out.dtype) @ trigram_vectors.astype(out.dtype)
        return out


def _iter_blocks(column: pa.Array) -> Iterator[pa.Array]:
    return (
        column.slice(start, _TEXTS_PER_BLOCK)
        for start in range(0, len(column), _TEXTS_PER_BLOCK)
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    totals = {}
    for batch in slice_batches(batches):
        for texts, labels in zip(*map(_iter_blocks, batch.columns), strict=True):
            trigrams = _Trigrams(texts)
            languages = labels.dictionary_encode()
            groups = languages.indices.to_numpy()[trigrams.text]
            norms = np.sqrt(np.bincount(trigrams.text, trigrams.weight**2))
            weights = np.rint(_WEIGHT_SCALE * trigrams.weight / norms[trigrams.text])
            sums = trigrams.bundle(
                groups, weights, np.zeros((len(languages.dictionary), dimensions))
            )
            for language, total in zip(
                languages.dictionary.to_pylist(), sums.astype(np.int64), strict=True
            ):
                if total.any():
                    totals[language] = totals.get(language, 0) + total
    for language, total in totals.items():
        yield [language] * dimensions, np.arange(dimensions), total


def _nearest_language(profiles: LanguageProfiles, texts: pa.Array) -> Arrays:
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    predictions, scores = [], []
    for block in _iter_blocks(texts):
        trigrams = _Trigrams(block)
        out = np.zeros((len(block), profiles.prototypes.shape[1]), np.float32)
        text_vectors = trigrams.bundle(trigrams.text, trigrams.weight, out).astype(
            np.float64
        )
        similarities = np.einsum(
            "td,ld->tl", _normalize_rows(text_vectors), profiles.prototypes
        )
        nearest = np.array(profiles.languages, object)[similarities.argmax(axis=1)]
        predictions.append(np.where(text_vectors.any(axis=1), nearest, UNDETERMINED))
        scores.append(similarities.max(axis=1).clip(0, 1))
    return np.concatenate(predictions), np.concatenate(scores)
