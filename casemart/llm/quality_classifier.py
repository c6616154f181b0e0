"""Compression-based quality classifier using two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. Text is compressed with each in short blocks, because in a long
block the compressor soon matches against the text itself rather than the dictionary. The bytes saved by the good
dictionary, per byte of input, are converted to a probability with Platt scaling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, length, lit, pmod

from casemart.llm.batches import temp_column_name, with_batch_columns
from casemart.llm.sampling import sample_labelled_rows

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 12_000
EXCERPT_CHARS = 1024

_BLOCK_BYTES = 512
_LEVEL = 3
_DICTIONARY_BYTES = 110_000
_CALIBRATION_FOLDS = 3
# Very short texts carry little signal, so savings are smoothed with a prior of this many bytes of typical text.
_PRIOR_BYTES = 96


@dataclass(frozen=True)
class CompressionClassifier:
    """The two dictionaries and the coefficients mapping a text's saving per byte to its log-odds of being good."""

    bad_dictionary: bytes
    good_dictionary: bytes
    typical_saving: float
    slope: float
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        bytes_saved = _compute_bytes_saved(
            texts, self.bad_dictionary, self.good_dictionary
        )
        return _sigmoid(
            self.slope
            * _smoothed_saving_per_byte(bytes_saved, texts, self.typical_saving)
            + self.intercept
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> CompressionClassifier:
    """Fit the classifier on a sample of at most `max_rows` labelled documents (1 = good, 0 = bad).

    Each document contributes `excerpt_chars` characters from a pseudo-random offset, which bounds the sample size in
    bytes and keeps long texts from dominating a dictionary. Scores are calibrated on out-of-fold savings.
    Null labels are ignored. If either class is missing, the model always predicts the smoothed fraction of good labels.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    start = pmod(F.hash(id_col), greatest(length(text) - excerpt_chars, lit(0)) + 1) + 1
    excerpts = docs.select(
        id_col, text.substr(start, lit(excerpt_chars)).cast("binary").alias("excerpt")
    )
    sample = sample_labelled_rows(
        excerpts, labels, label_col, id_col, max_rows
    ).toArrow()
    texts = np.array(sample["excerpt"].to_pylist(), object)
    is_good = sample["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return CompressionClassifier(
            b"",
            b"",
            0.0,
            0.0,
            float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))),
        )

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        return _train_dictionary(texts[train_mask & ~is_good]), _train_dictionary(
            texts[train_mask & is_good]
        )

    folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
    bytes_saved = np.zeros(len(texts))
    for fold in range(_CALIBRATION_FOLDS):
        bytes_saved[folds == fold] = _compute_bytes_saved(
            texts[folds == fold], *train_dictionaries(folds != fold)
        )
    median_saving = float(np.median(_smoothed_saving_per_byte(bytes_saved, texts, 0.0)))
    coefficients = _fit_platt_scaling(
        _smoothed_saving_per_byte(bytes_saved, texts, median_saving), is_good
    )
    return CompressionClassifier(
        *train_dictionaries(np.ones(len(texts), bool)), median_saving, *coefficients
    )


def score_quality(
    docs: DataFrame,
    classifier: CompressionClassifier,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add or replace `score_col` with the probability that each document is good, based on its full text.

    Null or empty text is scored as a saving of zero, and very short texts are smoothed towards the typical score.
    No rows are dropped, and identical texts get identical scores.
    """

    def score_batch(texts: pa.Array):
        return [classifier.scores(texts.fill_null("").cast(pa.binary()).to_pylist())]

    return with_batch_columns(
        docs, [col(text_col).cast("string")], score_batch, f"`{score_col}` double"
    )


def keep_good(
    docs: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows scoring at least `threshold`, unchanged. A classifier with zero slope keeps every row."""
    if not classifier.slope:
        return docs
    score_col = temp_column_name()
    return (
        score_quality(docs, classifier, text_col, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _compute_bytes_saved(
    texts: Sequence[bytes], bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    """Return each text's compressed size with the bad dictionary minus its size with the good one."""
    compress_bad = _build_compressor(bad_dictionary).compress
    compress_good = _build_compressor(good_dictionary).compress
    return np.array(
        [
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_blocks(text)
            )
            for text in texts
        ]
    )


def _smoothed_saving_per_byte(
    bytes_saved: np.ndarray, texts: Sequence[bytes], typical_saving: float
) -> np.ndarray:
    lengths = np.array([len(text) for text in texts])
    return np.where(
        lengths > 0,
        (bytes_saved + _PRIOR_BYTES * typical_saving) / (lengths + _PRIOR_BYTES),
        0.0,
    )


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=dict_data, write_dict_id=False, write_content_size=False
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there are too few samples."""
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, blocks, k=200, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:_DICTIONARY_BYTES]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(values: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a univariate logistic regression. Label smoothing keeps the coefficients finite for separable classes."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    design_matrix = np.column_stack([values, np.ones(len(values))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (predicted * (1 - predicted) + 1e-3)
        ) @ design_matrix
        coefficients += np.linalg.lstsq(
            hessian, design_matrix.T @ (targets - predicted)
        )[0]
    return float(coefficients[0]), float(coefficients[1])
