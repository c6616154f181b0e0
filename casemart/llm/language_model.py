"""Train a maximum-entropy language model on a full corpus and score documents with it.

Token counts are exact. A bounded vocabulary of the most frequent tokens is broadcast with the weights. Counts for
out-of-vocabulary (OOV) tokens stay in a table that grows with the corpus and is joined to the documents that use them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from casemart.llm.batches import (
    ARROW_BATCH_BYTES,
    Arrays,
    flat,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from casemart.llm.maxent import (
    CLASS_SIZE,
    SMOOTHING,
    WordClasses,
    add_gradient,
    log_probabilities,
    hash_tokens,
)
from casemart.llm.steps import stepwise
from casemart.operators.lookup import Lookup, join_lookups
from casemart.storage.scratch import materialize

_ROWS_PER_BLOCK = 512
# Each task emits a full gradient, so the task count scales with cluster size rather than corpus size.
_TASKS_PER_CORE = 8
_MAX_WEIGHT_UPDATE = 1.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Model size is bounded by `listed_tokens` vocabulary entries and `2 ** hash_bits` weight rows.

    Training runs `steps` updates, each on a separate shard of the documents, for a total of one epoch.
    """

    listed_tokens: int = 1 << 17
    hash_bits: int = 17
    steps: int = 4
    learning_rate: float = 0.6
    l2: float = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: word classes, weights, and a table with the `count` of each `token` hash in the corpus."""

    classes: WordClasses
    weights: np.ndarray
    counts: DataFrame


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    settings: TrainingSettings = TrainingSettings(),
) -> LanguageModel:
    """Train on all of `docs`, including duplicates. Null texts are treated as empty, with only an end-of-text token.

    At each step, tasks compute partial gradients and Spark aggregates them. Each weight row is updated by its
    gradient divided by a curvature estimate that grows with its usage count. If `docs` is empty, the model is
    untrained and assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    texts_df = docs.select(col(text_col).cast("string").alias("text"))
    with stepwise(spark):
        partial_counts_df = map_batches(
            texts_df, _count_tokens, "token long, count long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
        )
        classes = _build_word_classes(counts_df, settings.listed_tokens)

        classes_bc = spark.sparkContext.broadcast(classes)
        weights, usage_counts = (
            np.zeros((1 << settings.hash_bits, CLASS_SIZE), np.float32),
            0,
        )
        for step in range(settings.steps):
            shard_df = texts_df.filter(
                pmod(xxhash64("text"), lit(settings.steps)) == step
            )
            gradient, step_counts = np.split(
                _compute_gradient(shard_df, classes_bc, weights), [CLASS_SIZE], axis=1
            )
            usage_counts += step_counts
            update = (
                settings.learning_rate
                * gradient
                / (usage_counts / CLASS_SIZE + settings.l2)
            )
            weights += update.clip(-_MAX_WEIGHT_UPDATE, _MAX_WEIGHT_UPDATE)
        classes_bc.unpersist()
    return LanguageModel(classes, weights, counts_df)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    Scores are log10 probabilities of the full text, including the end-of-text token: `base_score` uses smoothed unigram
    counts and `score` uses the model. OOV tokens split their node's probability in proportion to their smoothed counts.
    Null texts are treated as empty. Ids are integers and may be null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        col(text_col).cast("string").alias("text"), col(id_col).cast("long").alias("id")
    )
    score_func = partial(
        _score_unlisted_as_oov,
        spark.sparkContext.broadcast((model.classes, model.weights)),
    )
    schema_ddl = "id long, n_tokens long, n_known long, base_score double, score double, unlisted array<long>"
    with stepwise(spark) as scratch:
        # Materialize the row ids immediately so they stay stable across task retries.
        indexed_df = map_batches(texts_df, score_func, schema_ddl).withColumn(
            "row", monotonically_increasing_id()
        )
        scored_df = scratch.materialize(indexed_df)
        oov_df = scored_df.select("row", explode("unlisted").alias("token"))
        gain = F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain")
        matched_df = join_lookups(oov_df, Lookup(model.counts, ["token"]), row_id="row")
        gains_df = matched_df.groupBy("row").agg(gain, count("*").alias("n"))
        joined_df = (
            scored_df.drop("unlisted")
            .join(gains_df, "row", "left")
            .fillna(0, ["gain", "n"])
        )
        return materialize(
            joined_df.select(
                col("id").alias(id_col),
                "n_tokens",
                (col("n_known") + col("n")).alias("n_known"),
                *(
                    (col(name) + col("gain")).alias(name)
                    for name in ("base_score", "score")
                ),
            )
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for large_batch in slice_batches(batches, ARROW_BATCH_BYTES):
        tokens = np.concatenate(
            [hash_tokens(batch["text"])[0] for batch in slice_batches([large_batch])]
        )
        yield np.unique(tokens, return_counts=True)


def _build_word_classes(counts_df: DataFrame, max_vocab_size: int) -> WordClasses:
    """Build word classes from up to `max_vocab_size` of the most frequent tokens, dropping ties that span the cutoff.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    histogram = (
        counts_df.groupBy("count")
        .agg(count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies = histogram["count"].to_numpy()
    n_tokens = histogram["n"].to_numpy()
    count_cutoff = int(frequencies[np.cumsum(n_tokens) > max_vocab_size].max(initial=0))
    vocab = counts_df.filter(col("count") > count_cutoff).toArrow()
    vocab = vocab.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = vocab["token"].to_numpy()
    vocab_counts = vocab["count"].to_numpy()
    return WordClasses.of(
        tokens, vocab_counts, int(frequencies @ n_tokens), int(n_tokens.sum())
    )


def _compute_gradient(
    texts_df: DataFrame, classes_bc: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Compute each weight row's total gradient and usage count. Partial sums are merged in parallel by row block."""
    sc = texts_df.sparkSession.sparkContext
    weights_bc = sc.broadcast(weights)
    shape = (len(weights), CLASS_SIZE + 1)
    n_blocks = max(len(weights) // _ROWS_PER_BLOCK, 1)
    schema_ddl = "block int, sums binary"

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        sums = np.zeros(shape, np.float32)
        for batch in slice_batches(batches):
            tokens, offsets = hash_tokens(batch["text"])
            add_gradient(sums, classes_bc.value, weights_bc.value, tokens, offsets)
        blocks = sums.reshape(n_blocks, -1)
        nonzero_blocks = np.flatnonzero(blocks.any(axis=1))
        yield nonzero_blocks, [blocks[block].tobytes() for block in nonzero_blocks]

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        totals = {}
        for batch in batches:
            for block, sums in zip(
                batch["block"].to_pylist(), batch["sums"], strict=True
            ):
                totals[block] = totals.get(block, 0) + np.frombuffer(
                    sums.as_buffer(), np.float32
                ).astype(np.float64)
        yield list(totals), [
            total.astype(np.float32).tobytes() for total in totals.values()
        ]

    partial_sums_df = map_batches(
        texts_df.coalesce(_TASKS_PER_CORE * sc.defaultParallelism),
        sum_gradients,
        schema_ddl,
    )
    total = np.zeros(shape, np.float32)
    for block, sums in map_batches(
        partial_sums_df.repartition("block"), merge_partial_sums, schema_ddl
    ).collect():
        total.reshape(n_blocks, -1)[block] = np.frombuffer(sums, np.float32)
    weights_bc.unpersist()
    return total


def _score_unlisted_as_oov(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    """Score each text treating its OOV tokens as unseen in training, and yield those tokens with the scores."""
    classes, weights = model.value
    unigram_log_probs = np.log10(
        (np.append(classes.counts, 0) + SMOOTHING) / classes.total_mass
    )
    oov_log_prob = math.log10(SMOOTHING / classes.unlisted_mass)
    for batch in slice_batches(batches):
        tokens, offsets = hash_tokens(batch["text"])
        nodes, starts = classes.nodes(tokens), offsets[:-1]
        is_oov = nodes == classes.unlisted
        scores = (
            log_probabilities(classes, weights, tokens, offsets) / math.log(10)
            + is_oov * oov_log_prob
        )
        oov_tokens = to_list_array(tokens[is_oov], lengths_to_offsets(is_oov)[offsets])
        n_in_vocab = np.diff(offsets - flat(oov_tokens)[1])
        text_scores = (
            np.add.reduceat(values, starts)
            for values in (unigram_log_probs[nodes], scores)
        )
        yield batch["id"], np.diff(offsets), n_in_vocab, *text_scores, oov_tokens
