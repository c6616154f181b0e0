"""Tests for the compression-based quality classifier on held-out labels and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.quality_classifier import (
    keep_good,
    score_quality,
    train_quality_classifier,
)
from casemart.llm.queries import compression_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

RNG = random.Random(1)
GOOD_WORDS, BAD_WORDS = make_random_words(RNG, 300), make_random_words(
    RNG, 300, "XYZ$#!%"
)


def make_random_text(vocabulary: list[str], n_words: int = 150) -> str:
    return " ".join(RNG.choices(vocabulary, k=n_words))


def make_labels_df(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"doc_id": i, "quality": label} for i, label in rows], schema
        )
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        make_random_text(GOOD_WORDS if doc_id % 2 else BAD_WORDS)
        for doc_id in range(120)
    ]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (5, 7), (120, 0), (999, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None]), "excerpt", "quality"
    )
    return docs_df, make_labels_df(
        spark, [*((doc_id, doc_id % 2) for doc_id in range(120)), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def classifier(training):
    return train_quality_classifier(*training)


def test_edge_case_texts_get_valid_probabilities(spark, classifier):
    rows = collect_by_id(
        score_quality(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2)), classifier
        )
    )
    scores = [rows[doc_id]["score"] for doc_id in range(2 * len(EDGE_CASE_TEXTS))]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )


def test_classification_is_not_based_on_prefix_alone(spark, classifier):
    vocab_pairs = [(GOOD_WORDS, BAD_WORDS), (BAD_WORDS, GOOD_WORDS)]
    texts = [
        make_random_text(prefix_vocab, 2000) + make_random_text(body_vocab, 20_000)
        for prefix_vocab, body_vocab in vocab_pairs
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert collect_sorted_rows(keep_good(docs_df, classifier), "doc_id", "score") == [
        (1, "mine")
    ]


def test_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    single_partition_model, multi_partition_model = (
        train_quality_classifier(docs_df.repartition(n), labels_df, max_rows=60)
        for n in (1, 5)
    )
    assert single_partition_model == multi_partition_model


@pytest.mark.parametrize(
    ("labelled", "share"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)]
)
def test_missing_class_falls_back_to_prior_and_keeps_all_documents(
    spark, labelled, share
):
    docs_df = documents(spark, ["first", "second"])
    classifier = train_quality_classifier(docs_df, make_labels_df(spark, labelled))
    assert (
        collect_sorted_rows(score_quality(docs_df, classifier), "score")
        == [(pytest.approx(share),)] * 2
    )
    assert keep_good(docs_df, classifier).count() == 2


def test_handles_minimal_training_set_and_empty_input(spark):
    docs_df = documents(spark, [make_random_text(GOOD_WORDS), ""])
    classifier = train_quality_classifier(
        docs_df, make_labels_df(spark, [(0, 1), (1, 0)])
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(score_quality(docs_df, classifier), "score")
    )
    assert score_quality(documents(spark, []), classifier).collect() == []


def test_held_out_accuracy_and_calibration(spark, corpus_folder):
    rows = collect_by_id(compression_quality(spark, corpus_folder))
    labels = [
        label
        for label in read_sample_rows(corpus_folder, "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    y_true = np.array([label["quality"] for label in labels])
    scores, y_pred = (
        np.array([rows[label["doc_id"]][c] for label in labels])
        for c in ("score", "predicted")
    )
    assert np.array_equal(y_pred, scores >= 0.7)
    assert np.mean(y_pred == y_true) >= 0.93
    assert np.mean((scores - y_true) ** 2) < 0.4 * y_true.var()
