"""Test the maximum-entropy model: exact unigram metrics, normalized probabilities, and held-out improvement."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from casemart.llm.language_model import (
    TrainingSettings,
    score_texts,
    train_language_model,
)
from casemart.llm.maxent import CLASS_SIZE, WordClasses, add_gradient, log_probabilities
from casemart.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_words,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def tokens(text: str | None) -> list:
    return [*words_of(text, lower=True), None]


def assert_unigram_metrics(row: dict, text: str | None, counts: Counter) -> None:
    doc_tokens = tokens(text)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (row["n_tokens"], row["n_known"]) == (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
    )
    assert row["base_score"] == pytest.approx(
        sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens),
        1e-10,
    )


@pytest.fixture
def random_model():
    rng = np.random.default_rng(1)
    counts = 3000 // np.arange(1, 301)
    classes = WordClasses.of(
        np.arange(300), counts, total=int(counts.sum()) + 500, distinct=450
    )
    return classes, rng.normal(size=(64, CLASS_SIZE)).astype(np.float32)


def test_next_token_probabilities_sum_to_one(random_model):
    sequences = np.array([[5, 17, next_token] for next_token in range(301)])
    log_probs = log_probabilities(
        *random_model, sequences.ravel(), np.arange(0, sequences.size + 1, 3)
    )
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_log_likelihood_gradient_matches_finite_difference(random_model):
    classes, weights = random_model
    rng = np.random.default_rng(2)
    nodes = rng.integers(0, 301, 200)
    offsets = np.array([0, 120, 200])
    gradient_sums = np.zeros((64, CLASS_SIZE + 1), np.float32)
    direction = rng.normal(size=weights.shape).astype(np.float32)
    add_gradient(gradient_sums, classes, weights, nodes, offsets)
    loglik_plus, loglik_minus = (
        log_probabilities(classes, weights + h * direction, nodes, offsets).sum()
        for h in (0.01, -0.01)
    )
    assert (gradient_sums[:, :CLASS_SIZE] * direction).sum() == pytest.approx(
        (loglik_plus - loglik_minus) / 0.02, rel=0.01
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("listed", [0, 40])
def test_out_of_shortlist_counts_are_exact_and_untrained_model_matches_unigram_baseline(
    spark, listed
):
    rng = random.Random(3)
    train_texts = [
        " ".join(make_random_words(rng, 150, "abAB")) for _ in range(20)
    ] + EDGE_CASE_TEXTS * 2
    eval_texts = [
        *train_texts,
        "never seen before",
        " ".join(make_random_words(rng, 20_000, "ab")),
    ]
    model = train_language_model(
        documents(spark, train_texts),
        settings=TrainingSettings(listed_tokens=listed, steps=0),
    )
    rows = collect_by_id(
        score_texts(
            with_conflicting_columns(documents(spark, eval_texts), "token", "n_tokens"),
            model,
        )
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    for doc_id, text in enumerate(eval_texts):
        assert_unigram_metrics(rows[doc_id], text, counts)
        assert rows[doc_id]["score"] == pytest.approx(rows[doc_id]["base_score"], 1e-5)


def test_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(4)
    words = make_random_words(rng, 60)
    train_df = documents(
        spark,
        [" ".join((words * 3)[start : start + 100 + start % 7]) for start in range(60)],
    )
    single_partition_model, multi_partition_model = (
        train_language_model(
            train_df.repartition(n), settings=TrainingSettings(steps=2)
        )
        for n in (1, 3)
    )
    assert np.allclose(
        single_partition_model.weights, multi_partition_model.weights, atol=1e-3
    )
    rows = collect_by_id(
        score_texts(
            documents(spark, [" ".join(words), " ".join(rng.sample(words, 60))]),
            single_partition_model,
        )
    )
    assert rows[0]["base_score"] == pytest.approx(rows[1]["base_score"])
    assert (
        rows[0]["score"] > rows[0]["base_score"] / 2
        and rows[1]["score"] < rows[1]["base_score"]
    )


@pytest.mark.parametrize("between", ["", "and"])
def test_distinguishes_out_of_shortlist_context_words(spark, between):
    # Synthetic data: each of two rare words is always followed by the same frequent word.
    seen_texts = [f"east {between} left", f"west {between} right"]
    swapped_texts = [f"west {between} left", f"east {between} right"]
    train_df = documents(spark, seen_texts * 40 + ["left", "right", "and"] * 50)
    model = train_language_model(
        train_df, settings=TrainingSettings(listed_tokens=4, steps=1)
    )
    assert model.classes.counts.min() > 40
    rows = collect_by_id(
        score_texts(documents(spark, seen_texts + swapped_texts), model)
    )
    assert (
        rows[0]["score"] > rows[2]["score"] + 0.3
        and rows[1]["score"] > rows[3]["score"] + 0.3
    )


def test_handles_empty_input_and_duplicate_or_null_ids(spark):
    model = train_language_model(
        documents(spark, []), settings=TrainingSettings(steps=1)
    )
    assert score_texts(documents(spark, []), model).collect() == []
    scored_df = score_texts(
        documents(spark, ["a b", "a b", None], doc_id=[1, 1, None]), model
    )
    assert collect_sorted_rows(scored_df) == [
        (None, 1, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (1, 3, 0, 0, 0),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, corpus_folder):
    rows = collect_by_id(language_model_scores(spark, corpus_folder))
    docs = read_sample_rows(corpus_folder, "documents")
    counts = Counter(
        token
        for doc in docs
        if not rows[doc["doc_id"]]["held_out"]
        for token in tokens(doc["text"])
    )
    assert {row["train_tokens"] for row in rows.values()} == {counts.total()}
    for doc in docs:
        assert_unigram_metrics(rows[doc["doc_id"]], doc["text"], counts)
    held_out = [row for row in rows.values() if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
