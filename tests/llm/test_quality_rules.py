"""Tests for document statistics against a Python reference, and for boosted tree accuracy and monotonic constraints."""

import random
from collections import Counter

import numpy as np
import pytest

from casemart.llm.boosting import fit_forest
from casemart.llm.quality_rules import (
    apply_quality_rules,
    with_document_statistics,
    train_quality_rules,
)
from casemart.llm.queries import quality_rule_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_words,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import column


def reference_statistics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {i + offset for i in repeat_starts for offset in range(3)}
        ),
    }


def test_statistics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a a a a",
        "a b c",
        "a b c",
        *("".join(rng.choices("ab \n", k=80)) for _ in range(50)),
    ]
    rows = collect_by_id(
        with_document_statistics(
            with_conflicting_columns(documents(spark, texts), "n_words")
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].items() >= reference_statistics(text).items()
        assert rows[doc_id]["n_distinct_words"] == len(set(words_of(text)))


def test_verdicts_on_sample_corpus(spark, corpus_folder):
    rows = collect_by_id(quality_rule_verdicts(spark, corpus_folder))
    docs = read_sample_rows(corpus_folder, "documents")
    assert len(rows) == len(docs)
    for doc in docs:
        row = rows[doc["doc_id"]]
        expected = reference_statistics(doc["text"])
        assert row.items() >= expected.items()
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and row["score"] >= 0.5)


def test_held_out_accuracy(spark, corpus_folder):
    stats_df = with_document_statistics(read_table(spark, corpus_folder, "documents"))
    forest = train_quality_rules(
        stats_df, read_table(spark, corpus_folder, "labels").filter("doc_id % 3 > 0")
    )
    rows = collect_by_id(apply_quality_rules(stats_df, forest))
    held_out = [
        label
        for label in read_sample_rows(corpus_folder, "labels")
        if label["doc_id"] % 3 == 0
    ]
    assert (
        np.mean(
            [
                (rows[label["doc_id"]]["score"] >= 0.5) == label["quality"]
                for label in held_out
            ]
        )
        >= 0.96
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    rng = np.random.default_rng(2)
    features = rng.uniform(size=(3000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 1] * features[:, 2]
        + rng.normal(0, 0.3, 3000)
        > 0.5
    ).astype(int)
    sweeps = np.repeat(rng.uniform(size=(40, 1, 3)), 60, axis=1)
    sweeps[:, :, 0] = np.linspace(0, 1, 60)

    def compute_score_deltas(constraints) -> np.ndarray:
        scores = fit_forest(features, labels, constraints).probabilities(
            sweeps.reshape(-1, 3)
        )
        return direction * np.diff(scores.reshape(40, 60))

    assert compute_score_deltas([0, 0, 0]).min() < -0.1
    constrained_deltas = compute_score_deltas([direction, 0, 0])
    assert constrained_deltas.min() >= -1e-12 and constrained_deltas.max() > 0


def test_vectorised_scoring_matches_tree_traversal():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 5, size=(300, 4)).astype(float)
    labels = ((features[:, 0] > 1) ^ (features[:, 1] > 3)).astype(int)
    forest = fit_forest(features, labels, [0] * 4)

    def traverse_tree(row, split_features, thresholds, leaves) -> float:
        node = 0
        while node < len(split_features):
            node = 2 * node + (2 if row[split_features[node]] > thresholds[node] else 1)
        return leaves[node - len(split_features)]

    trees = list(zip(forest.feature, forest.threshold, forest.leaves, strict=True))
    log_odds = np.array(
        [
            forest.bias + sum(traverse_tree(row, *tree) for tree in trees)
            for row in features
        ]
    )
    assert forest.probabilities(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.array_equal(log_odds > 0, labels)


def test_only_fixed_thresholds_apply_without_labels(spark):
    rng = random.Random(4)
    texts = [
        " ".join(make_random_words(rng, 50)),
        " ".join(make_random_words(rng, 49)),
        "a b c " * 30,
        None,
    ]
    stats_df = with_document_statistics(
        with_conflicting_columns(documents(spark, texts), "features", "kept")
    )
    empty_labels_df = spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    forest = train_quality_rules(stats_df, empty_labels_df)
    assert column(apply_quality_rules(stats_df, forest), "kept", "doc_id") == [
        True,
        False,
        False,
        False,
    ]
    assert (
        apply_quality_rules(
            with_document_statistics(documents(spark, [])), forest
        ).collect()
        == []
    )
