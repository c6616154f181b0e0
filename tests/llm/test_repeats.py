"""Tests for repeated span removal against a brute-force n-gram count."""

import random
from collections import Counter

import pytest

from casemart.llm.queries import repeat_removal, statement
from casemart.llm.repeats import DIFFERENCE_COVERS, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def expected_removed_positions(texts: list, width: int) -> list[set[int]]:
    ngrams_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for ngrams in ngrams_by_doc
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [1, 13, 35, 50])
def test_removes_repeats_at_any_offset_and_keeps_spans_below_min_width(spark, width):
    rng = random.Random(width)
    texts = []
    for offset in range(64):
        passage = make_random_words(rng, width - 1 + offset % 3)
        texts += [
            make_random_words(rng, offset)
            + passage
            + make_random_words(rng, offset % 4),
            make_random_words(rng, rng.randrange(40)) + passage,
        ]
    cross_doc_repeat = make_random_words(rng, 70)
    within_doc_repeat = make_random_words(rng, width)
    texts += [
        make_random_words(rng, rng.randrange(30)) + cross_doc_repeat for _ in range(100)
    ]
    texts += [
        within_doc_repeat + make_random_words(rng, 5) + within_doc_repeat,
        ["la"] * (width + 1),
        ["lo"] * width,
        rng.choices("ab", k=6000),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]

    rows = collect_by_id(
        remove_repeated_spans(
            with_conflicting_columns(documents(spark, texts), "n_words", "position"),
            width,
        )
    )

    for doc_id, (text, removed_positions) in enumerate(
        zip(texts, expected_removed_positions(texts, width), strict=True)
    ):
        row, words = rows[doc_id], words_of(text)
        assert (row["n_words"], row["n_removed"], row["row"]) == (
            len(words),
            len(removed_positions),
            "mine",
        )
        assert {
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        } == removed_positions
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row["text"] == text


def test_preserves_formatting_around_removed_spans(spark):
    docs_df = documents(spark, ["  Títle\n\na b\tc\nend.\n", "a  b c", "x a b c "])
    assert collect_sorted_rows(remove_repeated_spans(docs_df, 3), "doc_id", "text") == [
        (0, "  Títle\n\nend.\n"),
        (1, ""),
        (2, "x "),
    ]


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    texts = ["a b c", "a b c", "p q r s", "q r s t", "u v w"]
    trimmed_df = remove_repeated_spans(
        documents(spark, texts, doc_id=[1, 1, 1, None, None]), 3
    )
    assert collect_sorted_rows(trimmed_df, "doc_id", "text") == [
        (None, "t"),
        (None, "u v w"),
        (1, ""),
        (1, ""),
        (1, "p "),
    ]


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, [None, ""])), "text", "n_words"
    ) == [(None, 0), ("", 0)]


def test_matches_reference_sql_on_sample_corpus(spark, corpus_folder):
    assert_matches_sql(
        repeat_removal(spark, corpus_folder), statement("repeat_removal"), corpus_folder
    )


def test_result_is_unchanged_after_executor_loss(spark):
    trimmed_df = remove_repeated_spans(
        documents(spark, ["a b c d", "b c d e", "x y z"]), 3
    ).select("doc_id", "text")
    rows_before = sorted(trimmed_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(trimmed_df.collect())
        == rows_before
        == [(0, "a "), (1, "e"), (2, "x y z")]
    )
