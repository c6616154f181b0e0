"""Test language identification against a reference implementation and on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from casemart.llm.language import (
    DIMENSIONS,
    identify_language,
    train_language_profiles,
    letter_vectors,
)
from casemart.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "han": "汉字语言文本书写"}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    languages = [*ALPHABETS] * 5
    texts = [
        " ".join(make_random_words(rng, 80, ALPHABETS[language]))
        for language in languages
    ]
    return documents(
        spark, [*texts, None, "123", "abc"], lang=[*languages, "void", "digits", None]
    )


def reference_profile(text: str) -> np.ndarray:
    normalized = "".join(char.lower()[0] if char.isalpha() else " " for char in text)
    padded = f" {' '.join(normalized.split())} "
    profile = np.zeros(DIMENSIONS)
    for trigram, count in Counter(
        padded[i : i + 3] for i in range(len(padded) - 2)
    ).items():
        first, second, third = letter_vectors(
            np.array([*map(ord, trigram)]), DIMENSIONS
        ).astype(int)
        profile += (
            math.ceil(math.sqrt(count)) * np.roll(first, 2) * np.roll(second, 1) * third
        )
    return profile / np.linalg.norm(profile)


def test_scores_match_trigram_cosine_similarity_and_texts_without_letters_are_undetermined(
    spark, training
):
    profiles = train_language_profiles(training)
    assert profiles.languages == ("greek", "han", "latin")
    texts = [*EDGE_CASE_TEXTS, "ΑΒΓ δεζ", "ΑΒΓ δεζ", "Bad cafe", "文本书写"]
    rows = collect_by_id(
        identify_language(
            with_conflicting_columns(documents(spark, texts), "lang_pred"), profiles
        )
    )
    for doc_id, text in enumerate(texts):
        expected = ("und", 0)
        if any(char.isalpha() for char in text or ""):
            similarities = profiles.prototypes @ reference_profile(text)
            expected = (
                profiles.languages[similarities.argmax()],
                pytest.approx(max(similarities.max(), 0)),
            )
        assert (rows[doc_id]["lang_pred"], rows[doc_id]["score"]) == expected
    assert [rows[i]["lang_pred"] for i in range(len(EDGE_CASE_TEXTS), len(texts))] == [
        "greek",
        "greek",
        "latin",
        "han",
    ]


def test_long_text_is_not_truncated(spark, training):
    rng = random.Random(2)
    text = "abc " * 30_000 + " ".join(
        make_random_words(rng, 30_000, ALPHABETS["greek"])
    )
    assert (
        identify_language(documents(spark, [text]), train_language_profiles(training))
        .first()
        .lang_pred
        == "greek"
    )


def test_prototypes_are_independent_of_partitioning(training):
    single_partition, multi_partition = (
        train_language_profiles(training.repartition(n)).prototypes for n in (1, 7)
    )
    assert np.array_equal(single_partition, multi_partition)


def test_handles_empty_input(spark):
    empty_profiles = train_language_profiles(documents(spark, []))
    assert collect_sorted_rows(
        identify_language(documents(spark, ["abc"]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_language(documents(spark, []), empty_profiles).collect() == []


def test_held_out_accuracy(spark, corpus_folder):
    rows = collect_by_id(document_languages(spark, corpus_folder))
    docs = read_sample_rows(corpus_folder, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    is_correct = [
        rows[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if rows[doc["doc_id"]]["held_out"]
    ]
    assert len(rows) == len(docs) and np.mean(is_correct) >= 0.97
