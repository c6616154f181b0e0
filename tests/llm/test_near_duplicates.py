"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import near_duplicates
from casemart.llm.minhash import MinHash
from casemart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from casemart.llm.queries import near_duplicate_components, statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    brute_force_components,
    collect_sorted_rows,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_deduplicate(texts: list, width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = brute_force_components(range(len(texts)), edges)
    return sorted(
        (i, len(shingle_sets[i]), min(component), i == min(component))
        for component in components
        for i in component
    )


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        make_random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def make_edge_case_corpus() -> list[str | None]:
    """Build a corpus of near-duplicates around the Jaccard similarity threshold.

    Includes a transitive chain with disjoint endpoints, and pairs exactly at and just below the threshold.
    """
    rng = random.Random(1)
    base_words = make_random_words(rng, 100)
    chain_words = make_random_words(rng, 400)
    boundary_words = make_random_words(rng, 41)
    texts = [
        replace_random_words(rng, base_words, rng.randrange(8)) for _ in range(220)
    ] + [base_words] * 40
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        boundary_words,
        boundary_words + make_random_words(rng, 10),
        make_random_words(rng, 11) + boundary_words,
        *(make_random_words(rng, 30) for _ in range(30)),
    ]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, monkeypatch, configure, width):
    if width == 2:
        monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
        monkeypatch.setattr(near_duplicates, "TEXT_TILE_SIDE", 5)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        documents(spark, texts), "component", "bucket", "kept"
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df, MinHash(shingle_words=width))
    ) == brute_force_deduplicate(texts, width)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    rng = random.Random(2)
    minhash = MinHash(shingle_words=1, bits=bits)
    for n_shared in (0, 60, 160):
        pairs = [
            (
                make_random_words(rng, n_shared),
                make_random_words(rng, 100 - n_shared // 2),
                make_random_words(rng, 100 - n_shared // 2),
            )
            for _ in range(150)
        ]
        texts = pa.array(
            [
                " ".join(shared_words + suffix)
                for shared_words, *suffixes in pairs
                for suffix in suffixes
            ]
        )
        signatures = minhash.signatures(minhash.minima(*minhash.shingle_sets(texts)))
        estimates = minhash.estimate(signatures[0::2], signatures[1::2])
        assert signatures.shape == (300, bits * 3)
        assert estimates.mean() == pytest.approx(n_shared / 200, abs=0.02)
    assert np.all(estimates >= minhash.least_estimate)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    text, other_text = (" ".join(make_random_words(rng, 200)) for _ in range(2))
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (5, other_text),
        (5, "short"),
    ]
    rows += [(None, text), (8, None), (9, None)]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], doc_id=[i for i, _ in rows])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (3, f"{text} more"),
        (5, other_text),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, corpus_folder):
    result_df = near_duplicate_components(spark, corpus_folder)
    assert_matches_sql(result_df, statement("near_duplicate_components"), corpus_folder)
