"""Tests for word tokenization and hashing against Python string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm.batches import slice_batches
from casemart.llm.words import Words, window_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(
    st.none() | st.text("abAÉ😷 \t\n\r\x00\x1f\xa0", max_size=90),
    min_size=1,
    max_size=6,
)


def assert_same_equivalence_classes(hashes, values) -> None:
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans(), st.integers(1, 5))
def test_word_and_window_hashes_match_iff_values_are_equal(texts, lowercase, width):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1), lowercase)
    expected = [word for text in texts for word in words_of(text, lowercase)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert_same_equivalence_classes(words.hashes.tolist(), expected)
    windows = [tuple(expected[i : i + width]) for i in range(len(expected))]
    assert_same_equivalence_classes(
        window_hashes(words.hashes, width).tolist(), windows
    )


def test_long_words_that_differ_in_one_byte_hash_differently():
    variants = [
        "a" * i + "b" + "a" * (length - i)
        for length in range(70)
        for i in range(length + 1)
    ]
    assert_same_equivalence_classes(
        Words(pa.array([" ".join(variants * 2)])).hashes.tolist(), variants * 2
    )


def test_slices_preserve_all_rows_and_exceed_max_bytes_by_at_most_one_row():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 3})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([batch, batch.slice(0, 0)], max_bytes=40)
    ]
    assert [text for chunk in chunks for text in chunk] == EDGE_CASE_TEXTS * 3
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) < 40 for chunk in chunks
    )
