"""Test the max-plus tokenizer against the SentencePiece library."""

import os
import random
import struct
from functools import reduce
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from casemart.llm.lattice import find_best_state_path, lattice_of, max_plus
from casemart.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from casemart.llm.queries import piece_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
MODEL_BYTES = MODEL_FILE.read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)


def make_unsplittable_texts() -> list[str]:
    """Generate texts where the token at a chunk boundary depends on characters many chunks away."""
    rng = random.Random(1)
    repetitive_texts = [
        pattern * n
        for pattern in ("a", "=", " ", "-", "ab", "the", "é", "梦")
        for n in (47, 64, 301)
    ]
    return [
        *repetitive_texts,
        *(
            "".join(rng.choices(alphabet, k=700))
            for alphabet in ("ACGT", "eto", "-=* ", "tion", "ао")
        ),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=60) | st.text("the an=\r\n-é", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_best_path_matches_bpe_encoding(texts):
    normalized_texts = pa.array(
        [f" {text}".replace("▁", " ") if text else "" for text in texts]
    )
    assert lattice_of(MODEL_BYTES).encode(
        normalized_texts
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_best_state_path_matches_brute_force():
    rng = np.random.default_rng(2)
    state_counts = [1, 3, 2, 4, 3, 2, 3, 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]

    def score_path(states) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, pairwise(states), strict=True)
        )

    best_path = max(product(*map(range, state_counts)), key=score_path)
    assert find_best_state_path(matrices) == list(best_path)
    assert reduce(max_plus, matrices)[0, 0] == pytest.approx(score_path(best_path))


@pytest.mark.parametrize("chunk_chars", [16, 101])
def test_chunked_encoding_matches_unchunked_and_round_trips(spark, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_unsplittable_texts(),
        " ".join(make_random_words(random.Random(3), 900)),
    ]
    tokenizer = PieceTokenizer(chunk_chars=chunk_chars)
    rows = collect_by_id(tokenizer.decode(tokenizer.encode(documents(spark, texts))))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["piece_ids"] == (
            None if text is None else REFERENCE_TOKENIZER.encode(text)
        ), text[:80]
        assert rows[doc_id]["text"] == text


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialised unigram model with byte fallback from a synthetic vocabulary."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_type, byte_type, normal_type = 2, 6, 1
    pieces = [
        ("<unk>", 0, unknown_type),
        *((f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [(piece, score, normal_type) for piece, score in scores.items()]
    piece_fields = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace_spec = encode_field(3, b"\x20\x00")
    return b"".join(piece_fields) + byte_fallback_spec + preserve_whitespace_spec


def test_unigram_model_produces_viterbi_segmentation(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = {
        *"abc▁",
        *("".join(rng.choices("abc▁", k=rng.randrange(2, 6))) for _ in range(150)),
    }
    model_bytes = make_unigram_model(
        {piece: -rng.randrange(1024, 8192) / 1024 for piece in sorted(vocabulary)}
    )
    (tmp_path / "unigram.model").write_bytes(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    texts = ["".join(rng.choices("aaabbbccc  z", k=n)) for n in (1, 5, 40, 41, 300)]

    rows = collect_by_id(
        PieceTokenizer(tmp_path / "unigram.model", chunk_chars=8).encode(
            documents(spark, texts)
        )
    )

    for doc_id, text in enumerate(texts):
        assert reference.decode(rows[doc_id]["piece_ids"]) == text
        assert sum(reference.get_score(rows[doc_id]["piece_ids"])) == sum(
            reference.get_score(reference.encode(text))
        )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = ["a long enough text to be cut"] * 3 + [
        "another text that is also cut",
        "short",
        "short",
    ]
    doc_ids = [1, 1, None, 1, 2, 2]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=doc_ids), "chunk", "window", "piece_ids"
    )
    encoded_df = PieceTokenizer(chunk_chars=16).encode(
        docs_df, keep=["doc_id", "chunk"]
    )
    expected = [
        (doc_id, "mine", REFERENCE_TOKENIZER.encode(text))
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert sorted(collect_sorted_rows(encoded_df), key=str) == sorted(expected, key=str)


def test_decoding_edge_case_ids_matches_sentencepiece(spark):
    id_sequences = [[1, *REFERENCE_TOKENIZER.encode("framed"), 2], [0], [], [3 + 0xC3]]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(5), "piece_ids": [*id_sequences, [None, -1, 99_999]]})
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            PieceTokenizer().decode(encoded_df), "doc_id", "text"
        )
    ]
    assert texts == [
        *map(REFERENCE_TOKENIZER.decode, id_sequences),
        REFERENCE_TOKENIZER.decode([0, 0, 0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert PieceTokenizer().encode(documents(spark, [])).collect() == []


def test_sample_corpus_encoding_matches_sentencepiece(spark, corpus_folder):
    rows = collect_by_id(piece_round_trip(spark, corpus_folder))
    expected = {
        doc["doc_id"]: REFERENCE_TOKENIZER.encode(doc["text"])
        for doc in read_sample_rows(corpus_folder, "documents")
    }
    assert {doc_id: row["piece_ids"] for doc_id, row in rows.items()} == expected
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"])
        for row in rows.values()
    )
