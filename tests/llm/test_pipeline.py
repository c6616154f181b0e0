"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from casemart.llm.pieces import PieceTokenizer
from casemart.llm.queries import read_table
from casemart.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def write_folder(path, texts: list, labels: dict[int, int]) -> str:
    sources = [["web", "books", None][doc_id % 3] for doc_id in range(len(texts))]
    pq.write_table(
        make_documents_table(texts, source=sources), path / "documents.parquet"
    )
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), path / "labels.parquet")
    return str(path)


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    good_words, bad_words = make_random_words(rng, 400), make_random_words(
        rng, 100, "XYZ$#!"
    )
    clean_texts = [" ".join(rng.choices(good_words, k=200)) for _ in range(60)]
    passage = " ".join(rng.choices(good_words, k=55))
    unique_suffixes = [" ".join(rng.choices(good_words, k=200)) for _ in range(2)]
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} {good_words[0]}",
        *(f"{passage}\n{text}" for text in unique_suffixes),
        passage,
    ]
    texts += [" ".join(rng.choices(bad_words, k=200)) for _ in range(30)]
    labels = dict.fromkeys(range(40), 1) | dict.fromkeys(range(65, 85), 0)
    folder = write_folder(tmp_path, texts, labels)

    docs_df = input_df = with_conflicting_columns(
        read_table(spark, folder, "documents"), "n_words", "n_removed", "rest"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df)
    filtered_df, deduplicated_df, trimmed_df, mixed_df, encoded_df = stage_outputs

    assert all(df.dtypes == input_df.dtypes for df in stage_outputs[:-1])
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == list(
        enumerate(texts[:65])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(60), 62, 63, 64)
    ]
    expected_texts = dict(enumerate(clean_texts)) | dict(
        enumerate(unique_suffixes, start=62)
    )
    assert collect_sorted_rows(trimmed_df, "doc_id", "text", "n_chars", "n_words") == [
        (i, t, len(t), "mine") for i, t in expected_texts.items()
    ]
    word_counts = Counter()
    for source, text in collect_sorted_rows(mixed_df, "source", "text"):
        word_counts[source] += len(words_of(text))
    assert (
        word_counts["books"] == 2 * 20 * 200
        and abs(word_counts["web"] - 2 * word_counts[None]) <= 300
    )
    assert collect_sorted_rows(
        PieceTokenizer().decode(encoded_df), "doc_id", "text"
    ) == collect_sorted_rows(mixed_df, "doc_id", "text")


def test_pipeline_handles_edge_case_texts(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_folder(tmp_path, EDGE_CASE_TEXTS * 2, {})
    )
    decoded_rows = collect_sorted_rows(
        PieceTokenizer().decode(encoded_df), "doc_id", "text"
    )
    assert decoded_rows and all(
        words_of(text) and text == EDGE_CASE_TEXTS[doc_id]
        for doc_id, text in decoded_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [], {})).collect() == []
