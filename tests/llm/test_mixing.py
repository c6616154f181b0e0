"""Test source mixing against a reference that iteratively redistributes the excess from capped sources."""

import random
from collections import Counter
from itertools import cycle

import pytest

from casemart.llm.mixing import mix_sources
from casemart.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_mix_targets(
    source_sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: (budget - sum(capped_targets.values()))
            * weight
            / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_repeats * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > max_repeats * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_standard_mix(rows: dict, docs: list[dict]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(words_of(doc["text"]))
        sampled_words[doc["source"]] += rows[doc["doc_id"]]["taken"]
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = reference_mix_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )
    assert len(rows) == len(docs)
    for doc in docs:
        row, source = rows[doc["doc_id"]], doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(words_of(doc["text"])),
            source_sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and abs(sampled_words[source] - targets[source]) <= 0.5
        )
        epochs = targets[source] / max(source_sizes[source], 1)
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(int(epochs) + 1, 2) * row["size"]
        )


def test_sample_corpus_meets_targets_using_only_builtin_functions(spark, corpus_folder):
    result_df = source_mix(spark, corpus_folder)
    assert_standard_mix(
        collect_by_id(result_df), read_sample_rows(corpus_folder, "documents")
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_mix_of_edge_case_rows_and_sources_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    texts = (
        ["w " * rng.randrange(90) for _ in range(200)] + ["w " * 9000] + EDGE_CASE_TEXTS
    )
    sources = [
        rng.choice(["hot", "hot", "Z", "a", "é", "😷", "", None]) if text else "silent"
        for text in texts
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, source=sources), "target", "taken", "slot", "block"
    )
    single_partition, multi_partition = (
        collect_by_id(
            mix_sources(docs_df.repartition(n), [5, 2, 1], 1.5, block_words=64).usage()
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert_standard_mix(single_partition, [row.asDict() for row in docs_df.collect()])


def test_blocks_have_equal_size_and_every_stream_prefix_follows_weights(spark):
    rng = random.Random(2)
    weights = {"a": 0.6, "b": 0.3, None: 0.1}
    sources = [rng.choice(["a", "b", None, "unwanted"]) for _ in range(600)]
    docs_df = documents(
        spark, ["w " * rng.randrange(1, 200) for _ in sources], source=sources
    )
    mix = mix_sources(docs_df, weights, total_share=0.5, block_words=50)
    block_sizes = {}
    for segment in mix.stream.orderBy("slot", "offset").collect():
        assert segment.offset == block_sizes.get((segment.slot, segment.source), 0)
        block_sizes[segment.slot, segment.source] = segment.offset + segment.n_words
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes) > 500
    assert sum(size != 50 for size in block_sizes.values()) <= len(weights)

    block_counts = Counter()
    for _, source in block_sizes:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * block_counts.total()) <= 4
            for name, weight in weights.items()
        )

    sampled_df = mix.whole_documents(with_conflicting_columns(docs_df))
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(sampled_df, "doc_id")
    )
    assert sampled_df.columns == with_conflicting_columns(docs_df).columns
    assert all(
        abs(copy_counts[doc_id] - row["taken"] / row["size"]) <= 0.5
        for doc_id, row in collect_by_id(mix.usage()).items()
    )


def test_duplicate_rows_are_aggregated_by_id_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, ["a b", "a b", "c"], doc_id=[1, 1, None])
    assert collect_sorted_rows(
        mix_sources(docs_df, [1], 2).usage(), "doc_id", "size", "taken"
    ) == [(None, 1, 2), (1, 4, 8)]
    assert mix_sources(documents(spark, []), [1]).usage().collect() == []
