"""Test vantage-point tree search against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.neighbours import RELAXATION, build_index, find_nearest_neighbours
from casemart.llm.queries import embedding_neighbours
from casemart.llm.vantage_tree import KnnSearch, VantageTree
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([{"vec_id": i, "embedding": v} for i, v in rows], schema)
    )


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    result = []
    for query_id in query_ids:
        candidate_ids = (
            i
            for i in vectors
            if i != query_id and len(vectors[i]) == len(vectors[query_id])
        )
        top_k = sorted(
            (-math.sumprod(vectors[query_id], vectors[i]), i) for i in candidate_ids
        )[:k]
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, start=1)
        ]
    return result


def test_unrelaxed_search_is_exact_with_ties_mixed_dimensions_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.integers(-4, 5, (900, 4)) + 0.5).tolist()
            + [[9.0, 1.0, 0.0, 0.0]] * 450
        )
    )
    vectors |= {2000: [1.0, 2.0], 2010: [-3.0, 1.0], 2020: [5.0]}
    invalid_vectors = [None, [], [0.0] * 4, [1.0, None, 1.0, 1.0]]
    invalid_vectors += [
        [1.0, 1.0, 1.0, non_finite] for non_finite in (math.nan, math.inf, -math.inf)
    ]
    rows = [
        *vectors.items(),
        *((3000 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [50.0] * 4),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "shard", "vector", "dimension", "rank"
    )

    index_df = build_index(embeddings_df, shard_components=2000)
    neighbours_df = find_nearest_neighbours(
        index_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        7,
        relaxation=1,
        block_components=200,
    )

    assert index_df.count() > 3
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        vectors, [i for i in vectors if i % 10 == 0], 7
    )


def test_tree_prunes_candidates_and_higher_relaxation_prunes_more():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.build(np.arange(8000), vectors)
    query_ids = np.arange(100)
    exact, relaxed = (
        KnnSearch(tree, query_ids, vectors[query_ids], 10, relaxation)
        for relaxation in (1, 2)
    )
    assert np.array_equal(
        exact.ids, np.argsort(-vectors[query_ids] @ vectors.T)[:, 1:11]
    )
    assert relaxed.n_compared < exact.n_compared < 0.25 * 100 * 8000
    assert (
        np.mean([len({*a} & {*b}) for a, b in zip(exact.ids, relaxed.ids, strict=True)])
        >= 9
    )


@pytest.mark.parametrize("factors", [(10, 10, 10), (100, 100, 100), (10, 100, 0.01)])
def test_recall_is_robust_to_large_norm_outliers(spark, factors):
    embeddings = np.random.default_rng(3).normal(size=(2000, 16)).astype(np.float32)
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    embeddings[:3] *= np.array(factors)[:, None]
    vectors = dict(enumerate(embeddings.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    expected = brute_force_knn(vectors, range(0, 2000, 20), 20)
    actual = collect_sorted_rows(
        find_nearest_neighbours(
            build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), 20
        )
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.99 * len(expected)


def test_recall_on_out_of_distribution_queries():
    rng = np.random.default_rng(4)
    vectors = 1 + 0.1 * rng.normal(size=(2000, 16))
    queries = rng.normal(size=(50, 16))
    search = KnnSearch(
        VantageTree.build(np.arange(2000), vectors),
        np.full(50, -1),
        queries,
        10,
        RELAXATION,
    )
    expected = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean([len({*a} & {*b}) for a, b in zip(expected, search.ids, strict=True)])
        >= 9.9
    )


def test_unrelaxed_search_is_exact_with_negative_inner_products_and_near_zero_norms():
    rng = np.random.default_rng(5)
    vectors = rng.random((2000, 3)) * rng.lognormal(size=(2000, 1))
    queries = rng.normal(size=(100, 3))
    vectors[-1] *= 1e-200
    search = KnnSearch(
        VantageTree.build(np.arange(2000), vectors),
        np.full(100, -1),
        queries,
        10,
        relaxation=1,
    )
    assert (search.scores[:, 0] < 0).any()
    assert np.array_equal(search.ids, np.argsort(-queries @ vectors.T)[:, :10])


def test_duplicate_query_ids_return_each_neighbour_once(spark):
    vectors = {i: [float(i), 1.0] for i in range(1, 7)}
    embeddings_df = make_embeddings_df(
        spark, [*vectors.items(), (1, vectors[1]), (1, [-1.0, 0.0])]
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(
            build_index(embeddings_df), embeddings_df.filter("vec_id = 1"), 4
        )
    ) == brute_force_knn(vectors, [1], 4)


def test_comparison_count_is_bounded_for_many_identical_vectors():
    ids = np.array([0, 0, *range(3000)])
    query_ids = np.array([0, 2, 2999])
    search = KnnSearch(
        VantageTree.build(ids, np.ones((len(ids), 3))),
        query_ids,
        np.ones((3, 3)),
        4,
        relaxation=1,
    )
    assert search.ids.tolist() == [[1, 2, 3, 4], [0, 0, 0, 1], [0, 0, 0, 1]]
    assert search.n_compared == 3 * 7


def test_empty_index_or_query_set_returns_no_rows(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_nearest_neighbours(build_index(empty_df), embeddings_df, 3).collect() == []
    )
    assert (
        find_nearest_neighbours(build_index(embeddings_df), empty_df, 3).collect() == []
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_dir, "embeddings")
    }
    expected = brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = collect_sorted_rows(embedding_neighbours(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    inner_products = [
        math.sumprod(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(inner_products, 1e-12)
