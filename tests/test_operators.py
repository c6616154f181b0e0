"""Tests for the general-purpose operators, checked against brute-force implementations."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from casemart.operators import lookup, numbering
from casemart.operators.components import connected_components
from casemart.operators.concurrency import run_concurrently
from casemart.operators.edits import build_single_edit_edges
from casemart.operators.literals import create_local_dataframe
from casemart.operators.lookup import Lookup, join_lookups, prefilter_by_batch_keys
from casemart.operators.numbering import add_dense_ids, add_running_sums
from casemart.operators.reshape import pivot_to_matrix
from casemart.operators.sizing import estimate_size_bytes, fits_broadcast, spread
from casemart.storage.scratch import materialize
from tests.support import (
    brute_force_components,
    group_by_label,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(params=["in memory", "block by block"])
def block_totals(request, monkeypatch):
    if request.param == "block by block":
        monkeypatch.setattr(numbering, "MAX_BLOCKS_IN_MEMORY", 20)


def generate_sparse_orders(count: int) -> list[int]:
    rng = random.Random(2)
    sort_keys = {-(2**63), 2**63 - 1, *range(-5, 5)} | {
        rng.randrange(-(2**b), 2**b) for b in [19, 40, 62] * (count // 3)
    }
    return rng.sample(sorted(sort_keys), len(sort_keys))


@pytest.mark.usefixtures("block_totals")
def test_ids_are_dense_for_any_sort_key_distribution(spark):
    sort_keys = generate_sparse_orders(300)
    numbered_df = add_dense_ids(
        create_local_dataframe(
            spark, [(sort_key,) for sort_key in sort_keys], "position long"
        ),
        "position",
        "id",
    )
    assert collect_sorted_rows(numbered_df) == [
        (sort_key, i) for i, sort_key in enumerate(sorted(sort_keys), start=1)
    ]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


@pytest.mark.usefixtures("block_totals")
def test_running_sums_restart_in_each_group(spark):
    rows = [
        ("ab"[i % 2], sort_key, i % 7 - 2)
        for i, sort_key in enumerate(generate_sparse_orders(150))
    ]
    df = create_local_dataframe(spark, rows, "kind string, position long, value long")
    expected = []
    for kind in "ab":
        group = sorted(row for row in rows if row[0] == kind)
        expected += [
            (*row, total)
            for row, total in zip(
                group, accumulate(row[2] for row in group), strict=True
            )
        ]
    assert (
        collect_sorted_rows(
            add_running_sums(df, "position", {"total": col("value")}, ["kind"])
        )
        == expected
    )


def test_add_dense_ids_rejects_null_sort_keys(spark):
    with pytest.raises(ValueError, match="null"):
        add_dense_ids(
            create_local_dataframe(spark, [(1,), (None,)], "position long"),
            "position",
            "id",
        )


def build_skewed_rows(spark):
    """Build a DataFrame where half the rows have key 7. Some other keys are null or have no lookup match."""
    row_id = col("id")
    return spark.range(40_000).withColumn(
        "key", when(row_id % 2 == 0, 7).when(row_id % 101 != 0, row_id % 1201)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = build_skewed_rows(spark)
    lookup_df = spark.range(1010).select(
        (col("id") % 1000).alias("key"), col("id").alias("label")
    )
    joined_df = join_lookups(df, Lookup(lookup_df, ["key"], how), row_id="id")
    assert collect_sorted_rows(joined_df, "id", "key", "label") == collect_sorted_rows(
        df.join(lookup_df, "key", how), "id", "key", "label"
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_joins_int_and_long_keys(spark):
    int_keys_df = spark.range(1201).select(col("id").cast("int").alias("key"))
    df = build_skewed_rows(spark).dropna()
    assert (
        join_lookups(df, Lookup(int_keys_df, ["key"]), row_id="id").count()
        == df.count()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    joined_df = join_lookups(
        build_skewed_rows(spark),
        Lookup(spark.range(1201).toDF("key"), ["key"]),
        row_id="id",
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_and_dense_ids_are_deterministic_after_executor_loss(spark):
    joined_df = join_lookups(
        build_skewed_rows(spark),
        Lookup(spark.range(1000).toDF("key"), ["key"]),
        row_id="id",
    )
    numbered_df = add_dense_ids(
        joined_df.withColumn("position", col("id") * 1000), "position", "number"
    )
    rows_before = sorted(numbered_df.collect())

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sorted(numbered_df.collect()) == rows_before
    assert sorted(row.number for row in rows_before) == list(
        range(1, len(rows_before) + 1)
    )


def test_only_tables_within_the_threshold_are_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    large_df = spark.range(100_000)
    assert fits_broadcast(spark.range(10))
    assert fits_broadcast(large_df.filter("id < 10"))
    assert not fits_broadcast(large_df)


def test_broadcast_check_uses_in_memory_size_for_compressed_tables(spark):
    address = concat(repeat(lit("RUA COMPRIDA "), 200), col("id") % 3)
    locations_df = materialize(
        spark.range(20_000).select(col("id").alias("key"), address.alias("address"))
    )
    assert estimate_size_bytes(locations_df) < 1_000_000 and not fits_broadcast(
        locations_df
    )
    plan = get_physical_plan(
        join_lookups(
            build_skewed_rows(spark), Lookup(locations_df, ["key"]), row_id="id"
        )
    )
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_hot_key_detection_returns_all_keys_above_skew_threshold(spark, configure):
    configure("spark.sql.shuffle.partitions", 2000)
    df = spark.range(30_000).withColumns({"a": col("id") % 1500, "b": col("id") % 1501})
    hot_keys = lookup._find_hot_keys(
        df, [Lookup(df, [key]) for key in ("a", "b", "id")]
    )
    assert [len(keys) for keys in hot_keys] == [1500, 1501, 0]


def test_large_table_is_prefiltered_by_batch_keys_without_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    small_df = spark.range(5, 8)
    large_df = spark.range(100_000)
    assert collect_sorted_rows(prefilter_by_batch_keys(small_df, large_df, "id")) == [
        (5,),
        (6,),
        (7,),
    ]
    assert "SortMergeJoin" not in get_physical_plan(
        prefilter_by_batch_keys(small_df, large_df, "id")
    )
    assert prefilter_by_batch_keys(large_df, small_df, "id") is small_df


def test_only_large_single_file_input_is_repartitioned(spark):
    def build_materialized_df(n_rows: int, n_files: int):
        return materialize(
            spark.range(n_rows, numPartitions=n_files).withColumn(
                "noise", xxhash64("id")
            )
        )

    assert "Exchange" in get_physical_plan(
        spread(build_materialized_df(300_000, n_files=1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        spread(build_materialized_df(300_000, n_files=8), "id")
    )
    assert "Exchange" not in get_physical_plan(
        spread(build_materialized_df(10, n_files=1), "id")
    )


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(599, i) for i in range(400, 599)]
        + [(600, 600)]
    )
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    components_df = connected_components(
        spark.range(1000), "id", create_local_dataframe(spark, edges, "a long, b long")
    )
    expected_components = brute_force_components(range(1000), edges)
    assert group_by_label(components_df.collect()) == expected_components
    assert {component for _, component in components_df.collect()} == set(
        map(min, expected_components)
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(4)
    words = {
        (rng.choice("xy"), "".join(rng.choices("ABÁ😷C", k=rng.randrange(1, 7))))
        for _ in range(400)
    }
    long_text = "".join(rng.choices("AB", k=20_000))
    words |= {
        ("x", text)
        for text in (
            long_text,
            long_text[1:],
            long_text + "C",
            long_text[:9000] + "C" + long_text[9001:],
            "CC" + long_text[2:],
        )
    }
    words |= {("z", "AB"), ("z", "BA")}
    texts = dict(enumerate(sorted(words)))
    df = create_local_dataframe(
        spark,
        [(i, *text) for i, text in texts.items()],
        "id long, town string, name string",
    )

    edges = collect_sorted_rows(
        build_single_edit_edges(df, "id", "name", within="town")
    )

    pairs = {
        (j, i)
        for i, j in combinations(texts, 2)
        if texts[i][0] == texts[j][0] and is_one_edit_apart(texts[i][1], texts[j][1])
    }
    assert set(edges) <= pairs
    assert brute_force_components(texts, edges) == brute_force_components(texts, pairs)


def test_pivot_handles_case_sensitive_and_dotted_labels(spark):
    cells_df = create_local_dataframe(
        spark,
        [("a", "m", 1), ("a", "M", 2), ("b", "x.y", 3)],
        "row string, label string, n long",
    )
    matrix_df = pivot_to_matrix(cells_df, ["row"], "label")
    assert matrix_df.columns == ["row", "M", "m", "x.y"]
    assert collect_sorted_rows(matrix_df) == [("a", 2, 1, 0), ("b", 0, 0, 3)]


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
