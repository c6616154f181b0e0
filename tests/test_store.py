"""Tests for the table store and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from casemart.errors import ConcurrentCommitError, ConfigurationError, MissingInputError
from casemart.storage.scratch import Scratch, get_checkpoint_dir
from casemart.storage.store import CLUSTER_COLUMN, Batch, TableStore, Version
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "a store"))


def test_writes_become_visible_atomically_on_commit(spark, store):
    store.save("a", spark.range(1))
    txn = store.begin()
    txn.replace("a", spark.range(2))
    txn.append("b", spark.range(3))
    assert store.read("a").count() == 1
    with pytest.raises(MissingInputError, match="No table b"):
        store.read("b")

    txn.commit("test")
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)


def test_reads_are_snapshot_isolated(spark, store):
    original_df = store.save("a", spark.range(1))
    store.save("a", original_df.union(original_df))
    assert (
        original_df.count(),
        store.read("a", store.version(1)).count(),
        store.read("a").count(),
    ) == (1, 1, 2)


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.replace("a", spark.range(1))
    second_txn.replace("a", spark.range(2))
    first_txn.commit("first")
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit("second")
    assert store.read("a").count() == 1


def test_concurrent_writes_to_different_tables_both_commit(spark, store):
    load_txn = store.begin()
    announce_txn = store.begin()
    read_txn = store.begin()
    load_txn.append("facts", spark.range(1))
    load_txn.state["ledger"] = 1
    announce_txn.append("announcements", spark.range(2))
    read_txn.stored("facts")

    load_txn.commit("load", Batch("load"))
    latest = announce_txn.commit("announce", Batch("announce"))

    assert (store.read("facts").count(), store.read("announcements").count()) == (1, 2)
    assert (latest.number, latest.state, set(latest.batches)) == (
        2,
        {"ledger": 1},
        {"load", "announce"},
    )
    with pytest.raises(ConcurrentCommitError, match="changed facts"):
        read_txn.commit("based on facts that have changed")


def test_cluster_column_is_hidden_and_pruning_survives_compaction(spark, store):
    for query in (
        "SELECT 9L id",
        f"SELECT id, int(id % 3) {CLUSTER_COLUMN} FROM range(6)",
        f"SELECT 6L id, 0 {CLUSTER_COLUMN}",
    ):
        txn = store.begin()
        txn.append("a", spark.sql(query))
        txn.commit("test")
    for _ in range(2):
        assert collect_sorted_rows(store.read("a")) == [(i,) for i in (*range(7), 9)]
        assert collect_sorted_rows(store.read("a", clusters=[0])) == [
            (0,),
            (3,),
            (6,),
            (9,),
        ]
        store.compact("a")


def test_committed_batches_are_tracked_across_versions(store):
    for batch_id in range(12):
        store.begin().commit("test", Batch("feed", batch_id))
    latest = store.latest()
    assert latest.number == 12
    assert latest.includes(Batch("feed", 11))
    assert not latest.includes(Batch("feed", 12)) and not latest.includes(
        Batch("other")
    )


def test_compaction_preserves_rows(spark, store):
    for start in range(3):
        txn = store.begin()
        txn.append("a", spark.range(start, 3))
        txn.commit("test")
    rows_before = collect_sorted_rows(store.read("a"))
    store.compact("a")
    assert collect_sorted_rows(store.read("a")) == rows_before
    assert len(store.read("a").inputFiles()) == 1


def test_unused_folders_lists_expired_versions_and_uncommitted_writes(spark, store):
    old_df, current_df = (
        store.save("a", spark.range(n_rows, numPartitions=1)) for n_rows in (1, 2)
    )
    uncommitted_df = store.begin().append("b", spark.range(3, numPartitions=1))

    def get_folder_names(*dfs) -> set[str]:
        return {Path(df.inputFiles()[0]).parent.name for df in dfs}

    assert {Path(folder).name for folder in store.unused_folders()} == get_folder_names(
        old_df, uncommitted_df
    )
    assert {
        Path(folder).name for folder in store.unused_folders(keep_versions=5)
    } == get_folder_names(uncommitted_df)
    assert current_df.count() == 2


def test_store_is_readable_after_moving_root_directory(spark, store, tmp_path):
    store.save("a", spark.range(4))
    (tmp_path / "a store").rename(tmp_path / "moved")
    assert TableStore(spark, str(tmp_path / "moved")).read("a").count() == 4


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def to_local_path(uri: str) -> Path:
        return Path(uri.removeprefix("file:")).resolve()

    other_scratch_df = Scratch(spark).materialize(spark.range(2))
    with Scratch(spark) as scratch:
        scratch_file = to_local_path(
            scratch.materialize(spark.range(1)).inputFiles()[0]
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            to_local_path(get_checkpoint_dir(spark))
        )
    assert not scratch_file.exists()
    assert other_scratch_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x"}, sparkContext=spark_context
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_unmatched_folder_name_resolves_to_external_folders():
    version = Version(
        folders={"t": ["file:/old/write-*", "t/write-1", "t/write-2-clustered"]}
    )
    assert version.folders_named("t", ["write-2-clustered"]) == ["t/write-2-clustered"]
    assert version.folders_named("t", ["write-9", "write-1"]) == [
        "file:/old/write-*",
        "t/write-1",
    ]
    assert version.folders_named("t", [""]) == ["file:/old/write-*"]
