"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so overwriting a table exposes partial data to readers. Instead, every write goes to
a new folder, and a small numbered commit file lists the folders that make up each table:

    <root>/<table>/write-<id>/part-*.parquet
    <root>/commits/0000000001.json

Writes from a job that fails before committing are never visible to readers. Nothing is ever overwritten or
deleted, so readers keep a consistent snapshot for as long as they need it.

Rows written with a `storage_cluster` column are partitioned by it. The column is not part of the table schema; it
enables partition pruning for readers that need only some clusters.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_extract
from pyspark.sql.types import IntegerType, StructField, StructType

from casemart.errors import ConcurrentCommitError, MissingInputError
from casemart.storage.filesystem import StoragePath
from casemart.storage.scratch import COMPACT_CODEC

CLUSTER_COLUMN = "storage_cluster"

_WRITE_PREFIX = "write-"
_CLUSTERED_SUFFIX = "-clustered"


@dataclass(frozen=True)
class Batch:
    """The idempotency key of a load: a name and, for streams, the micro-batch number."""

    name: str
    number: int = 0

    def is_among(self, applied_batches: Mapping[str, int]) -> bool:
        """Return whether this batch was already applied, given the last applied number for each batch name."""
        return self.number <= applied_batches.get(self.name, -1)


@dataclass(frozen=True)
class Version:
    """The snapshot metadata stored in one commit file.

    `folders` and `schemas` describe each table, and `batches` holds the last applied number for each batch
    name. `state` carries over between versions, whereas `notes` apply only to this commit.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.folders

    def includes(self, batch: Batch) -> bool:
        return batch.is_among(self.batches)

    def folders_named(self, table: str, names: Collection[str]) -> list[str]:
        """Resolve `names` from `folder_name` to the table's folders. Any unknown name selects all external folders."""
        managed_folders = {
            folder.rpartition("/")[2]: folder
            for folder in self.folders[table]
            if not _is_external_folder(folder)
        }
        external_folders = (
            filter(_is_external_folder, self.folders[table])
            if set(names) - managed_folders.keys()
            else ()
        )
        return [
            *external_folders,
            *(folder for name, folder in managed_folders.items() if name in names),
        ]


def folder_name(path_column: str) -> Column:
    """Extract the write folder name from a column of file paths."""
    return regexp_extract(path_column, f".*/({_WRITE_PREFIX}[^/]*)/", 1)


def _is_external_folder(folder: str) -> bool:
    return ":" in folder


class TableStore:
    """Versioned tables under `root`. Supports concurrent reads, and concurrent writes to different tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(StoragePath(spark, root))

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there are no commits."""
        commit_file = self._commit_file("*").last_match()
        return (
            Version(**json.loads(commit_file.read_bytes()))
            if commit_file
            else Version()
        )

    def version(self, number: int) -> Version:
        """Return a version by number. Earlier versions remain readable."""
        commit_file = self._commit_file(f"{number:010d}")
        commit_file.require(f"version {number}")
        return Version(**json.loads(commit_file.read_bytes()))

    def read(
        self,
        table: str,
        version: Version | None = None,
        clusters: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table as of `version` (default: latest). `clusters` prunes partitions but keeps unclustered rows."""
        df = self.read_with_clusters(table, version or self.latest())
        if clusters is not None and CLUSTER_COLUMN in df.columns:
            df = df.filter(col(CLUSTER_COLUMN).isin(*clusters) | isnull(CLUSTER_COLUMN))
        return df.drop(CLUSTER_COLUMN)

    def read_with_clusters(self, table: str, version: Version) -> DataFrame:
        """Read a table for rewriting, keeping the cluster column if present. It is null for unclustered rows."""
        if table not in version:
            raise MissingInputError(f"No table {table} found at {self.root}.")
        return self.read_folders(
            version.folders[table], StructType.fromJson(version.schemas[table])
        )

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders, whether or not they are committed."""
        dfs = []
        if unclustered_paths := [
            self._full_path(folder)
            for folder in folders
            if not folder.endswith(_CLUSTERED_SUFFIX)
        ]:
            dfs.append(self.spark.read.schema(schema).parquet(*unclustered_paths))
        if clustered_paths := [
            self._full_path(folder)
            for folder in folders
            if folder.endswith(_CLUSTERED_SUFFIX)
        ]:
            # This option lets partition discovery treat multiple root folders as one table.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            dfs.append(
                reader.schema(
                    StructType([*schema, StructField(CLUSTER_COLUMN, IntegerType())])
                ).parquet(*clustered_paths)
            )
        return (
            dfs[0]
            if len(dfs) == 1
            else dfs[0].unionByName(dfs[1], allowMissingColumns=True)
        )

    def write_folder(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write `df` to a new, uncommitted folder and return its relative path."""
        folder = f"{table}/{_WRITE_PREFIX}{uuid4().hex}"
        if CLUSTER_COLUMN in df.columns:
            folder = folder + _CLUSTERED_SUFFIX
            partition_by = [CLUSTER_COLUMN, *partition_by]
        df.write.partitionBy(*partition_by).parquet(
            self._full_path(folder), compression=COMPACT_CODEC
        )
        return folder

    def publish(self, version: Version) -> None:
        """Write the commit file that makes `version` visible to readers."""
        if not self._commit_file(f"{version.number:010d}").create(
            json.dumps(asdict(version)).encode()
        ):
            raise ConcurrentCommitError(
                f"Another job committed version {version.number} of {self.root} first."
            )

    def begin(self) -> "Change":
        """Begin a transaction based on the latest version."""
        return Change(self, self.latest())

    def save(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table in a single commit and return the saved table."""
        change = self.begin()
        saved_df = change.replace(table, df, partition_by)
        change.commit(f"save {table}")
        return saved_df

    def compact(self, table: str) -> None:
        """Compact a table with multiple appends into a single folder of well-sized files."""
        change = self.begin()
        df = self.read_with_clusters(table, change.base)
        if len(change.base.folders[table]) > 1:
            change.replace(
                table, df.hint("rebalance", *{CLUSTER_COLUMN}.intersection(df.columns))
            )
            change.commit(f"compact {table}")

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders unreferenced by the last `keep_versions` versions. Delete them only while no job is writing."""
        latest = self.latest()
        earlier_versions = (
            self.version(number)
            for number in range(
                max(latest.number - keep_versions, 0) + 1, latest.number
            )
        )
        referenced_folders = {
            folder
            for version in (latest, *earlier_versions)
            for folders in version.folders.values()
            for folder in folders
        }
        written_paths = StoragePath(
            self.spark, f"{self.root}/*/{_WRITE_PREFIX}*"
        ).matches()
        return sorted(
            set(written_paths) - set(map(self._full_path, referenced_folders))
        )

    def commits(self, *note_fields: str) -> DataFrame:
        """Return the commit history, oldest first: `version`, the standard notes and any `note_fields` given as DDL."""
        commit_files = self._commit_file("*")
        commit_files.require("commits")
        fields = (
            "committed_at timestamp",
            "operation string",
            "batch struct<name string, number long>",
            *note_fields,
        )
        commits_df = self.spark.read.schema(
            f"number long, notes struct<{', '.join(fields)}>"
        ).json(str(commit_files))
        return commits_df.selectExpr("number AS version", "notes.*").orderBy("version")

    def _full_path(self, folder: str) -> str:
        """Resolve a folder path. Managed folders are relative so the store can be moved; external ones are full URIs."""
        return folder if _is_external_folder(folder) else f"{self.root}/{folder}"

    def _commit_file(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/commits/{name}.json")


class Change:
    """A transaction whose writes become visible atomically on `commit`. Threads may write different tables at once."""

    def __init__(self, store: TableStore, base: Version):
        self.store = store
        self.base = base
        self.state = dict(base.state)
        self._folders = dict(base.folders)
        self._schemas = dict(base.schemas)
        self._tables_read: set[str] = set()

    @property
    def is_empty(self) -> bool:
        return self._folders == self.base.folders

    def stored(self, table: str) -> DataFrame | None:
        """Return a table as of the base version, or None if absent. The read is tracked for conflict detection."""
        self._tables_read.add(table)
        return self.store.read(table, self.base) if table in self.base else None

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the written rows."""
        return self._add(
            table,
            self.store.write_folder(table, df),
            df.schema,
            self._folders.get(table, []),
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df` and return the written rows."""
        return self._add(
            table, self.store.write_folder(table, df, partition_by), df.schema, kept=[]
        )

    def replace_folders(
        self, table: str, folders: Collection[str], df: DataFrame
    ) -> DataFrame:
        """Replace the given folders of a table with `df` and return the written rows."""
        retained_folders = [
            folder for folder in self._folders[table] if folder not in folders
        ]
        return self._add(
            table, self.store.write_folder(table, df), df.schema, retained_folders
        )

    def adopt(self, table: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as the table's entire contents. They are never copied or modified."""
        external_path = StoragePath(self.store.spark, path)
        external_path.require(f"files for table {table}")
        self._folders[table], self._schemas[table] = [
            str(external_path)
        ], schema.jsonValue()

    def commit(
        self,
        operation: str,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Atomically publish the writes and mark `batch` as applied.

        Uses optimistic concurrency: if other jobs have committed in the meantime, rebase on the latest version and
        retry. Raise `ConcurrentCommitError` if they changed a table, state key or batch name this change depends on.
        """
        commit_notes = {
            "operation": operation,
            "committed_at": datetime.now(UTC).isoformat(),
            **(notes or {}),
        }
        batches = dict(self.base.batches)
        if batch:
            commit_notes["batch"] = asdict(batch)
            batches[batch.name] = batch.number
        base = latest = self.base
        while True:
            version = Version(
                latest.number + 1,
                self._merged(
                    base.folders, self._folders, latest.folders, self._tables_read
                ),
                self._merged(base.schemas, self._schemas, latest.schemas),
                self._merged(base.batches, batches, latest.batches),
                self._merged(base.state, self.state, latest.state),
                commit_notes,
            )
            try:
                self.store.publish(version)
                return version
            except ConcurrentCommitError:
                latest = self.store.latest()
                if latest.number < version.number:
                    raise

    def _merged(
        self,
        base: Mapping,
        ours: Mapping,
        theirs: Mapping,
        read_keys: Iterable[str] = (),
    ) -> dict:
        """Three-way merge `ours` into `theirs`, raising if they changed a key that this change read or modified."""
        changed_keys = {key for key in {*base, *ours} if base.get(key) != ours.get(key)}
        if conflicting_keys := sorted(
            key
            for key in changed_keys.union(read_keys)
            if base.get(key) != theirs.get(key)
        ):
            raise ConcurrentCommitError(
                f"Another job changed {', '.join(conflicting_keys)} in {self.store.root} first."
            )
        retained_entries = {
            key: value for key, value in theirs.items() if key not in changed_keys
        }
        return retained_entries | {
            key: value for key, value in ours.items() if key in changed_keys
        }

    def _add(
        self, table: str, folder: str, schema: StructType, kept: list[str]
    ) -> DataFrame:
        schema = StructType([field for field in schema if field.name != CLUSTER_COLUMN])
        self._folders[table], self._schemas[table] = [*kept, folder], schema.jsonValue()
        return self.store.read_folders([folder], schema).drop(CLUSTER_COLUMN)
