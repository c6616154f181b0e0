"""Intermediate tables materialized on shared storage to survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casemart.errors import ConfigurationError
from casemart.storage.filesystem import TemporaryFolder

# Codec for tables that hold a full input. Text lines compress to about half their size under the default codec.
COMPACT_CODEC = "zstd"
# Options for long, repeated strings. By default, Parquet falls back to plain encoding once a dictionary reaches 1 MB.
DICTIONARY_WRITE_OPTIONS = {
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
    "maxRecordsPerFile": 1_000_000,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise ConfigurationError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


class Scratch:
    """A private temporary folder under the shared checkpoint directory.

    It is retained until application exit because a lazily evaluated DataFrame may still read from it. Use it as a
    context manager to delete the intermediate tables sooner.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._root.remove()

    def new_path(self) -> str:
        """Return a unique, unused path in the scratch folder."""
        return f"{self._root}/{uuid4().hex}"

    def materialize(
        self, rows: DataFrame, compression: str | None = None, **options: int
    ) -> DataFrame:
        """Write `rows` to Parquet and read them back to avoid recomputation, truncate lineage and get size statistics."""
        path = self.new_path()
        rows.write.options(**options).parquet(path, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path that is deleted on application exit."""
    return Scratch(spark).new_path()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table that is deleted on application exit."""
    return Scratch(rows.sparkSession).materialize(rows)
