"""File operations that use the session's Hadoop configuration to support any file system Spark can read."""

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from casemart.errors import MissingInputError

_PARQUET_MAGIC = b"PAR1"
# Rename overwrites the target on some file systems, so serialize check-and-rename across this application's threads.
_RENAME_LOCK = Lock()


class StoragePath:
    """A path on any file system configured for the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether this path or glob pattern matches anything."""
        return bool(self._fs.globStatus(self._path))

    def require(self, description: str) -> None:
        """Raise `MissingInputError` if the path does not exist."""
        if not self.exists():
            raise MissingInputError(f"No {description} found at {self}.")

    def matches(self) -> list[str]:
        """Return the paths that match this glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> "StoragePath | None":
        """Return the last glob match in sort order, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path)
        return (
            StoragePath(self._spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def first_data_file(self) -> "StoragePath | None":
        """Return the first file at or under this path, if any, skipping hidden entries as Spark does."""
        for status in self._fs.globStatus(self._path) or ():
            if status.isFile():
                return StoragePath(self._spark, status.getPath().toString())
            data_file = StoragePath(
                self._spark, f"{status.getPath().toString()}/[^_.]*"
            ).first_data_file()
            if data_file:
                return data_file
        return None

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def read_bytes(self, limit: int | None = None) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether the decompressed content starts with `prefix`. Spark infers the codec from the extension."""
        codecs = (
            self._spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
        )
        stream = codecs.createInputStream(
            self._spark._jsc.hadoopConfiguration(), self._path
        )
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def is_parquet_file(self) -> bool:
        return self.read_bytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC

    def parquet_row_groups(self) -> int:
        """Return the row group count from the Parquet footer."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(self._path, self._fs.getConf())
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def move_to(self, target: "StoragePath") -> bool:
        """Rename this path unless `target` already exists. Return True on success."""
        with _RENAME_LOCK:
            return not self._fs.exists(target._path) and self._fs.rename(
                self._path, target._path
            )

    def create(self, content: bytes) -> bool:
        """Create the file atomically by renaming a temporary file, unless it already exists. Return True on success."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path.move_to(self)


class TemporaryFolder(StoragePath):
    """A new, uniquely named folder that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/casemart-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
