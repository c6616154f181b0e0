"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.storage.filesystem import StoragePath
from casemart.storage.scratch import new_scratch_path

# Intermediate arrays use tens of bytes per byte of text, so a small batch also keeps them in the CPU cache.
BATCH_BYTES = 1 << 20
# Size limit for batches that Spark sends to Python. The JVM and the worker hold several copies of each batch.
ARROW_BATCH_BYTES = 6 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Arrays = Sequence[np.ndarray | pa.Array | list]

_applications_with_package: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library source to the executors once per application, so it does not have to be installed there.

    Also sets an Arrow batch size suitable for text rows, unless the session already configures one.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    zip_path = StoragePath(spark, f"{new_scratch_path(spark)}.zip")
    zip_path.create(zip_buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _applications_with_package.add(sc.applicationId)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their first column (string or list). Oversized rows are never split."""
    for batch in batches:
        column = batch.column(0)
        lengths = (
            pc.list_value_length(column)
            if pa.types.is_nested(column.type)
            else pc.binary_length(column)
        )
        sizes = lengths.fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields columns matching `schema_ddl`, with any number of rows."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(arrays, arrow_schema) for arrays in func(batches)
        ),
        schema,
    )


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Arrays],
    schema_ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns defined in `schema_ddl`, replacing existing columns with the same names.

    `func` takes one Arrow array per input and returns columns with one value per row. Other columns stay in the JVM.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def batch_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), max_bytes
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it in every filter on its result.
    result = batch_columns.asNondeterministic()(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    )
    tmp_col = temp_column_name()
    return (
        df.withColumn(tmp_col, result)
        .withColumns({c: col(tmp_col)[c] for c in schema.names})
        .drop(tmp_col)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().int}"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flat(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    typed_arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(arrays, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=schema)
