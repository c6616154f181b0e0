"""Table size estimation for broadcast and repartitioning decisions."""

from itertools import accumulate
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, floor, lit, log2, octet_length
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    ShortType,
    StringType,
    StructField,
)

from casemart.storage.filesystem import StoragePath

# Number of rows, at a few hundred bytes each, that a task can sort without spilling to disk.
TASK_ROWS = 250_000

_FIELD_BYTES = 8
# Skip measuring an unfiltered table whose estimate exceeds this multiple of the broadcast threshold.
_CLEARLY_OVERSIZED_RATIO = 16
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_REPARTITION_GAIN = 3
_MUCH_LARGER_RATIO = 4
_MAX_FILES_COMPARED = 1000
_MAX_SIZE_CACHE_ENTRIES = 1000
_BUCKETS_PER_DOUBLING = 8

_size_cache: dict[tuple, int] = {}


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes without running a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_fixed_width(field: StructField) -> bool:
    """Return whether the column has a fixed-width type, such as a number or date."""
    return isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType | BinaryType
    )


def _content_bytes(table: DataFrame, field: StructField) -> Column:
    value = table[field.name]
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, ShortType
    ):
        size = 2 * array_size(value)
    else:
        size = octet_length(
            value if isinstance(field.dataType, AtomicType) else value.cast("string")
        )
    return coalesce(size, lit(0)).cast("long")


def _row_bytes(table: DataFrame) -> Column:
    content_sizes = (
        _content_bytes(table, field)
        for field in table.schema
        if not has_fixed_width(field)
    )
    return sum(content_sizes, lit(_FIELD_BYTES * (len(table.columns) + 1)))


def measure_size_bytes(table: DataFrame) -> int:
    """Measure the in-memory size of `table` in one pass over its variable-width columns."""
    return table.agg(F.sum(_row_bytes(table))).collect()[0][0] or 0


def _is_plain_scan(table: DataFrame) -> bool:
    """Return whether the plan only projects a single source, so its estimate includes no filtered-out rows."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty()


def _get_sql_conf(table: DataFrame):
    return table.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(table: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `table`."""
    return _get_sql_conf(table).numShufflePartitions()


def fits_broadcast(table: DataFrame) -> bool:
    """Whether `table`, uncompressed, is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The estimate can only rule a table out. It counts compressed bytes, and repetitive text takes hundreds of times
    more in memory. It also ignores filters, so anything but a plain scan is measured whatever its estimate.
    """
    threshold = _get_sql_conf(table).autoBroadcastJoinThreshold()
    estimate = estimate_size_bytes(table)
    if threshold <= 0 or (
        estimate > _CLEARLY_OVERSIZED_RATIO * threshold and _is_plain_scan(table)
    ):
        return False
    return (
        measure_size_bytes(table)
        if estimate > threshold
        else _measure_small_file_bytes(table, estimate)
    ) <= threshold


def build_broadcast_filter(table: DataFrame, rarity: Column) -> Column | None:
    """Build a filter for roughly as many of the lowest-`rarity` rows as can be broadcast, or return None if none fit.

    `rarity` must be positive and non-null. It is bucketed on a log scale, so only a few hundred sizes are collected.
    """
    threshold = _get_sql_conf(table).autoBroadcastJoinThreshold()
    bucket = floor(log2(rarity) * _BUCKETS_PER_DOUBLING)
    if threshold <= 0:
        return None
    sizes = dict(sorted(table.groupBy(bucket).agg(F.sum(_row_bytes(table))).collect()))
    broadcast_buckets = [
        bucket_id
        for bucket_id, size in zip(sizes, accumulate(sizes.values()), strict=True)
        if size <= threshold
    ]
    return bucket <= broadcast_buckets[-1] if broadcast_buckets else None


def _measure_small_file_bytes(table: DataFrame, estimate: int) -> int:
    """Measure the size in one task, without a shuffle. Results are cached because reports measure the same files."""
    files = table.inputFiles()
    cache_key = (table.semanticHash(), estimate, *files)
    if not files or (size := _size_cache.get(cache_key)) is None:
        if len(_size_cache) >= _MAX_SIZE_CACHE_ENTRIES:
            _size_cache.clear()
        size = _size_cache[cache_key] = measure_size_bytes(table.coalesce(1))
    return size


def exceeds_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether `table` is estimated to exceed the broadcast threshold, so that a plain join would shuffle."""
    return (
        estimate_size_bytes(table) > _get_sql_conf(table).autoBroadcastJoinThreshold()
    )


def is_much_larger(table: DataFrame, other: DataFrame) -> bool:
    """Return whether `table` is estimated to exceed the broadcast threshold and be several times the size of `other`."""
    size = estimate_size_bytes(table)
    return size > _get_sql_conf(
        table
    ).autoBroadcastJoinThreshold() and size > _MUCH_LARGER_RATIO * estimate_size_bytes(
        other
    )


def exceeds_task_row_limit(n_rows: int) -> bool:
    """Return whether `n_rows` exceeds the number of rows that one task should sort."""
    return n_rows > TASK_ROWS


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` ahead of a window or sort-merge join, scaling the partition count to `n_rows`.

    By default, Spark starts from a fixed number of partitions and coalesces them by compressed size. Rows of keys are
    several times larger in memory, so the sorts would spill increasingly as the row count grows.
    """
    if not exceeds_task_row_limit(n_rows):
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * ceil(n_rows / (cores * TASK_ROWS)), *keys)


def spread(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition before expensive per-row work if the scan would leave most cores idle.

    A Parquet row group can hold millions of repetitive rows and is read by a single task. Cluster-scale inputs
    already have enough row groups and are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size = estimate_size_bytes(rows)
    target_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
    )
    task_threshold = target_tasks // _MIN_REPARTITION_GAIN
    if (
        size >= task_threshold * _get_sql_conf(rows).filesMaxPartitionBytes()
        or _estimate_scan_tasks(rows, size, task_threshold) > task_threshold
    ):
        return rows
    return rows.repartition(target_tasks, row_id)


def rebalance_small_input(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition a skewed input evenly across cores if it is smaller than one full split per core.

    Spark assigns small files to tasks by count, largest first, which can leave one task with most of the rows.
    """
    size = estimate_size_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        cores * _MIN_BYTES_PER_TASK
        <= size
        < cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    is_skewed = (
        is_small
        and len(rows.inputFiles()) != 1
        and not _has_balanced_files(rows, cores)
    )
    return rows.repartition(cores, row_id) if is_skewed else rows


def _has_balanced_files(rows: DataFrame, cores: int) -> bool:
    """Return whether there is at least one file per core and no file exceeds twice the mean size."""
    files = rows.inputFiles()
    if not cores <= len(files) <= _MAX_FILES_COMPARED:
        return False
    sizes = [StoragePath(rows.sparkSession, unquote(file)).size() for file in files]
    return max(sizes) * len(sizes) <= 2 * sum(sizes)


def _estimate_scan_tasks(rows: DataFrame, size: int, task_threshold: int) -> int:
    """Estimate the number of non-empty tasks in a scan of `size` bytes. Footers are read only if there are few files."""
    files = rows.inputFiles()
    splits = max(
        len(files), size // max(_get_sql_conf(rows).filesOpenCostInBytes(), 1) + 1
    )
    if not 0 < len(files) <= task_threshold < splits:
        return splits
    paths = [StoragePath(rows.sparkSession, unquote(file)) for file in files]
    return sum(
        path.parquet_row_groups() if path.is_parquet_file() else splits
        for path in paths
    )
