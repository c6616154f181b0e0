"""Tests for the on-disk size of appended tables, using synthetic rows."""

from pathlib import Path

from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import collect_sorted_rows


def get_parquet_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_appended_ids_and_keys_compress_better_than_default_parquet(
    spark, warehouse, tmp_path
):
    df = spark.range(50_000, numPartitions=1).withColumn(
        "key", pmod(xxhash64("id"), lit(1_000_000))
    )
    df.write.parquet(str(tmp_path / "plain"))

    txn = warehouse.begin()
    txn.append("facts", df)
    txn.commit("append")

    assert collect_sorted_rows(warehouse.read("facts")) == collect_sorted_rows(df)
    assert (
        0
        < get_parquet_size_bytes(tmp_path / "warehouse")
        < 0.7 * get_parquet_size_bytes(tmp_path / "plain")
    )
