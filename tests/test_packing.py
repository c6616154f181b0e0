"""Tests for bit-packing integers into 64-bit columns during shuffles. Data is synthetic."""

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from casemart.dimensions.members import attach_foreign_keys
from casemart.model import EXAM, FACT_KEY, SOURCE_ORDER
from casemart.operators import sizing
from casemart.operators.literals import create_local_dataframe
from casemart.operators.numbering import RunningSums
from casemart.operators.packing import BitPackingLayout, compute_value_ranges
from tests.support import collect_sorted_rows
from tests.traffic import shuffled


def test_packing_preserves_nulls_types_and_extreme_values(spark):
    rows = [
        (-(2**31), -(2**63), 2**63 - 1, -(2**63), 1, 7, None, "a"),
        (2**31 - 1, 2**63 - 1, 2**63 - 9, 5 - 2**63, 2**63 - 1, 7, None, None),
        (None, None, None, None, None, None, None, "b"),
    ]
    schema = "any_int int, any_long long, high long, low long, wide long, fixed byte, unset int, name string"
    df = create_local_dataframe(spark, rows, schema)
    layout = BitPackingLayout(df.schema, compute_value_ranges(df, df.select("name")))

    packed_df = spark.createDataFrame(layout.pack(df).toArrow())
    unpacked_df = layout.unpack(packed_df)

    assert len(packed_df.columns) == 6
    assert unpacked_df.dtypes == df.dtypes and collect_sorted_rows(
        unpacked_df
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("n_rare", [0, 500])
def test_packing_limits_shuffle_bytes_when_assigning_row_ids(
    spark, configure, monkeypatch, n_rare
):
    n_rows = 20_000
    configure("spark.sql.autoBroadcastJoinThreshold", 8000)
    monkeypatch.setattr(sizing, "TASK_ROWS", n_rows // 4)
    member_key = when(col("id") <= n_rare, col("id")).otherwise(0)
    column_names = [f"small_{i}" for i in range(16)]
    small_int_columns = [
        pmod(xxhash64("id", lit(name)), lit(7)).cast("int").alias(name)
        for name in column_names
    ]
    ids_df = spark.range(1, n_rows + 1)
    df = ids_df.select(
        (col("id") * 100).alias(SOURCE_ORDER),
        member_key.cast("string").alias(EXAM.natural_key),
        *small_int_columns,
    )
    members = [
        (key, str(key), 1 if key else n_rows - n_rare) for key in range(n_rare + 1)
    ]
    key_map_df = create_local_dataframe(
        spark, members, f"{EXAM.key} long, {EXAM.natural_key} string, n_rows long"
    )

    with shuffled(spark) as shuffle_metrics:
        keyed_df = attach_foreign_keys(
            df,
            {EXAM: key_map_df},
            RunningSums.of_rows(df, SOURCE_ORDER, FACT_KEY),
            complete=True,
        )
        actual = collect_sorted_rows(
            keyed_df, FACT_KEY, EXAM.foreign_key, *column_names
        )

    assert actual == collect_sorted_rows(
        ids_df.select("id", member_key, *small_int_columns)
    )
    assert 0 < shuffle_metrics.bytes < 24 * n_rows
