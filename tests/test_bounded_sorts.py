"""Tests that rows sorted per task stay roughly constant as the input grows, so that no task spills to disk."""

import pytest
from pyspark.sql.functions import shiftleft

from casemart.operators import numbering
from tests.support import get_physical_plan, collect_sorted_rows

LOADS = [
    "date_layout_load",
    "region_transfer_load",
    "load_reconciliation",
    "warehouse_reload",
    "warehouse_full_load",
    "warehouse_append_load",
]


def test_add_dense_ids_sorts_rows_once_when_blocks_exceed_in_memory_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(numbering, "MAX_BLOCKS_IN_MEMORY", 5)
    df = spark.range(20).select(shiftleft("id", numbering.BLOCK_BITS).alias("position"))
    numbered_df = numbering.add_dense_ids(df, "position", "number")
    assert collect_sorted_rows(numbered_df) == [
        (i << numbering.BLOCK_BITS, i + 1) for i in range(20)
    ]
    plan_above_scan = get_physical_plan(numbered_df).partition(" Range (")[0]
    assert plan_above_scan.count(" Sort [") == 1
