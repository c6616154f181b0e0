"""Tests for markers on numbered rows and the multiline text reader that uses them. Input files are synthetic."""

import random
from bisect import bisect_right

import pytest

from casemart import Deliveries
from casemart.model import SOURCE_ORDER
from casemart.operators.literals import create_local_dataframe
from casemart.operators.marks import (
    BLOCK_SIZE,
    add_cumulative_marker_count,
    add_membership_flags,
)
from casemart.storage.scratch import Scratch
from tests.support import format_text_lines, collect_sorted_rows, write_text
from tests.traffic import shuffled


@pytest.mark.parametrize("threshold", [-1, 10**7])
def test_marker_counts_and_membership_flags_across_blocks(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    row_ids = range(4 * BLOCK_SIZE + 1)
    marked_ids = [
        0,
        5,
        5,
        5,
        9,
        BLOCK_SIZE - 1,
        BLOCK_SIZE,
        3 * BLOCK_SIZE,
        3 * BLOCK_SIZE + 7,
    ]
    df = spark.range(len(row_ids))
    markers_df = create_local_dataframe(
        spark, [(n,) for n in marked_ids], "number long"
    )

    actual = collect_sorted_rows(
        add_cumulative_marker_count(df, "id", markers_df, row_ids[-1], Scratch(spark))
    )

    assert [row[:2] for row in actual] == [
        (n, bisect_right(marked_ids, n)) for n in row_ids
    ]
    assert all(
        is_near_marker
        for n, _, is_near_marker in actual
        if n in marked_ids or n + 1 in marked_ids
    )
    assert collect_sorted_rows(
        add_membership_flags(df, "id", Scratch(spark), listed=markers_df)
    ) == [(n, n in marked_ids) for n in row_ids]


def test_sparse_multiline_records_do_not_shuffle_other_lines(spark, tmp_path):
    rng = random.Random(4)
    names = [
        rng.randbytes(300).hex() + "\n\nfundos" * (i % 100 == 0) for i in range(6000)
    ]
    for part in range(4):
        write_text(
            tmp_path / f"{part}.csv",
            format_text_lines({"bairro": name} for name in names[part * 1500 :][:1500]),
        )

    with shuffled(spark) as shuffle_metrics:
        records = collect_sorted_rows(
            Deliveries.read(spark, str(tmp_path), multiline=True).records(),
            SOURCE_ORDER,
            "bairro",
        )

    assert records == [(i + 2 + i // 1500, name) for i, name in enumerate(names)]
    assert 0 < shuffle_metrics.bytes < sum(map(len, names)) / 10
