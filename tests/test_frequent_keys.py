"""Tests for frequent-key statistics stored at load time and their use in salting skewed report joins."""

from collections import Counter

import pytest

from casemart import Batch, append, refresh
from casemart.dataset import Dataset
from casemart.model import FACT_TABLE, FREQUENT_KEYS_TABLE, LOCATION
from casemart.operators import lookup
from casemart.plans import frequent_keys
from tests.support import create_extract_df, get_physical_plan, collect_sorted_rows


def places(spark, neighborhoods):
    return create_extract_df(
        spark, ({"municipio": "SERRA", "bairro": name} for name in neighborhoods)
    )


def read_stored_counts(warehouse) -> dict[int, int]:
    location_counts_df = warehouse.read(FREQUENT_KEYS_TABLE).filter(
        f"dimension = '{LOCATION.table}'"
    )
    return dict(collect_sorted_rows(location_counts_df, "member_key", "facts"))


def compute_exact_counts(warehouse) -> Counter:
    return Counter(
        key
        for (key,) in collect_sorted_rows(
            warehouse.read(FACT_TABLE), LOCATION.foreign_key
        )
    )


def test_rare_keys_are_evicted_and_frequent_keys_are_salted_without_probing(
    spark, warehouse, configure, monkeypatch
):
    monkeypatch.setattr(frequent_keys, "FACTS_PER_DECAY", 25)
    first_batch = ["CENTRO"] * 20 + [f"RUA {n}" for n in range(40)]
    second_batch = ["CENTRO"] * 10 + ["PRAIA"] * 10
    refresh(warehouse, places(spark, first_batch))
    append(warehouse, places(spark, second_batch), Batch("second"))
    assert read_stored_counts(warehouse) == {0: 27, 41: 9}

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        lookup, "_probed_shares", lambda *_: pytest.fail("The facts were probed.")
    )
    enriched_df = warehouse.star().facts_with("bairro")
    assert "CASE WHEN" in get_physical_plan(enriched_df)
    assert collect_sorted_rows(enriched_df, "bairro") == sorted(
        (name,) for name in first_batch + second_batch
    )


def test_adopted_facts_are_counted_on_first_append_and_invalidate_earlier_counts(
    spark, folders
):
    warehouse = Dataset(spark, folders["sample"]).warehouse()
    append(warehouse, places(spark, ["CENTRO", "RUA NOVA"]), Batch("first"))
    assert read_stored_counts(warehouse) == compute_exact_counts(warehouse)
    assert warehouse.star().lookup(LOCATION, ["bairro"]).frequent is not None

    warehouse.adopt({FACT_TABLE: f"{folders['sample']}/stored_fato.parquet"})
    assert warehouse.star().lookup(LOCATION, ["bairro"]).frequent is None
