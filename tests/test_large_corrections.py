"""Tests for correction batches whose full rows are too large to broadcast. Data is synthetic."""

from pyspark.sql.functions import concat, format_string, lit

from casemart import Batch, LoadRules, merge_corrections, refresh
from casemart.model import AGE_TEXT, FACT_KEY, FACT_TABLE
from casemart.plans.load import IDENTITIES_TABLE, IDENTITY
from tests.support import collect_sorted_rows
from tests.traffic import generate_synthetic_extract, shuffled


def cases(spark, count: int, outcome: str | None = None):
    base_record = {
        "data_notificacao": "2021-03-04",
        "municipio": "Serra",
        "bairro": "Centro",
        "sexo": "F",
    }
    columns = {name: lit(value) for name, value in base_record.items()} | {
        AGE_TEXT: format_string("%d dias", "id")
    }
    return generate_synthetic_extract(spark, count, evolucao=lit(outcome), **columns)


def test_unchanged_facts_are_not_shuffled_and_longer_stored_digests_still_match(
    spark, warehouse, configure
):
    refresh(warehouse, cases(spark, 30_000), rules=LoadRules(keep_identities=True))
    padded_digest = concat(IDENTITY, lit(bytes(16))).substr(1, 32)
    warehouse.save(
        IDENTITIES_TABLE,
        warehouse.read(IDENTITIES_TABLE).withColumn(IDENTITY, padded_digest),
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 8000)

    with shuffled(spark) as shuffle_metrics:
        assert merge_corrections(
            warehouse, cases(spark, 1000, "Cura"), Batch("outcomes")
        ).ok

    assert collect_sorted_rows(warehouse.read(FACT_TABLE), FACT_KEY, "qtd_curados") == [
        (i, i <= 1000) for i in range(1, 30_001)
    ]
    assert 0 < shuffle_metrics.rows < 15_000
