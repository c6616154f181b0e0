"""Tests for querying a star schema whose dimensions are too large to broadcast in full. Data is synthetic."""

from pyspark.sql.functions import lit

from casemart.dimensions.star import Star
from casemart.model import CLINICAL, FACT_KEY, FACT_TABLE, LOCATION
from tests.support import collect_sorted_rows
from tests.traffic import shuffled

N_FACTS = 50_000


def build_skewed_star(spark) -> Star:
    """Build a star schema with foreign keys skewed toward low values. Some are null, negative or unmatched."""
    foreign_key_exprs = (
        f"CASE WHEN id % {n} = 0 THEN id % 2100 WHEN id > 5 THEN id % 9 - 1 END AS {dimension.foreign_key}"
        for n, dimension in ((53, LOCATION), (59, CLINICAL))
    )
    members_df = spark.range(-1, 2000)
    return Star.of(
        {
            FACT_TABLE: spark.range(N_FACTS).selectExpr(
                f"id AS {FACT_KEY}", *foreign_key_exprs
            ),
            LOCATION.table: members_df.selectExpr(
                f"id AS {LOCATION.key}", "concat('CIDADE ', id % 30) AS municipio"
            ),
            CLINICAL.table: members_df.selectExpr(
                f"id AS {CLINICAL.key}", "if(id % 2 = 0, 'SIM', 'NÃO') AS febre"
            ),
        }
    )


def test_only_facts_with_rare_keys_are_shuffled(spark, configure):
    def collect_enriched_facts() -> list[tuple]:
        facts_df = build_skewed_star(spark).facts_with(
            "municipio", "febre", keep_unmatched=True
        )
        return collect_sorted_rows(facts_df, FACT_KEY, "municipio", "febre")

    def collect_totals() -> list[tuple]:
        return collect_sorted_rows(
            build_skewed_star(spark).totals(
                ["municipio", "febre"], {"facts": lit(1)}, keep_unmatched=True
            )
        )

    expected_facts = collect_enriched_facts()
    expected_totals = collect_totals()
    configure("spark.sql.autoBroadcastJoinThreshold", 8000)

    with shuffled(spark) as shuffle_metrics:
        assert collect_enriched_facts() == expected_facts
    assert 0 < shuffle_metrics.rows < N_FACTS / 3
    assert collect_totals() == expected_totals
