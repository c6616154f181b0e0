"""Tests for merging corrections, checked against a pure Python reference. Hand-written records are synthetic."""

import pyarrow.parquet as pq
import pytest

from casemart import Batch, LoadRules, append, audit, merge_corrections, refresh
from casemart.errors import MissingInputError
from casemart.model import AGE_TEXT, FACT_KEY, FACT_TABLE
from casemart.plans.corrections import CORRECTIONS_TABLE
from casemart.plans.queries import fact_correction_merge
from casemart.portable_sql import with_shared_ctes
from tests.support import connect_duckdb, create_extract_df, collect_sorted_rows

IDENTIFIED_FACTS = with_shared_ctes("""
    SELECT CASE
        WHEN 'NÃO INFORMADO' NOT IN (c.municipio, bairro, sexo) AND contains(idade_na_data_notificacao, 'DIA')
        THEN notified || chr(0) || concat_ws(chr(0), idade_na_data_notificacao, c.municipio, bairro, sexo)
    END, COLUMNS('^fk_tempo_'), nk_localidade, regional_saude, nk_paciente, nk_exame, nk_classificacao_evolucao,
        nk_clinico, idade_anos, COLUMNS('^qtd_')
    FROM cleaned c JOIN case_days USING (src_order) JOIN case_date_keys USING (src_order)
    JOIN case_natural_keys USING (src_order) JOIN case_regions USING (src_order)
    JOIN case_ages USING (src_order) JOIN case_measures USING (src_order)
    ORDER BY src_order
    """)


def test_sample_merge_matches_reference_implementation(spark, folders):
    def read_identified_facts(table: str) -> list[tuple]:
        connection = connect_duckdb(folders["sample"])
        connection.from_arrow(
            pq.read_table(f"{folders['sample']}/{table}.parquet")
        ).create_view("notifications")
        return connection.sql(IDENTIFIED_FACTS).fetchall()

    initial_rows = read_identified_facts("notifications")
    corrections = read_identified_facts("later_entries")
    facts = {
        fact_id: ("kept", *values)
        for fact_id, (_, *values) in enumerate(initial_rows, start=1)
    }
    fact_id_by_identity = {
        identity: fact_id
        for fact_id, (identity, *_) in enumerate(initial_rows, start=1)
        if identity
    }
    last_position_by_identity = {
        identity: position for position, (identity, *_) in enumerate(corrections)
    }
    for position, (identity, *values) in enumerate(corrections):
        if identity in fact_id_by_identity:
            facts[fact_id_by_identity[identity]] = ("updated", *values)
        elif identity is None or last_position_by_identity[identity] == position:
            facts[len(facts) + 1] = ("inserted", *values)

    assert {fact[0] for fact in facts.values()} == {"kept", "updated", "inserted"}
    assert collect_sorted_rows(fact_correction_merge(spark, folders["sample"])) == [
        (i, *fact) for i, fact in facts.items()
    ]


def test_appended_and_inserted_cases_can_be_corrected(spark, warehouse):
    def build_extract(*cases: tuple[str, str | None]):
        person = {
            "data_notificacao": "2021-03-04",
            "municipio": "Serra",
            "sexo": "F",
            AGE_TEXT: "30 anos, 2 dias",
        }
        return create_extract_df(
            spark,
            [
                person | {"bairro": neighborhood, "evolucao": outcome}
                for neighborhood, outcome in cases
            ],
        )

    with pytest.raises(MissingInputError, match="keep-identities"):
        merge_corrections(warehouse, build_extract(), Batch("too early"))
    refresh(
        warehouse, build_extract(("A", "Cura")), rules=LoadRules(keep_identities=True)
    )
    assert (
        merge_corrections(
            warehouse, build_extract(("B", None)), Batch("first")
        ).facts.rows
        == 2
    )
    append(warehouse, build_extract(("C", None)), Batch("more"))

    corrections_df = build_extract(("B", "Cura"), ("C", "Cura"), ("A", None))
    assert merge_corrections(warehouse, corrections_df, Batch("second")).ok
    assert merge_corrections(warehouse, corrections_df, Batch("second")) is None

    assert collect_sorted_rows(warehouse.read(FACT_TABLE), FACT_KEY, "qtd_curados") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    updates = [("second", fact_id, "updated") for fact_id in (1, 2, 3)]
    assert collect_sorted_rows(warehouse.read(CORRECTIONS_TABLE)) == [
        ("first", 2, "inserted"),
        *updates,
    ]
    assert audit(warehouse).ok


def test_merge_rewrites_only_batches_with_updated_facts(spark, warehouse):
    def build_extract(neighborhoods: str, outcome: str | None = None):
        base_record = {
            "data_notificacao": "2021-03-04",
            AGE_TEXT: "30 anos, 2 dias",
            "sexo": "F",
        }
        return create_extract_df(
            spark,
            [
                base_record | {"municipio": "SERRA", "bairro": n, "evolucao": outcome}
                for n in neighborhoods
            ],
        )

    append(
        warehouse,
        build_extract("AB"),
        Batch("first"),
        rules=LoadRules(keep_identities=True),
    )
    append(warehouse, build_extract("CD"), Batch("second"))
    first_folder, second_folder = warehouse.latest().folders[FACT_TABLE]

    result = merge_corrections(
        warehouse, build_extract("DE", "Cura"), Batch("outcomes")
    )

    assert {first_folder, second_folder}.intersection(
        warehouse.latest().folders[FACT_TABLE]
    ) == {first_folder}
    assert collect_sorted_rows(warehouse.read(FACT_TABLE), FACT_KEY, "qtd_curados") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
    ]
    assert audit(warehouse).facts == result.facts == result.source
