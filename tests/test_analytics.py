"""Tests for approximations against exact results, groupings against brute force, and models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, greatest, lit

from casemart.analytics import queries
from casemart.analytics.linkage import link_cases
from casemart.analytics.nowcast import nowcast
from casemart.analytics.patterns import cluster_symptoms
from casemart.analytics.risk import RiskModel, build_case_features
from casemart.model import AGE_TEXT, SOURCE_ORDER, TEXT_COLUMNS
from casemart.portable_sql import with_shared_ctes
from tests.support import (
    column,
    connect_duckdb,
    create_extract_df,
    group_by_label,
    collect_sorted_rows,
)
from tests.traffic import generate_synthetic_extract, shuffled


@pytest.fixture(scope="module")
def larger_sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["larger sample", "awkward"])
def folder(request, folders, larger_sample) -> str:
    return folders.get(request.param, larger_sample)


def run_reference_query(folder: str, query: str) -> list[tuple]:
    return connect_duckdb(folder).sql(with_shared_ctes(query)).fetchall()


def test_dimension_sizes_are_within_five_percent(spark, folder):
    expected = run_reference_query(
        folder,
        "SELECT dimension, count(*), sum(n_rows) FROM extract_members GROUP BY ALL ORDER BY ALL",
    )
    expected_approx = [
        (dimension, pytest.approx(n_members, rel=0.05, abs=2), n_rows)
        for dimension, n_members, n_rows in expected
    ]
    assert (
        collect_sorted_rows(queries.approx_dimension_sizes(spark, folder))
        == expected_approx
    )


def test_distinct_location_counts_are_within_five_percent(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT period, count(*), count(DISTINCT nk_localidade)
           FROM (SELECT *, unnest([ano_mes, ano_mes[:4], 'all']) AS period FROM dated_facts WHERE qtd_confirmados = 1)
           GROUP BY ALL ORDER BY ALL""",
    )
    expected_approx = [
        (period, n_cases, pytest.approx(n_locations, rel=0.05, abs=2))
        for period, n_cases, n_locations in expected
    ]
    assert (
        collect_sorted_rows(queries.approx_places_reached(spark, folder))
        == expected_approx
    )


def test_heavy_hitters_include_frequent_and_exclude_rare_members(spark, folder):
    [(n_rows,)] = run_reference_query(folder, "SELECT count(*) FROM notifications")
    exact_counts = dict(
        run_reference_query(
            folder,
            "SELECT (dimension, natural_key), count(*) FROM case_members GROUP BY ALL",
        )
    )
    approx_counts = {
        (dimension, key): n
        for dimension, key, n in queries.approx_dominant_members(
            spark, folder
        ).collect()
    }
    assert {
        member for member, n in exact_counts.items() if n >= 0.01 * n_rows
    } <= approx_counts.keys()
    assert all(
        exact_counts[member] >= 0.005 * n_rows >= abs(n - exact_counts[member])
        for member, n in approx_counts.items()
    )


def test_age_quartiles_are_within_one_percent_rank_error(spark, folder):
    groups = run_reference_query(
        folder,
        """SELECT regional_saude, evolucao, list(idade_anos ORDER BY idade_anos) FROM located_facts
           WHERE idade_anos >= 0 AND evolucao IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    for row, (*group_key, ages) in zip(
        collect_sorted_rows(queries.approx_age_quantiles(spark, folder)),
        groups,
        strict=True,
    ):
        assert row[:3] == (*group_key, len(ages))
        for quantile, age in zip((0.25, 0.5, 0.75), row[3:], strict=True):
            assert age in ages
            assert bisect_left(ages, age) <= (quantile + 0.01) * len(ages) + 1
            assert bisect_right(ages, age) >= (quantile - 0.01) * len(ages) - 1


def compute_roc_auc(cases_pdf: pd.DataFrame, score_col: str) -> float:
    died = cases_pdf.label == 1
    return (cases_pdf[score_col].rank()[died].mean() - (died.sum() + 1) / 2) / (
        ~died
    ).sum()


def test_risk_model_outperforms_age_baseline_on_held_out_cases(spark, data_root):
    folder = str(data_root / "sf0.1")
    cases_pdf = queries.death_risk_model(spark, folder).toArrow().to_pandas()
    expected_pdf = pd.DataFrame(
        run_reference_query(
            folder,
            """SELECT src_order, idade_anos, CASE
                   WHEN evolucao NOT IN ('CURA', 'ÓBITO PELO COVID-19') THEN 'unlabelled'
                   WHEN year(notified) IN (2020, 2021) THEN 'train' ELSE 'test' END
               FROM cleaned JOIN case_ages USING (src_order) JOIN case_days USING (src_order)
               WHERE classificacao = 'CONFIRMADOS'""",
        ),
        columns=[SOURCE_ORDER, "age", "split"],
    )
    joined_pdf = cases_pdf.merge(expected_pdf, on=[SOURCE_ORDER, "split"])
    assert len(joined_pdf) == len(cases_pdf) == len(expected_pdf)
    assert joined_pdf.risk.between(0, 1).all()
    held_out_pdf = joined_pdf[joined_pdf.split == "test"]
    assert (
        compute_roc_auc(held_out_pdf, "risk")
        > compute_roc_auc(held_out_pdf, "age")
        > 0.5
    )


def make_resolved_cases(notification_date: str, dying_age: int) -> list[dict]:
    outcomes = {
        age: "Óbito pelo COVID-19" if age == dying_age else "Cura" for age in (20, 80)
    }
    case = {"classificacao": "Confirmados", "data_notificacao": notification_date}
    return [
        {**case, AGE_TEXT: f"{age} anos", "evolucao": outcome}
        for age, outcome in outcomes.items()
    ] * 10


def test_risk_model_fits_on_training_split_only_and_can_be_persisted(spark, warehouse):
    train_rows = make_resolved_cases("2021-05-05", dying_age=80)
    test_rows = make_resolved_cases("2022-05-05", dying_age=20) * 5
    model = RiskModel.fit(
        build_case_features(create_extract_df(spark, train_rows + test_rows))
    )
    model.save(warehouse)

    scored_df = RiskModel.load(warehouse).score(
        build_case_features(create_extract_df(spark, test_rows[:2]))
    )
    young_risk, old_risk = column(scored_df, "risk", SOURCE_ORDER)
    assert young_risk < 0.1 and old_risk > 0.9
    assert RiskModel.load(warehouse) == model


def test_risk_model_handles_single_class(spark):
    features_df = build_case_features(
        create_extract_df(spark, make_resolved_cases("2021-05-05", dying_age=0))
    )
    assert all(
        0 <= case.risk < 0.1
        for case in RiskModel.fit(features_df).score(features_df).collect()
    )


def test_clusters_are_consistent_and_no_worse_than_two_symptom_baseline(spark, folder):
    result_pdf = queries.symptom_profile_clusters(spark, folder).toArrow().to_pandas()
    points = np.array([list(map(int, pattern)) for pattern in result_pdf.pattern])
    case_counts = result_pdf.cases.to_numpy()

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [
            np.average(
                points[labels == label], axis=0, weights=case_counts[labels == label]
            )
            for label in labels
        ]
        return ((points - centroids) ** 2).sum(axis=1)

    symptoms_sql = "[febre, dificuldade_respiratoria, tosse, coriza, dor_garganta, diarreia, cefaleia]"
    pattern_sql = (
        f"array_to_string([(answer = 'SIM')::INT FOR answer IN {symptoms_sql}], '')"
    )
    expected = run_reference_query(
        folder,
        f"SELECT {pattern_sql}, count(*) FROM cleaned WHERE classificacao = 'CONFIRMADOS' GROUP BY 1",
    )
    assert dict(zip(result_pdf.pattern, case_counts, strict=True)) == dict(expected)
    assert set(result_pdf.cluster) == set(range(5))
    assert result_pdf.distance.to_numpy() == pytest.approx(
        compute_squared_distances(result_pdf.cluster.to_numpy())
    )
    assert case_counts @ result_pdf.distance <= case_counts @ compute_squared_distances(
        2 * points[:, 0] + points[:, 2]
    )


def test_fewer_patterns_than_clusters(spark):
    rows = [
        {"classificacao": "Confirmados", "febre": answer}
        for answer in ("Sim", "sim ", None)
    ]
    clusters_df = cluster_symptoms(create_extract_df(spark, rows))
    assert collect_sorted_rows(clusters_df, "pattern", "cases", "distance") == [
        ("0000000", 1, 0.0),
        ("1000000", 2, 0.0),
    ]


def test_nowcast_reduces_reporting_delay_error(spark, larger_sample):
    result = collect_sorted_rows(queries.late_report_nowcast(spark, larger_sample))
    assert [row[:3] for row in result] == run_reference_query(
        larger_sample,
        """SELECT day, count(*) FILTER (registered <= DATE '2022-01-31'), count(registered)
           FROM calendar LEFT JOIN case_days ON notified = day AND year(registered) BETWEEN 2020 AND 2026
           WHERE day BETWEEN DATE '2022-01-04' AND DATE '2022-01-31' GROUP BY ALL ORDER BY ALL""",
    )
    assert all(estimate >= observed for _, observed, _, estimate in result)
    undercount = sum(actual - observed for _, observed, actual, _ in result)
    assert (
        sum(abs(actual - estimate) for *_, actual, estimate in result)
        < 0.75 * undercount
    )


def test_nowcast_recovers_known_delay_without_lookahead_bias(spark):
    cutoff = date(2021, 6, 30)

    def make_notification(days_before_cutoff: int, delay: int) -> dict:
        notification_date = cutoff - timedelta(days_before_cutoff)
        return {
            "data_notificacao": str(notification_date),
            "data_cadastro": str(notification_date + timedelta(delay)),
        }

    rows = [
        make_notification(offset, delay)
        for offset in range(60)
        for delay in (-2, 0, 1, 3)
    ] * 25 + [{}, make_notification(-1, -5)]
    result = collect_sorted_rows(
        nowcast(create_extract_df(spark, rows), cutoff, days=4)
    )
    assert [row[1:] for row in result] == [
        (observed, 100, pytest.approx(100, rel=0.01)) for observed in (100, 75, 75, 50)
    ]

    result_with_late_data = collect_sorted_rows(
        nowcast(
            create_extract_df(spark, rows + [make_notification(0, 9)] * 500),
            cutoff,
            days=4,
        )
    )
    assert [row[3] for row in result_with_late_data] == [row[3] for row in result]


def test_linkage_assigns_exact_duplicates_to_same_case(spark, folder):
    case_id_by_order = dict(
        collect_sorted_rows(
            queries.probable_same_case_linkage(spark, folder), SOURCE_ORDER, "case_id"
        )
    )
    duplicates_sql = "SELECT list(src_order), COLUMNS(* EXCLUDE (src_order)) FROM cleaned GROUP BY ALL HAVING count(*) > 1"
    groups = [
        orders
        for orders, *_ in connect_duckdb(folder)
        .sql(with_shared_ctes(duplicates_sql))
        .fetchall()
    ]
    assert groups and all(
        len({case_id_by_order[order] for order in orders}) == 1 for orders in groups
    )


def make_synthetic_cases() -> list[list[dict]]:
    """Generate a list of records per case, covering near-duplicates, household members and unrelated sparse records."""
    rng, cases = random.Random(5), []
    changes = [
        {"evolucao": "Cura", "data_encerramento": "2021-04-20"},
        {"data_cadastro": "2021-04-02"},
        {"resultado_rt_pcr": "Inconclusivo"},
        {"bairro": None},
        {"tosse": "Ignorado"},
        {"municipio": " SERRA"},
    ]
    for i in range(600):
        record = {
            name: rng.choice(["Não"] * 4 + ["Sim"])
            for name in TEXT_COLUMNS
            if not name.startswith("data_")
        }
        record |= dict.fromkeys(
            ("data_notificacao", "data_cadastro", "data_diagnostico"),
            f"2021-3-{i % 5 + 1}",
        )
        age = f"{rng.randrange(20, 60)} anos" + (
            f", {rng.randrange(12)} meses, {i % 30} dias" * (i % 7 > 0)
        )
        record |= {
            "municipio": "Serra",
            "bairro": f"B{rng.randrange(8)}",
            "sexo": rng.choice("MF"),
            AGE_TEXT: age,
        }
        cases.append(
            list(accumulate(rng.sample(changes, i % 4), dict.__or__, initial=record))
        )
        if i % 6 == 0:
            cases.append([record | {AGE_TEXT: f"{i % 17} anos, 1 mes, {i % 29} dias"}])
    sparse_record = {"municipio": "Serra", "sexo": "F", AGE_TEXT: "30 anos"}
    sparse_record |= dict.fromkeys(
        ("data_notificacao", "data_cadastro", "data_diagnostico"), "2021-03-04"
    )
    return cases + [[sparse_record | {"bairro": f"Bairro {i}"}] for i in range(50)]


def test_linkage_precision_and_recall_on_synthetic_duplicates(spark):
    labelled_records = [
        (case_id, record)
        for case_id, records in enumerate(make_synthetic_cases())
        for record in records
    ]
    linked_df = link_cases(
        create_extract_df(spark, [record for _, record in labelled_records])
    )

    def get_pairs(labels) -> set[tuple]:
        return {
            pair
            for group in group_by_label(labels)
            for pair in combinations(sorted(group), 2)
        }

    predicted_pairs = get_pairs(collect_sorted_rows(linked_df, SOURCE_ORDER, "case_id"))
    true_pairs = get_pairs(
        enumerate((case_id for case_id, _ in labelled_records), start=1)
    )
    assert len(predicted_pairs & true_pairs) >= 0.995 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)


def test_linkage_reports_differing_fields(spark):
    record = {
        "municipio": "Serra",
        "sexo": "F",
        AGE_TEXT: "30 anos, 1 dia",
        "resultado_rt_pcr": "Positivo",
    }
    record |= {"data_notificacao": "2021-03-04", "data_diagnostico": "2021-03-01"}
    closed_record = {
        **record,
        "evolucao": "Cura",
        "data_encerramento": "2021-03-20",
        "data_notificacao": "2021/3/4",
    }
    rows = [
        record,
        closed_record,
        {**closed_record, "bairro": "Centro"},
        {**record, "sexo": "M"},
    ]
    assert collect_sorted_rows(link_cases(create_extract_df(spark, rows))) == [
        (i, 1, 3, "neighbourhood,follow_up") for i in (1, 2, 3)
    ]


def test_linkage_shuffles_few_keys_for_unmatched_notifications(spark):
    # Synthetic patients with distinct ages, except that the first four rows are one patient with four neighbourhoods.
    shared_fields = {
        "municipio": "Serra",
        "sexo": "F",
        "resultado_rt_pcr": "Positivo",
        "data_notificacao": "2021-03-04",
    }
    column_exprs = {
        name: lit(value)
        for name, value in (shared_fields | {"data_diagnostico": "2021-03-01"}).items()
    }
    column_exprs |= {
        AGE_TEXT: format_string("%d dias", greatest("id", lit(4))),
        "bairro": col("id"),
    }

    with shuffled(spark) as shuffle_metrics:
        linked_rows = collect_sorted_rows(
            link_cases(generate_synthetic_extract(spark, 2000, **column_exprs))
        )

    assert linked_rows == [(i, 1, 4, "neighbourhood") for i in range(1, 5)]
    assert 0 < shuffle_metrics.rows < 4 * 2000
