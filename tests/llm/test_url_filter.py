"""Tests for URL filtering rules and host reputation. All URLs are synthetic."""

import numpy as np
import pytest

from casemart.llm.queries import URL_RULES, url_verdicts
from casemart.llm.url_filter import Rule, classify_urls, fit_reputation
from casemart.operators.literals import create_local_dataframe
from tests.llm.corpus import collect_by_id, read_sample_rows, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

EXPECTED_PARSED_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "http://example.net": ("example.net", "", None),
    "http://example.net?to=/en/": ("example.net", "", None),
    "HTTP://A.Example.NET/en/X#y": ("a.example.net", "/en/X", "example.net/en/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://internet/": ("internet", "/", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "://É.example.com/de/a\nb?c://d": ("É.example.com", "/de/a\nb", "example.com/de/"),
    "x://example.org/fr/"
    + "a" * 50_000: ("example.org", "/fr/" + "a" * 50_000, "org/fr/"),
    "x://" + "a." * 50_000 + "org/": ("a." * 50_000 + "org", "/", None),
}


def make_pages_df(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id long, url string")


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (None, True), ("http://a.test/", None)],
        "url string, is_bad boolean",
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, EXPECTED_PARSED_URLS),
        "host",
        "domain",
        "suffix",
        "host_rate",
        "verdict",
    )
    rows = collect_by_id(
        classify_urls(pages_df, fit_reputation(make_outcomes_df(spark, {})), URL_RULES),
        "page_id",
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in URL_RULES}
    for page_id, (host, path, rule) in enumerate(EXPECTED_PARSED_URLS.values()):
        expected = {
            "host": host,
            "path": path,
            "rule": rule,
            "verdict": verdict_by_rule.get(rule, "allow"),
            "domain": "mine",
        }
        assert rows[page_id].items() >= expected.items()


@pytest.mark.parametrize("threshold", [-1, 10_000_000])
def test_hosts_use_domain_prior_and_are_blocked_only_with_enough_evidence(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    host_counts = {
        f"{subdomain}.site{n}.co.uk": (n % 3, 20)
        for n in range(30)
        for subdomain in ("www", "blog")
    }
    host_counts |= {f"h{n}.farm.co.uk": (19, 20) for n in range(8)}
    host_counts |= {
        "honest.farm.co.uk": (0, 300),
        "once.site1.co.uk": (1, 1),
        "hacked.site2.co.uk": (290, 300),
    }
    reputation = fit_reputation(make_outcomes_df(spark, host_counts))
    expected = {
        "http://user@H1.farm.co.uk.:8080/": "block",
        "http://new.farm.co.uk/": "block",
        "http://new.farm.co.uk/reviewed/1": "allow",
        "http://honest.farm.co.uk/": "allow",
        "http://once.site1.co.uk/": "allow",
        "http://hacked.site2.co.uk/": "block",
        "http://unheard.example/": "allow",
    }
    classified_df = classify_urls(
        make_pages_df(spark, expected),
        reputation,
        [Rule("allow", "farm.co.uk", "/reviewed/")],
        0.3,
    )
    assert dict(collect_sorted_rows(classified_df, "url", "verdict")) == expected


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(30, rng.beta(2, 8, size=400))
    reputation = fit_reputation(
        make_outcomes_df(
            spark, {f"h{n}.one.test": (int(k), 30) for n, k in enumerate(bad_counts)}
        )
    )
    assert reputation.overall == pytest.approx(0.2, abs=0.02)
    assert reputation.prior_pages["host"] == pytest.approx(10, rel=0.25)


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    reputation = fit_reputation(make_outcomes_df(spark, {"a.test": (1, 2)}))
    pages_df = make_pages_df(spark, ["http://a.test/"])
    assert classify_urls(pages_df.union(pages_df), reputation).count() == 2
    assert classify_urls(make_pages_df(spark, []), reputation).collect() == []


def test_classifies_all_sample_pages_with_builtin_functions_only(spark, corpus_folder):
    result_df = url_verdicts(spark, corpus_folder)
    rows = collect_by_id(result_df, "page_id")
    assert rows.keys() == {
        page["page_id"] for page in read_sample_rows(corpus_folder, "pages")
    }
    assert {row["rule"] for row in rows.values()} == {None, *map(str, URL_RULES)}
    assert all(
        0 <= row["bad_rate_bound"] <= row["bad_rate"] <= 1 for row in rows.values()
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
