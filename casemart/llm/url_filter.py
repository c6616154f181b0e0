"""URL filtering by explicit allow/block rules, falling back to host reputation.

Hosts have few labelled pages, so their observed bad-page rates are noisy. Each level is therefore shrunk towards its
parent with a beta-binomial prior: a suffix towards the global rate, a registered domain towards its suffix, and a host
towards its domain. The prior strength is estimated from the variance between siblings.

Only built-in DataFrame operations are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from casemart.llm.batches import temp_column_name
from casemart.operators.lookup import Lookup, join_lookups
from casemart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "host")

# Common second-level domains under country-code TLDs, as in co.uk or com.br.
_SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")
_SUFFIX_PATTERN = rf"(?:(?:{'|'.join(_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[^.]*)"
# Minimum and maximum prior strength, as a pseudo-count of labelled pages.
_PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Reputation:
    """Posterior bad-page rates: the `overall` rate, and one table per level of name, `rate` and labelled `pages`.

    `prior_pages` holds each level's prior strength: the weight of the parent's rate, as a pseudo-count of pages.
    """

    overall: float
    tables: dict[str, DataFrame]
    prior_pages: dict[str, float]


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased. Empty if absent."""
    return translate(_url_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`. Empty if absent."""
    return _url_part(url, 2)


def fit_reputation(
    labels_df: DataFrame, url_col: str = "url", bad_col: str = "is_bad"
) -> Reputation:
    """Estimate reputations from all pages whose boolean `bad_col` is not null and whose URL has a host.

    Rows are not deduplicated. Pages are pre-aggregated by host before any shuffle. With no such pages, every rate
    is 0.5.
    """
    level_names = _host_names_by_level(col("host"))
    labelled = labels_df.select(
        extract_host(col(url_col)).alias("host"), col(bad_col).alias("is_bad")
    ).dropna()
    observations = labelled.filter(col("host") != "").select(
        *(level_names[level].alias(level) for level in LEVELS),
        lit(1.0).alias("pages"),
        col("is_bad").cast("double").alias("bad"),
    )
    pages, bad = col("pages"), col("bad")

    # Bottom-up pass: the prior strength caps the effective sample size that a child contributes to its parent.
    counts, prior_pages = {}, {}
    for depth, level in reversed(list(enumerate(LEVELS))):
        totals = observations.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum(pages).alias("pages"), F.sum(bad).alias("bad")
        )
        counts[level] = materialize(totals)
        prior_pages[level] = _estimate_prior_strength(
            counts[level], parent=LEVELS[:depth]
        )
        overdispersion = 1 + (pages - 1) / (prior_pages[level] + 1)
        observations = counts[level].withColumns(
            {"pages": pages / overdispersion, "bad": bad / overdispersion}
        )
    overall = observations.agg(
        coalesce((F.sum(bad) + 1) / (F.sum(pages) + 2), lit(0.5))
    ).first()[0]

    # Top-down pass: use each parent's posterior rate as the prior mean of its children.
    tables = {}
    for parent, level in pairwise((None, *LEVELS)):
        if parent:
            priors = Lookup(
                tables[parent].select(parent, "rate").toDF(parent, "prior"), [parent]
            )
            with_prior = join_lookups(counts[level], priors, row_id=level)
        else:
            with_prior = counts[level].withColumn("prior", lit(overall))
        rate = (bad + prior_pages[level] * col("prior")) / (pages + prior_pages[level])
        tables[level] = materialize(with_prior.select(level, rate.alias("rate"), pages))
    return Reputation(overall, tables, prior_pages)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` (null if none), `bad_rate`, `bad_rate_bound` and `verdict`.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a URL is blocked when
    its host's posterior bad-page rate minus `z_score` standard deviations exceeds `max_bad_rate`.
    An unseen host falls back to its domain or suffix prior. A URL that is null or lacks `://` gets an empty host and
    path and the overall prior. All rows are preserved, and existing columns with the output names are overwritten.
    """
    url = col(url_col).cast("string")
    temp_col = temp_column_name()
    salt_col = f"{temp_col}_salt"
    names = _host_names_by_level(col("host"))
    df = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            salt_col: xxhash64(id_col, url),
        }
    )
    df = df.withColumn(temp_col, struct("*")).select(
        temp_col, salt_col, *(names[level].alias(level) for level in LEVELS)
    )
    lookups = (
        Lookup(
            reputation.tables[level].toDF(level, f"{level}_rate", f"{level}_pages"),
            [level],
            "left",
        )
        for level in LEVELS
    )
    rate = coalesce(
        *(f"{level}_rate" for level in reversed(LEVELS)), lit(reputation.overall)
    )
    sample_size = coalesce("host_pages", lit(0)) + reputation.prior_pages["host"]
    bound = greatest(
        rate - z_score * sqrt(rate * (1 - rate) / (sample_size + 1)), lit(0.0)
    )
    scored = join_lookups(df, *lookups, row_id=salt_col).select(
        f"{temp_col}.*", array(rate, bound).alias(temp_col)
    )

    rule = _match_longest_rule(rules, col("host"), col("path"))
    reputation_verdict = when(col(temp_col)[1] > max_bad_rate, BLOCK).otherwise(ALLOW)
    results = {
        "rule": rule[0],
        "bad_rate": col(temp_col)[0],
        "bad_rate_bound": col(temp_col)[1],
    }
    return scored.withColumns(
        {**results, "verdict": coalesce(rule[1], reputation_verdict)}
    ).drop(temp_col, salt_col)


def _url_part(url: Column, group: int) -> Column:
    return coalesce(
        regexp_extract(url.cast("string"), "://([^/?#]*)([^?#]*)", group), lit("")
    )


def _host_names_by_level(host: Column) -> dict[str, Column]:
    """Return the host's name at each level, ignoring any user info, port or trailing dot."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    last_labels = substring_index(hostname, ".", -3)
    return {
        "suffix": regexp_extract(last_labels, rf"(?:^|\.)({_SUFFIX_PATTERN})\z", 1),
        "domain": regexp_extract(
            last_labels, rf"(?:^|\.)((?:[^.]*\.)?{_SUFFIX_PATTERN})\z", 1
        ),
        "host": hostname,
    }


def _estimate_prior_strength(child_counts: DataFrame, parent: Sequence[str]) -> float:
    """Estimate the strength of a level's beta prior from the variance between siblings, by the method of moments.

    Under a prior of strength s, the expected chi-square of k siblings with n pages each and N in total is
    k - 1 + (N - sum(n * n) / N - (k - 1)) / (s + 1).
    """
    pages, bad = col("pages"), col("bad")
    total = F.sum(pages)
    rate = F.sum(bad) / F.sum(pages)
    dof = count("*") - 1
    chi_square = try_divide(
        F.sum(bad * bad / pages) - total * rate * rate, rate * (1 - rate)
    )
    parent_stats = child_counts.groupBy(*parent).agg(
        (chi_square - dof).alias("excess"),
        (total - F.sum(pages * pages) / total - dof).alias("room"),
    )
    excess, scale = (
        parent_stats.dropna()
        .filter(col("room") > 1)
        .agg(F.sum("excess"), F.sum("room"))
        .first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return (
        min(max(scale / excess - 1, min_strength), max_strength)
        if excess and excess > 0
        else max_strength
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(is_match, lit([str(rule), rule.verdict]))

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    return coalesce(*map(match_rule, longest_first), lit(None).cast("array<string>"))
