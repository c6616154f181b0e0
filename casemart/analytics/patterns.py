"""Frequent itemset mining and clustering of symptoms and comorbidities among confirmed cases.

A small set of binary flags has few combinations, so both analyses first aggregate case counts by combination. Later
steps process at most 2^13 rows, regardless of the size of the extract.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    transform,
    when,
)

from casemart.functions.cases import flag, indicator, percent
from casemart.functions.text import cleaned_value_in
from casemart.model import COMORBIDITIES, CONFIRMED, DEATHS, SYMPTOMS, YES
from casemart.operators.literals import create_local_dataframe

_N_RANDOM_INITS = 8


def _count_flag_combinations(extract: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count confirmed `cases` and their `deaths` by `mask`, a bitmask in which bit i represents flag i."""
    mask = sum(flag(name, YES) * (1 << bit) for bit, name in enumerate(flags))
    return (
        extract.filter(cleaned_value_in("classificacao", CONFIRMED))
        .groupBy(mask.alias("mask"))
        .agg(count("*").alias("cases"), F.sum(indicator(DEATHS)).alias("deaths"))
    )


def find_frequent_patterns(
    extract: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return the itemsets of symptoms and comorbidities that meet `min_support`, with their case fatality rates."""
    flags = sorted((*SYMPTOMS, *COMORBIDITIES))

    def has_bit(mask_column: str, bit: Column | int) -> Column:
        return col(mask_column).bitwiseAND(bit) != 0

    subsets = aggregate(
        F.filter(
            lit([1 << i for i in range(len(flags))]), lambda bit: has_bit("mask", bit)
        ),
        lit([0]),
        lambda acc, bit: concat(acc, transform(acc, lambda subset: subset + bit)),
    )
    # Every case contains the empty itemset, so the maximum count is the total number of cases.
    total_cases = F.max("cases").over(Window.partitionBy())
    return (
        _count_flag_combinations(extract, flags)
        .select(explode(subsets).alias("subset"), "cases", "deaths")
        .groupBy("subset")
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
        .withColumn(
            "is_frequent",
            col("cases") * min_support.denominator
            >= total_cases * min_support.numerator,
        )
        .filter(col("is_frequent") & (col("subset") != 0))
        .select(
            concat_ws(
                "+",
                *(when(has_bit("subset", 1 << i), name) for i, name in enumerate(flags))
            ).alias("pattern"),
            bit_count("subset").alias("n_items"),
            "cases",
            "deaths",
            percent("deaths", "cases").alias("fatality_pct"),
        )
    )


def cluster_symptoms(extract: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each symptom `pattern` with its k-means `cluster` and squared `distance` to the case-weighted centroid."""
    combinations = sorted(
        _count_flag_combinations(extract, SYMPTOMS).select("mask", "cases").collect()
    )
    rows = []
    if combinations:
        masks, case_counts = np.array(combinations).T
        points = (masks[:, None] >> np.arange(len(SYMPTOMS))) & 1
        fever_cough_labels = (
            2 * points[:, SYMPTOMS.index("febre")] + points[:, SYMPTOMS.index("tosse")]
        )
        labels, distances = _weighted_k_means(
            points, case_counts, min(k, len(points)), fever_cough_labels, seed
        )
        patterns = ("".join(map(str, point)) for point in points)
        rows = zip(
            patterns,
            case_counts.tolist(),
            labels.tolist(),
            distances.tolist(),
            strict=True,
        )
    return create_local_dataframe(
        extract.sparkSession,
        rows,
        "pattern string, cases long, cluster int, distance double",
    )


def _weighted_k_means(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    baseline_labels: np.ndarray,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's label and squared distance to its centroid, from the best of several Lloyd's algorithm runs.

    One run is initialized from `baseline_labels`, so the result is never worse than the baseline.
    """
    rng = np.random.default_rng(seed)
    initial_labels = [baseline_labels % k]
    for _ in range(_N_RANDOM_INITS):
        centroids = rng.choice(points, k, replace=False, p=weights / weights.sum())
        initial_labels.append(_squared_distances(points, centroids).argmin(axis=1))
    return min(
        (_run_lloyd(points, weights, labels, k) for labels in initial_labels),
        key=lambda run: run[1] @ weights,
    )


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence, reseeding each empty cluster with the point of highest weighted error."""
    while True:
        cluster_ids, labels = np.unique(labels, return_inverse=True)
        centroids = [
            np.average(points[labels == i], axis=0, weights=weights[labels == i])
            for i in range(len(cluster_ids))
        ]
        distances = _squared_distances(points, np.array(centroids))
        assigned_distances = distances[np.arange(len(points)), labels]
        has_closer_centroid = distances.min(axis=1) < assigned_distances - 1e-12
        if len(cluster_ids) < k:
            labels[(assigned_distances * weights).argmax()] = len(cluster_ids)
        elif has_closer_centroid.any():
            labels = np.where(has_closer_centroid, distances.argmin(axis=1), labels)
        else:
            return labels, assigned_distances


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
