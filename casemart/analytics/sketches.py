"""Approximate aggregations with fixed-size sketches. Each task shuffles one sketch per group instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    xxhash64,
)

from casemart.dimensions.members import explode_members
from casemart.dimensions.star import Star
from casemart.model import AGE, CONFIRMED_CASES, DIMENSIONS, LOCATION, REGION
from casemart.operators.literals import create_local_dataframe
from casemart.staging.conform import select_member_keys
from casemart.storage.store import TableStore

PLACE_SKETCHES_TABLE = "monthly_place_sketches"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The rank error is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
# This many counters per top-k key keeps the count error below a fifth of the reporting threshold.
_COUNTERS_PER_KEY = 7
# Top-k sketches are large because they store keys, so task sketches are merged into buckets before the final merge.
_MERGE_BUCKETS = 64


def _hll_sketch(*columns: str) -> Column:
    return hll_sketch_agg(xxhash64(*columns), _HLL_BITS)


def estimate_dimension_sizes(
    extract: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Estimate the cardinality of each dimension in an extract."""
    estimates = (
        explode_members(select_member_keys(extract, regions))
        .groupBy("dimension")
        .agg(
            hll_sketch_estimate(_hll_sketch("natural_key", "region")).alias(
                "members_estimate"
            ),
            count("*").alias("n_rows"),
        )
    )
    dimension_names = create_local_dataframe(
        extract.sparkSession,
        [(dimension.table,) for dimension in DIMENSIONS],
        "dimension string",
    )
    return dimension_names.join(estimates, "dimension", "left").fillna(0)


def find_heavy_hitters(extract: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return every natural key found in at least `min_support` of the rows.

    The result may include false positives, but none with less than half that support.
    """
    k = int(2 / min_support)
    sketch = expr(f"approx_top_k_accumulate(natural_key, {k * _COUNTERS_PER_KEY})")
    top_k = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {k})")
    return (
        explode_members(select_member_keys(extract))
        .withColumn("lot", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("dimension", "lot")
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        .groupBy("dimension")
        .agg(top_k.alias("commonest"), F.sum("n_rows").alias("n_rows"))
        .select(
            "dimension",
            "n_rows",
            inline("commonest").alias("natural_key", "rows_estimate"),
        )
        .filter(col("rows_estimate") >= col("n_rows") * min_support * 0.75)
        .drop("n_rows")
    )


def estimate_age_quartiles(star: Star) -> DataFrame:
    """Estimate age quartiles by region and outcome, excluding unknown ages."""
    quartiles = percentile_approx(AGE, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        star.facts_with(REGION, "evolucao")
        .filter(col(AGE) >= 0)
        .groupBy(REGION, "evolucao")
        .agg(
            count("*").alias("n"),
            *(quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))),
        )
    )


def write_location_sketches(store: TableStore, star: Star) -> DataFrame:
    """Write each month's confirmed case count and a HyperLogLog sketch of the locations with confirmed cases."""
    monthly_sketches = (
        star.facts_with("ano_mes", LOCATION.natural_key)
        .filter(col(CONFIRMED_CASES.column) == 1)
        .groupBy("ano_mes")
        .agg(
            count("*").alias("confirmed"),
            _hll_sketch(LOCATION.natural_key).alias("places"),
        )
    )
    return store.save(PLACE_SKETCHES_TABLE, monthly_sketches)


def estimate_distinct_locations(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up confirmed cases and estimated distinct locations by month, year and `all`, without reading any facts."""
    periods = array("ano_mes", substring("ano_mes", 1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            hll_sketch_estimate(hll_union_agg("places")).alias("places_estimate"),
        )
    )
