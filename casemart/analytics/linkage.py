"""Record linkage for near-duplicate notifications that probably describe the same case.

Rows that are identical after cleaning are always linked. Other matches need strong evidence, because the extract has
no personal identifier. Two notifications are linked when they have the same known municipality, sex and age, and
differ in at most one match field: one of the three case start dates, the neighbourhood, the patient profile, the
tests, the symptoms or the follow-up. Dates are parsed before comparison, so their format does not matter.

Matching on missing values is not evidence, so a minimum number of the remaining fields must be known, including a
start date. The threshold is low when the age has day precision. Many unrelated people share an age in whole years,
so such matches require nearly all fields, including the neighbourhood. Each connected component is one case.

To avoid pairwise comparisons, each notification gets one match key per field, hashed from all the other fields, and
notifications that share a key are linked to the first in source order. A blocking step runs beforehand: records that
differ in one field must agree on one whole half of the fields, so the many that share neither half with another
record can be filtered out without losing any links.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    explode,
    lit,
    regexp_count,
    shiftleft,
    when,
    xxhash64,
)

from casemart.functions.cases import age_has_day_precision
from casemart.functions.codegen import isolate_codegen
from casemart.functions.dates import date_key, parse_date
from casemart.functions.keys import natural_key
from casemart.functions.text import clean
from casemart.model import (
    AGE_TEXT,
    CLASSIFICATION,
    CLINICAL,
    CLOSED,
    DATE_ROLES,
    DIAGNOSED,
    DIED,
    EXAM,
    NOTIFIED,
    SOURCE_ORDER,
    PATIENT,
    REGISTERED,
    UNKNOWN,
    DateRole,
)
from casemart.operators.components import connected_components
from casemart.operators.lookup import Lookup, join_lookups
from casemart.operators.sizing import spread
from casemart.storage.scratch import materialize

PERSON_COLUMNS = ("municipio", "sexo", AGE_TEXT)
CASE_START_DATES = (NOTIFIED, REGISTERED, DIAGNOSED)
# Minimum number of known fields that two notifications must match on, by age precision.
MIN_KNOWN_FIELDS_WITH_AGE_IN_DAYS = 3
MIN_KNOWN_FIELDS_WITH_AGE_IN_YEARS = 6


def _encode_match_fields() -> dict[str, Column]:
    """Encode each match field as a hash of its values, with the lowest bit set if the field is known."""

    def encode_field(is_known: Column, *values: Column) -> Column:
        return isolate_codegen(shiftleft(xxhash64(*values), 1) + is_known.cast("int"))

    def encode_date(role: DateRole) -> Column:
        return encode_field(
            parse_date(role.column).isNotNull(), parse_date(role.column)
        )

    def encode_attributes(
        columns: Sequence[str], min_known: int, *extra_values: Column
    ) -> Column:
        key = natural_key(columns)
        return encode_field(
            regexp_count(key, lit(UNKNOWN)) <= len(columns) - min_known,
            key,
            *extra_values,
        )

    return {
        **{role.event: encode_date(role) for role in CASE_START_DATES},
        "neighbourhood": encode_attributes(["bairro"], 1),
        "patient": encode_attributes(PATIENT.attributes, 5),
        "tests": encode_attributes(EXAM.attributes, 1),
        "symptoms": encode_attributes(CLINICAL.attributes, 8),
        "follow_up": encode_attributes(
            CLASSIFICATION.attributes,
            2,
            *(date_key(parse_date(r.column)) for r in (CLOSED, DIED)),
        ),
    }


def _match_key(match_fields: Sequence[str], excluded_field: str) -> Column:
    """Hash all match fields except `excluded_field`, or return null if too few are known to support a link."""
    key_fields = [name for name in match_fields if name != excluded_field]

    def count_known(names: Iterable[str]) -> Column:
        return sum(
            (col(name).bitwiseAND(1) for name in names if name in key_fields), lit(0)
        )

    has_enough_fields = when(
        col("has_age_in_days"),
        count_known(key_fields) >= MIN_KNOWN_FIELDS_WITH_AGE_IN_DAYS,
    ).otherwise(
        (count_known(key_fields) >= MIN_KNOWN_FIELDS_WITH_AGE_IN_YEARS)
        & (count_known(["neighbourhood"]) > 0)
    )
    has_start_date = count_known(role.event for role in CASE_START_DATES) > 0
    return when(
        col("has_person") & has_start_date & has_enough_fields,
        xxhash64(lit(excluded_field), *key_fields),
    )


def _find_link_candidates(records: DataFrame, match_fields: Sequence[str]) -> DataFrame:
    """Return a superset of the records that share a match key, using two blocking keys instead of one key per field.

    A record with an unknown municipality, sex or age can only be an exact duplicate, so both its keys cover all fields.
    """

    def build_blocking_key(half_index: int) -> Column:
        fields_hash = when(
            col("has_person"), xxhash64(*match_fields[half_index::2])
        ).otherwise(xxhash64(*match_fields))
        return xxhash64(lit(half_index), "person", fields_hash)

    blocking_keys = records.select(
        SOURCE_ORDER,
        explode(array(build_blocking_key(0), build_blocking_key(1))).alias("half"),
    )
    min_max_ids = array(F.min(SOURCE_ORDER), F.max(SOURCE_ORDER)).alias("ends")
    blocks = materialize(
        blocking_keys.groupBy("half")
        .agg(min_max_ids, count("*").alias("n"))
        .filter(col("n") > 1)
    )
    # Most blocks are pairs, fully identified by their min and max IDs, so only larger blocks need a join.
    large_blocks = Lookup(
        blocks.filter(col("n") > 2).select("half"), ["half"], selective=True
    )
    large_block_members = join_lookups(
        blocking_keys, large_blocks, row_id=SOURCE_ORDER
    ).select(SOURCE_ORDER)
    candidate_ids = materialize(
        large_block_members.union(blocks.select(explode("ends"))).distinct()
    )
    return join_lookups(
        records,
        Lookup(candidate_ids, [SOURCE_ORDER], selective=True),
        row_id=SOURCE_ORDER,
    )


def link_cases(extract: DataFrame) -> DataFrame:
    """Link notifications into cases and return those whose case has more than one notification.

    `case_id` is the case's lowest `src_order`, `entries` is its notification count, and `differs_in` lists the match
    fields that differ. It is empty for exact duplicates and for records that differ only in formatting.
    """
    match_fields = _encode_match_fields()
    person_values = array(*map(clean, PERSON_COLUMNS))
    records = materialize(
        spread(extract, SOURCE_ORDER).select(
            SOURCE_ORDER,
            xxhash64(person_values).alias("person"),
            (~array_contains(person_values, UNKNOWN)).alias("has_person"),
            age_has_day_precision(AGE_TEXT).alias("has_age_in_days"),
            xxhash64(natural_key([role.column for role in DATE_ROLES])).alias(
                "written_dates"
            ),
            *(value.alias(name) for name, value in match_fields.items()),
        )
    )
    records = materialize(_find_link_candidates(records, list(match_fields)))
    match_keys = [
        xxhash64("written_dates", *match_fields),
        *(_match_key(list(match_fields), name) for name in match_fields),
    ]
    record_keys = records.select(
        SOURCE_ORDER, "person", explode(array(*match_keys)).alias("match_key")
    ).dropna()
    duplicate_keys = materialize(
        record_keys.groupBy("person", "match_key")
        .agg(F.min(SOURCE_ORDER).alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    edges = materialize(
        join_lookups(
            record_keys,
            Lookup(duplicate_keys, ["person", "match_key"]),
            row_id=SOURCE_ORDER,
        )
        .select(SOURCE_ORDER, "first")
        .toDF("a", "b")
    )

    linked_records = records.join(
        edges.select(col("a").alias(SOURCE_ORDER)), SOURCE_ORDER, "left_semi"
    )
    components = materialize(connected_components(linked_records, SOURCE_ORDER, edges))
    differing_fields = (when(F.min(name) != F.max(name), name) for name in match_fields)
    cases = components.groupBy("component").agg(
        F.min(SOURCE_ORDER).alias("case_id"),
        count("*").alias("entries"),
        concat_ws(",", *differing_fields).alias("differs_in"),
    )
    case_records = join_lookups(
        components, Lookup(cases, ["component"]), row_id=SOURCE_ORDER
    )
    return case_records.select(SOURCE_ORDER, "case_id", "entries", "differs_in")
