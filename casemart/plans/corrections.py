"""Upsert case corrections into the fact table, so that existing cases are updated rather than double-counted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, isnull, lit, when

from casemart.dimensions.members import count_facts_per_key
from casemart.errors import MissingInputError
from casemart.functions.cases import measure_sums
from casemart.model import FACT_KEY, FACT_TABLE, MEASURES, SOURCE_ORDER, SCHEMAS
from casemart.operators.concurrency import run_concurrently
from casemart.operators.lookup import prefilter_by_batch_keys
from casemart.operators.marks import add_membership_flags
from casemart.operators.numbering import add_dense_ids
from casemart.plans.frequent_keys import update_frequent_keys
from casemart.plans.load import (
    IDENTITIES_TABLE,
    IDENTITY,
    STORED_FACT_COLUMNS,
    FactLedger,
    is_batch_loaded,
    publish_facts,
    with_foreign_keys,
)
from casemart.plans.upkeep import DimensionUpdate
from casemart.plans.warehouse import Warehouse
from casemart.quality.totals import ControlTotals, Reconciliation
from casemart.staging.conform import IDENTITY_BYTES, case_identity_hash, conform
from casemart.staging.rules import LoadRules
from casemart.storage.freshness import record_restatement
from casemart.storage.scratch import COMPACT_CODEC, Scratch
from casemart.storage.store import Batch, Change, folder_name

CORRECTIONS_TABLE = "fact_corrections"


def merge_corrections(
    warehouse: Warehouse,
    entries: DataFrame,
    batch: Batch,
    regions: DataFrame | None = None,
    rules: LoadRules = LoadRules(),
) -> Reconciliation | None:
    """Upsert `entries` into the fact table by case identity. Return None if the batch was already merged.

    Cases are matched on notification date, age in days, location and sex, so the facts must have been loaded with
    `keep_identities`. Entries are deduplicated to the latest per case. If several facts match, the latest is updated
    and keeps its id. Entries without an identity are always inserted. Updates and inserts are published together, and
    `fact_corrections` records the `action` applied to each fact.
    """
    spark, change = warehouse.spark, warehouse.begin()
    if is_batch_loaded(change, batch):
        return None
    if IDENTITIES_TABLE not in change.base:
        raise MissingInputError(
            f"The facts at {warehouse.root} were not loaded with --keep-identities."
        )
    rules = rules.applied_in(change)
    identity = case_identity_hash(rules).alias(IDENTITY)
    with Scratch(spark) as scratch:
        staged, dimension_update, ledger = run_concurrently(
            spark,
            lambda: scratch.materialize(
                conform(entries, regions, rules, [identity]), COMPACT_CODEC
            ),
            lambda: DimensionUpdate(change, rules),
            lambda: FactLedger.of(warehouse, change.base),
        )
        matched = scratch.materialize(
            _match_entries_to_facts(staged, change.stored(IDENTITIES_TABLE)),
            COMPACT_CODEC,
        )
        members = dimension_update.key_members(matched, scratch)
        keyed = scratch.materialize(with_foreign_keys(matched, members), COMPACT_CODEC)
        changed = scratch.materialize(
            _assign_ids_and_actions(keyed, ledger.highest_id), COMPACT_CODEC
        )

        inserted = changed.filter(col("action") == "inserted")
        audit_log = changed.select(lit(batch.name).alias("batch"), FACT_KEY, "action")
        reconciliation, *_ = run_concurrently(
            spark,
            partial(_write_facts, change, changed, ledger, scratch),
            partial(
                change.append,
                IDENTITIES_TABLE,
                inserted.select(IDENTITY, FACT_KEY).dropna(),
            ),
            partial(change.append, CORRECTIONS_TABLE, audit_log),
            partial(dimension_update.log_changes, members),
            *dimension_update.writes(members),
        )
        # Count inserts only: updates never change a fact's location, and only the location dimension grows large.
        n_inserted = reconciliation.source.rows - ledger.totals.rows
        update_frequent_keys(
            change, count_facts_per_key(inserted), ledger.totals.rows, n_inserted
        )
    record_restatement(change)
    new_ledger = FactLedger(ledger.highest_id + n_inserted, reconciliation.source)
    return publish_facts(change, "merge corrections", batch, reconciliation, new_ledger)


def _match_entries_to_facts(entries: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the deduplicated entries, each with the id of the fact it updates, or null if unmatched.

    Both sides are deduplicated by identity before the join, so repeated cases cannot cause fan-out. The identity of a
    matched entry is set to null because it is already stored. Stored identities may be untruncated digests.
    """
    identities = identities.withColumn(
        IDENTITY, col(IDENTITY).substr(1, IDENTITY_BYTES)
    )
    with_identity = entries.filter(col(IDENTITY).isNotNull())
    latest_entries = with_identity.groupBy(IDENTITY).agg(
        F.max(SOURCE_ORDER).alias(SOURCE_ORDER)
    )
    candidates = prefilter_by_batch_keys(
        with_identity.select(IDENTITY), identities, IDENTITY
    )
    latest_facts = candidates.groupBy(IDENTITY).agg(F.max(FACT_KEY).alias(FACT_KEY))
    targets = latest_entries.join(latest_facts.hint("merge"), IDENTITY, "left")
    targets = targets.withColumn(IDENTITY, when(isnull(FACT_KEY), col(IDENTITY)))
    without_identity = entries.filter(col(IDENTITY).isNull())
    return (
        with_identity.drop(IDENTITY)
        .join(targets.hint("merge"), SOURCE_ORDER)
        .unionByName(without_identity, allowMissingColumns=True)
    )


def _assign_ids_and_actions(matched: DataFrame, max_id: int) -> DataFrame:
    """Assign consecutive ids after `max_id` to unmatched entries, and set `action` on every entry."""
    is_new = col(FACT_KEY).isNull()
    numbered = add_dense_ids(
        matched.filter(is_new).drop(FACT_KEY), SOURCE_ORDER, FACT_KEY
    )
    inserted = numbered.withColumns(
        {FACT_KEY: col(FACT_KEY) + max_id, "action": lit("inserted")}
    )
    return (
        matched.filter(~is_new)
        .withColumn("action", lit("updated"))
        .unionByName(inserted)
    )


def _write_facts(
    change: Change, changed: DataFrame, ledger: FactLedger, scratch: Scratch
) -> Reconciliation:
    """Store the changed facts, and compare the table with what it should hold.

    Only the folders that hold an updated fact are written anew, so correcting recent batches spares the history.
    """
    output_df, expected_totals = changed.select(
        *STORED_FACT_COLUMNS
    ), ledger.totals + ControlTotals.of_facts(changed)
    updated_ids = changed.filter(col("action") == "updated").select(FACT_KEY)
    if updated_ids.isEmpty():
        return Reconciliation(
            expected_totals,
            ledger.totals
            + ControlTotals.of_facts(change.append(FACT_TABLE, output_df)),
        )
    replaced_totals = _compute_totals_by_folder(
        change.stored(FACT_TABLE), updated_ids, scratch
    )
    folders = change.base.folders_named(FACT_TABLE, replaced_totals)
    existing_facts = change.store.read_folders(folders, SCHEMAS[FACT_TABLE])
    flagged_facts = add_membership_flags(
        existing_facts, FACT_KEY, scratch, is_replaced=updated_ids
    )
    output_df = output_df.unionByName(
        flagged_facts.filter(~col("is_replaced")).drop("is_replaced"),
        allowMissingColumns=True,
    )
    written_totals, removed_totals = run_concurrently(
        change.store.spark,
        lambda: ControlTotals.of_facts(
            change.replace_folders(FACT_TABLE, folders, output_df)
        ),
        lambda: ControlTotals.of_facts(existing_facts),
    )
    return Reconciliation(
        expected_totals - sum(replaced_totals.values(), ControlTotals()),
        ledger.totals - removed_totals + written_totals,
    )


def _compute_totals_by_folder(
    facts: DataFrame, ids: DataFrame, scratch: Scratch
) -> dict[str, ControlTotals]:
    """Compute control totals for the stored facts listed in `ids`, keyed by folder name.

    Ids increase across batches, so file statistics let the scan skip all batches before the minimum id.
    """
    (min_id,) = ids.agg(F.min(FACT_KEY)).first()
    recent_facts = facts.filter(col(FACT_KEY) >= min_id).withColumn(
        "file", input_file_name()
    )
    matched_facts = add_membership_flags(
        recent_facts, FACT_KEY, scratch, is_listed=ids
    ).filter("is_listed")
    totals = matched_facts.groupBy(folder_name("file")).agg(
        count("*"), *measure_sums(*MEASURES)
    )
    return {folder: ControlTotals(*values) for folder, *values in totals.collect()}
