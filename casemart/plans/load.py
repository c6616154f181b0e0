"""Load notifications into the warehouse.

Every load follows the same steps:

1. Read and clean the extract once, compute its control totals, and stage it as narrow rows of keys and measures.
2. Find its distinct dimension members and assign surrogate keys to the new ones.
3. Write the dimensions and facts concurrently, not yet visible to readers. Facts are clustered by municipality.
4. Read the facts back and reconcile their control totals against the source.
5. Publish all tables in one atomic commit.

A load that fails at any point leaves the warehouse unchanged and is safe to retry.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from casemart.dimensions.members import attach_foreign_keys, build_key_map
from casemart.errors import MissingInputError, ReconciliationError
from casemart.functions.cases import measure_sums
from casemart.model import (
    DATE_ROLES,
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    MEASURES,
    MISSING,
    SOURCE_ORDER,
    SCHEMAS,
)
from casemart.operators.concurrency import run_concurrently
from casemart.operators.numbering import RunningSums
from casemart.plans.frequent_keys import update_frequent_keys
from casemart.plans.upkeep import DimensionUpdate
from casemart.plans.warehouse import Warehouse
from casemart.quality.totals import ControlTotals, Reconciliation
from casemart.sources.deliveries import (
    MALFORMED_LINE_MESSAGES,
    Deliveries,
    raise_on_malformed_lines,
)
from casemart.sources.extract import is_text_extract, read_ordered_extract
from casemart.staging.conform import UNPARSABLE_DATE_KEY, case_identity_hash, conform
from casemart.staging.rules import LoadRules
from casemart.storage.freshness import record_batch, record_restatement
from casemart.storage.scratch import COMPACT_CODEC, DICTIONARY_WRITE_OPTIONS, Scratch
from casemart.storage.store import CLUSTER_COLUMN, Batch, Change, Version

REJECTED_FILES_TABLE = "refused_files"
QUARANTINE_TABLE = "quarantined_lines"
IDENTITIES_TABLE = "case_identities"
IDENTITY = "identity"
STORED_FACT_COLUMNS = (*SCHEMAS[FACT_TABLE].names, CLUSTER_COLUMN)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactLedger:
    """Highest fact ID and expected control totals, stored in commit metadata so appends never scan existing facts."""

    highest_id: int = 0
    totals: ControlTotals = ControlTotals()

    @classmethod
    def of(cls, warehouse: Warehouse, version: Version) -> "FactLedger":
        """Return the ledger for a version. Adopted fact tables have none yet, so it is computed from their rows."""
        if saved_state := version.state.get(FACT_TABLE):
            return cls(
                saved_state["highest_id"], ControlTotals(**saved_state["totals"])
            )
        if FACT_TABLE not in version:
            return cls()
        facts_df = warehouse.read(FACT_TABLE, version)
        highest_id, *totals = facts_df.agg(
            F.max(FACT_KEY), count("*"), *measure_sums(*MEASURES)
        ).first()
        return cls(highest_id or 0, ControlTotals(*totals))


def refresh(
    warehouse: Warehouse,
    extract: DataFrame,
    regions: DataFrame | None = None,
    rules: LoadRules = LoadRules(),
) -> Reconciliation:
    """Replace all facts with those of a full extract, creating the warehouse if needed.

    New dimension members are added and existing keys are preserved. Fact IDs start at 1, ordered by `src_order`, which
    must be unique. A full extract is assumed to include previously appended batches, so they remain marked as loaded.
    """
    return _load_table(warehouse, lambda: extract, None, regions, rules)


def append(
    warehouse: Warehouse,
    extract: DataFrame,
    batch: Batch,
    regions: DataFrame | None = None,
    rules: LoadRules = LoadRules(),
) -> Reconciliation | None:
    """Append a batch's facts, continuing the ID sequence and control totals. Returns None if it is already loaded."""
    return _load_table(warehouse, lambda: extract, batch, regions, rules)


def load_extract(
    warehouse: Warehouse,
    path: str,
    regions: DataFrame | None = None,
    batch: Batch | None = None,
    rules: LoadRules = LoadRules(),
    strict: bool = True,
    in_parts: bool = False,
) -> Reconciliation | None:
    """Load the Parquet or text extract at `path` as a full refresh, or as an append if `batch` is given.

    Text may contain line breaks in quoted fields. In `strict` mode, a malformed record (broken quoting or too many
    fields) raises an error that identifies it, and nothing is published. Otherwise it is quarantined with its raw text
    and produces no fact. With `in_parts`, the files are consecutive parts of one file, and only the first has a header.
    """
    spark = warehouse.spark
    if not is_text_extract(spark, path):
        return _load_table(
            warehouse, lambda: read_ordered_extract(spark, path), batch, regions, rules
        )
    change = warehouse.begin()
    if is_batch_loaded(change, batch):
        return None
    with Scratch(spark) as scratch:
        files = Deliveries.read(
            spark, path, lit(path) if in_parts else None, scratch, multiline=True
        )
        files.require_accepted()
        is_malformed = (
            col("fault.fault").isin(*MALFORMED_LINE_MESSAGES).eqNullSafe(True)
        )
        load = _Load(warehouse, change, scratch, batch, rules)
        staged_df = load.stage(
            files.judged_lines(),
            regions,
            col("is_record") & ~is_malformed,
            col("fault"),
        )
        malformed_df = staged_df.filter(is_malformed).select("fault.*")
        if strict:
            raise_on_malformed_lines(malformed_df)
        n_quarantined, n_records, result = run_concurrently(
            spark,
            lambda: load.write(QUARANTINE_TABLE, malformed_df).count(),
            staged_df.filter(~col("fault.fault").eqNullSafe("empty")).count,
            load.write_star,
        )
    if n_records != result.facts.rows + n_quarantined:
        raise ReconciliationError(
            f"Nothing was published to {warehouse.root}: {n_records} records gave "
            f"{result.facts.rows} facts and {n_quarantined} quarantined records."
        )
    return load.publish(replace(result, quarantined=n_quarantined))


def load_deliveries(
    warehouse: Warehouse,
    input_dir: str,
    regions: DataFrame | None = None,
    batch: Batch | None = None,
    file_id: Column | None = None,
    rules: LoadRules = LoadRules(),
) -> Reconciliation | None:
    """Load a directory of delivered text files as a full refresh, or as an append if `batch` is given.

    Rejected files and invalid lines are written to separate tables, in the same commit as the facts.
    """
    spark, change = warehouse.spark, warehouse.begin()
    if is_batch_loaded(change, batch):
        return None
    with Scratch(spark) as scratch:
        deliveries = Deliveries.read(spark, input_dir, file_id, scratch)
        if (
            not batch
            and FACT_TABLE in change.base
            and deliveries.check_headers().filter("accepted").isEmpty()
        ):
            raise MissingInputError(
                f"No file under {input_dir} has the required columns, so the stored facts were kept."
            )
        load = _Load(warehouse, change, scratch, batch, rules)
        staged_df, _ = run_concurrently(
            spark,
            lambda: load.stage(
                deliveries.judged_lines(), regions, col("is_record"), col("fault")
            ),
            lambda: load.write(REJECTED_FILES_TABLE, deliveries.refused_files()),
        )
        invalid_df = staged_df.filter(col("fault").isNotNull()).select("fault.*")
        result, _ = run_concurrently(
            spark, load.write_star, lambda: load.write(QUARANTINE_TABLE, invalid_df)
        )
    return load.publish(result)


def audit(warehouse: Warehouse) -> Reconciliation:
    """Reconcile the cumulative source control totals against the entire fact table."""
    version = warehouse.latest()
    fact_totals = ControlTotals.of_facts(warehouse.read(FACT_TABLE, version))
    return Reconciliation(FactLedger.of(warehouse, version).totals, fact_totals)


def history(warehouse: Warehouse) -> DataFrame:
    """Return one row per version with its commit time and operation, plus the batch and control totals for loads."""
    totals_schema = ", ".join(f"{metric} long" for metric in asdict(ControlTotals()))
    commits_df = warehouse.commits(f"audit struct<source struct<{totals_schema}>>")
    return commits_df.select(
        "version", "committed_at", "operation", "batch", "audit.source.*"
    )


def with_foreign_keys(
    df: DataFrame, members_df: DataFrame, numbering: RunningSums | None = None
) -> DataFrame:
    """Add foreign keys to conformed rows, and fact IDs if `numbering` is given. `members_df` must cover every row."""
    key_maps = {
        dimension: build_key_map(members_df, dimension) for dimension in DIMENSIONS
    }
    keyed_df = attach_foreign_keys(df, key_maps, numbering, complete=True)
    return keyed_df.replace(
        UNPARSABLE_DATE_KEY, MISSING, [role.foreign_key for role in DATE_ROLES]
    )


def is_batch_loaded(change: Change, batch: Batch | None) -> bool:
    """Return whether `batch` is given and already included in the base version of `change`."""
    if is_loaded := batch is not None and change.base.includes(batch):
        logger.info("%s is already in %s; nothing to do.", batch, change.store.root)
    return is_loaded


def publish_facts(
    change: Change,
    operation: str,
    batch: Batch | None,
    result: Reconciliation,
    ledger: FactLedger,
) -> Reconciliation:
    """Commit a fact table change with its audit result and the new `ledger`, or raise if reconciliation failed."""
    if not result.ok:
        raise ReconciliationError(
            f"Nothing was published to {change.store.root}, as the facts are {result}"
        )
    change.state[FACT_TABLE] = asdict(ledger)
    version = change.commit(operation, batch, notes={"audit": asdict(result)})
    logger.info(
        "Published version %d of %s, %s", version.number, change.store.root, result
    )
    return result


def _load_table(
    warehouse: Warehouse,
    read_extract: Callable[[], DataFrame],
    batch: Batch | None,
    regions: DataFrame | None,
    rules: LoadRules,
) -> Reconciliation | None:
    change = warehouse.begin()
    if is_batch_loaded(change, batch):
        return None
    with Scratch(warehouse.spark) as scratch:
        load = _Load(warehouse, change, scratch, batch, rules)
        load.stage(read_extract(), regions, is_fact=lit(True))
        result = load.write_star()
    return load.publish(result)


class _Load:
    """A single load: call `stage`, `write_star`, then `publish`. Appends if `batch` is given, otherwise overwrites."""

    def __init__(
        self,
        warehouse: Warehouse,
        change: Change,
        scratch: Scratch,
        batch: Batch | None,
        rules: LoadRules,
    ):
        self._warehouse = warehouse
        self._change = change
        self._scratch = scratch
        self._batch = batch
        self._rules = rules.applied_in(change)
        self._keeps_identities = (
            rules.keep_identities or IDENTITIES_TABLE in change.base
        )
        self.write = change.append if batch else change.replace

    def stage(
        self,
        extract: DataFrame,
        regions: DataFrame | None,
        is_fact: Column,
        *extra_cols: Column,
    ) -> DataFrame:
        """Conform and stage the source in a single scan, and return it with `extra_cols` passed through.

        Rows matching `is_fact` will become facts. Their control totals are collected during the same scan.
        """
        identity_cols = (
            [case_identity_hash(self._rules).alias(IDENTITY)]
            if self._keeps_identities
            else []
        )
        controls = {
            "rows": lit(True),
            **{measure.label: col(measure.column) == 1 for measure in MEASURES},
        }
        unparsable = {
            role.column: col(role.foreign_key) == UNPARSABLE_DATE_KEY
            for role in DATE_ROLES
        }
        metrics = [
            count_if(col("is_fact") & cond).alias(name)
            for name, cond in (controls | unparsable).items()
        ]
        observation = Observation()

        def write_staged() -> DataFrame:
            df = conform(
                extract,
                regions,
                self._rules,
                [is_fact.alias("is_fact"), *identity_cols, *extra_cols],
            )
            return self._scratch.materialize(
                df.observe(observation, *metrics),
                COMPACT_CODEC,
                **DICTIONARY_WRITE_OPTIONS,
            )

        staged_df, self._update, self._ledger = run_concurrently(
            self._warehouse.spark,
            write_staged,
            lambda: DimensionUpdate(self._change, self._rules),
            lambda: (
                FactLedger.of(self._warehouse, self._change.base)
                if self._batch
                else FactLedger()
            ),
        )
        self._conformed = staged_df.filter("is_fact")
        self._source = ControlTotals(*(observation.get[name] for name in controls))
        self._unreadable = {name: observation.get[name] for name in unparsable}
        return staged_df

    def write_star(self) -> Reconciliation:
        """Write the dimensions and facts, and reconcile the written facts against the source."""
        spark = self._warehouse.spark
        update = self._update
        members_df, numbering = run_concurrently(
            spark,
            lambda: update.key_members(self._conformed, self._scratch),
            lambda: RunningSums.of_rows(self._conformed, SOURCE_ORDER, FACT_KEY),
        )
        key_counts_df = members_df.withColumnRenamed("n_rows", "facts")
        fact_totals, *_ = run_concurrently(
            spark,
            lambda: ControlTotals.of_facts(self._write_facts(members_df, numbering)),
            lambda: update.log_changes(members_df),
            lambda: update_frequent_keys(
                self._change, key_counts_df, self._ledger.totals.rows, self._source.rows
            ),
            *update.writes(members_df),
        )
        return Reconciliation(self._source, fact_totals, self._unreadable)

    def publish(self, result: Reconciliation) -> Reconciliation:
        if not self._batch:
            record_restatement(self._change)
        elif result.source.rows:
            record_batch(self._change, self._batch)
        ledger = FactLedger(
            self._ledger.highest_id + result.source.rows,
            self._ledger.totals + result.source,
        )
        return publish_facts(
            self._change,
            "append" if self._batch else "refresh",
            self._batch,
            result,
            ledger,
        )

    def _write_facts(self, members_df: DataFrame, numbering: RunningSums) -> DataFrame:
        """Write one fact per conformed row. IDs are assigned last so that numbering shuffles only integer columns."""
        numbered_df = with_foreign_keys(self._conformed, members_df, numbering)
        facts_df = numbered_df.withColumn(
            FACT_KEY, col(FACT_KEY) + self._ledger.highest_id
        )
        if self._keeps_identities:
            facts_df = self._scratch.materialize(
                facts_df.select(*STORED_FACT_COLUMNS, IDENTITY), COMPACT_CODEC
            )
            self.write(IDENTITIES_TABLE, facts_df.select(IDENTITY, FACT_KEY).dropna())
        return self.write(FACT_TABLE, facts_df.select(*STORED_FACT_COLUMNS))
