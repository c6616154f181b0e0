"""Dimension table maintenance. Members are never deleted and surrogate keys never change."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casemart.dimensions.calendar import build_calendar
from casemart.dimensions.defaults import build_default_row, build_inferred_rows
from casemart.dimensions.history import (
    get_load_version_changes,
    merge_versions,
    filter_multi_version_locations,
    rebuild_affected_history,
    repair_history,
    get_affected_rows,
    with_scd2_columns,
)
from casemart.dimensions.members import (
    MEMBER_KEY_COLUMNS,
    KeyUsage,
    assign_surrogate_keys,
    count_facts_per_key,
    collect_key_usage,
    match_members,
    build_new_member_rows,
)
from casemart.model import (
    CALENDAR_KEY,
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    LOCATION,
    SCHEMAS,
    Dimension,
)
from casemart.operators.concurrency import run_concurrently
from casemart.operators.literals import create_local_dataframe
from casemart.operators.lookup import prefilter_by_batch_keys
from casemart.operators.reshape import union_all
from casemart.plans.warehouse import Warehouse
from casemart.staging.conform import select_member_keys
from casemart.staging.rules import LoadRules
from casemart.storage.freshness import record_restatement
from casemart.storage.scratch import Scratch
from casemart.storage.store import Change

LOCATION_CHANGES_TABLE = "location_changes"


class DimensionUpdate:
    """Updates dimensions in one transaction: assigns keys to an extract's members, then writes the new ones."""

    def __init__(
        self,
        change: Change,
        rules: LoadRules = LoadRules(),
        dimensions: Sequence[Dimension] = DIMENSIONS,
        with_calendar: bool = True,
    ):
        self._change = change
        self._transfers = rules.all_transfers
        self._spark = change.store.spark
        self._dimensions = {dimension.table: dimension for dimension in dimensions}
        tables = (
            [*self._dimensions, CALENDAR_TABLE] if with_calendar else self._dimensions
        )
        self._stored = {table: change.stored(table) for table in tables}
        self.usage: dict[str, KeyUsage] = collect_key_usage(self._stored)

    def key_members(self, source_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return every dimension member in `source_df` with its existing or newly assigned surrogate key."""
        lookups = {}
        for table, dimension in self._dimensions.items():
            df = self._stored[table]
            lookups[dimension] = (
                None
                if df is None
                else prefilter_by_batch_keys(source_df, df, dimension.natural_key)
            )
        matched_df = scratch.materialize(match_members(source_df, lookups))
        return scratch.materialize(assign_surrogate_keys(matched_df, self.usage))

    def writes(self, members_df: DataFrame | None = None) -> list[Callable[[], None]]:
        """Return one independent task per table that writes its new members and any missing seed rows."""
        return [partial(self._extend, table, members_df) for table in self._stored]

    def log_changes(self, members_df: DataFrame) -> None:
        """Log locations that gain an additional SCD2 version to `location_changes`, with the base warehouse version."""
        existing_df, members_df = filter_multi_version_locations(
            self._stored[LOCATION.table], members_df
        )
        history_df = rebuild_affected_history(
            existing_df, build_new_member_rows(members_df, LOCATION), self._transfers
        )
        log_df = get_load_version_changes(history_df, members_df).withColumn(
            "after_version", lit(self._change.base.number)
        )
        self._change.append(LOCATION_CHANGES_TABLE, log_df)

    def _extend(self, table: str, members_df: DataFrame | None) -> None:
        existing_df = self._stored[table]
        output_dfs = self._missing_fixed_rows(table)
        write = self._change.append
        dimension = self._dimensions.get(table)
        new_rows_df = (
            build_new_member_rows(members_df, dimension)
            if dimension and members_df is not None
            else None
        )
        if new_rows_df is not None and (
            existing_df is None or not new_rows_df.isEmpty()
        ):
            if not dimension.versioned:
                output_dfs.append(new_rows_df)
            elif (
                existing_df is None
                or get_affected_rows(existing_df, new_rows_df).isEmpty()
            ):
                output_dfs.append(with_scd2_columns(new_rows_df, self._transfers))
            else:
                # Rewrite the dimension only when an existing version has to be expired.
                output_dfs.append(
                    merge_versions(existing_df, new_rows_df, self._transfers)
                )
                write = self._change.replace
        if output_dfs:
            write(table, union_all(output_dfs))

    def _missing_fixed_rows(self, table: str) -> list[DataFrame]:
        usage = self.usage[table]
        seed_dfs = [] if usage.has_default else [build_default_row(self._spark, table)]
        if table == CALENDAR_TABLE and not usage.has_members:
            seed_dfs.append(build_calendar(self._spark))
        return seed_dfs


def initialize(warehouse: Warehouse) -> None:
    """Create any missing tables, default rows and calendar, leaving existing data unchanged."""
    change = warehouse.begin()
    tasks = DimensionUpdate(change).writes()
    if FACT_TABLE not in change.base:
        tasks.append(
            partial(
                change.append,
                FACT_TABLE,
                create_local_dataframe(warehouse.spark, [], SCHEMAS[FACT_TABLE]),
            )
        )
    run_concurrently(warehouse.spark, *tasks)
    if not change.is_empty:
        change.commit("initialize")


def update_dimensions(
    warehouse: Warehouse,
    extract: DataFrame,
    regions: DataFrame | None = None,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Insert an extract's new members into the dimensions without modifying the facts.

    Returns the members of the extract, each with its `member_key`, `n_rows` and `is_new`.
    """
    change = warehouse.begin()
    rules = rules.applied_in(change)
    update = DimensionUpdate(change, rules, dimensions, with_calendar=False)
    members_df = update.key_members(
        select_member_keys(extract, regions, dimensions, rules=rules),
        Scratch(warehouse.spark),
    )
    run_concurrently(warehouse.spark, *update.writes(members_df))
    if not change.is_empty:
        change.commit("update dimensions")
    return members_df


def repair_locations(warehouse: Warehouse) -> DataFrame:
    """Repair location histories with two current rows or inverted versions. Returns all rows with a `changed` flag."""
    change = warehouse.begin()
    existing_df = warehouse.read(LOCATION.table, change.base)
    rules = LoadRules().as_of(change.base)
    repaired_df = Scratch(warehouse.spark).materialize(
        repair_history(existing_df, rules.all_transfers)
    )
    change.replace(LOCATION.table, repaired_df.drop("changed"))
    change.commit("repair locations")
    return repaired_df


def extend_calendar(warehouse: Warehouse, end_date: date) -> None:
    """Extend the calendar to `end_date`. Facts that already reference the new dates then appear in reports by date."""
    change = warehouse.begin()
    existing_df = warehouse.read(CALENDAR_TABLE, change.base)
    new_dates_df = build_calendar(warehouse.spark, end=end_date).join(
        existing_df, CALENDAR_KEY, "left_anti"
    )
    if not new_dates_df.isEmpty():
        change.append(CALENDAR_TABLE, new_dates_df)
        record_restatement(change)
        change.commit("extend calendar")


def backfill_orphans(warehouse: Warehouse) -> dict[str, int]:
    """Insert an inferred member for each orphaned foreign key, and return the number inserted per table.

    Reports then count the affected facts under unknown values instead of dropping them. The fact table is scanned
    once and is not modified.
    """
    change = warehouse.begin()
    star = warehouse.star(change.base)
    dim_keys_df = union_all(
        star.table(d.table).select(lit(d.table), d.key).toDF(*MEMBER_KEY_COLUMNS)
        for d in DIMENSIONS
    )
    with Scratch(warehouse.spark) as scratch:
        orphans_df = scratch.materialize(
            count_facts_per_key(star.facts).join(
                dim_keys_df, list(MEMBER_KEY_COLUMNS), "left_anti"
            )
        )
        inferred_counts = dict(orphans_df.groupBy("dimension").count().collect())

        def backfill(dimension: Dimension) -> None:
            orphan_keys_df = orphans_df.filter(
                col("dimension") == dimension.table
            ).select("member_key")
            change.append(
                dimension.table, build_inferred_rows(orphan_keys_df, dimension)
            )

        run_concurrently(
            warehouse.spark,
            *(partial(backfill, d) for d in DIMENSIONS if d.table in inferred_counts)
        )
    if inferred_counts:
        record_restatement(change)
        change.commit("backfill orphans", notes={"inferred": inferred_counts})
    return inferred_counts
