"""Warehouse jobs that run on a data directory. Each writes to its own warehouse and returns the stored result."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, coalesce, col, isnull, lit, when

from casemart.dataset import Dataset
from casemart.dimensions.calendar import build_calendar
from casemart.dimensions.defaults import build_default_row
from casemart.dimensions.members import MEMBER_KEY_COLUMNS, count_facts_per_key
from casemart.dimensions.star import Star
from casemart.functions.dates import DateLayout
from casemart.functions.text import cleaned_value_in
from casemart.model import (
    CALENDAR_END,
    CALENDAR_KEY,
    CALENDAR_TABLE,
    CLASSIFICATION,
    CLINICAL,
    DATE_ROLES,
    DIED_OF_DISEASE,
    DIMENSIONS,
    EXAM,
    FACT_KEY,
    FACT_TABLE,
    LOCATION,
    MISSING,
    SOURCE_ORDER,
    PATIENT,
    RECOVERED,
    REGION,
    SCHEMAS,
    UNKNOWN,
    Dimension,
    RegionTransfer,
)
from casemart.operators.concurrency import run_concurrently
from casemart.operators.marks import add_membership_flags
from casemart.operators.numbering import add_dense_ids
from casemart.operators.reshape import sum_by, union_all
from casemart.operators.sizing import repartition_by_row_count
from casemart.plans.corrections import CORRECTIONS_TABLE, merge_corrections
from casemart.plans.derived import refresh_derived, find_stale_tables
from casemart.plans.export import export_flat, with_natural_keys
from casemart.plans.load import append, refresh
from casemart.plans.summary import SUMMARY_TABLE, build_summary, merge_batch
from casemart.plans.upkeep import (
    LOCATION_CHANGES_TABLE,
    backfill_orphans,
    extend_calendar,
    initialize,
    repair_locations,
    update_dimensions,
)
from casemart.plans.warehouse import Warehouse
from casemart.quality.keys import count_calendar_usage, build_table_inventory
from casemart.reports.mart import MART_TABLE, build_mart
from casemart.staging.rules import LoadRules
from casemart.storage.freshness import read_derived_table
from casemart.storage.scratch import Scratch
from casemart.storage.store import Batch

CASES_BY_PLACE_AND_OUTCOME = """
    SELECT coalesce(sum(facts), 0) AS facts, coalesce(sum(confirmed), 0) AS confirmed
    FROM (
        SELECT fk_localidade, fk_classificacao_evolucao, count(*) AS facts, sum(qtd_confirmados) AS confirmed
        FROM fato_notificacoes GROUP BY ALL
    )
    JOIN dim_classificacao_evolucao ON fk_classificacao_evolucao = sk_classificacao_evolucao
    JOIN dim_localidade ON fk_localidade = sk_localidade
    WHERE municipio = ? AND evolucao = ?
"""

DAY_FIRST_LAYOUTS = (
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyy-M-dTH:m:s",
    "yyyy/M/d",
    "d/M/yyyy",
    "d.M.yyyy",
)
LINHARES_TO_CENTRAL = RegionTransfer("LINHARES", date(2022, 7, 1), "CENTRAL")

_EXTRACT_BATCH = Batch("notifications")
_LATER_BATCH = Batch("later entries")


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into an empty warehouse as an audited star schema, and return the facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    refresh(warehouse, dataset.extract(), dataset.regions())
    return warehouse.read(FACT_TABLE)


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the existing warehouse from the extract, replacing the facts and preserving dimension keys."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    refresh(warehouse, dataset.extract(), dataset.regions())
    return warehouse.read(FACT_TABLE)


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract to the existing warehouse as one batch, submitted twice to exercise idempotency."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    for _ in range(2):
        append(warehouse, dataset.extract(), _EXTRACT_BATCH, dataset.regions())
    return warehouse.read(FACT_TABLE)


def warehouse_initialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty warehouse and the existing one, twice each, and list their tables."""

    def initialize_and_list_tables(start_state: str, warehouse: Warehouse) -> DataFrame:
        for _ in range(2):
            initialize(warehouse)
        inventory_df = build_table_inventory(warehouse.star(), SCHEMAS)
        return inventory_df.select(lit(start_state).alias("start_state"), "*")

    dataset = Dataset(spark, data_dir)
    states = {"empty": dataset.empty_warehouse(), "stored": dataset.warehouse()}
    return union_all(
        run_concurrently(
            spark,
            *(partial(initialize_and_list_tables, *item) for item in states.items())
        )
    )


def warehouse_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one parameterized query four times. The last two calls show it is case-sensitive and injection-safe."""
    warehouse = Dataset(spark, data_dir).warehouse(
        [FACT_TABLE, LOCATION.table, CLASSIFICATION.table]
    )
    calls = [
        ("SERRA", RECOVERED),
        ("ANCHIETA", DIED_OF_DISEASE),
        ("serra", RECOVERED),
        ("SERRA' OR '1'='1", RECOVERED),
    ]
    return union_all(
        warehouse.sql(CASES_BY_PLACE_AND_OUTCOME, params).select(
            lit(call_no).alias("call_no"), "*"
        )
        for call_no, params in enumerate(calls, start=1)
    )


def calendar_with_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar dimension and count the facts that reference each date in each of its five roles."""
    dataset = Dataset(spark, data_dir)
    calendar_df = build_calendar(spark).unionByName(
        build_default_row(spark, CALENDAR_TABLE)
    )
    return count_calendar_usage(
        dataset.empty_warehouse().save(CALENDAR_TABLE, calendar_df),
        dataset.stored(FACT_TABLE),
    )


def plain_dimensions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the extract's new patient, exam and classification members, and return all members."""
    dimensions = (PATIENT, EXAM, CLASSIFICATION)
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(dimension.table for dimension in dimensions)
    before = warehouse.star()
    update_dimensions(warehouse, dataset.extract(), dimensions=dimensions)
    return _members(before, warehouse.star(), dimensions, added="is_new")


def clinical_junk_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new clinical flag combinations to the junk dimension, and count the extract's rows per combination."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse([CLINICAL.table])
    members_df = update_dimensions(warehouse, dataset.extract(), dimensions=[CLINICAL])
    counts_df = members_df.select(
        col("natural_key").alias(CLINICAL.natural_key), "n_rows"
    )
    joined_df = warehouse.read(CLINICAL.table).join(
        counts_df, CLINICAL.natural_key, "left"
    )
    return joined_df.select(*SCHEMAS[CLINICAL.table].names, "n_rows").fillna(
        0, "n_rows"
    )


def location_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 location dimension from scratch, with one version per location and health region."""
    dataset = Dataset(spark, data_dir)
    return _load_locations(dataset, dataset.empty_warehouse())


def location_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into the existing location dimension, expiring and inserting versions in one commit."""
    dataset = Dataset(spark, data_dir)
    return _load_locations(dataset, dataset.warehouse([LOCATION.table]))


def location_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the existing location histories without changing any keys, and flag the changed rows."""
    return _cast_validity_to_string(
        repair_locations(Dataset(spark, data_dir).warehouse([LOCATION.table]))
    )


def monthly_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the existing facts by municipality and month, then upsert the extract twice (the rerun is a no-op)."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_warehouse()
    build_summary(store, dataset.star())
    merge_batch(store, dataset.extract(), _EXTRACT_BATCH)
    return merge_batch(store, dataset.extract(), _EXTRACT_BATCH)


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the existing star schema into one wide analysis table, preserving every fact."""
    dataset = Dataset(spark, data_dir)
    return export_flat(dataset.empty_warehouse(), dataset.star())


def region_transfer_load(
    spark: SparkSession, data_dir: str, transfer: RegionTransfer = LINHARES_TO_CENTRAL
) -> DataFrame:
    """Refresh the existing warehouse with an additional region transfer, and return the location change log."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    refresh(
        warehouse,
        dataset.extract(),
        dataset.regions(),
        LoadRules(transfers=(transfer,)),
    )
    return warehouse.read(LOCATION_CHANGES_TABLE).drop("after_version")


def date_layout_load(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = DAY_FIRST_LAYOUTS
) -> DataFrame:
    """Load the extract and append the late-arriving records, parsing dates with the given layouts.

    Returns each fact's stored date keys and the number of its dates that were populated but unparsable.
    """
    dataset = Dataset(spark, data_dir)
    rules = LoadRules(tuple(map(DateLayout.of, layouts)))
    warehouse = dataset.empty_warehouse()
    first_load = refresh(warehouse, dataset.extract(), dataset.regions(), rules)
    second_load = append(
        warehouse, dataset.later_entries(), _LATER_BATCH, dataset.regions(), rules
    )

    def count_dates(df: DataFrame, id_offset: int) -> DataFrame:
        n_populated = sum(
            (~cleaned_value_in(role.column, UNKNOWN)).cast("int") for role in DATE_ROLES
        )
        numbered_df = add_dense_ids(
            df.select(SOURCE_ORDER, n_populated.alias("n_given")),
            SOURCE_ORDER,
            FACT_KEY,
        )
        return numbered_df.select(
            (col(FACT_KEY) + id_offset).alias(FACT_KEY), "n_given"
        )

    date_keys = [role.foreign_key for role in DATE_ROLES]
    n_facts = first_load.facts.rows + second_load.facts.rows
    facts_df = warehouse.read(FACT_TABLE).select(FACT_KEY, *date_keys)
    counts_df = count_dates(dataset.extract(), 0).unionByName(
        count_dates(dataset.later_entries(), first_load.facts.rows)
    )
    facts_df, counts_df = (
        repartition_by_row_count(df, n_facts, FACT_KEY) for df in (facts_df, counts_df)
    )
    n_unparsable = col("n_given") - sum(
        (col(key) != MISSING).cast("int") for key in date_keys
    )
    return facts_df.join(counts_df.hint("merge"), FACT_KEY).select(
        *facts_df.columns, n_unparsable.alias("unreadable_dates")
    )


def fact_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, then merge the late-arriving records twice (the rerun is a no-op).

    Returns every fact with its merge action.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    refresh(
        warehouse, dataset.extract(), dataset.regions(), LoadRules(keep_identities=True)
    )
    for _ in range(2):
        merge_corrections(
            warehouse, dataset.later_entries(), _LATER_BATCH, dataset.regions()
        )
    star = warehouse.star()
    log_df = warehouse.read(CORRECTIONS_TABLE)
    ids_by_action = {
        name: log_df.filter(col("action") == name).select(FACT_KEY)
        for name in ("updated", "inserted")
    }
    action = coalesce(
        *(when(col(name), name) for name in ids_by_action), lit("kept")
    ).alias("action")
    flagged_df = add_membership_flags(
        star.facts, FACT_KEY, Scratch(spark), **ids_by_action
    )
    return with_natural_keys(
        star, flagged_df.select(FACT_KEY, action, *star.facts.columns[1:])
    ).drop("versao")


def orphan_member_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add inferred members for orphaned foreign keys, and return every dimension row with its fact count."""
    warehouse = Dataset(spark, data_dir).warehouse()
    before = warehouse.star()
    backfill_orphans(warehouse)
    members_df = _members(before, warehouse.star(), DIMENSIONS, added="inferred")
    return members_df.join(
        count_facts_per_key(before.facts), list(MEMBER_KEY_COLUMNS), "left"
    ).fillna(0, "facts")


def calendar_extension(
    spark: SparkSession, data_dir: str, end_date: date = date(2031, 12, 31)
) -> DataFrame:
    """Extend the calendar, and return each new date with every fact date key that references it.

    An unreferenced date has one row, with an empty `fk_column` and fact ID -1.
    """
    warehouse = Dataset(spark, data_dir).warehouse([FACT_TABLE])
    initialize(warehouse)
    for _ in range(2):
        extend_calendar(warehouse, end_date)
    new_dates_df = warehouse.read(CALENDAR_TABLE).filter(col("data") > CALENDAR_END)
    date_keys = [role.foreign_key for role in DATE_ROLES]
    fact_dates_df = warehouse.read(FACT_TABLE).unpivot(
        FACT_KEY, date_keys, "fk_column", CALENDAR_KEY
    )
    # Safe to broadcast: the calendar has one row per day, regardless of the fact table's size.
    used_df = fact_dates_df.join(broadcast(new_dates_df), CALENDAR_KEY)
    unused_df = new_dates_df.join(
        used_df.groupBy(CALENDAR_KEY).count(), CALENDAR_KEY, "left"
    ).filter(isnull("count"))
    usage_df = used_df.unionByName(unused_df, allowMissingColumns=True).fillna(
        {"fk_column": "", FACT_KEY: MISSING}
    )
    return usage_df.select(
        CALENDAR_KEY, "fk_column", FACT_KEY, *new_dates_df.columns[1:]
    )


def derived_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart and the summary, append the extract and refresh them, comparing both with the facts each time."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    run_concurrently(
        spark, partial(build_mart, warehouse), partial(build_summary, warehouse)
    )
    comparisons = [_compare_stored_and_live_totals(warehouse, "built")]
    append(warehouse, dataset.extract(), _EXTRACT_BATCH, dataset.regions())
    comparisons.append(_compare_stored_and_live_totals(warehouse, "appended"))
    refresh_derived(warehouse)
    return union_all(
        [*comparisons, _compare_stored_and_live_totals(warehouse, "refreshed")]
    )


def _compare_stored_and_live_totals(warehouse: Warehouse, stage: str) -> DataFrame:
    """Return each municipality's mart and summary totals alongside totals recomputed from the facts."""
    stale_tables = find_stale_tables(warehouse)
    count_exprs = {"mart": lit(1), "summary": col("data").isNotNull()}
    mart_df, summary_df = (
        read_derived_table(warehouse, table, allow_stale=True)
        for table in (MART_TABLE, SUMMARY_TABLE)
    )
    mart_totals_df = mart_df.filter("panel = 'kpi' AND row_label = 'total'").select(
        lit("mart"), "municipio", "value"
    )
    stored_df = mart_totals_df.union(
        summary_df.select(lit("summary"), "municipio", "total")
    )
    keys = ["derived_table", "municipio"]
    stored_df = sum_by(
        stored_df.toDF(*keys, "total"), keys, {"stored_total": col("total")}
    )
    live_df = warehouse.star().totals(
        ["municipio"], count_exprs, using=["data"], keep_unmatched=True
    )
    live_df = live_df.unpivot(
        "municipio", list(count_exprs), "derived_table", "live_total"
    ).filter("live_total > 0")
    is_stale = when(
        col("derived_table") == "mart", MART_TABLE in stale_tables
    ).otherwise(SUMMARY_TABLE in stale_tables)
    joined_df = live_df.join(stored_df, keys, "left").fillna(0, "stored_total")
    return joined_df.select(
        lit(stage).alias("stage"),
        *keys,
        "stored_total",
        "live_total",
        is_stale.alias("stale")
    )


def _members(
    before: Star, after: Star, dimensions: Sequence[Dimension], added: str
) -> DataFrame:
    """Return all rows of `dimensions` in `after`. The column named by `added` flags those missing from `before`."""

    def union_members(star: Star) -> DataFrame:
        return union_all(
            star.table(dimension.table).select(
                lit(dimension.table).alias("dimension"),
                col(dimension.key).alias("member_key"),
                col(dimension.natural_key).alias("natural_key"),
                array(
                    *dimension.attributes, *[REGION, "estado"] * dimension.versioned
                ).alias("attributes"),
            )
            for dimension in dimensions
        )

    existing_df = union_members(before).select(
        *MEMBER_KEY_COLUMNS, lit(False).alias(added)
    )
    return (
        union_members(after)
        .join(existing_df.hint("merge"), list(MEMBER_KEY_COLUMNS), "left")
        .fillna(True, added)
    )


def _load_locations(dataset: Dataset, warehouse: Warehouse) -> DataFrame:
    update_dimensions(warehouse, dataset.extract(), dataset.regions(), [LOCATION])
    return _cast_validity_to_string(warehouse.read(LOCATION.table))


def _cast_validity_to_string(locations_df: DataFrame) -> DataFrame:
    """Cast validity dates to strings, since the 9999-12-31 end date is out of range for many client tools."""
    return locations_df.withColumns(
        {name: col(name).cast("string") for name in ("data_inicio", "data_fim")}
    )
