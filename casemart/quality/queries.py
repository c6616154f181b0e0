"""Audits and data quality checks for the extract and the stored warehouse in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemart.dataset import STORED_TABLES, Dataset
from casemart.model import AGE_TEXT, FACT_TABLE, LOCATION, NOTIFIED, PRIMARY_KEYS
from casemart.operators.reshape import union_all
from casemart.plans.load import refresh
from casemart.quality import profile
from casemart.quality.keys import check_foreign_keys, check_unique_key, member_usage
from casemart.quality.locations import facts_outside_validity, find_history_violations
from casemart.quality.parity import compare_kpis, build_location_star
from casemart.quality.totals import (
    DEFAULT_BATCH_SIZE,
    ControlTotals,
    Reconciliation,
    compute_batch_totals,
)

_NOTIFICATION_IDENTITY = (NOTIFIED.column, AGE_TEXT, "municipio", "bairro", "sexo")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the extract's control totals against a freshly `loaded` fact table and the `stored` one."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.empty_warehouse()
    loaded_audit = refresh(warehouse, dataset.extract(), dataset.regions())
    stored_audit = Reconciliation(
        loaded_audit.source, ControlTotals.of_facts(dataset.stored(FACT_TABLE))
    )
    audits = {"loaded": loaded_audit, "stored": stored_audit}
    audit_dfs = (
        audit.to_table(spark).select(lit(target).alias("target"), "*")
        for target, audit in audits.items()
    )
    return warehouse.save("load_audit", union_all(audit_dfs).hint("rebalance"))


def batch_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the extract's per-batch and running control totals, at the default batch size and at 1,000 rows."""
    return compute_batch_totals(
        Dataset(spark, folder).extract(), [DEFAULT_BATCH_SIZE, 1000]
    )


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the stored tables' primary keys and two candidate keys are non-null and unique."""
    dataset = Dataset(spark, folder)
    checks = {
        name: (dataset.stored(table), [PRIMARY_KEYS[table]])
        for table, name in STORED_TABLES.items()
    }
    checks["location_version"] = (
        dataset.stored(LOCATION.table),
        [LOCATION.natural_key, "versao"],
    )
    checks["notification_identity"] = (dataset.extract(), _NOTIFICATION_IDENTITY)
    return union_all(
        check_unique_key(df, key).select(lit(name).alias("check_name"), "*")
        for name, (df, key) in checks.items()
    )


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan facts, which match no dimension row and are silently dropped from reports."""
    return check_foreign_keys(Dataset(spark, folder).star())


def dimension_member_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts referencing each dimension member, exposing unused members from earlier refreshes."""
    return member_usage(Dataset(spark, folder).star())


def location_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find SCD Type 2 violations in the stored location dimension."""
    return find_history_violations(Dataset(spark, folder).stored(LOCATION.table))


def location_as_of_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts whose location version was not valid on the notification date, with the correct as-of version."""
    return facts_outside_validity(Dataset(spark, folder).star())


def repeated_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate records in the extract, which inflate the warehouse's counts."""
    return profile.repeated_records(Dataset(spark, folder).extract())


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column: missing values, the effect of cleaning, and distinct values."""
    return profile.profile_columns(Dataset(spark, folder).extract())


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values of every categorical column, ranked by descending frequency."""
    return profile.frequencies(Dataset(spark, folder).extract())


def accent_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find categorical values, including municipalities, that reports count separately only because of accents."""
    return profile.values_differing_in_accents(Dataset(spark, folder).extract())


def age_band_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find notifications whose age is outside the age band that reports group them by."""
    return profile.ages_outside_band(Dataset(spark, folder).extract())


def record_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find notifications whose dates are unparseable, out of range, out of order or inconsistent with the outcome."""
    return profile.broken_date_rules(Dataset(spark, folder).extract())


def raw_star_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a migration by comparing KPIs between the raw extract and the star schema built from it."""
    dataset = Dataset(spark, folder)
    return compare_kpis(
        dataset.extract(), build_location_star(dataset.extract(), dataset.regions())
    )
