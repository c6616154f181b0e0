"""Data quality checks for the delivered files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from casemart.dataset import Dataset
from casemart.plans.load import QUARANTINE_TABLE


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered file's header against the required columns before loading."""
    return Dataset(spark, folder).deliveries().check_headers()


def csv_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return lines that do not match their header. Raw bytes are saved but not returned."""
    dataset = Dataset(spark, folder)
    return (
        dataset.empty_warehouse()
        .save(QUARANTINE_TABLE, dataset.deliveries().faulty_lines())
        .drop("line_bytes")
    )


def csv_declared_row_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the record count declared by each sender with the actual count in its file."""
    dataset = Dataset(spark, folder)
    return dataset.deliveries().check_declared_rows(dataset.delivery_manifest())
