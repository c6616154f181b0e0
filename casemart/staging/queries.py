"""Standalone queries for each staging step, run against the extract in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from casemart.dataset import Dataset
from casemart.functions import cases
from casemart.functions.text import clean
from casemart.model import AGE, AGE_TEXT, FACT_KEY, SOURCE_ORDER
from casemart.operators.numbering import add_dense_ids
from casemart.operators.sizing import spread
from casemart.staging.conform import (
    clean_extract,
    date_key_columns,
    measure_columns,
    natural_key_columns,
)
from casemart.staging.regions import select_with_region


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned extract to a staging table and return that table."""
    dataset = Dataset(spark, data_dir)
    return dataset.empty_warehouse().save(
        "staged_notifications", clean_extract(dataset.extract())
    )


def assign_health_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's cleaned municipality and its health region as of the notification date."""
    dataset = Dataset(spark, data_dir)
    return select_with_region(
        dataset.extract(), dataset.regions(), clean("municipio").alias("municipio")
    )


def natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five natural keys that join each notification to its dimensions."""
    return spread(Dataset(spark, data_dir).extract(), SOURCE_ORDER).select(
        SOURCE_ORDER, *natural_key_columns()
    )


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's five calendar keys, with -1 for missing or unparsable dates."""
    return spread(Dataset(spark, data_dir).extract(), SOURCE_ORDER).select(
        SOURCE_ORDER, *date_key_columns()
    )


def age_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's age in whole years, or -1 if it is missing or unparsable."""
    return (
        Dataset(spark, data_dir)
        .extract()
        .select(SOURCE_ORDER, cases.age_in_years(AGE_TEXT).alias(AGE))
    )


def indicator_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's 0/1 indicator measures, which sum to the KPI counts."""
    return Dataset(spark, data_dir).extract().select(SOURCE_ORDER, *measure_columns())


def dense_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to all notifications in file order, starting at 1."""
    return add_dense_ids(
        Dataset(spark, data_dir).extract().select(SOURCE_ORDER), SOURCE_ORDER, FACT_KEY
    )
