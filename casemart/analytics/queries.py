"""Built-in analytics queries that run on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.analytics import sketches
from casemart.analytics.linkage import link_cases
from casemart.analytics.nowcast import nowcast
from casemart.analytics.patterns import find_frequent_patterns, cluster_symptoms
from casemart.analytics.risk import RiskModel, build_case_features
from casemart.analytics.spelling import spelling_groups
from casemart.dataset import Dataset
from casemart.storage.scratch import materialize


def approx_dimension_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each dimension from the extract, without building the dimensions."""
    dataset = Dataset(spark, folder)
    return sketches.estimate_dimension_sizes(dataset.extract(), dataset.regions())


def approx_dominant_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters among the extract's locations and profiles, such as a form's default value."""
    return sketches.find_heavy_hitters(Dataset(spark, folder).extract())


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the age quartiles of each outcome in each health region."""
    return sketches.estimate_age_quartiles(Dataset(spark, folder).star())


def approx_places_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct locations with confirmed cases per month, year and overall, from stored monthly sketches."""
    dataset = Dataset(spark, folder)
    return sketches.estimate_distinct_locations(
        sketches.write_location_sketches(dataset.empty_warehouse(), dataset.star())
    )


def neighbourhood_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spelling variants of each neighbourhood name."""
    return spelling_groups(Dataset(spark, folder).extract())


def probable_same_case_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Link duplicate and near-duplicate notifications that probably describe the same case."""
    return link_cases(Dataset(spark, folder).extract())


def frequent_clinical_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent combinations of symptoms and comorbidities among confirmed cases, with their fatality rates."""
    return find_frequent_patterns(Dataset(spark, folder).extract())


def symptom_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the symptom patterns of confirmed cases into five profiles."""
    return cluster_symptoms(Dataset(spark, folder).extract())


def death_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the mortality risk model on resolved training-period cases, save it, and score every confirmed case."""
    dataset = Dataset(spark, folder)
    features = materialize(build_case_features(dataset.extract()))
    model = RiskModel.fit(features)
    model.save(dataset.empty_warehouse())
    return model.score(features)


def late_report_nowcast(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 1, 31)
) -> DataFrame:
    """Return estimated and actual final notification counts for the four weeks up to `cutoff`."""
    return nowcast(Dataset(spark, folder).extract(), cutoff)
