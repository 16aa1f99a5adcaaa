"""Queries on publication lag and the service's later revisions to readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import revisions
from gaugeflow.queries.inputs import all_deliveries
from gaugeflow.sources.datasets import load


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each level reading, with its effective date range."""
    return revisions.build_revision_history(load(spark, data_dir, "level_readings"))


def quality_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise changes in quality flag and value between the first and last delivery."""
    return revisions.quality_transitions(load(spark, data_dir, "level_readings"))


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised and unchanged readings in each nightly batch."""
    return revisions.count_merge_changes(load(spark, data_dir, "level_readings"))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily aggregates that the latest batch changed."""
    levels = load(spark, data_dir, "level_readings")
    return revisions.find_restatements(levels, revisions.get_latest_ingest_date(levels))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publication lag of levels and flows, in days."""
    return revisions.publication_lag(all_deliveries(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving and revised readings that each lookback length would have missed."""
    return revisions.lookback_coverage(all_deliveries(spark, data_dir))
