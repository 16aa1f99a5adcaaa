"""Input loaders and store setup shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import scratch
from gaugeflow.operators.dedup import get_current_values
from gaugeflow.operators.revisions import union_kinds
from gaugeflow.sources.datasets import load
from gaugeflow.sources.store import Store


def current_levels(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the latest ingested level per station and timestamp, with any ``extra_columns``."""
    return get_current_values(load(spark, data_dir, "level_readings"), *extra_columns)


def current_flows(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Return the latest ingested flow per station and timestamp, with any ``extra_columns``."""
    return get_current_values(load(spark, data_dir, "flow_readings"), *extra_columns)


def all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw level and flow readings, labelling each row with its ``kind``."""
    return union_kinds(
        level=load(spark, data_dir, "level_readings"),
        flow=load(spark, data_dir, "flow_readings"),
    )


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in a new temporary directory."""
    return Store(spark, scratch.create_temp_dir(spark))


def create_landed_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with every recorded payload landed in bronze but not yet processed."""
    store = create_empty_store(spark)
    store.bronze.backfill(load(spark, data_dir, "bronze_payloads"))
    return store
