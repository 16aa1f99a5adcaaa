"""Queries that parse, validate and profile the API responses landed in bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import schemas, scratch
from gaugeflow.functions import documents
from gaugeflow.functions.text import body_digest
from gaugeflow.operators import payloads
from gaugeflow.operators.readings import split_valid, parse_typed_items
from gaugeflow.operators.summaries import daily_profile
from gaugeflow.queries.inputs import create_landed_store
from gaugeflow.sources.datasets import load
from gaugeflow.sources.tables import PartitionedTable, partition_by_column


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payload items into typed readings, keeping payload ID and item index for lineage."""
    return _load_typed_items(spark, data_dir).select(
        "payload_id",
        "item_index",
        "ingest_date",
        "station_id",
        "measure_id",
        "date_time",
        "value",
        "quality",
    )


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed readings that have a station and a timestamp, and so are not quarantined."""
    valid, _ = split_valid(typed_readings(spark, data_dir))
    return valid


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine items that lack a station or a valid timestamp, each with its rejection reason.

    The quarantine table is partitioned by ingest date.
    """
    quarantine = PartitionedTable(
        spark,
        f"{scratch.create_temp_dir(spark)}/quarantine",
        f"payload_id bigint, {schemas.REJECT}",
        partition_by_column("ingest_date", "date"),
    )
    _, rejects = split_valid(_load_typed_items(spark, data_dir))
    partitions = quarantine.partitions_of(load(spark, data_dir, "bronze_payloads"))
    quarantine.replace_partitions(rejects, partitions)
    return quarantine.read()


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per reading date across all bronze files, before any cleaning."""
    batches = create_landed_store(spark, data_dir).bronze.read_by_night()
    with scratch.staged_parts(
        daily_profile(parse_typed_items(batch)) for batch in batches
    ) as profiles:
        return scratch.snapshot(
            profiles.groupBy("d").agg(F.sum("row_count").alias("row_count"))
        )


def run_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan only the latest bronze partition and return each file's digest and item count."""
    bronze = create_landed_store(spark, data_dir).bronze
    return bronze.read(bronze.newest_date()).select(
        "ingest_date",
        body_digest("body").alias("body_sha256"),
        documents.item_count("body").alias("item_count"),
    )


def payload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payload sizes and item counts to flag malformed, empty or truncated responses."""
    return payloads.reconcile_payloads(load(spark, data_dir, "bronze_payloads"))


def superseded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payloads whose readings were all redelivered in later batches."""
    return payloads.find_superseded(load(spark, data_dir, "bronze_payloads"))


def _load_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_typed_items(
        load(spark, data_dir, "bronze_payloads").drop("measure_notation")
    )
