"""Reconcile the contents of landed response payloads and identify superseded ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    octet_length,
    when,
    zeroifnull,
)

from gaugeflow import scratch
from gaugeflow.defaults import REQUEST_LIMIT
from gaugeflow.functions import documents
from gaugeflow.functions.instants import parse_instant
from gaugeflow.functions.text import station_key
from gaugeflow.operators.readings import parse_typed_items
from gaugeflow.operators.skew import split_hot_keys_join


def reconcile_payloads(
    payloads: DataFrame, key_col: str = "payload_id", limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Count each payload's bytes, items and valid items, since a successful run can hide bad data.

    ``state`` is broken (malformed or missing the items array), empty, at_limit (the service
    probably truncated the response) or ok. Each body is parsed once and nothing is shuffled.
    """

    def is_valid(item: Column) -> Column:
        has_station = station_key(item["measure"]["@id"]).isNotNull()
        return has_station & parse_instant(item["dateTime"]).isNotNull()

    parsed = payloads.select(
        key_col,
        "ingest_date",
        octet_length("body").cast("bigint").alias("body_bytes"),
        documents.parse_reading_items("body").alias("items"),
    )
    item_count = array_size("items")
    valid_count = array_size(F.filter("items", is_valid))
    state = (
        when(item_count.isNull(), "broken")
        .when(item_count == 0, "empty")
        .when(item_count >= limit, "at_limit")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {
            "item_count": zeroifnull(item_count).cast("bigint"),
            "valid_count": zeroifnull(valid_count).cast("bigint"),
            "state": state,
        }
    ).drop("items")


def find_superseded(payloads: DataFrame, key_col: str = "payload_id") -> DataFrame:
    """Count the readings in each payload that were not redelivered on a later ingest date.

    A payload is ``expendable`` if it has readings and all are superseded. Nothing is deleted here.
    """
    reading_keys = ["measure_id", "date_time"]
    payload_readings = scratch.snapshot(
        parse_typed_items(payloads.select(key_col, "ingest_date", "body"))
        .select(key_col, "ingest_date", *reading_keys)
        .dropna(subset=reading_keys)
        .distinct()
    )
    latest_ingest_dates = payload_readings.groupBy(*reading_keys).agg(
        F.max("ingest_date").alias("last_sent")
    )
    counts = (
        split_hot_keys_join(
            payload_readings, latest_ingest_dates, reading_keys, spread_by=[key_col]
        )
        .groupBy(key_col)
        .agg(
            count("*").alias("key_count"),
            count_if(col("ingest_date") == col("last_sent")).alias("live_count"),
        )
    )
    return (
        payloads.select(key_col, "ingest_date")
        .join(counts, key_col, "left")
        .fillna(0, ["key_count", "live_count"])
        .withColumn("expendable", (col("key_count") > 0) & (col("live_count") == 0))
    )
