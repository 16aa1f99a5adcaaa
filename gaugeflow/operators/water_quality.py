"""Flatten water-quality station documents and readings responses into one denormalised table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    get,
    isnull,
    lit,
    lower,
    mean,
    posexplode,
    row_number,
    trunc,
    when,
)

from gaugeflow import scratch
from gaugeflow.defaults import WATER_QUALITY_PARAMETERS
from gaugeflow.functions import documents
from gaugeflow.functions.instants import parse_instant, utc_date
from gaugeflow.functions.text import clean_text, parse_number
from gaugeflow.operators.readings import flatten_items
from gaugeflow.operators.skew import split_hot_keys_join

STATION_FIELDS = ("station_name", "river_name", "date_opened", "status", "station_url")
MEASURE_FIELDS = ("parameter", "unit", "measure_notation", "measure_url")
READING_FIELDS = ("measured_timestamp", "measured_value", "measured_quality")

# Identifies a listing: the source document and the measure's index in the station's measures.
LISTING_KEY = ("doc_id", "measure_index")

# Each listing fans out to one row per reading, so keep the salt buckets of hot measures small.
LISTINGS_PER_SALT_BUCKET = 1_000

_HTTP_OK = 200


def discover_measures(
    station_documents: DataFrame,
    parameters: str | Sequence[str] = WATER_QUALITY_PARAMETERS,
) -> DataFrame:
    """Extract the requested measures and raw station fields from each document's first station.

    ``parameters`` is a list or a comma-separated string. Names must match exactly, so ``OXYGEN``
    does not select ``DISSOLVED OXYGEN``. An empty list selects nothing.
    """
    if isinstance(parameters, str):
        parameters = list(filter(None, map(str.strip, parameters.split(","))))
    station = col("station")
    measure = col("measure")

    def fill_null(column: Column, default: str = "") -> Column:
        return coalesce(column, lit(default))

    first_station = get(documents.extract_raw_items("body"), 0)
    measures = documents.parse_json_elements(
        station["measures"], documents.MEASURE_ITEM_SCHEMA
    )
    status = documents.decode(get(station["status"], 0), documents.STATUS_ITEM_SCHEMA)
    station_fields = {
        "label": station["label"],
        "river_name": station["riverName"],
        "date_open": station["dateOpened"],
        "status": fill_null(status["label"]),
        "station_url": fill_null(station["@id"]),
    }
    return (
        station_documents.withColumn(
            "station", documents.decode(first_station, documents.STATION_ITEM_SCHEMA)
        )
        .withColumns(station_fields)
        .select(
            "doc_id",
            *station_fields,
            posexplode(measures).alias("measure_index", "measure"),
        )
        .filter(measure["parameter"].isin(list(parameters)))
        .select(
            *LISTING_KEY,
            measure["parameter"].alias("parameter"),
            fill_null(measure["notation"]).alias("measure_notation"),
            fill_null(measure["unitName"], "unknown").alias("unit"),
            fill_null(measure["period"], "unknown").alias("period"),
            fill_null(measure["@id"]).alias("measure_url"),
            *station_fields,
        )
    )


def clean_measures(measures: DataFrame) -> DataFrame:
    """Clean the discovered measures that have a URL, once per measure rather than per reading.

    ``response_url`` preserves the raw URL because it is the join key for the responses.
    """
    return measures.filter(col("measure_url") != "").select(
        *LISTING_KEY,
        col("measure_url").alias("response_url"),
        clean_text("label").alias("station_name"),
        clean_text("river_name").alias("river_name"),
        parse_instant(col("date_open")).alias("date_opened"),
        lower(clean_text("status")).alias("status"),
        clean_text("station_url").alias("station_url"),
        clean_text("parameter").alias("parameter"),
        clean_text("unit").alias("unit"),
        "measure_notation",
        clean_text("measure_url").alias("measure_url"),
    )


def response_readings(responses: DataFrame) -> DataFrame:
    """Parse successful responses into a typed row per item. Invalid times and values are null."""
    successful_responses = responses.filter(col("http_status") == _HTTP_OK).select(
        "measure_url", "body"
    )
    return flatten_items(successful_responses).select(
        "measure_url",
        "item_index",
        parse_instant(col("date_time")).alias("measured_timestamp"),
        parse_number(col("value")).alias("measured_value"),
        coalesce("quality", lit("Unknown")).alias("quality"),
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Normalise ``response_readings`` quality flags and match the ``clean_measures`` join key."""
    return readings.select(
        col("measure_url").alias("response_url"),
        "item_index",
        "measured_timestamp",
        "measured_value",
        lower(clean_text("quality")).alias("measured_quality"),
    )


def measure_outcomes(measures: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each discovered measure as usable, no_url, fetch_failed or no_readings."""
    item_counts = responses.filter(col("http_status") == _HTTP_OK).select(
        "measure_url", documents.item_count("body").alias("items")
    )
    outcome = (
        when(col("measure_url") == "", "no_url")
        .when(isnull("items"), "fetch_failed")
        .when(col("items") == 0, "no_readings")
        .otherwise("usable")
    )
    listings = scratch.snapshot(measures.select(*LISTING_KEY, "measure_url"))
    return split_hot_keys_join(
        listings, item_counts, ["measure_url"], "left", spread_by=LISTING_KEY
    ).select(
        *LISTING_KEY,
        outcome.alias("outcome"),
        when(outcome == "usable", col("items")).otherwise(0).alias("reading_count"),
    )


def latest_readings(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` readings per measure. Spark applies the limit pre-shuffle."""
    recency_window = Window.partitionBy("measure_url").orderBy(
        desc_nulls_last("measured_timestamp"), "item_index"
    )
    return (
        readings.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= limit)
        .select(
            "measure_url", "recency", "measured_timestamp", "measured_value", "quality"
        )
    )


def enrich(measures: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each discovered measure to its readings, with cleaned station and measure fields."""
    joined = split_hot_keys_join(
        scratch.snapshot(clean_measures(measures)),
        clean_readings(readings),
        ["response_url"],
        spread_by=LISTING_KEY,
        rows_per_share=LISTINGS_PER_SALT_BUCKET,
    )
    return joined.select(*STATION_FIELDS, *MEASURE_FIELDS, *READING_FIELDS)


def monthly_rollup(enriched_readings: DataFrame) -> DataFrame:
    """Aggregate by parameter, unit, river and month, with subtotals over months and rivers.

    Parameter and unit are never rolled up because values are not comparable across them.
    """
    group_cols = ["parameter", "unit", "river_name", "month_start"]
    return (
        enriched_readings.dropna(subset=["measured_timestamp", "measured_value"])
        .withColumn("month_start", trunc(utc_date("measured_timestamp"), "month"))
        .groupingSets([group_cols, group_cols[:3], group_cols[:2]], *group_cols)
        .agg(
            count("*").alias("reading_count"),
            F.min("measured_value").alias("min_value"),
            F.max("measured_value").alias("max_value"),
            mean("measured_value").alias("mean_value"),
        )
    )
