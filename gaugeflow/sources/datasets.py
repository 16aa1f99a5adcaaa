"""Input datasets stored in a single directory, each as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas

_RESPONSE_SCHEMA = "request_url string, http_status int, body string"

SCHEMAS = {
    "level_readings": schemas.DELIVERY,
    "flow_readings": schemas.DELIVERY,
    "archive_flows": schemas.READING,
    "gauge_stations": (
        "station_id string, station_name string, river_name string, catchment_km2 double,"
        " downstream_id string"
    ),
    "bronze_payloads": "payload_id bigint, ingest_date date, measure_notation string, body string",
    "ingest_measures": "measure_notation string, added_on date",
    "feed_responses": _RESPONSE_SCHEMA,
    "feed_pages": _RESPONSE_SCHEMA,
    "station_responses": _RESPONSE_SCHEMA,
    "load_watermark": "last_loaded string",
    "station_documents": "doc_id bigint, body string",
    "measure_responses": "measure_url string, http_status int, body string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
