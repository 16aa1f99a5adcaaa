"""DDL schemas for the tables that the jobs write."""

from collections.abc import Sequence

READING = "station_id string, measure_id string, date_time timestamp, value double, quality string"

# One row per delivery of a reading; the service can send the same reading more than once.
DELIVERY = f"{READING}, ingest_date date"

SILVER = f"{READING}, is_imputed boolean"

# The stored silver table also flags rows that were inserted to complete the time grid.
STORED_SILVER = f"{SILVER}, is_added boolean"

# A rejected item. Each quarantine table adds a column that identifies the source response.
REJECT = (
    "item_index int, ingest_date date, measure_id string, raw_time string, value double,"
    " reason string"
)

REPLAY_OUTCOME = (
    "source_file string, payload_id bigint, item_index int, station_id string,"
    " date_time timestamp, value double, outcome string"
)

# These schemas omit the series key columns; prepend them using ``with_series_columns``.
CURRENT_VALUE = "date_time timestamp, value double, ingest_date date"

ALERT = "window_end timestamp, stuck_value double"

RUN_MARK = (
    "date_time timestamp, value double, place_in_day int, place_in_run int, run_start timestamp,"
    " ends_day boolean, is_seam boolean"
)

SESSION = "start_time timestamp, end_time timestamp, reading_count bigint"

EPISODE = f"{SESSION}, stuck_value double"

LEVEL_FLOW_PAIR = (
    "date_time timestamp, level_value double, flow_value double, updated_on date"
)

DAILY_SUMMARY = (
    "date date, min_value double, max_value double, mean_value double, reading_count bigint,"
    " imputed_count bigint, completeness double"
)

# Daily summary of readings without gap filling.
MEASURED_DAILY_SUMMARY = (
    "date date, min_value double, max_value double, mean_value double, reading_count bigint,"
    " completeness double"
)

# Audit and control tables for the nightly load.
FETCH_LOG = (
    "ingest_date date, measure_notation string, page_offset bigint, request_url string,"
    " http_status int, error string, landed boolean, item_count bigint, at_limit boolean,"
    " body_sha256 string"
)

QUALITY_METRICS = (
    "ingest_date date, row_count bigint, missing_key bigint, null_value bigint,"
    " out_of_range bigint, unknown_quality bigint, future_time bigint, conflicting_keys bigint,"
    " blocked boolean"
)

RUN_AUDIT = (
    "ingest_date date, payloads bigint, readings bigint, valid bigint, quarantined bigint,"
    " deduped bigint, imputed bigint, silver_rows bigint, alerts bigint"
)

GATED_ATTEMPT = (
    "ingest_date date, attempt int, silver_rows bigint, alerts bigint, new_alerts bigint,"
    " failed boolean, last_loaded string"
)

MEASURE_WATERMARK = (
    "measure_id string, last_loaded timestamp, fetch_since date, seconds_behind bigint,"
    " outside_global_window boolean"
)

MEASURE_STATUS = (
    "measure_id string, row_count bigint, invalid_count bigint, last_loaded timestamp,"
    " latest_value double, last_ingest date"
)

# The water-quality star schema. Its station_id is a surrogate key, unrelated to gauge station IDs.
_STATION = (
    "station_name string, river_name string, date_opened timestamp, status string,"
    " station_url string"
)
_MEASURE = "parameter string, unit string, measure_notation string, measure_url string"
_MEASUREMENT = "measured_timestamp timestamp, measured_value double"

DIM_STATION = f"station_id bigint, {_STATION}"
DIM_MEASURE = f"parameter_id bigint, {_MEASURE}"
FACT = f"fact_id bigint, station_id bigint, parameter_id bigint, {_MEASUREMENT}, measured_quality int"
REJECTED_FACT = (
    f"doc_id bigint, measure_index int, item_index int, {_STATION}, {_MEASURE}, {_MEASUREMENT},"
    " measured_quality string, reason string"
)
STAR_FETCH = "request_url string, error string, measure_index int, outcome string, reading_count bigint"


def with_series_columns(series_keys: Sequence[str], schema: str) -> str:
    """Prepend the series keys to a DDL schema as string columns."""
    return ", ".join([*(f"{name} string" for name in series_keys), schema])
