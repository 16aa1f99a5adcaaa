"""DuckDB SQL equivalents of the final tables produced by ``streams``."""

from gaugeflow.queries.common_sql import (
    BRONZE_ITEMS,
    CURRENT_LEVELS,
    HAS_KEY,
    LEVELS_AND_FLOWS,
    MEASURED_FLOWS,
    MEASURED_LEVELS,
    alerts,
    deduplicate,
    summarise_daily,
    with_session_numbers,
)

STREAM_BRONZE_TO_SILVER = f"""
SELECT station_id, measure_id, date_time, value, quality, ingest_date FROM {deduplicate(BRONZE_ITEMS)}
"""

STREAM_DAILY_SUMMARY = summarise_daily(CURRENT_LEVELS, imputed=False)

STREAM_FLATLINE_ALERTS = f"SELECT * FROM {alerts(CURRENT_LEVELS)}"

STREAM_REPORTING_SESSIONS = f"""
SELECT station_id, min(date_time) AS start_time, max(date_time) AS end_time,
       count(*) AS reading_count
FROM {with_session_numbers(CURRENT_LEVELS, 4500)} GROUP BY station_id, session
"""

STREAM_MEASURE_WATERMARKS = f"""
SELECT measure_id, count(*) AS row_count, count(*) FILTER (NOT {HAS_KEY}) AS invalid_count,
       max(date_time) FILTER {HAS_KEY} AS last_loaded,
       first(value ORDER BY date_time DESC, ingest_date DESC, value DESC NULLS LAST)
           FILTER {HAS_KEY} AS latest_value,
       max(ingest_date) AS last_ingest
FROM {LEVELS_AND_FLOWS} WHERE measure_id IS NOT NULL GROUP BY ALL
"""

STREAM_LEVEL_FLOW_PAIRS = f"""
SELECT station_id, date_time, l.value AS level_value, f.value AS flow_value,
       greatest(l.ingest_date, f.ingest_date) AS updated_on
FROM {MEASURED_LEVELS} l JOIN {MEASURED_FLOWS} f USING (station_id, date_time)
"""
