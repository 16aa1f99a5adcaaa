"""DuckDB SQL equivalents of the ``cleaning`` queries."""

from gaugeflow.queries.common_sql import (
    CURRENT_LEVELS,
    LEVELS,
    deduplicate,
    interpolate_gaps,
    with_neighbours,
)

DEDUP_NON_NULL = f"SELECT * EXCLUDE (ingest_date) FROM {deduplicate(LEVELS, first='')}"

DEDUP_LATEST_INGEST = f"SELECT * FROM {CURRENT_LEVELS}"

NEAREST_OBSERVATIONS = f"""
SELECT station_id, date_time, value, prev_time, prev_value, next_time, next_value
FROM {with_neighbours(CURRENT_LEVELS)}
"""

INTERPOLATE_GAPS = (
    f"SELECT * EXCLUDE (ingest_date) FROM {interpolate_gaps(CURRENT_LEVELS)}"
)

TRUSTED_READINGS = f"""
SELECT * EXCLUDE (is_imputed) FROM ({INTERPOLATE_GAPS}) WHERE quality = 'Good' AND NOT is_imputed
"""

EXPECTED_GRID = f"""
WITH levels AS {CURRENT_LEVELS},
spans AS (
    SELECT station_id, ceil(epoch(min(date_time)) / 900)::BIGINT AS first_slot,
           floor(epoch(max(date_time)) / 900)::BIGINT AS last_slot
    FROM levels GROUP BY ALL),
slots AS (
    SELECT station_id,
           make_timestamp(unnest(generate_series(first_slot, last_slot)) * 900000000) AS date_time
    FROM spans),
grid AS (
    SELECT station_id, date_time, value, ingest_date IS NULL AS is_added
    FROM levels FULL JOIN slots USING (station_id, date_time))
SELECT * FROM {interpolate_gaps("grid")}
"""

GAP_REPORT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date_time) AS place
    FROM {CURRENT_LEVELS}),
steps AS (
    SELECT station_id, lag(date_time) OVER w AS gap_start, date_time AS gap_end,
           (epoch(date_time) - epoch(lag(date_time) OVER w))::BIGINT AS gap_seconds,
           place - lag(place) OVER w - 1 AS null_rows
    FROM numbered WHERE value IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY date_time))
SELECT *, gap_seconds <= 4500 AS fillable FROM steps WHERE gap_seconds >= 1800
"""

ORDERED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY date_time, station_id) AS row_no,
       station_id, date_time, value, quality
FROM {CURRENT_LEVELS}
"""

PREVIEW = f"SELECT * EXCLUDE (row_no) FROM ({ORDERED_EXPORT}) WHERE row_no <= 100"
