"""DuckDB SQL equivalents of the ``alerts`` queries."""

from gaugeflow.queries.common_sql import (
    CURRENT_LEVELS,
    HAS_KEY,
    LEVELS,
    MEASURED_LEVELS,
    alerts,
    deduplicate,
)

_ALERTS = alerts(CURRENT_LEVELS)

FLATLINE_ALERTS = f"SELECT * FROM {_ALERTS}"

ALERT_GROUPS = f"""
SELECT station_id, stuck_value, min(window_end) AS first_alert, max(window_end) AS last_alert,
       count(*) AS alert_rows
FROM {_ALERTS} GROUP BY ALL
"""

FIRST_ALERT = f"{FLATLINE_ALERTS} ORDER BY window_end, station_id LIMIT 1"

ALERT_CONTEXT = f"""
SELECT station_id, date_time, value, alert_time
FROM {CURRENT_LEVELS} JOIN (SELECT min(window_end) AS alert_time FROM {_ALERTS})
    ON date_time BETWEEN alert_time - INTERVAL 7 HOUR AND alert_time
"""

FLATLINE_EPISODES = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date_time)
              - row_number() OVER (PARTITION BY station_id, value ORDER BY date_time) AS run
    FROM {MEASURED_LEVELS})
SELECT station_id, min(date_time) AS start_time, max(date_time) AS end_time,
       list(date_time ORDER BY date_time)[24] AS first_alert, value AS stuck_value,
       count(*) AS reading_count
FROM runs GROUP BY station_id, value, run HAVING count(*) >= 24
"""

FLATLINE_NEIGHBOUR_CHECK = f"""
WITH episodes AS ({FLATLINE_EPISODES}),
adjacent AS (
    SELECT station_id, downstream_id AS neighbour_id FROM gauge_stations
    UNION SELECT downstream_id, station_id FROM gauge_stations),
ranges AS (
    SELECT e.station_id, e.start_time, round(max(l.value) - min(l.value), 3) AS moved
    FROM episodes e
    JOIN adjacent a ON a.station_id = e.station_id AND a.neighbour_id <> e.station_id
    JOIN {MEASURED_LEVELS} l
        ON l.station_id = a.neighbour_id AND l.date_time BETWEEN e.start_time AND e.end_time
    GROUP BY e.station_id, e.start_time, a.neighbour_id HAVING count(*) >= 2)
SELECT station_id, start_time, end_time, count(moved) AS neighbour_count,
       max(moved) AS largest_range,
       CASE WHEN count(moved) = 0 THEN 'unknown' WHEN max(moved) > 0.02 THEN 'stuck'
            ELSE 'calm' END AS verdict
FROM episodes LEFT JOIN ranges USING (station_id, start_time)
GROUP BY station_id, start_time, end_time
"""

SPIKE_ALERTS = f"""
WITH steps AS (
    SELECT station_id, date_time, value, lag(value) OVER w AS prev_value,
           lead(value) OVER w AS next_value
    FROM {MEASURED_LEVELS} WINDOW w AS (PARTITION BY station_id ORDER BY date_time)
    QUALIFY epoch(date_time) - epoch(lag(date_time) OVER w) <= 1800
        AND epoch(lead(date_time) OVER w) - epoch(date_time) <= 1800)
SELECT *, CASE
    WHEN round(value - prev_value, 3) > 0.3 AND round(value - next_value, 3) > 0.3 THEN 'up'
    WHEN round(value - prev_value, 3) < -0.3 AND round(value - next_value, 3) < -0.3 THEN 'down'
    END AS direction
FROM steps WHERE direction IS NOT NULL
"""

VOLUME_ALERTS = f"""
WITH daily AS (
    SELECT station_id, date_time::DATE AS date, count(value) AS n
    FROM {CURRENT_LEVELS} GROUP BY ALL),
spans AS (
    SELECT station_id, min(date) AS first_date, max(max(date)) OVER () AS last_date
    FROM daily GROUP BY station_id),
calendar AS (
    SELECT station_id, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM spans)
SELECT station_id, date, coalesce(n, 0) AS reading_count,
       avg(coalesce(n, 0)) OVER (
           PARTITION BY station_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS baseline
FROM calendar LEFT JOIN daily USING (station_id, date)
QUALIFY reading_count < baseline / 2
"""

CLOCK_FAULTS = f"""
WITH times AS (
    SELECT station_id, date_time::DATE AS date, date_time::DATE > min(ingest_date) AS is_ahead,
           epoch(date_time) - 900 * floor(epoch(date_time) / 900) AS shift
    FROM {LEVELS} WHERE {HAS_KEY} GROUP BY station_id, date_time),
shares AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, date, shift)
              / count(*) OVER (PARTITION BY station_id, date) AS share
    FROM times)
SELECT station_id, date, count(*) AS reading_count,
       max(shift) FILTER (shift > 0 AND share > 0.5) AS offset_seconds,
       count(*) FILTER (is_ahead) AS ahead_count
FROM shares GROUP BY ALL HAVING offset_seconds IS NOT NULL OR ahead_count > 0
"""

SENSOR_DISAGREEMENT = f"""
WITH spreads AS (
    SELECT station_id, date_time, max(value) - min(value) AS spread
    FROM {deduplicate(LEVELS, "station_id, measure_id")} GROUP BY ALL HAVING count(value) > 1)
SELECT station_id, date_time::DATE AS date, count(*) AS compared_count,
       count(*) FILTER (round(spread, 3) > 0.02) AS disagreeing_count,
       avg(spread) AS mean_spread, max(spread) AS max_spread
FROM spreads GROUP BY ALL
"""
