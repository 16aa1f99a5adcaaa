"""DuckDB SQL equivalents of the exact (non-approximate) ``summaries`` queries."""

from gaugeflow.queries.common_sql import (
    CURRENT_LEVELS,
    LEVELS,
    LEVELS_AND_FLOWS,
    MEASURED_LEVELS,
    deduplicate,
    summarise_daily,
    interpolate_gaps,
)

_SENSOR_KEY = "station_id, measure_id"

DAILY_SUMMARY = summarise_daily(interpolate_gaps(CURRENT_LEVELS))

DAILY_SUMMARY_BY_MEASURE = summarise_daily(
    interpolate_gaps(deduplicate(LEVELS_AND_FLOWS, _SENSOR_KEY), _SENSOR_KEY),
    _SENSOR_KEY,
)

DAILY_PROFILE = (
    f"SELECT date_time::DATE AS d, count(*) AS row_count FROM {LEVELS} GROUP BY ALL"
)

MONTHLY_COMPLETENESS = f"""
WITH daily AS (
    SELECT station_id, date_time::DATE AS date,
           count(DISTINCT floor(epoch(date_time) / 900)) FILTER (value IS NOT NULL) AS slots
    FROM {CURRENT_LEVELS} GROUP BY ALL),
calendar AS (
    SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily GROUP BY station_id)
SELECT station_id, date_trunc('month', date)::DATE AS month_start, count(*) AS expected_days,
       count(*) FILTER (coalesce(slots, 0) = 0) AS empty_days,
       coalesce(sum(slots), 0)::BIGINT AS covered_slots,
       covered_slots / (96 * expected_days) AS completeness
FROM calendar LEFT JOIN daily USING (station_id, date) GROUP BY station_id, month_start
"""

_CLIPPING_PASSES = ", ".join(
    f"""kept_{iteration + 1} AS (
        SELECT * FROM kept_{iteration} WINDOW w AS (PARTITION BY station_id)
        QUALIFY abs(value - avg(value) OVER w) <= 4 * stddev_pop(value) OVER w + 1e-9)"""
    for iteration in range(10)
)

ROBUST_LEVEL_LIMITS = f"""
WITH kept_0 AS (
    SELECT station_id, value, count(*) OVER (PARTITION BY station_id) AS total
    FROM {MEASURED_LEVELS}),
{_CLIPPING_PASSES}
SELECT station_id, count(*) AS kept_count, max(total) - count(*) AS dropped_count,
       min(value) AS low_limit, max(value) AS high_limit, avg(value) AS mean_value
FROM kept_10 GROUP BY station_id
"""
