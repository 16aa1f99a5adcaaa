"""DuckDB SQL equivalents of the ``revisions`` queries."""

from gaugeflow.queries.common_sql import (
    CURRENT_LEVELS,
    HAS_KEY,
    LEVELS,
    LEVELS_AND_FLOWS,
    LATEST_INGEST_DATE,
    deduplicate,
)


def _deliveries(source: str, series_keys: str) -> str:
    return f"""(
    SELECT *, row_number() OVER w = 1 AS is_first,
           row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
               OR quality IS DISTINCT FROM lag(quality) OVER w AS is_change
    FROM {deduplicate(source, f"{series_keys}, ingest_date")}
    WINDOW w AS (PARTITION BY {series_keys}, date_time ORDER BY ingest_date))"""


_LEVEL_DELIVERIES = _deliveries(LEVELS, "station_id")

REVISION_HISTORY = f"""
SELECT station_id, date_time, (row_number() OVER w)::INT AS version, value, quality,
       ingest_date AS valid_from, lead(ingest_date) OVER w AS valid_to
FROM {_LEVEL_DELIVERIES} WHERE is_change
WINDOW w AS (PARTITION BY station_id, date_time ORDER BY ingest_date)
"""

QUALITY_TRANSITIONS = f"""
WITH ends AS (
    SELECT first(quality ORDER BY ingest_date) AS first_quality,
           last(quality ORDER BY ingest_date) AS last_quality,
           first(value ORDER BY ingest_date) AS was, last(value ORDER BY ingest_date) AS became
    FROM {_LEVEL_DELIVERIES} GROUP BY station_id, date_time HAVING count(*) > 1)
SELECT first_quality, last_quality, count(*) AS reading_count,
       count(*) FILTER (was <> became) AS corrected_count,
       count(was) FILTER (became IS NULL) AS withdrawn_count,
       count(became) FILTER (was IS NULL) AS supplied_count,
       avg(abs(became - was)) FILTER (was <> became) AS mean_abs_correction
FROM ends GROUP BY ALL
"""

MERGE_CHANGE_COUNTS = f"""
SELECT *, (sum(inserted) OVER (ORDER BY ingest_date))::BIGINT AS silver_rows
FROM (
    SELECT ingest_date, count(*) FILTER (is_first) AS inserted,
           count(*) FILTER (is_change AND NOT is_first) AS revised,
           count(*) FILTER (NOT is_change) AS unchanged
    FROM {_LEVEL_DELIVERIES} GROUP BY ALL)
"""

GOLD_RESTATEMENTS = f"""
SELECT station_id, date_time::DATE AS date,
       count(*) FILTER (o.value IS DISTINCT FROM n.value) AS changed_count,
       avg(o.value) AS old_mean, avg(n.value) AS new_mean,
       max(o.value) AS old_max, max(n.value) AS new_max
FROM {CURRENT_LEVELS} n
LEFT JOIN {deduplicate(f"(SELECT * FROM {LEVELS} WHERE ingest_date < {LATEST_INGEST_DATE})")} o
    USING (station_id, date_time)
GROUP BY ALL HAVING changed_count > 0 AND count(o.ingest_date) > 0
"""

PUBLICATION_LAG = f"""
WITH lags AS (
    SELECT kind, (min(ingest_date) - date_time::DATE)::INT AS lag_days
    FROM {LEVELS_AND_FLOWS} WHERE {HAS_KEY} GROUP BY kind, station_id, date_time)
SELECT kind, lag_days, count(*) AS reading_count,
       sum(count(*)) OVER (PARTITION BY kind ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY kind) AS cumulative_share
FROM lags GROUP BY kind, lag_days
"""

LOOKBACK_COVERAGE = f"""
WITH deliveries AS {_deliveries(LEVELS_AND_FLOWS, "kind, station_id")},
nights AS (
    SELECT ingest_date, max(max(date_time)) OVER (
        ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM deliveries GROUP BY ingest_date),
trials AS (
    SELECT *, unnest([0, 7, 14, 21, 28, 35, 42, 56]) AS lookback_days
    FROM deliveries JOIN nights USING (ingest_date) WHERE is_change)
SELECT kind, lookback_days, count(*) AS change_count,
       count(*) FILTER (date_time::DATE < watermark::DATE - lookback_days) AS missed_count
FROM trials GROUP BY ALL
"""
