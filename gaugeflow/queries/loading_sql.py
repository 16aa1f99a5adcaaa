"""DuckDB SQL equivalents of the ``loading`` queries."""

from gaugeflow.queries.common_sql import (
    BRONZE_ITEMS,
    CURRENT_LEVELS,
    HAS_KEY,
    ITEMS_OF_BODY,
    LEVELS,
    LEVELS_AND_FLOWS,
    LATEST_INGEST_DATE,
    alerts,
    deduplicate,
    summarise_daily,
    interpolate_gaps,
    parse_timestamp,
    typed_items,
)

_BATCH_SERIES_KEY = "station_id, ingest_date"
_BATCHES = interpolate_gaps(
    deduplicate(BRONZE_ITEMS, _BATCH_SERIES_KEY), _BATCH_SERIES_KEY
)
_SILVER = deduplicate(_BATCHES)
_LOOKBACK_START = (
    f"(SELECT ({parse_timestamp('last_loaded')})::DATE - 35 FROM load_watermark)"
)
_WATERMARK_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"

NIGHTLY_REFINE = summarise_daily(_SILVER)

SILVER_REBUILD = f"""
SELECT station_id, measure_id, date_time, value, quality, is_imputed FROM {_SILVER}
"""

RUN_AUDIT = f"""
WITH items AS {BRONZE_ITEMS}, batches AS {_BATCHES},
nights AS (SELECT ingest_date AS night, count(*) AS payloads FROM bronze_payloads GROUP BY ALL),
loaded AS (SELECT * FROM nights JOIN batches ON ingest_date <= night),
silver AS {deduplicate("loaded", "night, station_id")},
stuck AS {alerts("silver", "night, station_id")}
SELECT night AS ingest_date, payloads,
       (SELECT count(*) FROM items i WHERE i.ingest_date = n.night) AS readings,
       (SELECT count(*) FROM items i WHERE i.ingest_date = n.night AND {HAS_KEY}) AS valid,
       (SELECT count(*) FROM items i WHERE i.ingest_date = n.night AND NOT {HAS_KEY})
           AS quarantined,
       (SELECT count(*) FROM batches b WHERE b.ingest_date = n.night) AS deduped,
       (SELECT count(*) FROM batches b WHERE b.ingest_date = n.night AND is_imputed) AS imputed,
       (SELECT count(*) FROM silver s WHERE s.night = n.night) AS silver_rows,
       (SELECT count(*) FROM stuck s WHERE s.night = n.night) AS alerts
FROM nights n
"""

NIGHTLY_REFINE_RESTART = f"""
WITH items AS (
    SELECT *, {HAS_KEY} AS valid,
           ingest_date < (SELECT max(ingest_date) FROM bronze_payloads) AS old
    FROM {BRONZE_ITEMS}),
stages(stage, upserted, finished) AS (
    VALUES ('before', false, false), ('stopped', true, false),
           ('restarted', true, true), ('repeated', true, true))
SELECT stage,
       (SELECT count(DISTINCT (station_id, date_time)) FROM items
        WHERE valid AND (old OR upserted)) AS silver_rows,
       (SELECT count(*) FROM items WHERE NOT valid AND (old OR upserted)) AS quarantine_rows,
       (SELECT count(DISTINCT (station_id, date_time::DATE)) FROM items
        WHERE valid AND (old OR finished)) AS gold_rows,
       (SELECT strftime(max(date_time), {_WATERMARK_FORMAT}) FROM items
        WHERE valid AND (old OR finished)) AS last_loaded
FROM stages
"""

_ON_GRID = f"""(
    WITH delivered AS (
        SELECT station_id, ingest_date, date_time, value, quality, measure_id, false AS is_added,
               lead(date_time) OVER (PARTITION BY {_BATCH_SERIES_KEY} ORDER BY date_time) AS resumed
        FROM {deduplicate(BRONZE_ITEMS, _BATCH_SERIES_KEY)})
    SELECT * EXCLUDE (resumed) FROM delivered
    UNION ALL BY NAME
    SELECT station_id, ingest_date, true AS is_added,
           unnest(range(time_bucket(INTERVAL 15 MINUTE, date_time) + INTERVAL 15 MINUTE, resumed,
                        INTERVAL 15 MINUTE)) AS date_time
    FROM delivered WHERE resumed <= date_time + INTERVAL 35 DAY)"""

NIGHTLY_GRID_REFINE = f"""
WITH silver AS {deduplicate(interpolate_gaps(_ON_GRID, _BATCH_SERIES_KEY), first="is_added, ingest_date DESC,")},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, value IS NULL ORDER BY date_time)
              - row_number() OVER (PARTITION BY station_id, value ORDER BY date_time) AS run
    FROM silver)
SELECT station_id, date_time, value, is_added, is_imputed,
       CASE WHEN count(value) OVER w >= 24 THEN min(date_time) OVER w END AS episode_start
FROM runs WINDOW w AS (PARTITION BY station_id, value, run)
"""

NIGHTLY_ALERT_GATE = f"""
WITH nights AS (
    SELECT night, lag(night) OVER (ORDER BY night) AS eve
    FROM (SELECT DISTINCT ingest_date AS night FROM bronze_payloads)),
loaded AS (SELECT * FROM nights JOIN {_BATCHES} ON ingest_date <= night),
silver AS {deduplicate("loaded", "night, station_id")},
stuck AS {alerts("silver", "night, station_id")},
latest AS (SELECT night, strftime(max(date_time), {_WATERMARK_FORMAT}) AS t FROM silver GROUP BY 1),
first_attempts AS (
    SELECT n.night, eve, count(s.night) AS alerts, count(s.night) - count(known.night) AS fresh
    FROM nights n LEFT JOIN stuck s ON s.night = n.night
    LEFT JOIN stuck known
        ON known.night = eve AND known.station_id = s.station_id AND known.window_end = s.window_end
    GROUP BY ALL),
attempts AS (SELECT *, unnest(if(fresh > 0, [1, 2], [1])) AS attempt FROM first_attempts)
SELECT night AS ingest_date, attempt,
       (SELECT count(*) FROM silver WHERE silver.night = a.night) AS silver_rows, alerts,
       if(attempt = 1, fresh, 0) AS new_alerts, attempt = 1 AND fresh > 0 AS failed,
       (SELECT t FROM latest
        WHERE latest.night = if(attempt = 1 AND fresh > 0, a.eve, a.night)) AS last_loaded
FROM attempts a
"""

QUARANTINE_REPLAY = f"""
WITH items AS {BRONZE_ITEMS},
repaired AS (
    SELECT * REPLACE (nullif(regexp_extract(coalesce(measure_id, 'measures/' || measure_notation),
        '(?s)measures/(.+?)-(?:level|flow)', 1), '') AS station_id)
    FROM items WHERE NOT {HAS_KEY}),
silver AS (SELECT DISTINCT station_id, date_time, true AS held FROM items WHERE {HAS_KEY})
SELECT payload_id, item_index, station_id, date_time, value,
       CASE WHEN NOT {HAS_KEY} THEN 'still_invalid' WHEN held THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY station_id, date_time
                ORDER BY ingest_date DESC, value DESC NULLS LAST, payload_id, item_index) = 1
            THEN 'inserted' ELSE 'duplicate' END AS outcome
FROM repaired LEFT JOIN silver USING (station_id, date_time)
"""

FETCH_PLAN = f"""
SELECT DISTINCT measure_notation,
       'id/measures/' || measure_notation || '/readings.json?mineq-date=' || {_LOOKBACK_START}
           || '&_limit=5000' AS request_url
FROM ingest_measures WHERE measure_notation <> ''
"""

_RESPONSES = f"""(
    SELECT measure_notation, request_url, http_status,
           CASE WHEN http_status = 200 THEN body END AS body
    FROM ({FETCH_PLAN}) LEFT JOIN feed_responses USING (request_url))"""

INCREMENTAL_INGEST = f"""
SELECT measure_notation, request_url, http_status, body IS NOT NULL AS landed,
       CASE WHEN body IS NOT NULL THEN coalesce(len({ITEMS_OF_BODY}), 0) END AS item_count,
       coalesce(item_count >= 5000, false) AS at_limit,
       sha256(rtrim(body, chr(10))) AS body_sha256
FROM {_RESPONSES}
"""


def _station_load_summary(responses: str) -> str:
    return f"""
SELECT station_id, count(*) AS silver_rows, count(*) FILTER (is_imputed) AS imputed_rows,
       count(DISTINCT date_time::DATE) AS gold_days, max(date_time) AS last_time,
       strftime(max(max(date_time)) OVER (), {_WATERMARK_FORMAT}) AS last_loaded
FROM {interpolate_gaps(deduplicate(typed_items(responses), first=""))} GROUP BY station_id
"""


NIGHTLY_LOAD = _station_load_summary(_RESPONSES)

NIGHTLY_PAGED_LOAD = _station_load_summary(f"""(
    WITH RECURSIVE further AS (
        SELECT request_url, body, len({ITEMS_OF_BODY}) AS n
        FROM feed_pages WHERE http_status = 200),
    pages(url, skipped, body, n, failures) AS (
        SELECT request_url, 0, body, len({ITEMS_OF_BODY}), 0 FROM {_RESPONSES}
        UNION ALL
        SELECT url, skipped + 5000, further.body, further.n, if(further.n IS NULL, failures + 1, 0)
        FROM pages LEFT JOIN further ON request_url = url || '&_offset=' || (skipped + 5000)
        WHERE pages.n >= 5000 OR failures = 1)
    SELECT url, body FROM pages)""")

LOOKBACK_FILTER = f"SELECT * FROM {LEVELS} WHERE date_time >= {_LOOKBACK_START}"

WATERMARK_ADVANCE = f"""
SELECT strftime(
    coalesce(max(date_time), (SELECT {parse_timestamp("w.last_loaded")} FROM load_watermark w)),
    {_WATERMARK_FORMAT}) AS last_loaded
FROM {LEVELS} WHERE {HAS_KEY}
"""

MEASURE_WATERMARKS = f"""
SELECT measure_id, last_loaded, last_loaded::DATE - 35 AS fetch_since,
       (epoch(max(last_loaded) OVER ()) - epoch(last_loaded))::BIGINT AS seconds_behind,
       last_loaded::DATE < max(last_loaded::DATE - 35) OVER () AS outside_global_window
FROM (
    SELECT measure_id, max(date_time) AS last_loaded FROM {LEVELS_AND_FLOWS}
    WHERE {HAS_KEY} AND measure_id IS NOT NULL GROUP BY ALL)
"""

QUALITY_GATE = f"""
WITH conflicts AS (
    SELECT ingest_date FROM {LEVELS} WHERE {HAS_KEY}
    GROUP BY ingest_date, station_id, date_time HAVING count(DISTINCT value) > 1)
SELECT ingest_date, count(*) AS row_count, count(*) FILTER (NOT {HAS_KEY}) AS missing_key,
       count(*) FILTER (value IS NULL) AS null_value,
       count(*) FILTER (value < 0 OR value > 10) AS out_of_range,
       count(*) FILTER (coalesce(quality, '')
           NOT IN ('Unchecked', 'Good', 'Estimated', 'Suspect', 'Missing')) AS unknown_quality,
       count(*) FILTER (date_time::DATE > ingest_date) AS future_time,
       (SELECT count(*) FROM conflicts c WHERE c.ingest_date = l.ingest_date) AS conflicting_keys,
       missing_key * 100 > row_count AS blocked
FROM {LEVELS} l GROUP BY ingest_date
"""

_TARGET_AND_BATCH = f"""
    {deduplicate(f"(SELECT * FROM {LEVELS} WHERE ingest_date < {LATEST_INGEST_DATE})")} t
    FULL JOIN {deduplicate(f"(SELECT * FROM {LEVELS} WHERE ingest_date = {LATEST_INGEST_DATE})")} b
    USING (station_id, date_time)"""

MERGE_UPSERT = f"""
SELECT station_id, if(b.ingest_date IS NULL, t.measure_id, b.measure_id) AS measure_id, date_time,
       if(b.ingest_date IS NULL, t.value, b.value) AS value,
       if(b.ingest_date IS NULL, t.quality, b.quality) AS quality,
       CASE WHEN b.ingest_date IS NULL THEN 'kept' WHEN t.ingest_date IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM {_TARGET_AND_BATCH}
"""

MERGE_IDEMPOTENCY = f"""
WITH first_attempt AS (
    SELECT count(t.ingest_date) AS rows_before, count(*) AS rows_after,
           count(*) FILTER (t.ingest_date < b.ingest_date AND (
               t.measure_id IS DISTINCT FROM b.measure_id OR t.value IS DISTINCT FROM b.value
               OR t.quality IS DISTINCT FROM b.quality)) AS changed_rows
    FROM {_TARGET_AND_BATCH})
SELECT 1 AS attempt, * FROM first_attempt
UNION ALL SELECT 2, rows_after, rows_after, 0 FROM first_attempt
"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT s.*, EXISTS (
    SELECT 1 FROM {LEVELS} l
    WHERE l.ingest_date = {LATEST_INGEST_DATE}
      AND l.station_id = s.station_id AND l.date_time::DATE = s.date) AS refreshed
FROM ({summarise_daily(CURRENT_LEVELS, imputed=False)}) s
"""
