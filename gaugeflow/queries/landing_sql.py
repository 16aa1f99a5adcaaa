"""DuckDB SQL equivalents of the ``landing`` queries."""

from gaugeflow.queries.common_sql import BRONZE_ITEMS, HAS_KEY, ITEMS_OF_BODY

TYPED_READINGS = f"""
SELECT payload_id, item_index, ingest_date, station_id, measure_id, date_time, value, quality
FROM {BRONZE_ITEMS}
"""

VALIDATE_SPLIT = f"{TYPED_READINGS} WHERE {HAS_KEY}"

QUARANTINE_READINGS = f"""
SELECT payload_id, item_index, ingest_date, measure_id, raw_time, value,
       CASE WHEN station_id IS NULL THEN 'no_station' ELSE 'bad_time' END AS reason
FROM {BRONZE_ITEMS} WHERE NOT {HAS_KEY}
"""

SOURCE_PROFILE = f"""
SELECT date_time::DATE AS d, count(*) AS row_count FROM {BRONZE_ITEMS} GROUP BY ALL
"""

RUN_PARTITION_SCAN = f"""
SELECT ingest_date, sha256(rtrim(body, chr(10))) AS body_sha256,
       coalesce(len({ITEMS_OF_BODY}), 0) AS item_count
FROM bronze_payloads WHERE ingest_date = (SELECT max(ingest_date) FROM bronze_payloads)
"""

PAYLOAD_RECONCILIATION = f"""
WITH files AS (
    SELECT payload_id, ingest_date, strlen(body) AS body_bytes, len({ITEMS_OF_BODY}) AS items
    FROM bronze_payloads),
valid AS (SELECT payload_id, count(*) AS n FROM {BRONZE_ITEMS} WHERE {HAS_KEY} GROUP BY ALL)
SELECT payload_id, ingest_date, body_bytes, coalesce(items, 0) AS item_count,
       coalesce(n, 0) AS valid_count,
       CASE WHEN items IS NULL THEN 'broken' WHEN items = 0 THEN 'empty'
            WHEN items >= 5000 THEN 'at_limit' ELSE 'ok' END AS state
FROM files LEFT JOIN valid USING (payload_id)
"""

SUPERSEDED_PAYLOADS = f"""
WITH held AS (
    SELECT DISTINCT payload_id, measure_id, date_time,
           ingest_date = max(ingest_date) OVER (PARTITION BY measure_id, date_time) AS live
    FROM {BRONZE_ITEMS} WHERE measure_id IS NOT NULL AND date_time IS NOT NULL)
SELECT payload_id, ingest_date, count(live) AS key_count, count(*) FILTER (live) AS live_count,
       key_count > 0 AND live_count = 0 AS expendable
FROM bronze_payloads LEFT JOIN held USING (payload_id) GROUP BY payload_id, ingest_date
"""
