"""Shared DuckDB SQL fragments. Timestamps are timezone-naive and in UTC."""


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a string expression as a timestamp, or null if invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ)))
        WHEN regexp_full_match({expr}, '{datetime_pattern}|\d{{4}}-\d\d-\d\d')
            THEN TRY_CAST({expr} AS TIMESTAMP) END"""


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


ITEMS_OF_BODY = """CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END END"""


def typed_items(payloads: str) -> str:
    """Return SQL that explodes a relation's JSON ``body`` column into one typed row per item."""
    return f"""(
    SELECT * EXCLUDE (raw_value),
           nullif(regexp_extract(measure_id, '(?s)measures/(.+?)-(?:level|flow)', 1), '')
               AS station_id,
           {parse_timestamp("raw_time")} AS date_time,
           {number("raw_value")} AS value
    FROM (
        SELECT * EXCLUDE (item), item ->> '$.measure."@id"' AS measure_id,
               item ->> '$.dateTime' AS raw_time, item ->> '$.value' AS raw_value,
               item ->> '$.quality' AS quality
        FROM (
            SELECT * EXCLUDE (items), unnest(items) AS item,
                   (generate_subscripts(items, 1) - 1)::INT AS item_index
            FROM (SELECT * EXCLUDE (body), {ITEMS_OF_BODY} AS items FROM {payloads}))))"""


def in_utc(table: str) -> str:
    """Return SQL that reads a table with ``date_time`` in UTC, ignoring the session time zone."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(date_time)) AS date_time) FROM {table})"


def deduplicate(
    readings: str, series_key: str = "station_id", first: str = "ingest_date DESC,"
) -> str:
    """Return SQL that keeps the top-ranked row per series and timestamp, dropping null keys."""
    keys_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in [*series_key.split(","), "date_time"]
    )
    return f"""(
    SELECT * FROM {readings} WHERE {keys_not_null}
    QUALIFY row_number() OVER (
        PARTITION BY {series_key}, date_time
        ORDER BY {first} value DESC NULLS LAST, quality NULLS LAST, measure_id NULLS LAST) = 1)"""


def with_neighbours(readings: str, series_key: str = "station_id") -> str:
    """Return SQL that adds the time and value of the previous and next non-null readings."""
    measured_at = "CASE WHEN value IS NOT NULL THEN date_time END"
    return f"""(
    SELECT *, lag({measured_at} IGNORE NULLS) OVER w AS prev_time,
           lag(value IGNORE NULLS) OVER w AS prev_value,
           lead({measured_at} IGNORE NULLS) OVER w AS next_time,
           lead(value IGNORE NULLS) OVER w AS next_value
    FROM {readings} WINDOW w AS (PARTITION BY {series_key} ORDER BY date_time))"""


def interpolate_gaps(readings: str, series_key: str = "station_id") -> str:
    """Return SQL that linearly interpolates null values across gaps of up to 75 minutes."""
    return f"""(
    SELECT * EXCLUDE (prev_time, prev_value, next_time, next_value, estimate)
             REPLACE (coalesce(value, estimate) AS value),
           estimate IS NOT NULL AS is_imputed
    FROM (
        SELECT *, CASE WHEN value IS NULL AND epoch(next_time) - epoch(prev_time) <= 4500 THEN
            prev_value + (epoch(date_time) - epoch(prev_time))
                / (epoch(next_time) - epoch(prev_time)) * (next_value - prev_value) END AS estimate
        FROM {with_neighbours(readings, series_key)}))"""


def summarise_daily(
    readings: str, series_key: str = "station_id", imputed: bool = True
) -> str:
    """Return SQL that aggregates readings by day, computing completeness in integer thousandths."""
    imputed_count = "count(*) FILTER (is_imputed) AS imputed_count," if imputed else ""
    return f"""
    SELECT {series_key}, date_time::DATE AS date, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, count(value) AS reading_count, {imputed_count}
           ((count(value) * 1000 + 48) // 96) / 1000 AS completeness
    FROM {readings} GROUP BY {series_key}, date_time::DATE"""


def alerts(readings: str, series_key: str = "station_id") -> str:
    """Return SQL for flatline alerts: readings that end a window of 24 equal non-null values."""
    return f"""(
    SELECT {series_key}, date_time AS window_end, value AS stuck_value
    FROM {readings} WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY {series_key} ORDER BY date_time ROWS 23 PRECEDING)
    QUALIFY count(*) OVER w = 24 AND min(value) OVER w = max(value) OVER w)"""


def with_session_numbers(readings: str, max_gap_seconds: int) -> str:
    """Return SQL that sessionises readings by station, adding a ``session`` number."""
    return f"""(
    SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY date_time) AS session
    FROM (
        SELECT *, coalesce(epoch(date_time) - epoch(lag(date_time) OVER (
            PARTITION BY station_id ORDER BY date_time)) > {max_gap_seconds}, true)::INT AS opens
        FROM {readings}))"""


LEVELS = in_utc("level_readings")
FLOWS = in_utc("flow_readings")
LEVELS_AND_FLOWS = f"""(
    SELECT 'level' AS kind, * FROM {LEVELS} UNION ALL SELECT 'flow', * FROM {FLOWS})"""
CURRENT_LEVELS = deduplicate(LEVELS)
CURRENT_FLOWS = deduplicate(FLOWS)
MEASURED_LEVELS = f"(SELECT * FROM {CURRENT_LEVELS} WHERE value IS NOT NULL)"
MEASURED_FLOWS = f"(SELECT * FROM {CURRENT_FLOWS} WHERE value IS NOT NULL)"
LATEST_INGEST_DATE = "(SELECT max(ingest_date) FROM level_readings)"
BRONZE_ITEMS = typed_items("bronze_payloads")
HAS_KEY = "(station_id IS NOT NULL AND date_time IS NOT NULL)"
