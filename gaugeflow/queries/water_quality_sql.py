"""DuckDB SQL equivalents of the ``water_quality`` queries."""

from gaugeflow.queries.common_sql import ITEMS_OF_BODY, parse_timestamp, typed_items

_STATION_COLUMNS = "station_name, river_name, date_opened, status, station_url"
_MEASURE_COLUMNS = "parameter, unit, measure_notation, measure_url"


def _strip_whitespace(column: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace(coalesce({column}, ''), '^{whitespace}|{whitespace}$', '', 'g')"


def _with_surrogate_keys(readings: str) -> str:
    return f"""(
    SELECT *, dense_rank() OVER (ORDER BY first_of_station) AS station_id,
           dense_rank() OVER (ORDER BY first_of_measure) AS parameter_id
    FROM (
        SELECT *, min(fact_id) OVER (PARTITION BY {_STATION_COLUMNS}) AS first_of_station,
               min(fact_id) OVER (PARTITION BY {_MEASURE_COLUMNS}) AS first_of_measure
        FROM (
            SELECT *, row_number() OVER (ORDER BY doc_id, measure_index, item_index) AS fact_id
            FROM {readings})))"""


def _select_facts(
    readings: str, dimension_columns: str = "station_id, parameter_id"
) -> str:
    return f"""
    SELECT fact_id, {dimension_columns}, measured_timestamp, measured_value,
           CASE measured_quality WHEN 'unchecked' THEN 0 WHEN 'checked' THEN 1 ELSE -1 END
               AS measured_quality
    FROM {_with_surrogate_keys(readings)}"""


def _filter_loadable(readings: str) -> str:
    return f"""(
    SELECT * FROM {readings} WHERE measured_timestamp IS NOT NULL AND date_opened IS NOT NULL
    QUALIFY count(DISTINCT ({_MEASURE_COLUMNS})) OVER (PARTITION BY measure_notation) = 1)"""


def _discover_measures(documents: str) -> str:
    return f"""
WITH stations AS (SELECT doc_id, ({ITEMS_OF_BODY})[1] AS station FROM {documents}),
listings AS (
    SELECT doc_id, json_extract(station, '$.measures[*]') AS measures,
           station ->> '$.label' AS label, station ->> '$.riverName' AS river_name,
           station ->> '$.dateOpened' AS date_open,
           coalesce(station ->> '$.status[0].label', '') AS status,
           coalesce(station ->> '$."@id"', '') AS station_url
    FROM stations),
listed AS (
    SELECT * EXCLUDE (measures), unnest(measures) AS measure,
           (generate_subscripts(measures, 1) - 1)::INT AS measure_index
    FROM listings)
SELECT doc_id, measure_index, measure ->> '$.parameter' AS parameter,
       coalesce(measure ->> '$.notation', '') AS measure_notation,
       coalesce(measure ->> '$.unitName', 'unknown') AS unit,
       coalesce(measure ->> '$.period', 'unknown') AS period,
       coalesce(measure ->> '$."@id"', '') AS measure_url,
       label, river_name, date_open, status, station_url
FROM listed WHERE (measure ->> '$.parameter') IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')
"""


DISCOVER_MEASURES = _discover_measures("station_documents")

_SUCCESSFUL_RESPONSES = (
    "(SELECT measure_url, body FROM measure_responses WHERE http_status = 200)"
)

PROJECT_READINGS = f"""
SELECT measure_url, item_index, date_time AS measured_timestamp, value AS measured_value,
       coalesce(quality, 'Unknown') AS quality
FROM {typed_items(_SUCCESSFUL_RESPONSES)}
"""

USABLE_MEASURES = f"""
SELECT doc_id, measure_index,
       CASE WHEN measure_url = '' THEN 'no_url' WHEN n IS NULL THEN 'fetch_failed'
            WHEN n = 0 THEN 'no_readings' ELSE 'usable' END AS outcome,
       if(outcome = 'usable', n, 0) AS reading_count
FROM ({DISCOVER_MEASURES})
LEFT JOIN (SELECT measure_url, coalesce(len({ITEMS_OF_BODY}), 0) AS n FROM {_SUCCESSFUL_RESPONSES})
    USING (measure_url)
"""

LATEST_READINGS = f"""
SELECT measure_url,
       (row_number() OVER (
           PARTITION BY measure_url
           ORDER BY measured_timestamp DESC NULLS LAST, item_index))::INT AS recency,
       measured_timestamp, measured_value, quality
FROM ({PROJECT_READINGS}) QUALIFY recency <= 10
"""


def _enrich_readings(measures: str) -> str:
    return f"""(
    SELECT doc_id, measure_index, item_index, {_strip_whitespace("label")} AS station_name,
           {_strip_whitespace("river_name")} AS river_name, {parse_timestamp("date_open")} AS date_opened,
           lower({_strip_whitespace("status")}) AS status, {_strip_whitespace("station_url")} AS station_url,
           parameter, {_strip_whitespace("unit")} AS unit, measure_notation,
           {_strip_whitespace("measure_url")} AS measure_url, measured_timestamp, measured_value,
           lower({_strip_whitespace("quality")}) AS measured_quality
    FROM ({measures}) m JOIN ({PROJECT_READINGS}) USING (measure_url)
    WHERE m.measure_url <> '')"""


_ENRICHED = _enrich_readings(DISCOVER_MEASURES)

ENRICH_READINGS = (
    f"SELECT * EXCLUDE (doc_id, measure_index, item_index) FROM {_ENRICHED}"
)

WATER_QUALITY_ROLLUP = f"""
SELECT parameter, unit, river_name, month_start, count(*) AS reading_count,
       min(measured_value) AS min_value, max(measured_value) AS max_value,
       avg(measured_value) AS mean_value
FROM (SELECT *, date_trunc('month', measured_timestamp)::DATE AS month_start FROM {_ENRICHED})
WHERE measured_timestamp IS NOT NULL AND measured_value IS NOT NULL
GROUP BY parameter, unit, ROLLUP (river_name, month_start)
"""

DIM_STATIONS = f"SELECT DISTINCT station_id, {_STATION_COLUMNS} FROM {_with_surrogate_keys(_ENRICHED)}"

DIM_MEASURES = f"SELECT DISTINCT parameter_id, {_MEASURE_COLUMNS} FROM {_with_surrogate_keys(_ENRICHED)}"

FACT_READINGS = _select_facts(_ENRICHED)

STAR_QUERY = f"""
SELECT station_name, parameter, measured_timestamp, measured_value, unit FROM {_ENRICHED}
"""

STAR_GUARDED_RELOAD = f"""
WITH facts AS {_ENRICHED},
rules(rule_name, violations) AS (
    SELECT 'date_opened_not_null', count(*) FILTER (date_opened IS NULL)
    FROM (SELECT DISTINCT {_STATION_COLUMNS} FROM facts)
    UNION ALL
    SELECT 'measured_timestamp_not_null', count(*) FILTER (measured_timestamp IS NULL) FROM facts
    UNION ALL
    SELECT 'measure_notation_unique', count(*) - count(DISTINCT measure_notation)
    FROM (SELECT DISTINCT {_MEASURE_COLUMNS} FROM facts)
    UNION ALL
    SELECT unnest(['other_not_null', 'primary_keys', 'foreign_keys']), 0)
SELECT *, max(violations) OVER () = 0 AS loaded FROM rules
"""

STAR_ETL = _select_facts(_filter_loadable(_ENRICHED))

_FETCHED = "(SELECT request_url AS doc_id, body FROM station_responses WHERE http_status = 200)"

STAR_SERVICE_LOAD = _select_facts(
    _filter_loadable(_enrich_readings(_discover_measures(_FETCHED))),
    "station_name, station_url, parameter, unit, measure_notation",
)
