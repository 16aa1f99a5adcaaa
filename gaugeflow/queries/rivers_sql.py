"""DuckDB SQL equivalents of the ``rivers`` queries."""

from gaugeflow.queries.common_sql import (
    HAS_KEY,
    MEASURED_FLOWS,
    MEASURED_LEVELS,
    in_utc,
    with_session_numbers,
)

DAILY_FLOWS = f"""(
    SELECT station_id, date_time::DATE AS date, max(value) AS flow FROM {in_utc("archive_flows")}
    WHERE {HAS_KEY} AND quality = 'Good' AND value IS NOT NULL GROUP BY ALL)"""

ANNUAL_MAXIMA = f"""
SELECT station_id, year(date - INTERVAL 9 MONTH)::INT AS water_year, max(flow) AS max_flow,
       first(date ORDER BY flow DESC, date) AS peak_date, count(*) AS day_count,
       count(*) >= 270 AS usable
FROM {DAILY_FLOWS} GROUP BY station_id, water_year
"""

FLOOD_FREQUENCY = f"""
WITH moments AS (
    SELECT station_id, count(*) AS year_count, avg(max_flow) AS m, stddev_samp(max_flow) AS s,
           unnest([2, 10, 50, 100]) AS return_years
    FROM ({ANNUAL_MAXIMA}) WHERE usable GROUP BY station_id HAVING count(*) >= 5)
SELECT station_id, return_years, year_count,
       m - s * (sqrt(6) / pi()) * (0.5772156649 + ln(-ln(1 - 1 / return_years))) AS design_flow,
       CASE WHEN catchment_km2 > 0 THEN design_flow / catchment_km2 END AS flow_per_km2
FROM moments LEFT JOIN gauge_stations USING (station_id)
"""

FLOOD_TREND = f"""
WITH maxima AS (SELECT * FROM ({ANNUAL_MAXIMA}) WHERE usable),
ties AS (
    SELECT station_id, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied
    FROM (SELECT station_id, count(*) AS t FROM maxima GROUP BY station_id, max_flow) GROUP BY 1),
pairs AS (
    SELECT station_id, sum(sign(b.max_flow - a.max_flow))::BIGINT AS s,
           median((b.max_flow - a.max_flow) / (b.water_year - a.water_year)) AS slope
    FROM maxima a JOIN maxima b USING (station_id) WHERE a.water_year < b.water_year GROUP BY 1)
SELECT station_id, n AS year_count, s AS kendall_s, slope AS slope_per_year,
       if(s = 0, 0, (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18)) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'rising' WHEN z_score < -1.96 THEN 'falling' ELSE 'none' END
           AS trend
FROM ties JOIN pairs USING (station_id) WHERE n >= 5
"""

FLOW_DURATION_CURVE = f"""
WITH records AS (
    SELECT station_id, list(flow ORDER BY flow DESC) AS flows, count(*) AS day_count,
           unnest([1, 5, 10, 50, 70, 95, 99]) AS exceedance_percent
    FROM {DAILY_FLOWS} GROUP BY station_id)
SELECT station_id, exceedance_percent,
       flows[ceil(exceedance_percent * day_count / 100)::BIGINT] AS flow, day_count
FROM records
"""

LOW_FLOW_MINIMA = f"""
WITH weeks AS (
    SELECT station_id, date, avg(flow) OVER w AS mean_flow FROM {DAILY_FLOWS}
    WINDOW w AS (PARTITION BY station_id ORDER BY date ROWS 6 PRECEDING)
    QUALIFY count(*) OVER w = 7 AND date - min(date) OVER w = 6)
SELECT station_id, year(date)::INT AS calendar_year, count(*) AS window_count,
       min(mean_flow) AS min_mean_flow
FROM weeks GROUP BY ALL
"""

HIGH_WATER_EVENTS = f"""
WITH verified AS (SELECT * FROM {MEASURED_LEVELS} WHERE quality = 'Good'),
thresholds AS (
    SELECT station_id, list(value ORDER BY value)[ceil(9 * count(*) / 10)::BIGINT] AS threshold
    FROM verified GROUP BY station_id),
high AS (SELECT * FROM verified JOIN thresholds USING (station_id) WHERE value > threshold)
SELECT station_id, min(date_time) AS start_time, max(date_time) AS end_time,
       count(*) AS reading_count, max(value) AS peak_value,
       first(date_time ORDER BY value DESC, date_time) AS peak_time, threshold
FROM {with_session_numbers("high", 6 * 3600)} GROUP BY station_id, session, threshold
"""

LEVEL_FLOW_PAIRS = f"""
WITH pairs AS (
    SELECT f.station_id, f.date_time, f.value AS flow_value, l.date_time AS seen, l.value AS level,
           l.date_time >= f.date_time - INTERVAL 60 MINUTE AS recent
    FROM {MEASURED_FLOWS} f ASOF LEFT JOIN {MEASURED_LEVELS} l
        ON f.station_id = l.station_id AND f.date_time >= l.date_time)
SELECT station_id, date_time, flow_value, if(recent, seen, NULL) AS level_time,
       if(recent, level, NULL) AS level_value
FROM pairs
"""

UPSTREAM_TRAVEL_TIME = f"""
WITH levels AS (SELECT * FROM {MEASURED_LEVELS} WHERE quality IS DISTINCT FROM 'Suspect'),
shifted AS (
    SELECT station_id, downstream_id, date_time, value,
           unnest(generate_series(0, 360, 15))::INT AS lag_minutes
    FROM levels JOIN gauge_stations USING (station_id) WHERE downstream_id <> station_id),
lags AS (
    SELECT u.station_id, downstream_id, lag_minutes, corr(u.value, d.value) AS correlation,
           count(*) AS pair_count
    FROM shifted u JOIN levels d
        ON d.station_id = downstream_id AND d.date_time = u.date_time + to_minutes(lag_minutes)
    GROUP BY ALL
    HAVING count(*) >= 96 AND min(u.value) < max(u.value) AND min(d.value) < max(d.value))
SELECT * FROM lags
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY round(correlation, 9) DESC, lag_minutes) = 1
"""

# All downstream paths. Each stops before revisiting a station, so cycles terminate.
_DOWNSTREAM_PATHS = """
RECURSIVE links AS (
    SELECT station_id, downstream_id FROM gauge_stations
    WHERE downstream_id <> station_id AND downstream_id IN (SELECT station_id FROM gauge_stations)),
walks(origin, place, visited) AS (
    SELECT station_id, station_id, [station_id] FROM gauge_stations
    UNION ALL
    SELECT origin, downstream_id, list_append(visited, downstream_id)
    FROM walks JOIN links ON station_id = place WHERE NOT list_contains(visited, downstream_id))"""

UPSTREAM_STATIONS = f"""
WITH {_DOWNSTREAM_PATHS}
SELECT place AS station_id, origin AS upstream_id, (len(visited) - 1)::INT AS hops
FROM walks WHERE place <> origin
"""

RIVER_BASINS = f"""
WITH {_DOWNSTREAM_PATHS},
endings AS (
    SELECT origin AS place, downstream_id IS NULL AS is_outlet
    FROM walks LEFT JOIN links ON station_id = place
    WHERE downstream_id = origin OR (downstream_id IS NULL AND walks.place = origin)),
ends AS (
    SELECT origin AS station_id, min(place) AS terminus, min(place) FILTER (is_outlet) AS outlet_id,
           (min(len(visited) - 1) FILTER (is_outlet))::INT AS hops_to_outlet
    FROM walks JOIN endings USING (place) GROUP BY origin)
SELECT station_id, min(station_id) OVER w AS basin_id, count(*) OVER w AS basin_size,
       outlet_id, hops_to_outlet
FROM ends WINDOW w AS (PARTITION BY terminus)
"""

REGISTER_AUDIT = f"""
SELECT station_id, 'self_link' AS fault FROM gauge_stations WHERE downstream_id = station_id
UNION ALL
SELECT station_id, 'unlisted_downstream' FROM gauge_stations
WHERE downstream_id NOT IN (SELECT station_id FROM gauge_stations)
UNION ALL
SELECT station_id, 'no_outlet' FROM ({RIVER_BASINS}) WHERE outlet_id IS NULL
UNION ALL
SELECT above.station_id, 'catchment_shrinks'
FROM gauge_stations above JOIN gauge_stations below ON below.station_id = above.downstream_id
WHERE below.catchment_km2 < above.catchment_km2
UNION ALL
SELECT DISTINCT station_id, 'unlisted_with_readings'
FROM level_readings ANTI JOIN gauge_stations USING (station_id) WHERE station_id IS NOT NULL
"""
