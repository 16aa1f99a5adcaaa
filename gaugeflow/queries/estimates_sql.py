"""DuckDB SQL equivalents of the ``estimates`` queries that have a closed-form solution."""

from gaugeflow.queries.common_sql import CURRENT_FLOWS, CURRENT_LEVELS

_USABLE = "value > 0 AND quality IS DISTINCT FROM 'Suspect'"

_CURVES = f"""
levels AS (SELECT station_id, date_time, value AS level FROM {CURRENT_LEVELS} WHERE {_USABLE}),
flows AS (SELECT station_id, date_time, value AS flow FROM {CURRENT_FLOWS} WHERE {_USABLE}),
curves AS (
    SELECT station_id, count(*) AS pair_count, regr_intercept(ln(flow), ln(level)) AS a,
           regr_slope(ln(flow), ln(level)) AS b, corr(ln(flow), ln(level)) AS r,
           min(level) AS lowest, max(level) AS highest
    FROM levels JOIN flows USING (station_id, date_time) GROUP BY station_id
    HAVING count(*) >= 30 AND min(level) < max(level) AND min(flow) < max(flow))"""

RATING_CURVE_FIT = f"""
WITH {_CURVES}
SELECT station_id, pair_count, exp(a) AS coefficient, b AS exponent, r * r AS r_squared FROM curves
"""

PROVISIONAL_FLOWS = f"""
WITH {_CURVES},
published AS (SELECT station_id, max(date_time) AS last_flow FROM {CURRENT_FLOWS} GROUP BY ALL)
SELECT station_id, date_time, level AS level_value, exp(a + b * ln(level)) AS estimated_flow,
       level < lowest OR level > highest AS extrapolated
FROM levels JOIN curves USING (station_id) JOIN published USING (station_id)
WHERE date_time > last_flow
"""
