"""Tests comparing percentiles, sketches and outlier limits with brute-force results."""

import math

import numpy as np
import pytest

from gaugeflow.operators import distributions
from gaugeflow.queries import summaries
from gaugeflow.queries.common_sql import HAS_KEY, LEVELS, MEASURED_LEVELS
from tests.builders import rows, series
from tests.comparison import run_sql


@pytest.mark.parametrize(
    ("count", "decimals"), [(1, 3), (10, 3), (11, 3), (30_011, 9), (30_011, 1)]
)
def test_percentile_filter_uses_exact_threshold(count, decimals):
    values = np.random.default_rng(count).lognormal(size=count).round(decimals).tolist()
    threshold = sorted(values)[math.ceil(9 * count / 10) - 1]
    above_threshold = distributions.filter_above_percentile(
        series([*values, None]).repartition(4), 90
    )
    assert rows(above_threshold, "value", "threshold") == [
        (value, threshold) for value in sorted(values) if value > threshold
    ]


def test_sigma_clipping_matches_brute_force_and_stops_at_max_iterations():
    values = np.array([1.0, 1.1, 1.2] * 30 + [10.0**power for power in range(1, 6)])
    inliers = values
    for _ in range(3):
        inliers = inliers[abs(inliers - inliers.mean()) <= 4 * inliers.std() + 1e-9]

    readings = series(values.tolist()).union(series([0.1] * 7 + [None], "constant"))
    limits = distributions.compute_robust_limits(readings, 4, 3)
    assert rows(limits) == [
        (
            "a",
            len(inliers),
            3,
            inliers.min(),
            inliers.max(),
            pytest.approx(inliers.mean()),
        ),
        ("constant", 7, 0, 0.1, 0.1, pytest.approx(0.1)),
    ]


@pytest.mark.parametrize("tables", ["odd_data", "medium_data"])
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = (
        f"SELECT station_id, list(value) AS levels FROM {MEASURED_LEVELS} GROUP BY ALL"
    )
    levels_by_station = {
        row["station_id"]: row["levels"] for row in run_sql(sql, data_dir).to_pylist()
    }

    result = rows(summaries.approx_level_percentiles(spark, data_dir))
    assert len(result) == 4 * len(levels_by_station)
    for station, percentile, count, level in result:
        values = np.array(levels_by_station[station])
        assert count == len(values)
        assert level in values
        assert (values < level).sum() <= (percentile + 1) / 100 * count + 1
        assert (values <= level).sum() >= (percentile - 1) / 100 * count - 1


@pytest.mark.parametrize("tables", ["odd_data", "medium_data"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT date_time::DATE AS date, count(*), count(DISTINCT (station_id, date_time)),
               count(DISTINCT station_id)
        FROM {LEVELS} WHERE {HAS_KEY} GROUP BY ROLLUP (date) ORDER BY date NULLS FIRST"""
    exact_counts = (row.values() for row in run_sql(sql, data_dir).to_pylist())
    assert rows(summaries.approx_overlap_profile(spark, data_dir)) == [
        (
            date,
            row_count,
            pytest.approx(reading_count, 0.05, 2),
            pytest.approx(station_count, 0.05, 2),
        )
        for date, row_count, reading_count, station_count in exact_counts
    ]
