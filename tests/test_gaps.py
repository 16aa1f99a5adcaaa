"""Tests for nearest observations, interpolation and the time grid, especially across midnight."""

import pytest

from gaugeflow.operators import gaps
from tests.builders import at, values_in_time_order, rows, series


@pytest.mark.parametrize("first_slot", [10, -1, -3, -5])
def test_four_missing_readings_are_filled_regardless_of_day_boundary(first_slot):
    filled = gaps.fill_short_gaps(
        series([1.0, *[None] * 4, 6.0], first_slot=first_slot)
    )
    assert values_in_time_order(filled) == pytest.approx([1, 2, 3, 4, 5, 6])
    assert values_in_time_order(filled, "is_imputed") == [False, *[True] * 4, False]


@pytest.mark.parametrize(
    "values",
    [[1.0, *[None] * 5, 7.0], {0: 1.0, 1: None, 6: 7.0}, [None, 1.0, None], [None]],
)
def test_long_and_open_ended_gaps_are_not_filled(values):
    filled = gaps.fill_short_gaps(series(values))
    assert rows(filled) == [(*row, False) for row in rows(series(values))]


def test_interpolation_is_time_weighted_and_partitioned_by_station():
    readings = series({0: 0.0, 1: None, 4: 8.0}).union(
        series({0.5: 100.0}, station="b")
    )
    assert rows(gaps.fill_short_gaps(readings).filter("is_imputed"), "value") == [
        (2.0,)
    ]


def test_nearest_observations_skip_empty_and_all_null_days():
    nearest = gaps.nearest_observations(
        series({0: 1.0, 1: 2.0, 500: None, 9000: 3.0, 9001: None})
    )
    assert rows(nearest.drop("station_id", "value")) == [
        (at(0), None, None, at(1), 2.0),
        (at(1), at(0), 1.0, at(9000), 3.0),
        (at(500), at(1), 2.0, at(9000), 3.0),
        (at(9000), at(1), 2.0, None, None),
        (at(9001), at(9000), 3.0, None, None),
    ]


def test_complete_grid_adds_missing_slots_between_off_grid_readings():
    grid = gaps.complete_grid(series({-1.5: 1.0, 0: None, 1.5: 2.0}))
    assert rows(grid, "date_time", "is_added") == [
        (at(-1.5), False),
        (at(-1), True),
        (at(0), False),
        (at(1), True),
        (at(1.5), False),
    ]


def test_gap_report_counts_null_rows_and_ignores_open_ended_gaps():
    readings = series(
        {-9: None, -2: 1.0, -1: 1.0, 4: 1.0, 5: None, 200: None, 400: 1.0, 409: None}
    )
    assert rows(gaps.list_gaps(readings)) == [
        ("a", at(-1), at(4), 4500, 0, True),
        ("a", at(4), at(400), 396 * 900, 2, False),
    ]
