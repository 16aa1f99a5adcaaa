"""Tests for flatline, spike and low-volume detection and the quality gate rules."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.operators import anomalies, flatlines
from gaugeflow.operators.neighbours import check_flatlines
from tests.builders import (
    at,
    deliveries,
    delivery,
    date_at_offset,
    register,
    rows,
    series,
)


@pytest.mark.parametrize(
    ("values", "alerts"),
    [
        ([2.5] * 23, 0),
        ([2.5] * 24, 1),
        ([2.5] * 300, 277),
        ([2.5, 2.51] * 24, 0),
        ([2.5] * 12 + [None] * 200 + [2.5] * 12, 1),
        ([float("nan")] * 30, 0),
    ],
)
def test_flatline_alerts_start_at_24th_identical_reading(values, alerts):
    assert flatlines.flatline_alerts(series(values, first_slot=-10)).count() == alerts


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    steps=st.lists(
        st.tuples(
            st.sampled_from([1, 1, 1, 1, 40, 300]),
            st.sampled_from([1.0] * 5 + [2.0, None]),
        ),
        min_size=60,
    ),
    length=st.integers(1, 6),
)
def test_runs_merged_across_days_match_sequential_scan(steps, length):
    values, slot = {}, 0
    for step, value in steps:
        slot += step
        values[slot] = value
    non_null_slots = [slot for slot, value in values.items() if value is not None]
    runs = [
        (value, list(map(at, run)))
        for value, run in groupby(non_null_slots, values.get)
    ]
    long_runs = [(value, times) for value, times in runs if len(times) >= length]

    assert rows(flatlines.flatline_alerts(series(values), length=length)) == [
        ("a", time, value) for value, times in long_runs for time in times[length - 1 :]
    ]
    assert rows(flatlines.flatline_episodes(series(values), length=length)) == [
        ("a", times[0], times[-1], times[length - 1], value, len(times))
        for value, times in long_runs
    ]


def test_runs_with_same_value_form_one_alert_group_but_separate_episodes():
    readings = series([2.5] * 25 + [3.0] + [2.5] * 24)
    groups = flatlines.group_alerts(flatlines.flatline_alerts(readings))
    assert rows(groups) == [("a", 2.5, at(23), at(49), 3)]
    assert flatlines.flatline_episodes(readings).count() == 2


def test_alert_context_covers_seven_hours_for_all_stations_or_same_station():
    readings = series([2.5] * 30).union(
        series({-6: 1.0, -5: None, 23: 1.0, 24: 1.0}, "b")
    )
    alerts = flatlines.flatline_alerts(readings)
    other_station_context = flatlines.get_alert_context(readings, alerts).filter(
        "station_id = 'b'"
    )
    assert rows(other_station_context, "date_time", "alert_time") == [
        (at(-5), at(23)),
        (at(23), at(23)),
    ]
    assert (
        flatlines.get_alert_context(readings, alerts, same_station=True).count() == 24
    )
    assert flatlines.get_alert_context(readings, alerts.limit(0)).isEmpty()


def test_neighbour_check_distinguishes_stuck_sensor_from_calm_river():
    readings = (
        series({-1: 9.0, 0: 1.0, 23: 1.02, 23.5: 9.0}, "still")
        .union(series({0: 1.0, 10: 1.021}, "rising"))
        .union(series({5: 1.0}, "sparse"))
    )
    for station in "abc":
        readings = readings.union(series([2.5] * 24, station))
    stations = register({"a": "still", "still": "a", "rising": "b", "c": "sparse"})
    verdicts = check_flatlines(readings, stations).drop("start_time", "end_time")
    assert rows(verdicts) == [
        ("a", 1, 0.02, "calm"),
        ("b", 1, 0.021, "stuck"),
        ("c", 0, None, "unknown"),
    ]


@pytest.mark.parametrize(
    ("values", "directions"),
    [
        ({-2: 1.0, 0: 1.301, 2: 1.0}, [("up",)]),
        ({-2: 1.0, -1: 0.5, 0: None, 1: 1.0}, [("down",)]),
        ({-1: 1.0, 0: 1.3, 1: 1.0}, []),
        ({-3: 1.0, 0: 2.0, 1: 1.0}, []),
        ({-1: 1.0, 0: 2.0, 1: 3.0}, []),
        ({0: 2.0, 1: 1.0}, []),
    ],
)
def test_spike_must_deviate_from_nearby_readings_on_both_sides(values, directions):
    assert rows(anomalies.detect_spikes(series(values)), "direction") == directions


def test_non_reporting_station_alerts_until_baseline_is_zero():
    readings = series([1.0] * 84).union(series({96 * 20: 1.0}, "b"))
    assert rows(anomalies.detect_low_volume(readings)) == [
        ("a", date_at_offset(day), 0, 84 / day) for day in range(1, 8)
    ]


def test_clock_faults_include_shifted_and_future_timestamps_but_not_extra_readings():
    shifted = [delivery(slot, 1.0, station="shifted") for slot in (0, 1.2, 2.2)]
    oversampled = [
        delivery(slot, 1.0, station="eager") for slot in (0, 0.2, 0.4, 0.6, 1)
    ]
    future_dated = [
        delivery(96 * 3, 1.0, ingest_day, station="early") for ingest_day in (1, 4)
    ]
    assert rows(
        anomalies.detect_clock_faults(deliveries(*shifted, *oversampled, *future_dated))
    ) == [
        ("early", date_at_offset(3), 1, None, 1),
        ("shifted", date_at_offset(0), 3, 180, 0),
    ]


def test_sensors_are_compared_only_where_both_have_a_value():
    readings = series([1.0, 1.0, 1.0, 1.0]).union(series([1.02, 1.5, None]))
    assert rows(anomalies.compute_sensor_disagreement(readings)) == [
        ("a", date_at_offset(0), 2, 1, pytest.approx(0.26), 0.5)
    ]
