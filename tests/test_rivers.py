"""Tests for flood and drought statistics, as-of joins and river network traversal."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from gaugeflow.operators import hydrology, network
from gaugeflow.operators.neighbours import travel_times
from gaugeflow.operators.pairing import join_as_of
from gaugeflow.operators.sessions import sessions
from tests.builders import at, frame, register, rows, series


def make_daily_flows_df(start_date: date, flows: list):
    records = [
        ("a", start_date + timedelta(offset), flow) for offset, flow in enumerate(flows)
    ]
    return frame(records, "station_id string, date date, flow double").dropna()


def generate_random_links(seed: int) -> dict:
    """Generate random confluences and cycles, a long chain, and a long cycle with a long tail."""
    rng = random.Random(seed)
    names = [f"r{index}" for index in range(60)]
    links = {
        name: rng.choice([*names, *[None] * 4, "unlisted", name]) for name in names
    }
    links |= {f"c{index}": f"c{index + 1}" for index in range(37)}
    nodes = rng.sample(range(40), 40)
    edges = zip(nodes, [*nodes[1:], nodes[19]], strict=True)
    return links | {f"l{upstream}": f"l{downstream}" for upstream, downstream in edges}


def walk(links: dict, station: str) -> list[str]:
    path = [station]
    while links[path[-1]] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


def test_upstream_stations_match_brute_force_traversal():
    links = generate_random_links(1)
    paths = [
        (dst, src, hops) for src in links for hops, dst in enumerate(walk(links, src))
    ]
    expected = sorted(path for path in paths if path[2])
    assert rows(network.find_upstream_stations(register(links))) == expected
    nearby_df = network.find_upstream_stations(register(links), max_hops=3)
    assert rows(nearby_df) == [path for path in expected if path[2] <= 3]


@pytest.mark.parametrize("seed", [1, 2])
def test_basins_match_brute_force_traversal(seed):
    links = generate_random_links(seed)
    expected = []
    for station in sorted(links):
        path = walk(links, station)
        members = [other for other in links if path[-1] in walk(links, other)]
        has_outlet = len(walk(links, path[-1])) == 1
        outlet = (path[-1], len(path) - 1) if has_outlet else (None, None)
        expected.append((station, min(members), len(members), *outlet))
    assert rows(network.assign_river_basins(register(links))) == expected


def test_register_faults_are_classified():
    stations_df = register(
        {"a": "b", "b": "a", "c": "a", "d": "d", "e": "x", "sound": "d"}
    )
    stations_df = stations_df.withColumn(
        "catchment_km2", expr("if(station_id = 'c', 9.0, 1.0)")
    )
    assert rows(network.find_register_faults(stations_df, series([1.0, 2.0], "x"))) == [
        ("a", "no_outlet"),
        ("b", "no_outlet"),
        ("c", "catchment_shrinks"),
        ("c", "no_outlet"),
        ("d", "self_link"),
        ("e", "unlisted_downstream"),
        ("x", "unlisted_with_readings"),
    ]


def test_annual_maximum_uses_date_of_first_occurrence():
    maxima_df = hydrology.annual_maxima(
        make_daily_flows_df(date(1969, 9, 28), [1.0, 5.0, 5.0, 2.0]), min_days=3
    )
    assert rows(maxima_df) == [
        ("a", 1968, 5.0, date(1969, 9, 29), 3, True),
        ("a", 1969, 2.0, date(1969, 10, 1), 1, False),
    ]


def test_design_flood_uses_gumbel_frequency_factor():
    maxima_df = frame(
        [("a", flow, flow < 999) for flow in (90.0, 90.0, 100.0, 110.0, 110.0, 999.0)],
        "station_id string, max_flow double, usable boolean",
    )
    floods_df = hydrology.flood_frequency(maxima_df, register({}), return_years=[100])
    assert rows(floods_df) == [
        ("a", 100, 5, pytest.approx(100 + 3.137 * 10, abs=0.01), None)
    ]


def test_flow_duration_curve_ranks_tied_flows_separately():
    flows_df = make_daily_flows_df(date(2000, 1, 1), [0.0, 9.0, 9.0, 4.0])
    curve_df = hydrology.flow_duration_curve(flows_df, [1, 50, 51, 99])
    assert rows(curve_df, "exceedance_percent", "flow") == [
        (1, 9),
        (50, 9),
        (51, 4),
        (99, 0),
    ]


def test_low_flow_window_spans_year_boundary_but_not_missing_days():
    flows_df = make_daily_flows_df(
        date(1999, 12, 26), [7.0] * 7 + [0.0, None] + [0.0] * 6
    )
    assert rows(hydrology.low_flow_minima(flows_df)) == [("a", 2000, 2, 6.0)]


def test_gap_equal_to_timeout_continues_session():
    readings_df = series(dict.fromkeys([-3, 2, 8, *range(90, 300, 5)], 1.0))
    assert rows(sessions(readings_df, 4500)) == [
        ("a", at(-3), at(2), 2),
        ("a", at(8), at(8), 1),
        ("a", at(90), at(295), 42),
    ]


def test_as_of_join_matches_flow_to_latest_level_within_one_hour():
    levels_df = series({-2: 1.0, -1: None, 4: 2.0})
    flows_df = series({-3: 10.0, 0: None, 2: 20.0, 3: 30.0, 4: 40.0})
    assert rows(
        join_as_of(levels_df, flows_df), "flow_value", "level_time", "level_value"
    ) == [
        (10.0, None, None),
        (20.0, at(-2), 1.0),
        (30.0, None, None),
        (40.0, at(4), 2.0),
    ]


@pytest.mark.parametrize("delay", [0, 24])
def test_travel_time_recovers_known_lag_from_off_grid_readings(delay):
    rng = random.Random(delay)
    signal = {slot + 0.2: rng.random() for slot in range(-100, 100) if slot % 7}
    readings_df = (
        series(signal, "top")
        .union(
            series(
                {slot + delay: 2 * value for slot, value in signal.items()}, "middle"
            )
        )
        .union(series(dict.fromkeys(signal, 0.1), "constant"))
    )
    travel_times_df = travel_times(
        readings_df, register({"top": "middle", "middle": "constant"})
    )
    assert rows(travel_times_df) == [
        ("top", "middle", 15 * delay, pytest.approx(1), len(signal))
    ]
