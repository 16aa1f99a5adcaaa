"""Test the built-in queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from gaugeflow.queries import (
    landing,
    loading,
    revisions,
    rivers,
    summaries,
    water_quality,
)
from tests.builders import at, body, delivery, item, date_at_offset, rows, write_tables

# Slot 0 is corrected, slot 1 retracted, slot 2 backfilled and slot 3 redelivered unchanged.
LEVEL_DELIVERIES = [
    *(delivery(0, 1.0, 1, quality="Unchecked"), delivery(0, 1.5, 3)),
    *(delivery(1, 2.0, 1, quality="Unchecked"), delivery(1, None, 3)),
    *(delivery(2, None, 1, quality="Unchecked"), delivery(2, 4.0, 2)),
    *(delivery(3, 5.0, 2), delivery(3, 5.0, 3), delivery(3, 5.0, 3)),
    delivery(-11 * 96, 6.0, 3),
    delivery(None, 7.0, 1),
]

_MEASURES = [
    {"@id": "m", "parameter": "CONDUCTIVITY", "notation": " c ", "unitName": " uS\n"},
    {"@id": "p", "parameter": "pH"},
]
_STATION = {"label": "\tWeir ", "riverName": "Wend ", "status": [{"label": "OPEN"}, {}]}
_SAMPLES = [
    item(0, 2),
    item(0, "x", dateTime="?", quality=None),
    item(-960, 9),
    item(0, "4"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("examples"),
        level_readings=LEVEL_DELIVERIES,
        flow_readings=[delivery(0, 30.0, 20), delivery(0, 31.0, 40)],
        station_documents=[(1, body(_STATION | {"measures": _MEASURES}))],
        measure_responses=[("m", 200, body(*_SAMPLES)), ("p", 500, body(item(0, 7)))],
        bronze_payloads=[
            (1, date_at_offset(1), None, body(item(0, 1), item(-1, 1), {})),
            (2, date_at_offset(2), None, body(item(0, 1), indent=1)),
            (3, date_at_offset(2), None, "<html>"),
        ],
    )
    return lambda query, *columns: rows(query(spark, data_dir), *columns)


def test_monthly_completeness(run):
    assert run(summaries.monthly_completeness) == [
        ("a", date(2025, 2, 1), 2, 1, 1, 1 / 192),
        ("a", date(2025, 3, 1), 10, 9, 3, 3 / 960),
    ]


def test_daily_profile(run):
    assert run(summaries.daily_profile) == [
        (None, 1),
        (date_at_offset(-11), 1),
        (date_at_offset(0), 9),
    ]


def test_source_profile(run):
    assert run(landing.source_profile) == [
        (None, 1),
        (date_at_offset(-1), 1),
        (date_at_offset(0), 2),
    ]


def test_quality_transitions(run):
    assert run(revisions.quality_transitions) == [
        ("Good", "Good", 1, 0, 0, 0, None),
        ("Unchecked", "Good", 3, 1, 1, 1, 0.5),
    ]


def test_publication_lag(run):
    assert run(revisions.publication_lag) == [
        ("flow", 20, 1, 1.0),
        ("level", 1, 3, 0.6),
        ("level", 2, 1, 0.8),
        ("level", 14, 1, 1.0),
    ]


def test_merge_change_counts(run):
    assert run(revisions.merge_change_counts) == [
        (date_at_offset(1), 3, 0, 0, 3),
        (date_at_offset(2), 1, 1, 0, 4),
        (date_at_offset(3), 1, 2, 1, 5),
    ]


def test_merge_outcomes(run):
    assert run(loading.merge_upsert, "date_time", "value", "outcome") == [
        (at(-11 * 96), 6.0, "inserted"),
        (at(0), 1.5, "updated"),
        (at(1), None, "updated"),
        (at(2), 4.0, "kept"),
        (at(3), 5.0, "updated"),
    ]


def test_merge_idempotency(run):
    assert run(loading.merge_idempotency) == [(1, 4, 5, 2), (2, 5, 5, 0)]


def test_latest_readings(run):
    assert run(water_quality.latest_readings) == [
        ("m", 1, at(0), 2.0, "Good"),
        ("m", 2, at(0), 4.0, "Good"),
        ("m", 3, at(-960), 9.0, "Good"),
        ("m", 4, None, None, "Unknown"),
    ]


def test_enriched_readings(run):
    expected_metadata = (
        "Weir",
        "Wend",
        None,
        "open",
        "",
        "CONDUCTIVITY",
        "uS",
        " c ",
        "m",
    )
    assert run(water_quality.enrich_readings) == [
        (*expected_metadata, None, None, "unknown"),
        (*expected_metadata, at(-960), 9.0, "good"),
        (*expected_metadata, at(0), 2.0, "good"),
        (*expected_metadata, at(0), 4.0, "good"),
    ]


def test_water_quality_rollup(run):
    assert run(water_quality.water_quality_rollup) == [
        ("CONDUCTIVITY", "uS", None, None, 3, 2.0, 9.0, 5.0),
        ("CONDUCTIVITY", "uS", "Wend", None, 3, 2.0, 9.0, 5.0),
        ("CONDUCTIVITY", "uS", "Wend", date(2025, 2, 1), 1, 9.0, 9.0, 9.0),
        ("CONDUCTIVITY", "uS", "Wend", date(2025, 3, 1), 2, 2.0, 4.0, 3.0),
    ]


def test_high_water_events(spark, tmp_path):
    # The threshold is the 36th of 40 sorted levels. Slot 34 is exactly six hours after slot 10,
    # so it extends that event; slot 59 follows a longer gap and starts a new one.
    high_levels = {9: 2.0, 10: 3.0, 34: 3.0, 59: 5.0}
    levels = [delivery(slot, high_levels.get(slot, 1.0)) for slot in [*range(39), 59]]
    levels.append(delivery(45, 9.0, quality="Suspect"))
    data_dir = write_tables(tmp_path, level_readings=levels)
    assert rows(rivers.high_water_events(spark, data_dir)) == [
        ("a", at(9), at(34), 3, 3.0, at(10), 1.0),
        ("a", at(59), at(59), 1, 5.0, at(59), 1.0),
    ]


def test_flood_trend(spark, tmp_path):
    # Nine of ten pairs increase and one is tied, so the Mann-Kendall variance is
    # (5*4*15 - 2*1*9) / 18.
    peaks_by_station = {"a": [1, 2, 2, 4, 5], "flat": [3] * 5, "short": [1, 2, 3, 4]}
    flows = [
        (
            station,
            None,
            datetime(2000 + year, 10, 1, tzinfo=UTC) + timedelta(day),
            peak,
            "Good",
        )
        for station, peaks in peaks_by_station.items()
        for year, peak in enumerate(peaks)
        for day in range(270)
    ]
    assert rows(
        rivers.flood_trend(spark, write_tables(tmp_path, archive_flows=flows))
    ) == [
        ("a", 5, 9, 1.0, pytest.approx(8 / (282 / 18) ** 0.5), "rising"),
        ("flat", 5, 0, 0.0, 0.0, "none"),
    ]


def test_malformed_payloads_yield_no_valid_readings(spark, tmp_path):
    valid_body = body(item(0, 1))
    bodies = [
        f"{valid_body},null]}} <html>",
        f'{valid_body},{{"seal":"1"}}]}}',
        body(json.dumps(item(0, 1))),
    ]
    payloads = [
        (payload_id, date_at_offset(1), None, text)
        for payload_id, text in enumerate(bodies)
    ]
    typed_df = landing.typed_readings(
        spark, write_tables(tmp_path, bronze_payloads=payloads)
    )
    assert rows(typed_df) == [(2, 0, date_at_offset(1), None, None, None, None, None)]
