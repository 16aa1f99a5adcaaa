"""Tests for parsing timestamps, numbers, keys and JSON. The malformed inputs are synthetic."""

import hashlib
from datetime import UTC, date, datetime

from pyspark.sql.functions import array_size, col, zeroifnull

from gaugeflow.functions import documents, instants, text
from tests.builders import frame, measure_id, rows


def check(column_func, cases: dict, data_type: str = "string") -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    inputs = frame([(value,) for value in cases], f"given {data_type}")
    assert dict(rows(inputs.withColumn("result", column_func(col("given"))))) == cases


def test_parse_instant_accepts_supported_formats():
    ten_am_utc = datetime(2025, 3, 9, 10, tzinfo=UTC)
    cases = {
        "2025-03-09T10:00:00Z": ten_am_utc,
        "2025-03-09T10:00:00": ten_am_utc,
        "2025-03-09 10:00:00": ten_am_utc,
        "2025-03-09T11:30:00+01:30": ten_am_utc,
        "2025-03-08T23:00:00-11:00": ten_am_utc,
        "2025-03-09T10:00:00.25Z": ten_am_utc.replace(microsecond=250_000),
        "2025-03-09T02:00:00": ten_am_utc.replace(hour=2),
        "2025-03-09": ten_am_utc.replace(hour=0),
    }
    check(instants.parse_instant, cases)


def test_parse_instant_returns_null_for_invalid_timestamps():
    incomplete = [
        "2025",
        "2025-03",
        "2025-03-09T10",
        "2025-03-09T10:00",
        "2025-3-9",
        "10:00:00",
    ]
    out_of_range = [
        "2025-02-29",
        "2025-03-09T24:00:00",
        "0000-01-01",
        "2025-03-09T10:00:00+99:00",
    ]
    malformed = [
        "09/03/2025 10:00",
        " 2025-03-09",
        "2025-03-09\n",
        "2025-03-09Z",
        "now",
        "",
        None,
    ]
    check(instants.parse_instant, dict.fromkeys(incomplete + out_of_range + malformed))


def test_utc_date_handles_timestamps_before_and_after_epoch():
    times = [
        datetime(2025, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    check(instants.utc_date, {time: time.date() for time in times}, "timestamp")


def test_water_year_starts_on_first_of_october():
    check(
        instants.water_year, {date(2020, 9, 30): 2019, date(2020, 10, 1): 2020}, "date"
    )


def test_parse_number_accepts_only_finite_json_numbers():
    invalid = [
        "1,5",
        "<0.1",
        "1|2",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p2",
        "+1",
        "",
        None,
    ]
    check(
        text.parse_number,
        {"1.5": 1.5, "-0.25": -0.25, "2E3": 2000} | dict.fromkeys(invalid),
    )


def test_station_key_keeps_hyphens_and_is_never_empty():
    cases = {
        measure_id("ab-12-cd"): "ab-12-cd",
        measure_id("ab_w2", "flow"): "ab_w2",
        measure_id("ab-flow-cd"): "ab",
        measure_id("ab", "rainfall"): None,
        measure_id("ab", "LEVEL"): None,
        measure_id(""): None,
        None: None,
    }
    check(text.station_key, cases)


def test_clean_text_strips_only_leading_and_trailing_unicode_whitespace():
    check(text.clean_text, {"\t\u00a0a \n b\u3000\n": "a \n b", " \n": "", None: ""})


def test_unknown_quality_maps_to_sentinel_code():
    check(
        text.quality_code,
        {"unchecked": 0, "checked": 1, "estimated": -1, "good": -1, None: -1},
    )


def test_digest_ignores_only_trailing_line_feeds():
    expected = hashlib.sha256("\né ".encode()).hexdigest()
    check(text.body_digest, {"\né \n\n": expected, "\né ": expected})


def test_items_are_parsed_only_from_a_single_complete_json_object():
    valid_body = '{"items": [{"value": 1}, {"value": 2}], "misfit": 1}'
    with_trailing_data = [
        valid_body + suffix
        for suffix in ("}", "]", " x", ",", f",{valid_body}", valid_body)
    ]
    truncated = [valid_body[:length] for length in range(len(valid_body))]
    malformed = [
        f"[{valid_body}]",
        "{'items': [1]}",
        '{"items": [NaN]}',
        '{"items": "[1]"}',
        "null",
        None,
    ]
    cases = {valid_body: 2, f"\n {valid_body}\r\n": 2} | dict.fromkeys(
        with_trailing_data + truncated + malformed, 0
    )
    check(documents.item_count, cases)
    check(
        lambda body: zeroifnull(array_size(documents.parse_reading_items(body))), cases
    )


def test_item_with_wrong_type_does_not_affect_other_items():
    cases = {
        '{"items": [7, {"value": 1}, null, [2], {"value": "2"}]}': [
            None,
            "1",
            None,
            None,
            "2",
        ],
        '{"items": [{"measure": ["x"], "value": 1}, {"measure": "", "value": 2}]}': [
            "1",
            "2",
        ],
    }
    check(lambda body: documents.parse_reading_items(body)["value"], cases)
