"""Tests for type casting, validation and deduplication of readings."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.operators.dedup import get_current_readings, deduplicate_prefer_non_null
from gaugeflow.operators.readings import (
    enforce_schema,
    split_valid,
    filter_verified,
    parse_typed_items,
)
from gaugeflow.schemas import SILVER
from tests.builders import (
    at,
    body,
    deliveries,
    delivery,
    frame,
    item,
    date_at_offset,
    rows,
)

RAW_READINGS_SCHEMA = (
    "station_id string, measure_id string, date_time string, value string"
)

deliveries_strategy = st.lists(
    st.builds(
        delivery,
        slot=st.sampled_from([0, 1, None]),
        value=st.sampled_from([None, -1.0, 0.0, 2.5]),
        on=st.integers(1, 2),
        station=st.sampled_from(["a", None]),
        quality=st.sampled_from([None, "", "Good", "good", "é"]),
        measure=st.sampled_from([None, "m", "n"]),
    ),
    min_size=8,
)


def test_enforce_schema_casts_strings_and_adds_missing_quality():
    raw_df = frame(
        [("a", "m", "2025-03-10T00:15:00", "1.5"), ("b", "m", "soon", "high")],
        RAW_READINGS_SCHEMA,
    )
    assert rows(enforce_schema(raw_df)) == [
        ("a", "m", at(1), 1.5, None),
        ("b", "m", *[None] * 3),
    ]


def test_enforce_schema_keeps_typed_columns_and_drops_extras_unless_requested():
    typed_df = deliveries(delivery(0, 1.5, quality="Unchecked"))
    assert rows(enforce_schema(typed_df)) == [("a", "m", at(0), 1.5, "Unchecked")]
    assert enforce_schema(typed_df, carry=["ingest_date"]).columns[0] == "ingest_date"


def test_only_items_with_missing_keys_are_quarantined():
    items = [
        item(0, "n/a"),
        item(1, 1, dateTime="n/a"),
        item(2, 2, kind="rain", dateTime=None),
    ]
    valid_df, rejected_df = split_valid(
        parse_typed_items(frame([(body(*items),)], "body string"))
    )
    assert rows(valid_df, "item_index", "value") == [(0, None)]
    assert rows(rejected_df, "item_index", "raw_time", "reason") == [
        (1, "n/a", "bad_time"),
        (2, None, "no_station"),
    ]


def test_newer_null_overwrites_value_unless_non_null_is_preferred():
    deliveries_df = deliveries(
        delivery(0, 1.0), delivery(0, 1.0), delivery(0, None, on=2)
    )
    assert rows(get_current_readings(deliveries_df), "value", "ingest_date") == [
        (None, date_at_offset(2))
    ]
    assert rows(deduplicate_prefer_non_null(deliveries_df), "value") == [(1.0,)]


def test_measures_overwrite_each_other_unless_key_includes_measure_id():
    deliveries_df = deliveries(
        delivery(0, 1.0, measure="level"), delivery(0, 30.0, measure="flow")
    )
    assert rows(get_current_readings(deliveries_df), "value") == [(30.0,)]
    assert (
        get_current_readings(deliveries_df, ["station_id", "measure_id"]).count() == 2
    )


@settings(max_examples=12, deadline=None, derandomize=True)
@given(deliveries_strategy)
def test_deduplication_matches_sort_based_reference_and_is_idempotent(records):
    def precedence(row):
        _, measure, _, value, quality, ingest_date = row
        tiebreakers = [(text is None, text or "") for text in (quality, measure)]
        return -ingest_date.toordinal(), value is None, -(value or 0), tiebreakers

    expected_by_key = {}
    for row in sorted(records, key=precedence):
        if row[0] and row[2]:
            expected_by_key.setdefault((row[0], row[2]), row)

    deduplicated_df = get_current_readings(deliveries(*records, *records))
    assert set(rows(deduplicated_df)) == set(expected_by_key.values())
    assert rows(get_current_readings(deduplicated_df)) == rows(deduplicated_df)


def test_filter_verified_keeps_only_good_non_imputed_readings():
    flags = [("Good", False), ("Good", True), ("good", False), (None, False)]
    silver_df = frame(
        [("a", "m", at(slot), 1.0, *flag) for slot, flag in enumerate(flags)], SILVER
    )
    assert rows(filter_verified(silver_df), "date_time") == [(at(0),)]
