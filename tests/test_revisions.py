"""Tests for revision history, lookback windows and raw payload retention."""

from gaugeflow.operators import payloads, revisions, watermarks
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

PAYLOADS_SCHEMA = "payload_id bigint, ingest_date date, body string"


def test_history_skips_redeliveries_and_treats_reverted_value_as_new_version():
    records = [
        delivery(0, value, day)
        for day, value in enumerate([1.0, 1.0, None, None, 1.0], 1)
    ]
    history_df = revisions.build_revision_history(deliveries(*records))
    assert rows(history_df, "version", "value", "valid_from", "valid_to") == [
        (1, 1.0, date_at_offset(1), date_at_offset(3)),
        (2, None, date_at_offset(3), date_at_offset(5)),
        (3, 1.0, date_at_offset(5), None),
    ]
    snapshots = [
        rows(revisions.snapshot_as_of(history_df, date_at_offset(day)), "version")
        for day in (0, 2, 3, 9)
    ]
    assert snapshots == [[], [(1,)], [(2,)], [(3,)]]


def test_lookback_misses_changes_older_than_window():
    deliveries_df = deliveries(
        delivery(0, 1.0), delivery(-96 * 7, 1.0, on=2), delivery(-96 * 7 - 1, 1.0, on=2)
    )
    coverage_df = revisions.lookback_coverage(
        revisions.union_kinds(level=deliveries_df), [0, 7, 8]
    )
    assert rows(coverage_df) == [
        ("level", 0, 3, 2),
        ("level", 7, 3, 1),
        ("level", 8, 3, 0),
    ]


def test_only_previously_published_days_are_restated():
    published = [delivery(0, 5.0), delivery(1, 1.0)]
    deliveries_df = deliveries(
        *published, delivery(0, None, on=2), delivery(96, 1.0, on=2)
    )
    assert rows(revisions.find_restatements(deliveries_df, date_at_offset(2))) == [
        ("a", date_at_offset(0), 1, 3.0, 1.0, 5.0, 1.0)
    ]


def test_lookback_starts_at_utc_midnight():
    deliveries_df = deliveries(delivery(-1, 1.0), delivery(0, 2.0), delivery(None, 3.0))
    assert rows(
        watermarks.filter_to_lookback(deliveries_df, at(96 * 35 + 95)), "value"
    ) == [(2.0,)]


def test_requests_use_per_measure_watermark_when_available():
    deliveries_df = deliveries(
        delivery(-96 * 36, 1.0, measure="x/flow"), delivery(0, None, measure="x/new")
    )
    watermarks_df = watermarks.measure_watermarks(deliveries_df)
    assert rows(watermarks_df, "measure_id", "outside_global_window") == [
        ("x/flow", True),
        ("x/new", False),
    ]

    measures_df = frame(
        [("flow",), ("level",), ("level",), ("",), (None,)], "measure_notation string"
    )
    assert rows(
        watermarks.plan_requests(measures_df, at(0), watermarks_df), "request_url"
    ) == [
        ("id/measures/flow/readings.json?mineq-date=2024-12-29&_limit=5000",),
        ("id/measures/level/readings.json?mineq-date=2025-02-03&_limit=5000",),
    ]


def test_reconciliation_reports_status_of_each_payload():
    # The truncated body is synthetic test data.
    full_body = body(item(0, 1), item(1, 1, dateTime=None))
    bodies = [full_body, body(item(0, 1, remark="é")), body(), full_body[:-2]]
    payloads_df = frame(
        [
            (payload_id, date_at_offset(1), text)
            for payload_id, text in enumerate(bodies)
        ],
        PAYLOADS_SCHEMA,
    )
    report_df = payloads.reconcile_payloads(payloads_df, limit=2).drop("ingest_date")
    assert rows(report_df) == [
        (0, len(full_body), 2, 1, "at_limit"),
        (1, len(bodies[1]) + 1, 1, 1, "ok"),
        (2, len(body()), 0, 0, "empty"),
        (3, len(full_body) - 2, 0, 0, "broken"),
    ]


def test_payload_is_superseded_only_by_later_ingest_date():
    both_slots = body(item(0, 1), item(1, 1))
    first_slot = body(item(0, 2), item(0, 3))
    files = [
        (1, both_slots),
        (1, first_slot),
        (2, first_slot),
        (2, first_slot),
        (1, ""),
    ]
    payloads_df = frame(
        [
            (payload_id, date_at_offset(day), text)
            for payload_id, (day, text) in enumerate(files)
        ],
        PAYLOADS_SCHEMA,
    )
    assert rows(payloads.find_superseded(payloads_df).drop("ingest_date")) == [
        (0, 2, 1, False),
        (1, 1, 0, True),
        (2, 1, 1, False),
        (3, 1, 1, False),
        (4, 0, 0, False),
    ]
