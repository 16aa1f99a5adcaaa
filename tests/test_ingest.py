"""Tests for fetching and landing responses. The transport is stubbed; no socket is opened."""

import io
import json
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from gaugeflow.plans.ingest import StationFetchFailed, fetch_gauges, ingest_readings
from gaugeflow.queries import loading
from gaugeflow.sources import service
from gaugeflow.sources.service import HttpService
from gaugeflow.sources.store import Store
from tests.builders import at, body, frame, item, date_at_offset, rows, write_tables

BASE_URL = "https://gauges.example/api/"


def make_client(transport) -> HttpService:
    return HttpService(
        BASE_URL, connections=2, first_pause_seconds=0, transport=transport
    )


def listed(*stations: str):
    return frame(
        [(f"{station}-level",) for station in stations], "measure_notation string"
    )


def gauge_service(url: str, timeout: float) -> tuple[int, str]:
    """Simulate a response or timeout based on the station name in the URL."""
    assert url.startswith(f"{BASE_URL}id/")
    assert timeout == 30
    if "stations/" in url:
        return (404, "") if "gone" in url else (200, body({}))
    if "slow" in url:
        raise TimeoutError("timed out")
    if "busy" in url:
        return 503, body(item(0, 1))
    return 200, (
        body(item(0, 1), item(1, 1))
        if "full" in url and "offset" not in url
        else body()
    )


def paginated_transport(url: str, timeout: float) -> tuple[int, str]:
    """Serve 12,000 readings at 30-second intervals in pages of 5,000."""
    offset = int(url.partition("&_offset=")[2] or 0)
    return 200, body(
        *(item(index / 30, index) for index in range(12_000)[offset : offset + 5_000])
    )


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.watermark.seed(at(0))
    return store


def test_pagination_stops_when_service_ignores_offset(store):
    same_page_client = make_client(lambda url, timeout: (200, '{"items": [1]}'))
    ingest_readings(store, same_page_client, listed("a"), date_at_offset(1), limit=1)
    assert rows(store.fetch_log.read(), "error") == [
        (None,),
        *[("same as the page before",)] * 2,
    ]


def test_rerun_overwrites_only_successfully_fetched_files(store, tmp_path):
    def read_bronze_files() -> dict:
        return {
            path.name: json.loads(path.read_text())
            for path in tmp_path.glob("bronze/*/*/*")
        }

    measures = listed("_a/b", "_a.b")
    ingest_readings(
        store,
        make_client(lambda url, timeout: (200, '{"items": [1]}')),
        measures,
        date_at_offset(1),
    )
    original_files = read_bronze_files()
    partial_outage_client = make_client(
        lambda url, timeout: (503 if "_a/b" in url else 200, '{"items": [1, 2]}')
    )
    report = ingest_readings(store, partial_outage_client, measures, date_at_offset(1))

    assert rows(report, "error", "landed", "item_count") == [
        (None, True, 2),
        ("HTTP 503", True, 1),
    ]
    assert sorted(content["items"] for content in read_bronze_files().values()) == [
        [1],
        [1, 2],
    ]
    assert read_bronze_files().keys() == original_files.keys()
    assert all(
        "a-b-level" in name and name.endswith(".json") for name in original_files
    )


def test_future_watermark_does_not_block_ingestion(store, caplog):
    store.watermark.write(at(0).replace(year=2099))
    [(url,)] = rows(
        ingest_readings(
            store, make_client(gauge_service), listed("idle"), date_at_offset(35)
        ),
        "request_url",
    )
    assert f"mineq-date={date_at_offset(0)}" in url
    assert "a clock is wrong" in caplog.text


def test_failures_are_logged_and_other_measures_are_ingested(store):
    measures = listed("busy", "full", "full", "idle", "quiet", "slow")
    for _ in range(2):
        report = ingest_readings(
            store, make_client(gauge_service), measures, date_at_offset(1), limit=2
        )

    assert rows(report.drop("ingest_date", "request_url", "body_sha256")) == [
        ("busy-level", 503, "HTTP 503", False, None, False),
        ("full-level", 200, None, True, 2, True),
        ("idle-level", 200, None, True, 0, False),
        ("quiet-level", 200, None, True, 0, False),
        ("slow-level", None, "TimeoutError('timed out')", False, None, False),
    ]
    assert (
        store.bronze.read(date_at_offset(1)).count() == 4
    ), "three first pages and one second page"
    assert store.watermark.read() == at(0)


def test_ingestion_requires_watermark(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="seed the watermark"):
        ingest_readings(
            Store(spark, str(tmp_path)),
            make_client(gauge_service),
            listed("idle"),
            date_at_offset(1),
        )


def test_station_failure_raises_but_readings_failure_is_reported(store):
    responses = fetch_gauges(
        store, make_client(gauge_service), listed("busy"), date_at_offset(1)
    )
    assert rows(responses, "kind", "error", "item_count") == [
        ("readings", "HTTP 503", None),
        ("station", None, 1),
    ]
    with pytest.raises(StationFetchFailed, match="gone.json: HTTP 404"):
        fetch_gauges(
            store, make_client(gauge_service), listed("idle", "gone"), date_at_offset(1)
        )


def test_recorded_fetch_skips_readings_for_failed_stations(spark, tmp_path):
    format_url = (
        "id/measures/{}-level/readings.json?mineq-date=2025-02-03&_limit=5000".format
    )
    stations = {"empty": (200, body()), "gone": (404, body({})), "up": (200, body({}))}
    data_dir = write_tables(
        tmp_path,
        load_watermark=[("2025-03-10",)],
        ingest_measures=[(f"{name}-level", None) for name in [*stations, "mute"]],
        station_responses=[
            (f"id/stations/{name}.json", *stations[name]) for name in stations
        ],
        feed_responses=[(format_url(name), 200, body(item(0, 1))) for name in stations],
        feed_pages=[],
    )
    assert rows(
        loading.live_fetch(spark, data_dir), "request_url", "outcome", "error"
    ) == [
        (format_url("up"), "fetched", None),
        ("id/stations/empty.json", "aborted", "no station in the answer"),
        ("id/stations/gone.json", "aborted", "HTTP 404"),
        ("id/stations/mute.json", "aborted", "TimeoutError('no answer within 30 s')"),
        ("id/stations/up.json", "fetched", None),
    ]


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([429, 500, 200], 200), ([404, 200], 404), ([503] * 3 + [200], 503)],
)
def test_retries_only_transient_failures(statuses, final):
    def transport(url: str, timeout: float) -> tuple[int, str]:
        return statuses.pop(0), ""

    responses = make_client(transport).fetch(frame([("x",)], "request_url string"))
    assert [response.http_status for response in responses.collect()] == [final]


def test_http_transport_encodes_url_and_returns_error_responses(monkeypatch):
    ok_response = addinfourl(io.BytesIO("é".encode()), {}, BASE_URL, 200)
    http_error = HTTPError(BASE_URL, 503, "busy", {}, io.BytesIO(b"later"))
    urlopen = Mock(side_effect=[ok_response, http_error])
    monkeypatch.setattr(service, "urlopen", urlopen)

    assert service.http_get(f"{BASE_URL}a b?x=1&y=2", 30) == (200, "é")
    assert urlopen.call_args.args[0].full_url == f"{BASE_URL}a%20b?x=1&y=2"
    assert urlopen.call_args.kwargs == {"timeout": 30}
    assert service.http_get(BASE_URL, 30) == (503, "later")


def test_non_http_url_is_reported_and_not_opened():
    responses = HttpService(BASE_URL).fetch(
        frame([("file:///notes.txt",)], "request_url string")
    )
    assert "not an HTTP address" in responses.first().error
