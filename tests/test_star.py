"""Tests for measure discovery, enrichment and loading of the water-quality star schema."""

import pytest
from pyspark.sql.functions import lit

from gaugeflow.operators import star, water_quality
from gaugeflow.plans import star as loading
from gaugeflow.sources.datasets import SCHEMAS
from gaugeflow.sources.service import RecordedService
from gaugeflow.sources.store import Warehouse
from gaugeflow.sources.tables import Table
from tests.builders import at, body, frame, item, rows


def measure(url: str, parameter: str = "CONDUCTIVITY", **overrides) -> dict:
    return {
        "@id": url,
        "parameter": parameter,
        "notation": url,
        "unitName": "uS",
        **overrides,
    }


def station(label: str, *measures: dict, **overrides) -> str:
    return body(
        {"label": label, "dateOpened": "2020-01-01", "measures": measures, **overrides}
    )


def documents(*bodies: str):
    return frame(enumerate(bodies), SCHEMAS["station_documents"])


def responses(**readings_by_url: list):
    records = [(url, 200, body(*readings)) for url, readings in readings_by_url.items()]
    return frame(records, SCHEMAS["measure_responses"])


def collect_star_tables(warehouse: Warehouse) -> list:
    return [rows(df) for df in loading.read_star(warehouse)]


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse preloaded with one reading."""
    warehouse = Warehouse(spark, str(tmp_path))
    responses_df = responses(m=[item(0, 8.5, quality=" Checked\t")])
    loading.run_etl(warehouse, documents(station("Weir", measure("m"))), responses_df)
    return warehouse


@pytest.mark.parametrize(
    ("parameters", "positions"),
    [
        ("DISSOLVED OXYGEN, CONDUCTIVITY,", [(0,), (2,)]),
        ("OXYGEN", []),
        ("", []),
        (["pH"], [(1,)]),
    ],
)
def test_discover_measures_matches_parameters_exactly(parameters, positions):
    names = ["DISSOLVED OXYGEN", "pH", "CONDUCTIVITY", "CONDUCTIVITY ", "", None]
    documents_df = documents(station("Weir", *(measure("m", name) for name in names)))
    assert (
        rows(water_quality.discover_measures(documents_df, parameters), "measure_index")
        == positions
    )


def test_single_reading_loads_one_row_per_table(spark, warehouse):
    stations, measures, facts = collect_star_tables(warehouse)
    assert [row[:3] for row in stations] == [(1, "Weir", "")]
    assert measures == [(1, "CONDUCTIVITY", "uS", "m", "m")]
    assert facts == [(1, 1, 1, at(0), 8.5, 1)]
    loading.read_star(warehouse).register()
    assert rows(star.named_readings(spark)) == [
        ("Weir", "CONDUCTIVITY", at(0), 8.5, "uS")
    ]


def test_invalid_readings_are_rejected_and_valid_readings_overwrite_previous_load(
    warehouse,
):
    documents_df = documents(
        station("Undated", measure("a", notation="d"), dateOpened="unknown"),
        station("Twins", measure("b", notation="x"), measure("c", notation="x")),
        station("Sound", measure("d")),
    )
    responses_df = responses(
        a=[item(0, 1)],
        b=[item(0, 2)],
        c=[item(0, 3)],
        d=[item(0, 4, dateTime="?"), item(1, 5)],
    )
    for _ in range(2):
        loading.run_etl(warehouse, documents_df, responses_df)
        assert rows(warehouse.current().fact_readings.read()) == [
            (1, 1, 1, at(1), 5.0, -1)
        ]
        assert rows(warehouse.current().dim_stations.read(), "station_name") == [
            ("Sound",)
        ]
        assert rows(
            warehouse.current().rejected.read(), "measured_value", "reason"
        ) == [
            (1, "bad_opening_date"),
            (2, "ambiguous_notation"),
            (3, "ambiguous_notation"),
            (4, "bad_time"),
        ]


def test_etl_fails_before_load_when_no_measures_are_discovered(warehouse):
    before = collect_star_tables(warehouse)
    with pytest.raises(loading.NoMeasuresDiscovered):
        loading.run_etl(
            warehouse, documents(station("Weir", measure("m", "pH"))), responses()
        )
    assert collect_star_tables(warehouse) == before


def test_failed_validation_reports_all_violations_and_preserves_previous_load(
    warehouse,
):
    before = collect_star_tables(warehouse)
    stations_df, measures_df, facts_df = loading.read_star(warehouse)
    invalid_star = star.StarSchema(
        stations_df.withColumns({"date_opened": lit(None), "status": lit(None)}),
        measures_df.union(measures_df),
        facts_df.withColumns({"measured_timestamp": lit(None), "station_id": lit(99)}),
    )
    assert list(loading.load_if_valid(warehouse, invalid_star).values()) == [1] * 6
    assert collect_star_tables(warehouse) == before


def test_failed_fact_table_write_preserves_previous_load(warehouse, monkeypatch):
    before = collect_star_tables(warehouse)
    original_overwrite = Table.overwrite

    def fail_on_facts(table, df):
        if table.path.endswith("fact_readings"):
            raise OSError("disk full")
        original_overwrite(table, df)

    documents_df = documents(station("Mill", measure("n")))
    monkeypatch.setattr(Table, "overwrite", fail_on_facts)
    with pytest.raises(OSError, match="disk full"):
        loading.run_etl(warehouse, documents_df, responses(n=[item(5, 1)]))
    assert collect_star_tables(warehouse) == before


def test_etl_from_service_fetches_all_readings_for_selected_measures(spark, tmp_path):
    station_body = station(
        "Weir", measure("m"), measure("down"), measure(""), measure("idle")
    )
    recorded_responses = [
        ("gone", 404, station_body),
        ("s", 200, station_body),
        ("m/readings.json", 200, body(*(item(slot, 1) for slot in range(25)))),
        ("idle/readings.json", 200, body()),
    ]
    service = RecordedService(frame(recorded_responses, SCHEMAS["feed_responses"]))
    warehouse = Warehouse(spark, str(tmp_path))

    requests_df = frame([("s",), ("gone",)], "request_url string")
    loading.run_etl_from_service(warehouse, service, requests_df)
    assert rows(warehouse.fetch_report.read()) == [
        ("gone", "HTTP 404", None, "station_aborted", None),
        ("s", None, 0, "usable", 25),
        ("s", None, 1, "fetch_failed", 0),
        ("s", None, 2, "no_url", 0),
        ("s", None, 3, "no_readings", 0),
    ]
    assert loading.read_star(warehouse).fact_readings.count() == 25
