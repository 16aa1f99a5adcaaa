"""Tests for the command-line interface."""

from functools import partial

import pytest

from gaugeflow import cli
from gaugeflow.sources.service import HttpService
from gaugeflow.sources.store import Store, Warehouse
from tests.builders import at, body, item, rows


def gauge_service(url: str, timeout: float) -> tuple[int, str]:
    """Return stub responses in which one of the 100 readings has no measure."""
    measures = [{"@id": "m", "parameter": "CONDUCTIVITY"}]
    if "stations" in url:
        return 200, body({"dateOpened": "2020-01-01", "measures": measures})
    return 200, body(*[item(3, 1.5)] * 99, item(2, 2.5, measure=None))


def test_nightly_and_replay_commands_update_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "HttpService", partial(HttpService, transport=gauge_service)
    )
    (tmp_path / "measures.txt").write_text("a-level\n")
    command = (
        f"nightly --store {tmp_path} --run-date 2025-03-11 --service-url https://gauges.example/"
        f" --measures {tmp_path}/measures.txt --first-watermark 2025-03-01 --gate --incremental"
    )
    cli.main(command.split(), spark)

    store = Store(spark, str(tmp_path))
    assert rows(store.summary.read(), "station_id", "mean_value") == [("a", 1.5)]
    assert store.watermark.read() == at(3)

    cli.main(["replay", "--store", str(tmp_path)], spark)
    assert rows(store.summary.read(), "station_id", "mean_value") == [("a", 2.0)]


def test_fetch_star_loads_star_schema_from_service(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "HttpService", partial(HttpService, transport=gauge_service)
    )
    (tmp_path / "stations.txt").write_text("id/stations/a.json\n")
    command = (
        f"fetch-star --warehouse {tmp_path} --stations {tmp_path}/stations.txt"
        " --service-url https://gauges.example/"
    )
    cli.main(command.split(), spark)
    facts = Warehouse(spark, str(tmp_path)).current().fact_readings.read()
    assert rows(facts, "fact_id", "measured_value")[-2:] == [(99, 1.5), (100, 2.5)]


def test_query_command_writes_parquet(spark, small_data, tmp_path):
    command = (
        f"query rivers.annual_maxima --data-dir {small_data} --output {tmp_path}/maxima"
    )
    cli.main(command.split(), spark)
    assert not spark.read.parquet(f"{tmp_path}/maxima").isEmpty()


def test_unknown_query_exits_with_usage_error(spark, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "rivers.nothing", "--data-dir", "unused"], spark)
    assert "has no rivers.nothing" in capsys.readouterr().err
