"""Helpers to build small test inputs and collect results as plain Python values."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow import schemas
from gaugeflow.sources.datasets import SCHEMAS

# Timestamp of slot 0. Negative slots fall in the previous day and the previous week.
MIDNIGHT = datetime(2025, 3, 10, tzinfo=UTC)


def at(slot: float) -> datetime:
    """Return the timestamp of a 15-minute slot."""
    return MIDNIGHT + timedelta(minutes=15 * slot)


def date_at_offset(days: int) -> date:
    """Return the date ``days`` days after slot 0."""
    return MIDNIGHT.date() + timedelta(days=days)


def arrow_table(records: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(records: Iterable[Sequence], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(records, schema))


def series(
    values: Sequence | dict, station: str = "a", first_slot: int = 0
) -> DataFrame:
    """Build one station's readings from consecutive values or a slot-to-value mapping."""
    slot_values = (
        values.items() if isinstance(values, dict) else enumerate(values, first_slot)
    )
    records = [(station, at(slot), value) for slot, value in slot_values]
    return frame(records, "station_id string, date_time timestamp, value double")


def delivery(slot, value, on=1, *, station="a", quality="Good", measure="m") -> tuple:
    return (
        station,
        measure,
        None if slot is None else at(slot),
        value,
        quality,
        date_at_offset(on),
    )


def deliveries(*records: tuple) -> DataFrame:
    return frame(records, schemas.DELIVERY)


def register(links: dict[str, str | None]) -> DataFrame:
    """Build the gauge stations table from a mapping of station to downstream station."""
    records = [
        (station, None, None, None, downstream) for station, downstream in links.items()
    ]
    return frame(records, SCHEMAS["gauge_stations"])


def measure_id(station: str, kind: str = "level") -> str:
    return f"http://gauges.example/id/measures/{station}-{kind}-i-900-m-qualified"


def item(slot, value, station="a", kind="level", **overrides) -> dict:
    """Build one item of a readings API response."""
    return {
        "measure": {"@id": measure_id(station, kind)},
        "dateTime": at(slot).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "value": value,
        "quality": "Good",
        **overrides,
    }


def body(*items, indent: int | None = None) -> str:
    return json.dumps({"items": items}, indent=indent, ensure_ascii=False)


def named_payloads(*bodies: str) -> DataFrame:
    """Build a DataFrame of file names and response bodies to write to the landing zone."""
    records = [(f"{index}.json", text) for index, text in enumerate(bodies)]
    return frame(records, "file_name string, body string").coalesce(1)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write Parquet input tables for the predefined queries and return their directory."""
    for name, records in tables.items():
        pq.write_table(
            arrow_table(records, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted left to right with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(selected_df.columns).toArrow().to_pylist()
    ]


def values_in_time_order(df: DataFrame, column: str = "value") -> list:
    return [value for _, value in rows(df, "date_time", column)]
