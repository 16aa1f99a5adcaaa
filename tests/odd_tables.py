"""Small input tables densely packed with the edge cases found in real feeds.

All rows, including the corrupted responses, are synthetic test data.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.builders import at, body, item, measure_id, date_at_offset, write_tables

# A confluence, a chain, a cycle with an inflow, a self-loop, and links to and from unlisted gauges.
DOWNSTREAM_LINKS = {
    "hub": None,
    "a-1": "hub",
    "B": "hub",
    "é": "a-1",
    "loop-1": "loop-2",
    "loop-2": "loop-3",
    "loop-3": "loop-1",
    "a-tail": "loop-2",
    "self": "self",
    "edge": "unlisted",
}
STATION_IDS = ("hub", "a-1", "B", "é", "loop-1", "loop-2", "self", "edge", "unlisted")

QUALITY_FLAGS = ["Good"] * 8 + [
    "Unchecked",
    "Unchecked",
    "Suspect",
    "good",
    "Good ",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "2025-03-10T01:15:00+01:00",
    "2025-03-10 00:30:00",
    "2025-03-10",
    "2025-02-30",
    "2025",
]
EDGE_CASE_VALUES = ["1.5", "1e-1", "1,5", "NaN", "", True, [1], None, None, None]
INVALID_BODIES = ["", "<html>\n</html>", "{}", '{"items": {}}', '{"items": []}', "[]"]


def write(output_dir: Path, seed: int) -> None:
    """Write one file for each input table."""
    rng = random.Random(seed)
    levels = [
        row
        for station in STATION_IDS
        for row in _generate_station_readings(rng, station)
    ]
    notations = [f"{station}-level-i-900-m-qualified" for station in STATION_IDS]
    tables = {
        "level_readings": _simulate_deliveries(rng, levels, "level"),
        "flow_readings": _simulate_deliveries(
            rng, _generate_flow_readings(rng, levels), "flow"
        ),
        "archive_flows": _generate_archive_rows(rng),
        "gauge_stations": [
            (station, None, None, rng.choice([None, 0.0, 120.5]), downstream)
            for station, downstream in DOWNSTREAM_LINKS.items()
        ],
        "bronze_payloads": [
            (
                payload_id,
                date_at_offset(rng.choice([1, 2, 4])),
                None,
                _generate_readings_response(rng),
            )
            for payload_id in range(24)
        ],
        "ingest_measures": [
            (notation, None) for notation in [*notations, notations[0], "", None]
        ],
        "feed_responses": [
            (
                f"id/measures/{notation}/readings.json?mineq-date=2025-02-02&_limit=5000",
                rng.choice([200, 200, 200, 200, 503, None]),
                rng.choice(
                    [
                        _generate_readings_response(rng),
                        _generate_readings_response(rng),
                        '{"items": []}\n',
                        None,
                    ]
                ),
            )
            for notation in notations[1:]
        ],
        "load_watermark": [("2025-03-10T00:30:00+01:00",)],
        "station_documents": [
            (7 * index, _generate_station_document(rng)) for index in range(40)
        ],
        "measure_responses": [
            (
                url,
                rng.choice([200] * 6 + [500, None]),
                _generate_water_quality_response(rng),
            )
            for url in ["", " m0", *(f"m{index}" for index in range(30))]
        ],
    }
    for records in tables.values():
        rng.shuffle(records)
    stations = [*STATION_IDS, *range(31)]
    tables["station_responses"] = [
        (f"id/stations/{station}.json", rng.choice([200] * 6 + [404, None]), document)
        for station, (_, document) in zip(
            stations, tables["station_documents"], strict=True
        )
    ]
    first_page, *tables["feed_pages"] = _build_paginated_responses("long-level")
    tables["feed_responses"].append(first_page)
    tables["ingest_measures"].append(("long-level", None))
    tables["bronze_payloads"] = [
        (
            payload_id,
            ingest_date,
            [*notations[:2], "unseen-level", None][payload_id % 4],
            payload,
        )
        for payload_id, ingest_date, _, payload in tables["bronze_payloads"]
    ]
    write_tables(output_dir, **tables)


def _build_paginated_responses(notation: str) -> list[tuple]:
    """Build a full page, a truncated page, a short page, and a page that is never requested."""
    url = f"id/measures/{notation}/readings.json?mineq-date=2025-02-02&_limit=5000"
    pages = [
        body(*(item(index / 30, index, "long") for index in range(5_000))),
        '{"items": [',
        body(item(400, 1, "long")),
        body(item(401, 1, "long")),
    ]
    suffixes = ["", "&_offset=5000", "&_offset=10000", "&_offset=15000"]
    return [
        (url + suffix, 200, page) for suffix, page in zip(suffixes, pages, strict=True)
    ]


def _generate_station_readings(rng: random.Random, station: str) -> list[tuple]:
    """Generate varying, flatlined, null and missing segments with lengths near the thresholds."""
    readings, slot = [], rng.randrange(-300, -200)
    step = 1 / 3 if station == "hub" else 1
    while slot < rng.randrange(150, 500):
        segment_type = rng.choice(
            ["river", "river", "river", "stuck", "stuck", "null", "silent"]
        )
        flatline_value = rng.choice([0.0, 1.5])
        for _ in range(rng.choice([1, 2, 4, 5, 23, 24, 25, 40, 130])):
            slot += step
            level = round(
                1.2 + math.sin(slot / 30) + rng.choice([0] * 30 + [0.3, -2, 11]), 3
            )
            value = {"river": level, "stuck": flatline_value}.get(segment_type)
            if segment_type != "silent":
                readings.append(
                    (station, at(0) + timedelta(seconds=round(slot * 900)), value)
                )
    return readings


def _generate_flow_readings(rng: random.Random, levels: list[tuple]) -> list[tuple]:
    return [
        (
            station,
            timestamp + timedelta(minutes=rng.choice([0] * 9 + [7])),
            round(3 * abs(level or 1) ** 1.6 + rng.random() / 10, 3),
        )
        for station, timestamp, level in levels
        if station in STATION_IDS[:4] and timestamp < at(60)
    ]


def _simulate_deliveries(
    rng: random.Random, readings: list[tuple], measure_type: str
) -> list[tuple]:
    """Emit each reading at least once, sometimes revised, late, or with a null column."""
    deliveries = []
    for station, timestamp, value in readings:
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            sensor_id = measure_id(station, measure_type) + rng.choice(
                [""] * 9 + ["-2"]
            )
            delivered_value = value if rng.random() < 0.99 else rng.choice([None, 0.7])
            row = [
                station,
                sensor_id,
                timestamp,
                delivered_value,
                rng.choice(QUALITY_FLAGS),
            ]
            if rng.random() < 0.02:
                row[rng.randrange(3)] = None
            ingest_date = timestamp.date() + timedelta(
                days=rng.choice([1, 1, 1, 2, 9, -1])
            )
            deliveries.append((*row, min(ingest_date, date_at_offset(6))))
    return deliveries


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    start = datetime(1965, 8, 1, 9, tzinfo=UTC)
    return [
        (
            station,
            None,
            start + timedelta(days=day, hours=rng.choice([0] * 30 + [14, 15])),
            rng.choice([round(rng.expovariate(0.1), 1)] * 30 + [0.0, 40.0, None]),
            rng.choice(["Good"] * 30 + ["Suspect", None]),
        )
        for station, day_count in [
            ("hub", 2700),
            ("unlisted", 2300),
            ("B", 400),
            ("é", 1),
            (None, 9),
        ]
        for day in range(day_count)
    ]


def _maybe_corrupt_body(rng: random.Random, payload: str) -> str:
    truncated = payload[: len(payload) // 2]
    with_trailing_data = payload + rng.choice(["}", " x", payload])
    return rng.choice(
        [payload] * 16 + [truncated, with_trailing_data, rng.choice(INVALID_BODIES)]
    )


def _generate_edge_case_item(
    rng: random.Random, slot: int, value: float, station: str
) -> object:
    edge_cases = [
        {"dateTime": rng.choice([*EDGE_CASE_TIMESTAMPS, None, 20250310])},
        {"value": rng.choice(EDGE_CASE_VALUES)},
        {"value": None},
        {
            "measure": rng.choice(
                [None, {}, "text", {"@id": measure_id(station, "rainfall")}]
            )
        },
        {"quality": rng.choice([None, 7, " Checked\t", "UNCHECKED\u00a0"])},
    ]
    overrides = rng.choice(edge_cases) if rng.random() < 0.25 else {}
    base_item = item(
        slot, overrides.pop("value", value), station, rng.choice(["level", "flow"])
    )
    return rng.choice([base_item | overrides] * 200 + [None, 3])


def _generate_readings_response(rng: random.Random) -> str:
    station = rng.choice(STATION_IDS[:3])
    first_slot = rng.randrange(-60, 10)
    slots = [*range(first_slot, first_slot + 50), first_slot + 3]
    items = [
        _generate_edge_case_item(rng, slot, 2.5 if slot > -20 else slot / 8, station)
        for slot in slots
    ]
    return _maybe_corrupt_body(rng, body(*items, indent=rng.choice([None, 1])))


def _generate_water_quality_response(rng: random.Random) -> str | None:
    slots = [
        rng.choice([0, 1, 2, -1000, 2500]) for _ in range(rng.choice([0, 1, 6, 14]))
    ]
    items = [
        _generate_edge_case_item(rng, slot, rng.randrange(100) / 8, "q")
        for slot in slots
    ]
    return rng.choice([_maybe_corrupt_body(rng, body(*items))] * 12 + [None])


def _generate_station_document(rng: random.Random) -> str:
    def generate_measure() -> dict:
        url = f"m{rng.randrange(34)}"
        return {
            "@id": rng.choice([url] * 9 + ["", " m0", None]),
            "parameter": rng.choice(
                ["DISSOLVED OXYGEN"] * 9 + ["CONDUCTIVITY", "OXYGEN", None]
            ),
            "notation": rng.choice([url] * 9 + [f" {url}", None]),
            "unitName": rng.choice(["mg/L"] * 9 + ["\u2003mg/L\n", None]),
            "period": rng.choice([900, "900", None]),
        }

    def generate_station() -> dict:
        name = rng.choice(["Weir", "\tWeir\u00a0", "Brücke", 12, None])
        return {
            "@id": rng.choice(["s1", None]),
            "label": name,
            "riverName": rng.choice(["Wend", None]),
            "dateOpened": rng.choice(["1961-04-30"] * 5 + ["unknown", None]),
            "status": rng.choice(
                [[{"label": "Active"}, {}], [{"label": " ACTIVE"}], [], None]
            ),
            "measures": [generate_measure() for _ in range(rng.randrange(4))],
        }

    return _maybe_corrupt_body(
        rng, body(*(generate_station() for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))))
    )
