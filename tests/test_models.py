"""Tests for fitted models, using injected signals and accuracy on held-out readings."""

import math
import shutil
import zlib
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gaugeflow.models import drift, forecast, rating, regimes, suspects
from gaugeflow.queries import estimates
from gaugeflow.queries.common_sql import (
    CURRENT_LEVELS,
    LEVELS,
    MEASURED_LEVELS,
    deduplicate,
)
from gaugeflow.queries.rivers_sql import DAILY_FLOWS
from tests.builders import (
    at,
    deliveries,
    delivery,
    frame,
    date_at_offset,
    register,
    rows,
    series,
)
from tests.comparison import assert_matches_sql, run_sql


def test_rating_curve_recovers_power_law_and_estimates_provisional_flows():
    level_by_slot = {slot: 1 + slot / 10 for slot in range(33)} | {
        33: 2.0,
        34: 9.0,
        35: -1.0,
    }
    levels = deliveries(
        *(delivery(slot, level) for slot, level in level_by_slot.items())
    )
    published_flows = [
        delivery(slot, 3 * level_by_slot[slot] ** 2, quality=None) for slot in range(30)
    ]
    flows = deliveries(
        *published_flows, delivery(30, 1e6, quality="Suspect"), delivery(32, None)
    )

    curves = rating.fit_rating_curves(levels, flows)
    fit = rows(curves, "pair_count", "coefficient", "exponent", "r_squared")
    assert fit == [pytest.approx((30, 3, 2, 1))]
    assert rows(
        rating.estimate_provisional_flows(levels, curves),
        "estimated_flow",
        "extrapolated",
    ) == [
        (pytest.approx(12), False),
        (pytest.approx(243), True),
    ]


def test_constant_series_has_no_rating_curve():
    constant_readings = deliveries(*(delivery(slot, 0.1) for slot in range(40)))
    assert rating.fit_rating_curves(constant_readings, constant_readings).isEmpty()


def test_suspect_scores_meet_minimum_holdout_auc(spark, medium_data):
    scores = estimates.suspect_reading_scores(spark, medium_data).toArrow().to_pandas()
    assert scores.score.between(0, 1).all()
    holdout = scores[scores.is_test & scores.label.notna()]
    suspect_count = (holdout.label == 1).sum()
    good_count = (holdout.label == 0).sum()
    mann_whitney_u = (
        holdout.score.rank()[holdout.label == 1].sum()
        - suspect_count * (suspect_count + 1) / 2
    )
    assert mann_whitney_u / (suspect_count * good_count) >= 0.85


def test_every_first_delivered_value_is_scored_with_its_latest_label(spark, odd_data):
    sql = f"""
        SELECT station_id, date_time, raw.value AS raw_value,
               CASE latest.quality WHEN 'Suspect' THEN 1 WHEN 'Good' THEN 0 END AS label,
               day(date_time) % 4 = 0 AS is_test
        FROM {deduplicate(LEVELS, first="ingest_date,")} raw
        JOIN {CURRENT_LEVELS} latest USING (station_id, date_time) WHERE raw.value IS NOT NULL"""
    scores = estimates.suspect_reading_scores(spark, odd_data)
    assert_matches_sql(
        scores.where("score BETWEEN 0 AND 1").drop("score"), sql, odd_data
    )


def test_suspect_scores_ignore_holdout_labels_and_revised_values():
    # Slots from 192 onwards fall on the 12th of the month, which is in the holdout set.
    initial_deliveries = [
        delivery(slot, float(slot // 30), quality="Unchecked")
        for slot in range(100, 250)
    ]

    def compute_scores(holdout_quality: str, revised_value: float) -> list:
        revisions = [
            delivery(
                slot,
                revised_value,
                9,
                quality="Good" if slot < 192 else holdout_quality,
            )
            for slot in range(100, 250)
        ]
        scores = suspects.score_with_holdout(
            deliveries(*initial_deliveries, *revisions)
        )
        return rows(scores, "date_time", "score")

    assert compute_scores("Good", 1.0) == compute_scores("Suspect", 7.0)


def test_forecast_outperforms_persistence_baseline(spark, medium_data):
    result = estimates.level_forecast(spark, medium_data).toArrow().to_pandas()
    model_error, baseline_error = (
        np.linalg.norm(result[column] - result.actual)
        for column in ("forecast", "value")
    )
    assert model_error <= 0.95 * baseline_error


def test_every_holdout_reading_with_known_target_is_forecast(spark, odd_data):
    sql = f"""
        WITH grid AS (SELECT * FROM {MEASURED_LEVELS} WHERE epoch(date_time) % 900 = 0)
        SELECT a.station_id, a.date_time, a.value, b.value AS actual
        FROM grid a JOIN grid b
            ON a.station_id = b.station_id AND b.date_time = a.date_time + INTERVAL 1 HOUR
        WHERE a.date_time::DATE >= (SELECT max(date_time)::DATE - 2 FROM grid)"""
    result = estimates.level_forecast(spark, odd_data).dropna().drop("forecast")
    assert assert_matches_sql(result, sql, odd_data) > 0


def test_forecasts_do_not_depend_on_later_readings():
    levels = {slot: math.sin(slot / 20) for slot in range(480)}
    altered_levels = levels | {slot: 5.0 for slot in range(193, 480)}
    original_forecast, altered_forecast = (
        rows(
            forecast.backtest(series(values)).where(col("date_time") == at(192)),
            "forecast",
        )
        for values in (levels, altered_levels)
    )
    assert len(original_forecast) == 1
    assert original_forecast[0] == pytest.approx(altered_forecast[0])


def test_forecast_is_robust_to_sentinel_values_in_training_data():
    levels = {slot: math.sin(slot / 20) for slot in range(960)} | {
        100: -9999.0,
        333: -9999.0,
    }
    result = forecast.backtest(series(levels)).toArrow().to_pandas()
    model_error, baseline_error = (
        np.linalg.norm(result[column] - result.actual)
        for column in ("forecast", "value")
    )
    assert model_error <= 0.5 * baseline_error


def test_forecast_learns_from_large_valid_changes():
    tidal_levels = {slot: 300 * math.sin(slot / 20) for slot in range(960)}
    result = forecast.backtest(series(tidal_levels)).toArrow().to_pandas()
    model_error, baseline_error = (
        np.linalg.norm(result[column] - result.actual)
        for column in ("forecast", "value")
    )
    assert model_error <= 0.5 * baseline_error


def test_forecast_falls_back_to_current_level_without_training_data():
    assert rows(forecast.backtest(series([1.0, 2.0, 3.0, 4.0, 5.0]))) == [
        ("a", at(0), 1, 5, 1)
    ]


def test_regime_clusters_are_compact_and_consistent_with_centroids(spark, medium_data):
    sql = f"SELECT station_id, month(date) AS month, flow FROM {DAILY_FLOWS}"
    flows = run_sql(sql, medium_data).to_pandas()
    monthly_means = flows.pivot_table("flow", "station_id", "month").dropna()
    profiles = monthly_means.div(monthly_means.sum(axis=1), axis=0).to_numpy()

    result = rows(estimates.flow_regime_clusters(spark, medium_data))
    stations, _, clusters, distances = map(np.array, zip(*result, strict=True))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert list(stations) == list(monthly_means.index)
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2


@pytest.mark.parametrize(
    ("wet_months", "expected"), [([], []), ([1, 1], [0, 0]), ([7, 1, 7], [0, 1, 0])]
)
def test_cluster_count_does_not_exceed_distinct_profile_count(wet_months, expected):
    records = [
        (f"s{station}", date(2000, month, 1), 5.0 if month == wet_month else 1.0)
        for station, wet_month in enumerate(wet_months)
        for month in range(1, 13)
    ]
    zero_flow_records = [("dry", date(2000, month, 1), 0.0) for month in range(1, 13)]
    partial_year_records = [
        ("short", date(2000, month, 1), 1.0) for month in range(1, 12)
    ]
    flows = frame(
        records + zero_flow_records + partial_year_records,
        "station_id string, date date, flow double",
    )
    result = regimes.cluster_profiles(regimes.compute_seasonal_profiles(flows))
    assert [
        cluster for _, cluster in rows(result, "station_id", "cluster_id")
    ] == expected


@pytest.mark.parametrize(("onset_day", "slots_apart"), [(0, 1), (20, 1), (20, 4)])
def test_drift_is_attributed_to_correct_gauge(onset_day, slots_apart):
    rng = np.random.default_rng(0)
    slots = np.arange(96 * 40)
    # The slight upward trend is shared by the whole river, so it is not drift.
    base_levels = np.repeat(rng.gamma(2, 0.1, 40), 96) + 0.003 * slots / 96
    levels = {
        "top": base_levels,
        "middle": 1.5 * base_levels - 0.04 * np.maximum(slots / 96 - onset_day, 0),
        "bottom": 2 * base_levels + 1,
        "tidal": np.sin(slots / 7.9),
    }
    readings = deliveries(
        *(
            delivery(int(slot), level + rng.normal(0, 0.005), station=station)
            for station, values in levels.items()
            for slot, level in zip(slots, values, strict=True)
            if slot % slots_apart == 0
        )
    )
    # The numbered gauges have no readings.
    stations = register(
        dict(pairwise(["top", *"12345", "middle", "bottom", "tidal", None]))
    )
    result = drift.detect_drift(readings, stations)
    assert dict(rows(result, "station_id", "verdict")) == {
        "top": "steady",
        "middle": "drifting",
        "bottom": "steady",
        "tidal": "unknown",
    }
    assert rows(result.where("verdict = 'unknown'"), "reason") == [
        ("neighbours_move_differently",)
    ]
    drifting_stations = result.where("verdict = 'drifting'")
    [(rate, onset)] = rows(drifting_stations, "drift_per_day", "onset")
    assert rate == pytest.approx(-0.04, abs=0.002)
    assert abs((onset - date_at_offset(onset_day)).days) <= 2


def test_detects_one_cm_per_day_drift_in_holdout_stations(spark, large_data, tmp_path):
    """Evaluate on station IDs with odd checksums, as the criteria were tuned on the even ones."""
    table = pq.read_table(f"{large_data}/level_readings.parquet")
    levels = table.to_pandas()
    day_counts = levels.date_time.dt.floor("D").groupby(levels.station_id).nunique()
    holdout_stations = [
        station for station in day_counts.index if zlib.crc32(station.encode()) % 2
    ]
    drifting_stations = [
        station for station in holdout_stations if day_counts[station] >= 20
    ][::2]
    rates = levels.station_id.map(
        {station: 0.01 * (-1) ** n for n, station in enumerate(drifting_stations)}
    )
    time_to_end = (
        levels.groupby("station_id").date_time.transform("max") - levels.date_time
    )
    ramp = (20 - time_to_end.dt.total_seconds() / 86_400).clip(lower=0)
    values = pa.array(levels.value + (rates * ramp).fillna(0), from_pandas=True)
    table_with_drift = table.drop("value").append_column("value", values)
    pq.write_table(table_with_drift, tmp_path / "level_readings.parquet")
    shutil.copy(f"{large_data}/gauge_stations.parquet", tmp_path)

    result = (
        estimates.sensor_drift_detection(spark, str(tmp_path)).toArrow().to_pandas()
    )
    assert (result.reason.notna() == (result.verdict == "unknown")).all()
    classified = result[
        result.station_id.isin(holdout_stations) & (result.verdict != "unknown")
    ]
    detections_by_label = (classified.verdict == "drifting").groupby(
        classified.station_id.isin(drifting_stations)
    )
    assert detections_by_label.size()[True] >= 0.7 * len(drifting_stations)
    assert detections_by_label.mean()[True] >= 0.7
    assert detections_by_label.mean()[False] <= 0.05
