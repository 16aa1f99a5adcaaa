"""Tests that shuffles are minimal, keep days together and yield partitions sortable in memory."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from gaugeflow import scratch
from gaugeflow.operators import days, gaps, merge, neighbours, sieve, skew
from gaugeflow.operators.revisions import union_kinds
from gaugeflow.plans.export import export_in_time_order
from gaugeflow.queries import alerts, estimates, loading, rivers
from gaugeflow.queries.revisions import lookback_coverage, revision_history
from gaugeflow.queries.summaries import daily_summary, daily_summary_by_measure
from gaugeflow.streaming import views
from tests.builders import (
    at,
    deliveries,
    delivery,
    register,
    rows,
    series,
    write_tables,
)

KEY_COLUMNS = ["station_id", "date_time"]

QUERIES = [
    loading.merge_idempotency,
    alerts.flatline_neighbour_check,
    loading.merge_upsert,
    loading.quality_gate,
    rivers.upstream_travel_time,
    estimates.suspect_reading_scores,
    lookback_coverage,
    estimates.rating_curve_fit,
    estimates.provisional_flows,
    daily_summary_by_measure,
]

# Matches a shuffle on date_time, which scatters one day's readings across partitions.
DATE_TIME_SHUFFLE_PATTERN = re.compile(
    r"Exchange hashpartitioning\([^)]*date_time#\d+,"
)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(plan, monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def data(tmp_path) -> str:
    records = [
        delivery(slot, 1.0 + slot // 30, day, station=name)
        for name in "ab"
        for day in (1, 2)
        for slot in range(120)
    ]
    stations = [("a", None, None, None, "b"), ("b", None, None, None, None)]
    return write_tables(
        tmp_path, level_readings=records, flow_readings=records, gauge_stations=stations
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_readings_are_not_shuffled_by_timestamp(spark, data, plan, written, query):
    final_plan = plan(query(spark, data))
    assert not DATE_TIME_SHUFFLE_PATTERN.search("".join([*written, final_plan]))


@pytest.mark.parametrize("gather", [days.gathered, days.gathered_by_date])
def test_partition_count_scales_with_rows_without_splitting_days(gather, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 480)
    partitioned_df = gather(series([1.0] * 4800), ["station_id"])
    day_partitions = set(
        rows(
            partitioned_df.withColumn("task", spark_partition_id()),
            days.DAY_COLUMN,
            "task",
        )
    )
    assert partitioned_df.rdd.getNumPartitions() == 10
    assert len(day_partitions) == 50


def test_bloom_filter_is_selective_and_has_no_false_negatives_when_saturated(
    spark, monkeypatch
):
    source_df = spark.range(10_000)
    keys_df = spark.range(500)
    assert 500 <= sieve.bloom_filter_by_keys(source_df, keys_df, ["id"]).count() < 510
    monkeypatch.setattr(sieve, "_WORDS", 4)
    assert set(rows(sieve.bloom_filter_by_keys(source_df, keys_df, ["id"]))) >= set(
        rows(keys_df)
    )


def test_find_changed_keys_detects_offsetting_changes_within_day(plan):
    unchanged = [delivery(2, None), delivery(400, 5.0)]
    old = [
        delivery(0, 1.0),
        delivery(1, 2.0),
        delivery(96, None, measure=None),
        delivery(200, 1.0),
    ]
    swapped_fields = delivery(96, None, measure="Good", quality=None)
    new = [delivery(0, 2.0), delivery(1, 1.0), swapped_fields, delivery(300, 1.0)]
    changed_df = merge.find_changed_keys(
        deliveries(*old, *unchanged), deliveries(*new, *unchanged), KEY_COLUMNS
    )
    assert rows(changed_df, "date_time") == [(at(slot),) for slot in (0, 1, 96, 200)]
    assert not DATE_TIME_SHUFFLE_PATTERN.search(plan(changed_df))


def test_neighbour_readings_are_pruned_to_episode_days(monkeypatch):
    original_join, row_counts = skew.HotKeys.join, []

    def spy_join(hot_keys, left_df, right_df, *args, **kwargs):
        row_counts.append(right_df.count())
        return original_join(hot_keys, left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(skew.HotKeys, "join", spy_join)
    readings_df = series([1.0] * 24).union(series(list(map(float, range(960))), "b"))
    checked_df = neighbours.check_flatlines(
        readings_df, register({"a": "b", "b": None})
    )
    assert rows(checked_df, "largest_range", "verdict") == [(23.0, "stuck")]
    assert max(row_counts) == 96


@pytest.mark.parametrize(("slots_apart", "is_split"), [(0, True), (4, False)])
def test_hub_readings_are_replicated_only_for_skewed_hours(
    monkeypatch, slots_apart, is_split
):
    original_join = skew.HotKeys.join
    salted_flags = []

    def spy_join(hot_keys, left_df, right_df, *args, **kwargs):
        if "date_time" in right_df.columns:
            salted_flags.append(bool(hot_keys))
        return original_join(hot_keys, left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(skew.HotKeys, "join", spy_join)
    names = ["hub", *map(str, range(12))]
    records = [
        delivery(
            index * slots_apart + slot,
            float(slot if name == "hub" else 1),
            station=name,
        )
        for index, name in enumerate(names)
        for slot in range(24)
    ]
    neighbours.check_flatlines(
        deliveries(*records), register(dict.fromkeys(names, "hub"))
    )
    assert salted_flags == [is_split]


def test_create_and_upsert_each_shuffle_once(spark, data, written):
    loading.merge_upsert(spark, data)
    assert [query_plan.count("Exchange") for query_plan in written] == [1, 1, 1]


@pytest.mark.parametrize(
    "view",
    [
        views.LevelFlowPairs,
        views.FlatlineAlerts,
        views.ReportingSessions,
        views.DailySummary,
    ],
)
def test_large_batch_refreshes_view_without_join(
    spark, tmp_path, written, monkeypatch, view
):
    records = [
        delivery(slot, 1.0, station=name) for name in "ab" for slot in range(-30, 130)
    ]
    batches = [
        deliveries(*records),
        deliveries(delivery(5, None, on=2), delivery(9, 2.0, on=2)),
    ]

    def apply_batches(subdir: str) -> list[tuple]:
        job = view(spark, str(tmp_path / subdir))
        for batch_id, batch_df in enumerate(batches):
            job.apply(union_kinds(level=batch_df, flow=batch_df), batch_id)
        return rows(job.output.read())

    with monkeypatch.context() as patch:
        patch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
        large_batch_rows = apply_batches("large")
    assert "Join" not in "".join(written)
    assert large_batch_rows and large_batch_rows == apply_batches("small")


def test_travel_time_pairs_each_reading_once_across_week_boundaries():
    signal = [float(slot * slot % 101) for slot in range(1500)]
    readings_df = series(signal).union(series(signal, "b", first_slot=24))
    travel_times_df = neighbours.travel_times(
        readings_df, register({"a": "b", "b": None})
    )
    assert rows(travel_times_df, "lag_minutes", "pair_count") == [(360, 1500)]


def test_hub_readings_without_upstream_match_are_not_replicated(monkeypatch):
    original_join = skew.HotKeys.join
    replicated_phases = []

    def spy_join(hot_keys, upstream_df, downstream_df, **kwargs):
        replicated_phases.extend(
            rows(hot_keys.salted(downstream_df, "share", ["span"]).dropna(), "phase")
        )
        return original_join(hot_keys, upstream_df, downstream_df, **kwargs)

    monkeypatch.setattr(skew.HotKeys, "join", spy_join)
    names = ["hub", *map(str, range(12))]
    records = [
        delivery(0.5, 1.0, station="hub"),
        *(delivery(0, 1.0, station=name) for name in names),
    ]
    neighbours.travel_times(deliveries(*records), register(dict.fromkeys(names, "hub")))
    assert replicated_phases == [(0.0,)]


def test_complete_grid_adds_missing_slots_without_join(plan):
    slots = [0, 1, 3, 4.5, 4.75, 6.001, 94, 98.5, 300]
    grid_df = gaps.complete_grid(series(dict.fromkeys(slots, 1.0)))
    assert "Join" not in plan(grid_df)
    assert rows(grid_df, "date_time", "value", "is_added") == [
        (at(slot), 1.0, False) if slot in slots else (at(slot), None, True)
        for slot in sorted({*slots, *range(300)})
    ]


def test_export_preserves_order_when_sorted_ranges_are_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(scratch, "checkpoint")
    series([1.0] * 3000).write.parquet(str(tmp_path / "readings"))
    small_split_conf = {
        "parquet.block.size": "1024",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    for key, value in small_split_conf.items():
        spark.conf.set(key, value)
    try:
        readings_df = spark.read.parquet(str(tmp_path / "readings"))
        export_in_time_order(readings_df, str(tmp_path / "export"), tasks=2)
    finally:
        for key in small_split_conf:
            spark.conf.unset(key)

    part_files = sorted(tmp_path.glob("export/*/part-*"))
    exported_rows = [
        tuple(row.values())[:3]
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(part_files) > 2
    assert exported_rows == [(slot + 1, "a", at(slot)) for slot in range(3000)]


def test_revision_history_shuffles_once(spark, data, plan):
    query_plan = plan(revision_history(spark, data))
    assert query_plan.count("Exchange") == 1
    assert not DATE_TIME_SHUFFLE_PATTERN.search(query_plan)


@pytest.mark.parametrize("query", [daily_summary, daily_summary_by_measure])
def test_summary_deduplicates_and_imputes_in_one_shuffle(
    spark, tmp_path, plan, written, query
):
    retractions = [delivery(slot, None, on=2) for slot in range(95, 99)]
    records = [
        delivery(slot, slot - 93.0 if slot in (94, 99) else 50.0)
        for slot in range(94, 100)
    ]
    data_dir = write_tables(
        tmp_path, level_readings=[*records, *retractions], flow_readings=[]
    )
    summary_df = query(spark, data_dir)
    query_plans = "".join([*written, plan(summary_df)])
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(.*(?:date_time|_day)#", query_plans)
        )
        == 1
    )
    assert rows(
        summary_df, "min_value", "max_value", "reading_count", "imputed_count"
    ) == [
        (1.0, 2.0, 2, 1),
        (3.0, 6.0, 4, 3),
    ]
