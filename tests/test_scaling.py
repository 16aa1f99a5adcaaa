"""Tests for query plan properties that determine whether jobs scale on a large cluster."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from gaugeflow.models.drift import DriftCriteria, detect_drift
from gaugeflow.operators import merge, neighbours, skew
from gaugeflow.operators.flatlines import flatline_alerts
from gaugeflow.operators.gaps import fill_short_gaps, nearest_observations
from gaugeflow.operators.skew import lookup_join, split_hot_keys_join
from gaugeflow.queries import alerts, landing, loading, revisions, rivers, summaries
from gaugeflow.sources.tables import Table
from tests.builders import deliveries, delivery, frame, register, rows, series

LAZY_QUERIES = [
    alerts.flatline_episodes,
    alerts.spike_alerts,
    landing.typed_readings,
    revisions.revision_history,
    rivers.level_flow_pairs,
    rivers.low_flow_minima,
    summaries.monthly_completeness,
]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Make Spark plan as if tables were too large to broadcast or process in one task."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    rows_pdf = df.select("*", spark_partition_id().alias("task")).toArrow().to_pandas()
    return rows_pdf.task.value_counts(normalize=True).max()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_data, plan, query
):
    query_plan = plan(query(spark, small_data))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", query_plan)


def test_lookback_filter_is_pushed_down_to_scan(spark, small_data, plan):
    query_plan = plan(loading.lookback_filter(spark, small_data))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date_time", query_plan)


@pytest.mark.parametrize(
    "operator", [fill_short_gaps, nearest_observations, flatline_alerts]
)
def test_single_station_is_distributed_across_partitions(operator):
    assert (
        get_max_partition_fraction(
            operator(series({slot / 10: 2.5 for slot in range(40_000)}))
        )
        < 0.25
    )


@pytest.mark.parametrize(
    "join", [lookup_join, partial(split_hot_keys_join, rows_per_share=50)]
)
def test_skew_joins_distribute_hot_key_and_match_plain_join(join, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 2)
    readings_df = (
        series([1.0] * 2000)
        .union(series([1.0], "rare"))
        .union(series([1.0], "unmatched"))
    )
    lookup_df = frame([("a", 7), ("a", 8), ("rare", 9)], "station_id string, limit int")
    joined_df = join(
        readings_df, lookup_df, ["station_id"], "left", spread_by=["date_time"]
    )
    assert get_max_partition_fraction(joined_df) < 0.25
    assert rows(joined_df) == rows(readings_df.join(lookup_df, "station_id", "left"))


@pytest.mark.parametrize(
    ("length", "is_broadcast"), [(100_000, True), (100_001, False)]
)
def test_lookup_broadcast_depends_on_row_count(
    spark, configure, plan, length, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    joined_df = lookup_join(
        spark.range(9), spark.range(length), ["id"], spread_by=["id"]
    )
    assert ("Broadcast" in plan(joined_df)) == is_broadcast


def test_exploded_episodes_are_not_broadcast_based_on_file_size(
    spark, odd_data, configure, plan
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    query_plan = plan(alerts.flatline_neighbour_check(spark, odd_data))
    assert not re.search("BroadcastHashJoin.*hour", query_plan)


def test_upsert_into_new_table_skips_join(spark, tmp_path, plan):
    table = Table(
        spark, f"{tmp_path}/new", "station_id string, date_time timestamp, value double"
    )
    merged_df = merge.upsert(
        table.read(), series([1.0]).repartition(2), ["station_id", "date_time"]
    )
    assert "Join" not in plan(merged_df)


@pytest.mark.parametrize(
    "operator",
    [
        partial(neighbours.travel_times, min_pairs=9),
        neighbours.check_flatlines,
        partial(detect_drift, criteria=DriftCriteria(min_days=1)),
    ],
)
def test_hub_station_join_is_distributed_across_partitions(operator, monkeypatch):
    names = ["hub", *map(str, range(200))]
    stations_df = register(dict.fromkeys(names, "hub"))
    readings_df = deliveries(
        *(
            delivery(slot, float(slot if name == "hub" else slot // 24), station=name)
            for name in names
            for slot in range(26)
        )
    )
    original_join = skew.HotKeys.join
    partition_fractions = []

    def spy_join(hot_keys, *args, also_on=(), **kwargs):
        joined_df = original_join(hot_keys, *args, also_on=also_on, **kwargs)
        if also_on:
            partition_fractions.append(get_max_partition_fraction(joined_df))
        return joined_df

    with monkeypatch.context() as patch:
        patch.setattr(skew.HotKeys, "join", spy_join)
        salted_rows = rows(operator(readings_df, stations_df))
    monkeypatch.setattr(skew.HotKeys, "__bool__", lambda _: False)
    assert max(partition_fractions) < 0.25
    assert len(salted_rows) >= 200
    assert salted_rows == rows(operator(readings_df, stations_df))
