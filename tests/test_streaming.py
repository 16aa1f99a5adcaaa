"""Tests for streaming jobs with late data, revisions, failures and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from gaugeflow.operators.revisions import union_kinds
from gaugeflow.queries import streams_sql
from gaugeflow.streaming import views
from tests.builders import at, deliveries, delivery, item, date_at_offset, rows
from tests.comparison import assert_matches_sql
from tests.history import unreadable_before


def test_small_and_replayed_batches_do_not_duplicate_readings(spark, tmp_path):
    job = views.DailySummary(spark, str(tmp_path))
    job.apply(
        deliveries(*(delivery(slot, 0.0, on=0) for slot in range(50))), batch_id=0
    )
    for batch_id, value in [(1, 9.0), (1, 9.0), (2, 5.0)]:
        job.apply(deliveries(delivery(0, value, on=batch_id)), batch_id)
        assert rows(job.output.read(), "max_value", "reading_count") == [(value, 50)]
        assert job.readings.read().count() == 50


@pytest.mark.parametrize(
    ("job_type", "last_row"),
    [
        (views.FlatlineAlerts, ("a", at(0), 2.5)),
        (views.ReportingSessions, ("a", at(-20 * 672), at(0), 20 * 168 + 1)),
    ],
)
def test_batch_does_not_scan_older_readings_or_state(
    spark, tmp_path, job_type, last_row
):
    job = job_type(spark, str(tmp_path))
    job.apply(
        deliveries(*(delivery(slot, 2.5) for slot in range(-20 * 672, 0, 4))),
        batch_id=0,
    )
    with unreadable_before(
        tmp_path, date_at_offset(0), "readings", "run_marks", "daily_pieces"
    ) as unreadable_count:
        job.apply(deliveries(delivery(0, 2.5)), batch_id=1)
    assert unreadable_count >= 40
    assert rows(job.output.read())[-1] == last_row


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        pytest.param(
            views.FlatlineAlerts, streams_sql.STREAM_FLATLINE_ALERTS, id="alerts"
        ),
        pytest.param(
            views.ReportingSessions,
            streams_sql.STREAM_REPORTING_SESSIONS,
            id="sessions",
        ),
    ],
)
def test_random_uneven_batches_match_reference_sql(
    spark, odd_data, tmp_path, job_type, sql
):
    levels = pq.read_table(f"{odd_data}/level_readings.parquet")
    batch_assignments = random.Random(0).choices(
        range(4), weights=[60, 1, 35, 4], k=len(levels)
    )
    job = job_type(spark, str(tmp_path))
    for batch_id in range(4):
        batch = levels.filter(
            [assigned_id == batch_id for assigned_id in batch_assignments]
        )
        job.apply(spark.createDataFrame(batch), batch_id)
    assert_matches_sql(job.output.read(), sql, odd_data)


def test_level_flow_pair_updates_when_either_side_is_revised(spark, tmp_path):
    job = views.LevelFlowPairs(spark, str(tmp_path))

    def apply_and_collect(**dfs_by_kind):
        job.apply(union_kinds(**dfs_by_kind), batch_id=0)
        return rows(job.output.read(), "level_value", "flow_value", "updated_on")

    assert apply_and_collect(level=deliveries(delivery(0, 1.0))) == []
    assert apply_and_collect(flow=deliveries(delivery(0, 30.0, on=20))) == [
        (1.0, 30.0, date_at_offset(20))
    ]
    assert apply_and_collect(level=deliveries(delivery(0, None, on=21))) == []
