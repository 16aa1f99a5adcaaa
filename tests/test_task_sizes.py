"""Tests that partition sizes stay bounded for dense files and high-frequency stations."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from gaugeflow import schemas
from gaugeflow.operators import days, dedup, merge, revisions, skew
from gaugeflow.session import small_scan_partitions
from gaugeflow.sources.tables import WeeklyTable
from gaugeflow.streaming.views import DailySummary
from tests.builders import (
    arrow_table,
    deliveries,
    delivery,
    date_at_offset,
    rows,
    series,
)

KEY_COLUMNS = ["station_id", "date_time"]
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def busy_day(monkeypatch):
    """Return a day of per-minute readings for one station, enough to fill ten tasks."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 144)
    return deliveries(*(delivery(minute / 15, 1.0) for minute in range(1440)))


@pytest.fixture
def large_file(spark, tmp_path):
    """Yield 40 readings from a 40 MB file that Spark would normally scan in one task."""
    # The space-padded quality values are synthetic test data.
    records = [delivery(slot, 1.0, quality="Good".ljust(2**20)) for slot in range(40)]
    path = str(tmp_path / "readings.parquet")
    pq.write_table(
        arrow_table(records, schemas.DELIVERY),
        path,
        row_group_size=1,
        compression="none",
    )
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    yield spark.read.parquet(path)
    spark.conf.unset("spark.sql.files.minPartitionNum")


def get_partition_row_counts(df) -> list[int]:
    return [
        count for (count,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]


@pytest.mark.parametrize(
    "arrange",
    [dedup.current_by_date, lambda df: merge.upsert(df, df, KEY_COLUMNS)],
    ids=["create", "upsert"],
)
def test_skewed_day_is_split_across_write_partitions(busy_day, arrange):
    partitioned_df = arrange(busy_day)
    assert max(get_partition_row_counts(partitioned_df)) < 288
    assert rows(partitioned_df) == rows(busy_day)


def test_weekly_table_write_uses_small_scan_partitions(spark, tmp_path, large_file):
    schema = "station_id string, date_time timestamp, task int"
    table = WeeklyTable(
        spark, str(tmp_path / "table"), schema, ["station_id"], "date_time"
    )
    table.create(large_file.withColumn("task", spark_partition_id()))
    row_counts = [
        count for (count,) in rows(table.read().groupBy("task").count(), "count")
    ]
    assert sum(row_counts) == 40
    assert max(row_counts) <= 8


@pytest.mark.parametrize(("usual", "inside"), [("1GB", "8388608"), ("512k", "512k")])
def test_scan_size_is_never_increased_and_is_restored_on_error(
    spark, configure, usual, inside
):
    configure({MAX_PARTITION_BYTES_KEY: usual})
    with pytest.raises(LookupError, match=inside), small_scan_partitions(spark):
        raise LookupError(spark.conf.get(MAX_PARTITION_BYTES_KEY))
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == usual


def test_revision_history_splits_skewed_day_across_partitions(busy_day):
    revised_df = busy_day.withColumns(
        {"value": lit(2.0), "ingest_date": lit(date_at_offset(2))}
    )
    history_df = revisions.build_revision_history(busy_day.union(revised_df))
    assert max(get_partition_row_counts(history_df)) <= 2880 / 3
    assert rows(
        history_df.groupBy("version", "value", "valid_from", "valid_to").count()
    ) == [
        (1, 1.0, date_at_offset(1), date_at_offset(2), 1440),
        (2, 2.0, date_at_offset(2), None, 1440),
    ]


@pytest.mark.parametrize("clock_error", [0, 0.3])
def test_salting_keeps_regular_day_in_one_partition(clock_error):
    readings_df = series({slot + clock_error: 1.0 for slot in range(96)})
    assert get_partition_row_counts(
        days.repartition_by_salted_day(readings_df, ["station_id"])
    ) == [96]
