"""Tests for tables, bronze files, the watermark, exports and the shared scratch directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, format_string, raise_error, unix_seconds

from gaugeflow import schemas, scratch
from gaugeflow.defaults import STATION_KEYS
from gaugeflow.plans.export import export_in_time_order, read_page, range_name
from gaugeflow.sources import files
from gaugeflow.sources.bronze import Bronze
from gaugeflow.sources.tables import InvalidBatch, Table, WeeklyTable
from gaugeflow.sources.watermark import Watermark
from tests.builders import (
    at,
    deliveries,
    delivery,
    frame,
    values_in_time_order,
    named_payloads,
    date_at_offset,
    rows,
    series,
)

# The weekly partitions containing slot -1 and slot 0, respectively.
LAST_WEEK = date_at_offset(-7)
THIS_WEEK = date_at_offset(0)


@pytest.fixture
def table(spark, tmp_path):
    table = WeeklyTable(
        spark, str(tmp_path), schemas.DELIVERY, STATION_KEYS, "date_time"
    )
    table.create(deliveries(delivery(-1, 1.0), delivery(0, 2.0), delivery(1, 3.0)))
    return table


def test_create_is_noop_when_table_exists(table):
    table.create(deliveries(delivery(5, 9.0)))
    assert values_in_time_order(table.read()) == [1.0, 2.0, 3.0]


def test_upsert_merges_rows_and_is_idempotent(table):
    batch_df = deliveries(delivery(1, None, on=0), delivery(2, 4.0))
    for _ in range(2):
        table.upsert(batch_df)
        assert values_in_time_order(table.read()) == [1.0, 2.0, None, 4.0]


def test_upsert_rewrites_only_affected_partitions(table):
    files_before = (
        table.read([LAST_WEEK]).inputFiles(),
        table.read([THIS_WEEK]).inputFiles(),
    )
    table.upsert(deliveries(delivery(0, 5.0)))
    assert table.read([LAST_WEEK]).inputFiles() == files_before[0]
    assert table.read([THIS_WEEK]).inputFiles() != files_before[1]


@pytest.mark.parametrize(
    "batch", [[delivery(7, 1.0), delivery(7, 1.0)], [delivery(None, 1.0)]]
)
def test_upsert_rejects_duplicate_and_null_keys(table, batch):
    with pytest.raises(InvalidBatch):
        table.upsert(deliveries(delivery(0, 9.0), *batch))
    assert values_in_time_order(table.read()) == [1.0, 2.0, 3.0]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("quality", raise_error("lost").cast("string"))
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert values_in_time_order(table.read()) == [1.0, 2.0, 3.0]


def test_unpartitioned_table_survives_failed_overwrite_and_can_be_emptied(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "value double")
    table.overwrite(series([1.0]))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(1).select(raise_error("lost").cast("double").alias("value"))
        )
    assert rows(table.read()) == [(1.0,)]
    table.overwrite(series([]))
    assert rows(table.read()) == []


def test_task_retries_do_not_duplicate_rows(spark, table, tmp_path_factory):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    batch_df = deliveries(*(delivery(slot, 9.0) for slot in range(1, 9)))
    flaky_df = batch_df.mapInArrow(fail_on_first_attempt, batch_df.schema)
    table.upsert(flaky_df)
    assert values_in_time_order(table.read()) == [1.0, 2.0, *[9.0] * 8]

    bronze = Bronze(spark, str(tmp_path_factory.mktemp("bronze")))
    file_name = format_string("%d.json", unix_seconds("date_time"))
    bronze.land(
        flaky_df.withColumns({"body": col("quality"), "file_name": file_name}),
        date_at_offset(1),
    )
    assert bronze.read(date_at_offset(1)).count() == 8


def test_overwritten_partition_with_no_new_rows_is_emptied(table):
    table.replace_partitions(deliveries(), [LAST_WEEK])
    assert values_in_time_order(table.read()) == [2.0, 3.0]
    table.overwrite(deliveries(delivery(-1, 7.0)))
    assert values_in_time_order(table.read()) == [7.0]


def test_bronze_lands_one_raw_file_per_payload_and_ingest_date(spark, tmp_path):
    # The malformed responses are synthetic test data.
    bodies = ["", "<html>\r\n</html>", '{\n "items": ["é"]\n}', '{"items": [']
    responses_df = named_payloads(*bodies)
    bronze = Bronze(spark, str(tmp_path))
    assert [payloads_df.count() for payloads_df in bronze.read_by_night()] == [0]
    for day in (2, 1, 1):
        bronze.land(responses_df, date_at_offset(day))

    assert bronze.ingest_dates() == [date_at_offset(1), date_at_offset(2)]
    assert rows(bronze.read(date_at_offset(1)), "body") == [
        (text or "\n",) for text in bodies
    ]
    assert len(bronze.read(date_at_offset(1)).inputFiles()) == 4
    assert [payloads_df.count() for payloads_df in bronze.read_by_night()] == [4, 4]


def test_watermark_is_seeded_once_and_then_overwritten(spark, tmp_path):
    watermark = Watermark(spark, str(tmp_path / "watermark.json"))
    assert watermark.read() is None
    watermark.seed(at(0))
    watermark.seed(at(5))
    assert watermark.read() == at(0)
    watermark.write(at(-1))
    assert (
        tmp_path / "watermark.json"
    ).read_text() == '{"last_loaded": "2025-03-09T23:45:00Z"}'


def test_partial_write_leaves_watermark_unchanged(spark, tmp_path, monkeypatch):
    watermark = Watermark(spark, str(tmp_path / "watermark.json"))
    write_bytes = files.write_bytes
    watermark.seed(at(0))

    def fail_mid_write(spark, path, content):
        write_bytes(spark, path, content[:9])
        raise OSError("disk full")

    monkeypatch.setattr(files, "write_bytes", fail_mid_write)
    with pytest.raises(OSError, match="disk full"):
        watermark.write(at(1))
    assert watermark.read() == at(0)


def test_write_text_replaces_file_on_non_local_filesystem(spark, tmp_path):
    spark.conf.set("fs.viewfs.mounttable.swap.link./store", tmp_path.as_uri())
    for text in ("first", "second"):
        files.write_text(spark, "viewfs://swap/store/note", text)
        assert files.read_text(spark, "viewfs://swap/store/note") == text


def test_unparseable_watermark_raises(spark, tmp_path):
    (tmp_path / "watermark.json").write_text('{"last_loaded": "yesterday"}')
    with pytest.raises(ValueError, match="no readable time"):
        Watermark(spark, str(tmp_path / "watermark.json")).read()


def test_export_files_sorted_by_name_are_in_time_order(configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    readings_df = series([1.0] * 200, "é").union(series([None] * 200, "Z"))
    export = export_in_time_order(readings_df, str(tmp_path / "export"))

    part_files = sorted(tmp_path.glob("export/*/part-*"))
    exported_rows = [
        tuple(row.values())[:3]
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(part_files) > 1
    assert exported_rows == [
        (index + 1, "Zé"[index % 2], at(index // 2)) for index in range(400)
    ]
    assert rows(read_page(export, size=2, index=1), "row_no") == [(3,), (4,)]


def test_range_names_sort_correctly_beyond_five_digits():
    indexes_df = frame([(9,), (10_001,), (100_000,)], "index int")
    assert rows(indexes_df.select(range_name(col("index")).alias("name"), "index")) == [
        ("0000000009", 9),
        ("0000010001", 10_001),
        ("0000100000", 100_000),
    ]


def test_temp_dirs_are_created_under_configured_shared_root(spark, tmp_path):
    fake_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert scratch.shared_root(fake_session) == str(tmp_path)
    assert scratch.create_temp_dir(spark).startswith(scratch.shared_root(spark))


def test_temporary_snapshot_is_deleted_on_exit():
    with scratch.temporary_snapshot(series([1.0])) as snapshot_df:
        assert values_in_time_order(snapshot_df) == [1.0]
        snapshot_file = snapshot_df.inputFiles()[0]
    assert not files.exists(snapshot_df.sparkSession, snapshot_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_never_falls_back_to_local_dir_on_cluster(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=fake_context))
