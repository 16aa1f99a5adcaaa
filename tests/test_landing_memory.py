"""Tests that landing buffers only a few MB per Python worker, regardless of responses per task."""

import pytest

from gaugeflow.queries import landing, loading
from tests.builders import body, item, date_at_offset, rows, write_tables

MEGABYTE = 2**20

QUERIES = [
    landing.run_partition_scan,
    loading.silver_rebuild,
    landing.source_profile,
    loading.nightly_refine_restart,
]


@pytest.fixture
def traffic(spark, monkeypatch):
    """Return accumulators counting oversized input batches and output bytes of ``mapInArrow``."""
    oversized_batches, output_bytes = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def track_input_batch(batch):
            oversized_batches.add(int(batch.nbytes > 6 * MEGABYTE))
            return batch

        def apply_with_metrics(batches):
            for batch in func(map(track_input_batch, batches)):
                output_bytes.add(batch.nbytes)
                yield batch

        return original_map_in_arrow(df, apply_with_metrics, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return oversized_batches, output_bytes


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_python_workers_receive_small_batches_and_do_not_return_bodies(
    spark, tmp_path, traffic, query
):
    # Synthetic responses, padded with spaces to 1 MB each.
    payloads = [
        (slot, date_at_offset(1), "m", body(item(slot, 1.0)).ljust(MEGABYTE))
        for slot in range(12)
    ]
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)

    assert query(spark, write_tables(tmp_path, bronze_payloads=payloads)).count() > 0

    oversized_batches, output_bytes = traffic
    assert oversized_batches.value == 0
    assert 0 < output_bytes.value < 1000
    assert spark.conf.get(config_key) == original_value


def test_fetched_bodies_are_landed_in_small_batches(spark, tmp_path, traffic):
    measures = [
        (f"station{index}-level-i-900-m-qualified", date_at_offset(0))
        for index in range(48)
    ]
    watermark = [("2025-03-10T00:00:00Z",)]
    data_dir = write_tables(
        tmp_path, ingest_measures=measures, load_watermark=watermark
    )
    # Synthetic responses, padded with spaces to 1 MB each.
    response_body = body(item(0, 1.0)).ljust(MEGABYTE)
    requests = rows(loading.fetch_plan(spark, data_dir), "request_url")
    write_tables(
        tmp_path, feed_responses=[(url, 200, response_body) for (url,) in requests]
    )

    assert loading.incremental_ingest(spark, data_dir).count() == 48

    oversized_batches, output_bytes = traffic
    assert oversized_batches.value == 0
    assert output_bytes.value >= 48 * MEGABYTE
