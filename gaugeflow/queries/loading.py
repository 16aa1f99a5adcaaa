"""Queries that run the nightly load or one of its stages, each starting from an empty store."""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from gaugeflow import schemas, scratch
from gaugeflow.defaults import STATION_KEYS
from gaugeflow.operators import flatlines, watermarks
from gaugeflow.operators.dedup import current_by_date
from gaugeflow.operators.expectations import Expectations
from gaugeflow.operators.readings import has_key
from gaugeflow.operators.revisions import get_latest_ingest_date
from gaugeflow.plans import nightly
from gaugeflow.plans.incremental import IncrementalSummary
from gaugeflow.plans.ingest import fetch_gauges, ingest_readings
from gaugeflow.plans.quarantine import replay_quarantine
from gaugeflow.plans.recovery import (
    alert_gate_drill,
    repeated_upsert_drill,
    restart_drill,
)
from gaugeflow.plans.settings import Settings
from gaugeflow.queries.inputs import (
    all_deliveries,
    create_empty_store,
    create_landed_store,
)
from gaugeflow.sources.datasets import load
from gaugeflow.sources.service import RecordedService, ReplayedService
from gaugeflow.sources.store import Store
from gaugeflow.sources.tables import WeeklyTable
from gaugeflow.sources.watermark import parse_watermark

# The run date on which ``feed_responses`` was recorded.
RECORDED_RUN_DATE = date(2025, 4, 2)


def nightly_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refinement on each bronze batch in order, and return the daily summary.

    Each run overwrites the whole summary, not only the affected weeks.
    """
    store = create_landed_store(spark, data_dir)
    nightly.replay(store, Settings(incremental=False))
    return store.summary.read()


def nightly_grid_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with null rows for missing time slots and the start of any flatline episode."""
    store = create_landed_store(spark, data_dir)
    nightly.replay(store, Settings(complete_grid=True, episodes=True))
    silver = store.silver.read().drop("measure_id", "quality")
    return flatlines.with_episode_start(silver, store.episodes.read()).select(
        "station_id", "date_time", "value", "is_added", "is_imputed", "episode_start"
    )


def nightly_alert_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store state after each run attempt; new flatline alerts fail a run's first attempt."""
    return alert_gate_drill(spark, create_landed_store(spark, data_dir).root)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all payloads, replay the quarantined items, and return each item's outcome.

    An item with no measure takes the measure of its source file.
    """
    store = create_landed_store(spark, data_dir)
    nightly.rebuild_silver(store)
    replay_quarantine(store, load(spark, data_dir, "bronze_payloads"))
    return store.replay_outcomes.read().drop("source_file")


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-stage row counts recorded by each nightly run."""
    store = create_landed_store(spark, data_dir)
    nightly.replay(store)
    return store.audit.read()


def nightly_refine_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store state before a run and after it is interrupted, restarted and rerun."""
    return restart_drill(spark, create_landed_store(spark, data_dir).root)


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver in one pass over all bronze files, matching the output of the nightly runs."""
    store = create_landed_store(spark, data_dir)
    nightly.rebuild_silver(store)
    return store.silver.read().drop("is_added")


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request that the next run will make for each listed measure."""
    measures = load(spark, data_dir, "ingest_measures")
    return watermarks.plan_requests(measures, _load_watermark(spark, data_dir))


def incremental_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RECORDED_RUN_DATE
) -> DataFrame:
    """Fetch and land every listed measure from the recorded service, and report on each request."""
    store, measures = _prepare_fetch(spark, data_dir)
    service = RecordedService(load(spark, data_dir, "feed_responses"))
    report = ingest_readings(store, service, measures, run_date, distrust_future=False)
    return report.drop("ingest_date", "error")


def live_fetch(
    spark: SparkSession, data_dir: str, run_date: date = RECORDED_RUN_DATE
) -> DataFrame:
    """Run the HTTP client on recorded responses, fetching each station and then its paged readings.

    Returns one row per request. If a station fails, it is aborted and its readings are not
    requested.
    """
    store, measures = _prepare_fetch(spark, data_dir)
    responses = _load_all_pages(spark, data_dir).unionByName(
        load(spark, data_dir, "station_responses")
    )
    return fetch_gauges(
        store, ReplayedService(responses), measures, run_date, all_or_none=False
    )


def nightly_load(
    spark: SparkSession, data_dir: str, run_date: date = RECORDED_RUN_DATE
) -> DataFrame:
    """Run the nightly load from fetch to watermark update, and summarise stored data per station.

    The recorded service has only first pages, so requests for later pages are logged as failed.
    """
    return _run_nightly_load(
        spark, data_dir, load(spark, data_dir, "feed_responses"), run_date
    )


def nightly_paged_load(
    spark: SparkSession, data_dir: str, run_date: date = RECORDED_RUN_DATE
) -> DataFrame:
    """Run ``nightly_load`` against a service that also serves the later pages of long series."""
    return _run_nightly_load(
        spark, data_dir, _load_all_pages(spark, data_dir), run_date
    )


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw level readings to the lookback window of the stored watermark."""
    levels = load(spark, data_dir, "level_readings")
    return watermarks.filter_to_lookback(levels, _load_watermark(spark, data_dir))


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored watermark to the latest valid level reading, and return its document."""
    watermark = create_empty_store(spark).watermark
    watermark.seed(_load_watermark(spark, data_dir))
    latest_time = watermarks.max_timestamp(
        load(spark, data_dir, "level_readings").filter(has_key())
    )
    if latest_time is not None:
        watermark.write(latest_time)
    return watermark.document()


def measure_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a watermark and a next fetch date for every level and flow measure."""
    table = create_empty_store(spark).measure_watermarks
    table.overwrite(watermarks.measure_watermarks(all_deliveries(spark, data_dir)))
    return table.read()


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all level batches through the data quality gate, and return the stored findings.

    A blocked batch fails the load before it writes silver or advances the watermark.
    """
    store = create_empty_store(spark)
    settings = Settings(gate=Expectations())
    with suppress(nightly.BatchBlocked):
        nightly.load_deliveries(
            store, load(spark, data_dir, "level_readings"), settings
        )
    return store.findings.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into a table of earlier batches, and label each row's outcome."""
    table, batch, batch_date = _split_latest_batch(spark, data_dir)
    table.upsert(batch, insert_only=["stored_on"])
    outcome = (
        when(col("ingest_date") < batch_date, "kept")
        .when(col("stored_on") < batch_date, "updated")
        .otherwise("inserted")
    )
    return table.read().withColumn("outcome", outcome).drop("ingest_date", "stored_on")


def merge_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch twice, and compare the table before and after each attempt."""
    table, batch, _ = _split_latest_batch(spark, data_dir)
    return repeated_upsert_drill(
        table, batch, contents=["measure_id", "value", "quality"]
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all earlier batches, then refresh only the days affected by the latest batch."""
    levels = load(spark, data_dir, "level_readings")
    batch_date = get_latest_ingest_date(levels)
    summary = IncrementalSummary(
        spark, f"{scratch.create_temp_dir(spark)}/daily_summary"
    )
    summary.rebuild(levels.filter(col("ingest_date") < batch_date))
    summary.refresh(levels, batch_date)
    gold = summary.table.read()
    return gold.withColumn("refreshed", isnotnull("refreshed_on")).drop("refreshed_on")


def _load_watermark(spark: SparkSession, data_dir: str) -> datetime:
    return parse_watermark(load(spark, data_dir, "load_watermark"))


def _prepare_fetch(spark: SparkSession, data_dir: str) -> tuple[Store, DataFrame]:
    """Return a new store with a seeded watermark, and the measures to fetch."""
    store = create_empty_store(spark)
    store.watermark.seed(_load_watermark(spark, data_dir))
    return store, load(spark, data_dir, "ingest_measures")


def _load_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_responses").unionByName(
        load(spark, data_dir, "feed_pages")
    )


def _run_nightly_load(
    spark: SparkSession, data_dir: str, responses: DataFrame, run_date: date
) -> DataFrame:
    store, measures = _prepare_fetch(spark, data_dir)
    settings = Settings(distrust_future=False)
    nightly.load(store, RecordedService(responses), measures, run_date, settings)

    silver_by_station = store.silver.read().groupBy("station_id")
    silver_stats = silver_by_station.agg(
        count("*").alias("silver_rows"),
        count_if("is_imputed").alias("imputed_rows"),
        F.max("date_time").alias("last_time"),
    )
    gold_stats = (
        store.summary.read().groupBy("station_id").agg(count("*").alias("gold_days"))
    )
    last_loaded = store.watermark.document().scalar().alias("last_loaded")
    return silver_stats.join(gold_stats, "station_id").select(
        "station_id",
        "silver_rows",
        "imputed_rows",
        "gold_days",
        "last_time",
        last_loaded,
    )


def _split_latest_batch(
    spark: SparkSession, data_dir: str
) -> tuple[WeeklyTable, DataFrame, date | None]:
    """Return a stored table of the earlier level batches, the latest batch, and its ingest date.

    ``stored_on`` is the ``ingest_date`` with which a key was first inserted into the table.
    """
    levels = load(spark, data_dir, "level_readings")
    batch_date = get_latest_ingest_date(levels)
    history, batch = (
        current_by_date(levels.filter(condition)).withColumn(
            "stored_on", col("ingest_date")
        )
        for condition in (
            col("ingest_date") < batch_date,
            col("ingest_date") == batch_date,
        )
    )
    path = f"{scratch.create_temp_dir(spark)}/silver"
    schema = f"{schemas.DELIVERY}, stored_on date"
    table = WeeklyTable(spark, path, schema, STATION_KEYS, "date_time")
    table.create(history, arranged=True)
    return table, scratch.snapshot(batch), batch_date
