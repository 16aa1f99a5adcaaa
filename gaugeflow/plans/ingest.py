"""Fetch readings from the gauge service and land them in bronze."""

import logging
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from gaugeflow import scratch
from gaugeflow.defaults import LOOKBACK_DAYS, REQUEST_LIMIT
from gaugeflow.functions import documents
from gaugeflow.functions.text import body_digest, station_key
from gaugeflow.operators.skew import split_hot_keys_join
from gaugeflow.operators.watermarks import plan_requests
from gaugeflow.sources import bronze
from gaugeflow.sources.service import Service
from gaugeflow.sources.store import Store

log = logging.getLogger(__name__)

# API endpoint for station metadata, and the query string suffix used for pagination.
STATION_URL = "id/stations/%s.json"
PAGE_SUFFIX = "&_offset=%d"

# A failed page does not indicate whether more follow, so stop after this many consecutive failures.
_MAX_FAILED_PAGES = 2


class StationFetchFailed(ConnectionError):
    """Raised when a station's metadata cannot be fetched, leaving its measures unknown."""


def ingest_readings(
    store: Store,
    service: Service,
    measures: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    limit: int = REQUEST_LIMIT,
    distrust_future: bool = True,
) -> DataFrame:
    """Land each listed measure's recent readings under ``run_date``, in pages of ``limit`` items.

    Returns the log row for each measure's first page; ``store.fetch_log`` has all pages. A failed
    request is logged and does not stop the others. Rerunning a date overwrites the files that are
    refetched successfully and keeps the rest. This never updates the watermark or reads the system
    clock. With ``distrust_future``, watermarks are capped at ``run_date``.
    """
    watermark = store.watermark.read()
    if watermark is None:
        raise FileNotFoundError(
            f"seed the watermark at {store.watermark.path} before fetching"
        )
    if watermark.date() > run_date:
        log.warning(
            "the watermark %s lies beyond %s: a clock is wrong", watermark, run_date
        )
    requests = plan_requests(
        measures,
        watermark,
        store.measure_watermarks.read(),
        lookback_days,
        limit,
        not_after=run_date if distrust_future else None,
    )
    with scratch.workspace() as stage:
        pages = _land_all_pages(store, service, requests, run_date, limit, stage)
        store.fetch_log.replace_partitions(pages, [run_date])
    return (
        store.fetch_log.read([run_date])
        .filter(col("page_offset") == 0)
        .drop("page_offset")
    )


def fetch_stations(service: Service, requests: DataFrame) -> DataFrame:
    """Fetch and snapshot station metadata. Responses with no station also get an ``error``."""
    item_count = documents.item_count("body")
    error = coalesce("error", when(item_count == 0, "no station in the answer"))
    status_cols = {"item_count": when(isnull("error"), item_count), "error": error}
    return scratch.snapshot(service.fetch(requests).withColumns(status_cols))


def fetch_gauges(
    store: Store,
    service: Service,
    measures: DataFrame,
    run_date: date,
    all_or_none: bool = True,
) -> DataFrame:
    """Fetch the measures' stations, then run ``ingest_readings`` for those that succeed.

    A failed station is aborted and its readings are not requested. With ``all_or_none``, it aborts
    the whole run by raising ``StationFetchFailed``. Returns one row per request, with its ``kind``
    (station or readings) and ``outcome`` (fetched, aborted or failed).
    """
    station_id = station_key(concat(lit("measures/"), "measure_notation"))
    station_url = when(
        station_id.isNotNull(), format_string(STATION_URL, station_id)
    ).otherwise("")
    measure_stations = measures.select(
        "measure_notation", station_url.alias("request_url")
    )
    station_requests = (
        measure_stations.select("request_url")
        .filter(col("request_url") != "")
        .distinct()
    )

    stations = fetch_stations(service, station_requests)
    failed_stations = stations.filter(isnotnull("error")).select("request_url", "error")
    if all_or_none and (failure := failed_stations.first()):
        raise StationFetchFailed(f"{failure.request_url}: {failure.error}")
    measures_to_fetch = split_hot_keys_join(
        measure_stations,
        failed_stations,
        ["request_url"],
        "left_anti",
        spread_by=["measure_notation"],
    )
    ingest_readings(store, service, measures_to_fetch, run_date)

    def build_report(responses: DataFrame, kind: str, error_outcome: str) -> DataFrame:
        outcome = (
            when(isnull("error"), "fetched").otherwise(error_outcome).alias("outcome")
        )
        detail_cols = ("http_status", "error", "item_count")
        return responses.select(
            lit(kind).alias("kind"), "request_url", outcome, *detail_cols
        )

    fetch_log = store.fetch_log.read([run_date])
    return build_report(stations, "station", "aborted").union(
        build_report(fetch_log, "readings", "failed")
    )


def _land_all_pages(
    store: Store,
    service: Service,
    requests: DataFrame,
    run_date: date,
    limit: int,
    stage: scratch.Stage,
) -> DataFrame:
    """Land one page per pending measure at a time, until each returns under ``limit`` items."""
    pending = requests.select(
        "measure_notation",
        col("request_url").alias("first_url"),
        lit(0).alias("failures"),
        lit(None).cast("string").alias("page_before"),
    )
    pages = []
    for offset in count(0, limit):
        page_requests = pending.withColumns(
            {
                "page_offset": lit(offset),
                "request_url": concat(
                    "first_url", lit(PAGE_SUFFIX % offset if offset else "")
                ),
                "file_name": bronze.file_name("measure_notation", lit(offset)),
            }
        )
        responses = service.fetch(page_requests).withColumn(
            "body", when(isnull("error"), col("body"))
        )
        with store.bronze.small_batches():
            landed = store.bronze.land_and_read_back(responses, run_date)
            pages.append(stage(_to_fetch_log(landed, limit)))

        later_page_failed = isnotnull("error") & (col("page_offset") > 0)
        consecutive_failures = when(later_page_failed, col("failures") + 1).otherwise(0)
        pending = (
            pages[-1]
            .filter(
                (col("at_limit") | later_page_failed)
                & (consecutive_failures < _MAX_FAILED_PAGES)
            )
            .withColumns(
                {"failures": consecutive_failures, "page_before": col("body_sha256")}
            )
            .select(*pending.columns)
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, pages)


def _to_fetch_log(landed: DataFrame, limit: int) -> DataFrame:
    """Replace each request's bronze ``body``, if any, with the fetch log's metadata columns."""
    parsed_cols = {
        "landed": isnotnull("body"),
        "body_sha256": body_digest("body"),
        "items": array_size(documents.extract_raw_items("body")).cast("bigint"),
    }
    is_duplicate_page = col("body_sha256") == col("page_before")
    page_error = when(isnull("items"), "malformed").when(
        is_duplicate_page, "same as the page before"
    )
    status_cols = {
        "item_count": when(col("landed"), zeroifnull("items")),
        "at_limit": zeroifnull("items") >= limit,
        "error": coalesce("error", page_error),
    }
    return landed.withColumns(parsed_cols).drop("body").withColumns(status_cols)
