"""Watermark tracking and request planning for incremental loads.

A watermark is the latest stored reading timestamp. It is always derived from the data, never from
the system clock, so it does not advance unless readings arrive.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    element_at,
    format_string,
    least,
    lit,
    split,
    struct,
    unix_micros,
    when,
)

from gaugeflow.defaults import LOOKBACK_DAYS, SENSOR_KEYS, REQUEST_LIMIT
from gaugeflow.functions.instants import seconds_between, utc_date
from gaugeflow.operators.readings import has_key

# API endpoint for a measure's readings since a given date.
READINGS_URL = "id/measures/%s/readings.json?mineq-date=%s&_limit=%d"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EARLIEST, _LATEST = (
    bound.replace(tzinfo=UTC) - _EPOCH for bound in (datetime.min, datetime.max)
)


def max_timestamp(df: DataFrame, timestamp_col: str = "date_time") -> datetime | None:
    """Return the maximum of ``timestamp_col`` in UTC, or ``None`` if there are no timestamps.

    The result is clamped to years 1 to 9999, as a time zone offset can push it just out of range.
    """
    micros = df.select(unix_micros(F.max(timestamp_col))).first()[0]
    if micros is None:
        return None
    return _EPOCH + min(max(timedelta(microseconds=micros), _EARLIEST), _LATEST)


def fetch_since(watermark: datetime, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the UTC start date of the watermark's lookback window."""
    return date.fromordinal(
        max(watermark.astimezone(UTC).toordinal() - lookback_days, 1)
    )


def filter_to_lookback(
    readings: DataFrame, watermark: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep readings from the lookback start onwards. The filter is pushed down to the file scan."""
    cutoff = datetime.combine(fetch_since(watermark, lookback_days), time.min, UTC)
    return readings.filter(col("date_time") >= cutoff)


def plan_requests(
    measures: DataFrame,
    watermark: datetime,
    per_measure_watermarks: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    limit: int = REQUEST_LIMIT,
    not_after: date | None = None,
) -> DataFrame:
    """Build one ``request_url`` per distinct, non-empty ``measure_notation``.

    Measures in ``per_measure_watermarks`` (see ``measure_watermarks``) use their own start date.
    The rest fall back to the global ``watermark``. Both watermarks are capped at ``not_after``.
    """
    requested_measures = (
        measures.select("measure_notation")
        .filter(col("measure_notation") != "")
        .distinct()
    )
    start_date = lit(fetch_since(watermark, lookback_days))
    if per_measure_watermarks is not None:
        notation = element_at(split("measure_id", "/"), -1).alias("measure_notation")
        measure_start_dates = per_measure_watermarks.groupBy(notation).agg(
            F.min("fetch_since").alias("fetch_since")
        )
        requested_measures = requested_measures.join(
            measure_start_dates, "measure_notation", "left"
        )
        start_date = coalesce("fetch_since", start_date)
    if not_after is not None:
        start_date = least(start_date, date_sub(lit(not_after), lookback_days))
    url = format_string(
        READINGS_URL, "measure_notation", start_date.cast("string"), lit(limit)
    )
    return requested_measures.select("measure_notation", url.alias("request_url"))


def measure_watermarks(
    deliveries: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    previous_watermarks: DataFrame | None = None,
) -> DataFrame:
    """Compute each measure's watermark and the start date of its next fetch.

    Flows are published weeks after levels. ``outside_global_window`` flags measures that lag so
    far behind that a global watermark would permanently skip some of their readings. If
    ``previous_watermarks`` is given, only the deliveries received since then are needed.
    """
    timestamps = deliveries.filter(has_key(SENSOR_KEYS)).select(
        "measure_id", "date_time"
    )
    if previous_watermarks is not None:
        timestamps = timestamps.union(
            previous_watermarks.select("measure_id", "last_loaded")
        )
    watermarks = timestamps.groupBy("measure_id").agg(
        F.max("date_time").alias("last_loaded")
    )
    days_behind = date_diff(utc_date("newest"), utc_date("last_loaded"))
    return watermarks.withColumn(
        "newest", watermarks.select(F.max("last_loaded")).scalar()
    ).select(
        "measure_id",
        "last_loaded",
        date_sub(utc_date("last_loaded"), lookback_days).alias("fetch_since"),
        seconds_between("last_loaded", "newest").cast("bigint").alias("seconds_behind"),
        (days_behind > lookback_days).alias("outside_global_window"),
    )


def summarise_measure_status(deliveries: DataFrame) -> DataFrame:
    """Return each measure's total and invalid row counts, latest reading and last ingest date.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    latest_reading = F.max(when(has_key(), struct("date_time", "ingest_date", "value")))
    return (
        deliveries.filter(col("measure_id").isNotNull())
        .groupBy("measure_id")
        .agg(
            count("*").alias("row_count"),
            count_if(~has_key()).alias("invalid_count"),
            latest_reading["date_time"].alias("last_loaded"),
            latest_reading["value"].alias("latest_value"),
            F.max("ingest_date").alias("last_ingest"),
        )
    )
