"""Detect sensor faults other than flatlines: spikes, low volume, clock errors and disagreement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    mean,
    nullif,
    when,
)

from gaugeflow.defaults import CADENCE_SECONDS, STATION_KEYS
from gaugeflow.functions.instants import seconds_between, slot_offset, utc_date
from gaugeflow.operators import days
from gaugeflow.operators.readings import has_key, filter_measured
from gaugeflow.operators.summaries import fill_missing_dates


def detect_spikes(
    readings: DataFrame,
    series_keys: Sequence[str] = STATION_KEYS,
    threshold: float = 0.3,
    max_gap_seconds: int = 2 * CADENCE_SECONDS,
) -> DataFrame:
    """Return readings more than ``threshold`` above, or below, both adjacent measured readings.

    Both must be within ``max_gap_seconds``. Differences are compared in whole millimetres.
    """
    window = days.day_window(series_keys)
    overlapped = days.with_overlap(
        filter_measured(readings), back=max_gap_seconds, ahead=max_gap_seconds
    )
    with_adjacent = overlapped.withColumns(
        {
            "prev_value": lag("value").over(window),
            "next_value": lead("value").over(window),
            "since_prev": seconds_between(lag("date_time").over(window), "date_time"),
            "until_next": seconds_between("date_time", lead("date_time").over(window)),
        }
    )
    diffs = [col("value") - col(name) for name in ("prev_value", "next_value")]
    magnitude = greatest(least(*diffs), -greatest(*diffs))
    return (
        days.drop_overlap(with_adjacent)
        .filter(
            (col("since_prev") <= max_gap_seconds)
            & (col("until_next") <= max_gap_seconds)
        )
        # The first predicate short-circuits the slow decimal rounding for nearly all rows.
        .filter((magnitude > threshold - 0.001) & (F.round(magnitude, 3) > threshold))
        .select(*series_keys, "date_time", "value", "prev_value", "next_value")
        .withColumn("direction", when(diffs[0] > 0, "up").otherwise("down"))
    )


def detect_low_volume(
    readings: DataFrame,
    series_keys: Sequence[str] = STATION_KEYS,
    baseline_days: int = 7,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Return the dates on which a series' reading count is below ``min_ratio`` of its trailing mean.

    Each series is checked up to the latest date of any series, so one that stops reporting also
    triggers an alert.
    """
    daily_counts = readings.groupBy(
        *series_keys, utc_date("date_time").alias("date")
    ).agg(count("value").alias("reading_count"))
    latest_date = readings.select(utc_date(F.max("date_time"))).scalar()
    # After a full baseline period without readings, the baseline is zero and no alert can fire.
    end_date = least(latest_date, date_add("date", baseline_days))
    baseline_window = (
        Window.partitionBy(*series_keys).orderBy("date").rowsBetween(-baseline_days, -1)
    )
    return (
        fill_missing_dates(daily_counts, "reading_count", series_keys, until=end_date)
        .withColumn("baseline", mean("reading_count").over(baseline_window))
        .filter(col("reading_count") < min_ratio * col("baseline"))
    )


def detect_clock_faults(
    deliveries: DataFrame, cadence_seconds: int = CADENCE_SECONDS
) -> DataFrame:
    """Return the station-days on which a logger's clock was wrong.

    ``offset_seconds`` is set if most of the day's readings share the same non-zero offset from the
    reporting grid, which excludes gauges that only log extra readings. ``ahead_count`` counts
    readings dated after their first ingest date; these also push the watermark into the future.
    """
    counts_by_offset = (
        deliveries.filter(has_key())
        .groupBy("station_id", "date_time")
        .agg((utc_date("date_time") > F.min("ingest_date")).alias("is_ahead"))
        .groupBy(
            "station_id",
            utc_date("date_time").alias("date"),
            slot_offset("date_time", cadence_seconds).alias("offset"),
        )
        .agg(count("*").alias("readings"), count_if("is_ahead").alias("ahead"))
    )
    has_majority = 2 * F.max("readings") > F.sum("readings")
    most_common_offset = nullif(max_by("offset", "readings"), lit(0))
    return (
        counts_by_offset.groupBy("station_id", "date")
        .agg(
            F.sum("readings").alias("reading_count"),
            when(has_majority, most_common_offset).alias("offset_seconds"),
            F.sum("ahead").alias("ahead_count"),
        )
        .filter(isnotnull("offset_seconds") | (col("ahead_count") > 0))
    )


def compute_sensor_disagreement(
    readings: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Summarise the spread between simultaneous sensor readings per station and date.

    ``readings`` has one row per sensor and timestamp. A per-station series keeps only the maximum
    of these values, which is safe only while ``disagreeing_count`` is zero.
    """
    spreads = (
        filter_measured(readings)
        .groupBy("station_id", "date_time")
        .agg(
            count("*").alias("sensors"),
            (F.max("value") - F.min("value")).alias("spread"),
        )
        .filter(col("sensors") > 1)
    )
    return spreads.groupBy("station_id", utc_date("date_time").alias("date")).agg(
        count("*").alias("compared_count"),
        count_if(F.round("spread", 3) > tolerance).alias("disagreeing_count"),
        mean("spread").alias("mean_spread"),
        F.max("spread").alias("max_spread"),
    )
