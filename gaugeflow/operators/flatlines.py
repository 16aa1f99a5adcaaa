"""Detect stuck sensors from long runs of identical values.

Run length is measured in readings rather than hours, so a run continues across nulls and outages of
any length. Runs are first computed within each station-day (``run_marks``). Only the day-boundary
rows, at most ``length + 2`` per day, are then sorted across the station's whole history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnan,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeflow.defaults import FLATLINE_READINGS, STATION_KEYS, SECONDS_PER_HOUR
from gaugeflow.functions.instants import add_seconds, epoch_day
from gaugeflow.operators import days
from gaugeflow.operators.readings import filter_measured


def flatline_alerts(
    readings: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    length: int = FLATLINE_READINGS,
) -> DataFrame:
    """Return an alert for every reading that ends ``length`` consecutive equal values.

    ``readings`` must be unique by series and timestamp.
    """
    return extract_flatline_alerts(
        stitch_runs(run_marks(readings, series, length), series), series, length
    )


def flatline_episodes(
    readings: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    length: int = FLATLINE_READINGS,
) -> DataFrame:
    """Return one row per maximal run of at least ``length`` equal values, not one per alert."""
    return extract_flatline_episodes(
        stitch_runs(run_marks(readings, series, length), series), series, length
    )


def run_marks(
    readings: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    length: int = FLATLINE_READINGS,
) -> DataFrame:
    """Reduce each day of a series to its run markers: the readings that can affect an alert.

    These are the readings that trigger an alert within that day alone, plus the boundary rows: the
    day's last reading, and the start and end of its first run, which may continue from an earlier
    day. A day's markers depend on no other day, so they can be stored and refreshed incrementally.
    """
    day_window = days.day_window(series)
    value = col("value")
    flagged = days.with_day(filter_measured(readings)).select(
        *series,
        days.DAY_COLUMN,
        "date_time",
        "value",
        row_number().over(day_window).alias("place_in_day"),
        (~value.eqNullSafe(lag(value).over(day_window))).alias("starts_run"),
        lead(value).over(day_window).alias("next_value"),
    )

    def get_run_start_value(name: str) -> Column:
        return F.max(when(col("starts_run"), col(name))).over(
            days.cumulative_window(day_window)
        )

    day_position = col("place_in_day")
    run_position = col("place_in_run")
    is_last_in_day = isnull("next_value")
    is_run_head_or_end = (run_position <= length) | (value != col("next_value"))
    is_boundary = is_last_in_day | ((run_position == day_position) & is_run_head_or_end)
    return (
        flagged.withColumns(
            {
                "place_in_run": day_position - get_run_start_value("place_in_day") + 1,
                "run_start": get_run_start_value("date_time"),
            }
        )
        .withColumns({"ends_day": is_last_in_day, "is_seam": is_boundary})
        .filter(col("is_seam") | (run_position >= length))
        .drop(days.DAY_COLUMN, "starts_run", "next_value")
    )


def extract_flatline_alerts(
    runs: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    length: int = FLATLINE_READINGS,
) -> DataFrame:
    """Extract alerts from the output of ``stitch_runs``."""
    return (
        runs.filter(
            (coalesce("whole_run_place", "place_in_run") >= length) & ~isnan("value")
        )
        .select(*series, "date_time", "value")
        .withColumnsRenamed({"date_time": "window_end", "value": "stuck_value"})
    )


def extract_flatline_episodes(
    runs: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    length: int = FLATLINE_READINGS,
) -> DataFrame:
    """Extract episodes from the output of ``stitch_runs``."""
    return (
        runs.filter((col("whole_run_place") >= length) & ~isnan("value"))
        .groupBy(*series, col("whole_run_start").alias("start_time"))
        .agg(
            F.max("date_time").alias("end_time"),
            F.min("date_time").alias("first_alert"),
            min_by("value", "date_time").alias("stuck_value"),
            F.max("whole_run_place").alias("reading_count"),
        )
    )


def with_episode_start(
    readings: DataFrame, episodes: DataFrame, series: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Add ``episode_start`` to each measured reading that lies within one of ``episodes``.

    Each episode is exploded to one row per day it covers, then forward-filled onto its readings.
    """
    episode_day = explode(sequence(epoch_day("start_time"), epoch_day("end_time")))
    daily_episodes = episodes.select(
        *series,
        episode_day.alias(days.DAY_COLUMN),
        col("start_time").alias("date_time"),
        struct("start_time", "end_time").alias("episode"),
    )
    day_window = days.day_window(series).orderBy("date_time", isnull("episode"))
    latest_episode = col("latest")
    is_in_episode = isnotnull("value") & (
        col("date_time") <= latest_episode["end_time"]
    )
    return (
        days.with_day(readings)
        .unionByName(daily_episodes, allowMissingColumns=True)
        .withColumn("latest", days.previous_non_null("episode", day_window))
        .filter(isnull("episode"))
        .select(
            *readings.columns,
            when(is_in_episode, latest_episode["start_time"]).alias("episode_start"),
        )
    )


def get_open_runs(runs: DataFrame) -> DataFrame:
    """Reduce ``stitch_runs`` output to one marker per day, summarising all markers up to its end."""
    length = col("whole_run_place").cast("int")
    return runs.filter("ends_day").withColumns(
        {
            "place_in_run": length,
            "place_in_day": length + 1,
            "run_start": col("whole_run_start"),
        }
    )


def group_alerts(alerts: DataFrame, series: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Aggregate alerts by series and stuck value. Separate runs of the same value share a row."""
    return alerts.groupBy(*series, "stuck_value").agg(
        F.min("window_end").alias("first_alert"),
        F.max("window_end").alias("last_alert"),
        count("window_end").alias("alert_rows"),
    )


def first_alert(alerts: DataFrame, series: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Return the earliest alert overall, if any. Ties are broken by the smallest series key."""
    return alerts.orderBy("window_end", *series).limit(1)


def get_alert_context(
    readings: DataFrame, alerts: DataFrame, hours: int = 7, same_station: bool = False
) -> DataFrame:
    """Return readings in the ``hours`` up to the earliest alert, with its time as ``alert_time``.

    Other stations are included to show river conditions, unless ``same_station`` is set. The alert
    is collected first, so that its time range is pushed down into the scan of ``readings``.
    """
    alert = first_alert(alerts).select("station_id", unix_micros("window_end")).first()
    station_id, alert_micros = alert or (None, None)
    alert_time = timestamp_micros(lit(alert_micros).cast("bigint"))
    start_time = add_seconds(alert_time, -hours * SECONDS_PER_HOUR)
    context = readings.filter(col("date_time").between(start_time, alert_time))
    if same_station:
        context = context.filter(col("station_id") == station_id)
    return context.withColumn("alert_time", alert_time)


def stitch_runs(markers: DataFrame, series: Sequence[str]) -> DataFrame:
    """Merge runs across days, adding each marker's position in the full run and the run's start.

    A series' boundary rows share one window partition, while other markers stay partitioned by day.
    Both columns are therefore null in the middle of a day's long first run. Those readings are
    alerts regardless of earlier days, and are neither the first alert nor the end of an episode.
    """
    partition_key = when(~col("is_seam"), epoch_day("date_time"))
    window = Window.partitionBy(*series, "lane").orderBy("date_time")
    day_position = col("place_in_day")
    run_position = col("place_in_run")

    day_row_offset = F.sum(when(col("ends_day"), day_position)).over(
        days.before(window)
    )
    value_changed = ~col("value").eqNullSafe(lag("value").over(window))
    numbered = markers.withColumn("lane", partition_key).withColumns(
        {
            "place": coalesce(day_row_offset, lit(0)) + day_position,
            "began_today": (run_position < day_position)
            | ((day_position == 1) & value_changed),
        }
    )

    def forward_fill_from_run_start(column: Column) -> Column:
        return F.max(when(col("began_today"), column)).over(
            days.cumulative_window(window)
        )

    return numbered.withColumns(
        {
            "whole_run_place": col("place")
            - forward_fill_from_run_start(col("place") - run_position),
            "whole_run_start": forward_fill_from_run_start(col("run_start")),
        }
    )
