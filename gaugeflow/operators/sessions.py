"""Group readings into sessions, starting a new one when the gap exceeds a threshold.

Readings are first merged into segments within each station-day, split only at long gaps. Only
those segments are then merged across the station's full history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from gaugeflow.defaults import STATION_KEYS
from gaugeflow.functions.instants import seconds_between
from gaugeflow.operators import days


def sessions(
    readings: DataFrame,
    max_gap_seconds: int,
    series_keys: Sequence[str] = STATION_KEYS,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per session, with the maximum of each column in ``maxima``."""
    segments = daily_pieces(readings, max_gap_seconds, series_keys, maxima)
    return merge_session_segments(segments, max_gap_seconds, series_keys, maxima)


def daily_pieces(
    readings: DataFrame,
    max_gap_seconds: int,
    series_keys: Sequence[str] = STATION_KEYS,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return session segments split at midnight. Each day is computed independently."""
    point_segments = days.with_day(readings).select(
        *series_keys,
        days.DAY_COLUMN,
        col("date_time").alias("start_time"),
        col("date_time").alias("end_time"),
        lit(1).alias("reading_count"),
        *maxima,
    )
    return merge_session_segments(
        point_segments, max_gap_seconds, [*series_keys, days.DAY_COLUMN], maxima
    ).drop(days.DAY_COLUMN)


def merge_session_segments(
    segments: DataFrame,
    max_gap_seconds: int,
    series_keys: Sequence[str] = STATION_KEYS,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge a series' disjoint segments that are at most ``max_gap_seconds`` apart."""
    return (
        _with_session_starts(segments, max_gap_seconds, series_keys)
        .groupBy(*series_keys, "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("reading_count").alias("reading_count"),
            *(F.max(name).alias(name) for name in maxima),
        )
    )


def cumulative_sessions(
    segments: DataFrame, max_gap_seconds: int, series_keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Return each segment's session so far, which can replace that session's earlier segments."""
    session_window = days.cumulative_window(
        Window.partitionBy(*series_keys, "start_time").orderBy("end_time")
    )
    sessionised = _with_session_starts(segments, max_gap_seconds, series_keys)
    return sessionised.withColumn(
        "reading_count", F.sum("reading_count").over(session_window)
    )


def _with_session_starts(
    segments: DataFrame, max_gap_seconds: int, series_keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*series_keys).orderBy("start_time")
    gap_seconds = seconds_between(lag("end_time").over(window), "start_time")
    session_start = when(gap_seconds <= max_gap_seconds, None).otherwise(
        col("start_time")
    )
    marked = segments.withColumn("opening", session_start)
    return marked.withColumn(
        "start_time", F.max("opening").over(days.cumulative_window(window))
    )
