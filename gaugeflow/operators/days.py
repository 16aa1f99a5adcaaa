"""Partitioning and window helpers for processing time series by UTC day.

A window over a whole station would sort that station's entire history in one task. Operators use a
window over one station-day instead, which holds at most one deduplicated reading per timestamp
regardless of the station's volume. They get data from other days in one of two ways:

* For a bounded lookback or lookahead, rows near midnight are duplicated into the adjacent day
  (``with_overlap``).
* For an unbounded one, each day is reduced to a few rows, and only those are sorted across the
  whole series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, expr, last, pmod, sequence

from gaugeflow.defaults import CADENCE_SECONDS
from gaugeflow.functions.instants import add_seconds, epoch_day, slot_number
from gaugeflow.operators.skew import shuffle_partition_count, estimate_sort_partitions

DAY_COLUMN = "_day"
SALT_COLUMN = "_strand"

_SALT_BUCKET_SECONDS = 60


def with_day(readings: DataFrame) -> DataFrame:
    """Add a column with each reading's UTC epoch day."""
    return readings.withColumn(DAY_COLUMN, epoch_day("date_time"))


def gathered(
    readings: DataFrame, series: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by series and day and add the day column, so per-day steps share one shuffle.

    A day's rows share long identifiers, so they compress far better co-located than scattered by
    time. Adaptive execution uses the compressed size and would create oversized partitions, so the
    partition count is fixed at ``tasks``, which defaults to ``estimate_sort_partitions``.
    """
    # Spark preserves partitioning by this expression even after the day column is dropped.
    day = epoch_day("date_time")
    return with_day(
        readings.repartition(tasks or estimate_sort_partitions(readings), *series, day)
    )


def gathered_by_date(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the day column and range-partition by day and keys, so each task writes few weekly files.

    Rows with the same day and ``keys`` share a partition. If ``keys`` includes ``date_time``, a day
    that is too large for one task is split across partitions.
    """
    return with_day(readings).repartitionByRange(
        estimate_sort_partitions(readings), DAY_COLUMN, *keys
    )


def with_day_salt(readings: DataFrame) -> DataFrame:
    """Add a salt derived from each reading's day and its minute within the reporting interval.

    A typical gauge has one salt value per day, while a high-frequency gauge has many.
    """
    return readings.withColumn(SALT_COLUMN, _strand())


def repartition_by_salted_day(readings: DataFrame, series: Sequence[str]) -> DataFrame:
    """Repartition by series and day salt, and add the salt. Splits skewed days for per-row work."""
    return with_day_salt(
        readings.repartition(estimate_sort_partitions(readings), *series, _strand())
    )


def with_overlap(readings: DataFrame, *, back: int = 0, ahead: int = 0) -> DataFrame:
    """Assign readings to overlapping days, each extended by ``back`` and ``ahead`` seconds."""
    first_day = epoch_day(add_seconds("date_time", -ahead))
    last_day = epoch_day(add_seconds("date_time", back))
    return readings.withColumn(DAY_COLUMN, explode(sequence(first_day, last_day)))


def repartition_with_overlap(
    readings: DataFrame,
    series: Sequence[str],
    overlap_seconds: int,
    tasks: int | None = None,
) -> DataFrame:
    """Add overlap on both sides, then repartition by series and day into ``tasks`` partitions."""
    overlap_df = with_overlap(readings, back=overlap_seconds, ahead=overlap_seconds)
    return overlap_df.repartition(
        tasks or shuffle_partition_count(overlap_df), *series, DAY_COLUMN
    )


def drop_overlap(readings: DataFrame) -> DataFrame:
    """Drop the duplicate rows and the day column added by ``with_overlap``."""
    return readings.filter(col(DAY_COLUMN) == epoch_day("date_time")).drop(DAY_COLUMN)


def day_window(series: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and day, ordered by timestamp."""
    return Window.partitionBy(*series, DAY_COLUMN).orderBy("date_time")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(name: str, window: WindowSpec) -> Column:
    """Return the nearest non-null value of a column strictly before the current row."""
    return last(name, ignorenulls=True).over(before(window))


def next_non_null(name: str, window: WindowSpec) -> Column:
    """Return the nearest non-null value of a column strictly after the current row."""
    # Spark rescans an unbounded-following frame for every row, whereas lead() runs in linear time.
    return expr(f"lead({name}) IGNORE NULLS").over(window)


def _strand() -> Column:
    buckets_per_day = CADENCE_SECONDS // _SALT_BUCKET_SECONDS
    bucket = pmod(slot_number("date_time", _SALT_BUCKET_SECONDS), buckets_per_day)
    return epoch_day("date_time") * buckets_per_day + bucket
