"""Detect and fill gaps in a time series. All inputs must be unique by series and timestamp."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_seconds,
    when,
)

from gaugeflow.defaults import (
    CADENCE_SECONDS,
    MAX_FILL_SECONDS,
    STATION_KEYS,
    SECONDS_PER_DAY,
)
from gaugeflow.functions.instants import epoch_day, seconds_between, slot_offset
from gaugeflow.operators import days
from gaugeflow.operators.days import DAY_COLUMN, next_non_null, previous_non_null
from gaugeflow.operators.skew import repartition_for_fan_out

NEIGHBOUR_COLUMNS = ("prev_time", "prev_value", "next_time", "next_value")


def nearest_observations(
    readings: DataFrame, series: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Add the timestamp and value of the previous and next measured readings, at any distance.

    A reading without such a neighbour in its own day falls back to the nearest one outside it.
    """
    partitioned = days.with_day(readings).repartition(*series, DAY_COLUMN)
    intraday_df = _with_neighbours(partitioned, series)
    # Both sides reuse one shuffle, and the readings are already partitioned and sorted for the join.
    joined = intraday_df.join(
        _get_day_boundary_neighbours(partitioned, series), [*series, DAY_COLUMN], "left"
    )
    neighbour_cols = (
        coalesce(name, f"day_{name}").alias(name) for name in NEIGHBOUR_COLUMNS
    )
    return joined.select(*readings.columns, *neighbour_cols)


def fill_short_gaps(
    readings: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    max_seconds: int = MAX_FILL_SECONDS,
    *,
    has_margins: bool = False,
) -> DataFrame:
    """Fill null values by linear interpolation over time, and flag them as ``is_imputed``.

    A gap is filled only if the measured readings around it are at most ``max_seconds`` apart, so
    it is never partially filled. No rows are added and no measured value changes.

    Set ``has_margins`` if the input comes from ``days.repartition_with_overlap`` with an overlap of
    at least ``max_seconds``. It is then filled without another shuffle, and the overlap is dropped.
    """
    if not has_margins:
        readings = days.with_overlap(readings, back=max_seconds, ahead=max_seconds)
    return days.drop_overlap(_fill_from_neighbours(readings, series, max_seconds))


def fill_gaps_per_ingest_date(
    overlap_df: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    max_seconds: int = MAX_FILL_SECONDS,
) -> DataFrame:
    """Fill short gaps per ``ingest_date`` in the output of ``days.repartition_with_overlap``.

    The day column is kept, so that nightly loads can be compared without another shuffle.
    """
    filled = _fill_from_neighbours(overlap_df, [*series, "ingest_date"], max_seconds)
    return filled.filter(col(DAY_COLUMN) == epoch_day("date_time"))


def complete_grid(
    readings: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    cadence_seconds: int = CADENCE_SECONDS,
    max_seconds: float = math.inf,
) -> DataFrame:
    """Add a null row, flagged ``is_added``, for each expected timestamp missing from a series.

    Timestamps are expected between consecutive readings at most ``max_seconds`` apart, which must
    be at least a day. Off-grid readings are preserved.
    """
    if max_seconds < SECONDS_PER_DAY:
        raise ValueError("max_seconds must be at least a day")
    next_start = lead("first").over(Window.partitionBy(*series).orderBy(DAY_COLUMN))
    gap_end = coalesce(
        when(seconds_between("last", next_start) <= max_seconds, next_start), "last"
    )
    gap_days = (
        days.with_day(readings)
        .groupBy(*series, DAY_COLUMN)
        .agg(F.min("date_time").alias("first"), F.max("date_time").alias("last"))
        .withColumn("until", gap_end)
        .filter(col("until") > col("last"))
        .withColumn(DAY_COLUMN, explode(sequence(DAY_COLUMN, epoch_day("until"))))
    )
    slot_offsets = sequence(lit(0), lit(SECONDS_PER_DAY - 1), lit(cadence_seconds))
    between_days = (
        repartition_for_fan_out(gap_days, *series, DAY_COLUMN)
        .withColumn("clock", explode(slot_offsets))
        .withColumn(
            "date_time",
            timestamp_seconds(col(DAY_COLUMN) * SECONDS_PER_DAY + col("clock")),
        )
        .filter((col("date_time") > col("last")) & (col("date_time") < col("until")))
        .select(*series, "date_time", lit(True).alias("is_added"))
    )
    within_days = _complete_grid_within_days(readings, series, cadence_seconds)
    return within_days.unionByName(between_days, allowMissingColumns=True)


def list_gaps(
    readings: DataFrame,
    series: Sequence[str] = STATION_KEYS,
    min_seconds: int = 2 * CADENCE_SECONDS,
    max_fill_seconds: int = MAX_FILL_SECONDS,
) -> DataFrame:
    """Return one row per pair of consecutive measured readings at least ``min_seconds`` apart.

    ``null_rows`` counts the null readings between them; zero means that the rows are missing.
    """
    # A gap consists of its null rows and the measured reading that ends it.
    gap_rows = nearest_observations(
        readings.select(*series, "date_time", "value"), series
    ).select(
        *series,
        "value",
        col("prev_time").alias("gap_start"),
        coalesce(_measured_at(), "next_time").alias("gap_end"),
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return (
        gap_rows.filter(gap_seconds >= min_seconds)
        .groupBy(
            *series,
            "gap_start",
            "gap_end",
            gap_seconds.cast("bigint").alias("gap_seconds"),
        )
        .agg(count_if(isnull("value")).alias("null_rows"))
        .withColumn("fillable", gap_seconds <= max_fill_seconds)
    )


def _complete_grid_within_days(
    readings: DataFrame, series: Sequence[str], cadence: int
) -> DataFrame:
    """Add a null row for each missing timestamp between consecutive readings on the same day."""
    next_time = lead("date_time").over(days.day_window(series))
    first_slot = floor(slot_offset("date_time", SECONDS_PER_DAY) / cadence) + 1
    last_slot = ceil(slot_offset("following", SECONDS_PER_DAY) / cadence) - 1
    missing_slots = when(
        first_slot <= last_slot, sequence(first_slot, last_slot)
    ).otherwise(array())
    is_added = isnotnull("tick")
    slot_time = timestamp_seconds(
        col(DAY_COLUMN) * SECONDS_PER_DAY + col("tick") * cadence
    )
    non_series_cols = (name for name in readings.columns if name not in series)
    masked_cols = {name: when(~is_added, col(name)) for name in non_series_cols}
    return (
        days.with_day(readings)
        .withColumn("following", next_time)
        .withColumn(
            "tick", explode(array_prepend(missing_slots, lit(None).cast("bigint")))
        )
        .withColumns(masked_cols | {"date_time": coalesce(slot_time, "date_time")})
        .select(*readings.columns, is_added.alias("is_added"))
    )


def _fill_from_neighbours(
    readings_with_day: DataFrame, series: Sequence[str], max_seconds: int
) -> DataFrame:
    gap_seconds = seconds_between("prev_time", "next_time")
    fraction = seconds_between("prev_time", "date_time") / gap_seconds
    interpolated = col("prev_value") + fraction * (
        col("next_value") - col("prev_value")
    )
    imputed_value = when(isnull("value") & (gap_seconds <= max_seconds), interpolated)
    filled_cols = {
        "value": coalesce("value", imputed_value),
        "is_imputed": imputed_value.isNotNull(),
    }
    return (
        _with_neighbours(readings_with_day, series)
        .withColumns(filled_cols)
        .drop(*NEIGHBOUR_COLUMNS)
    )


def _measured_at() -> Column:
    return when(col("value").isNotNull(), col("date_time"))


def _with_neighbours(readings_with_day: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add the previous and next measured readings within the same day partition."""
    day_window = days.day_window(series)
    neighbour_cols = {
        "prev_time": previous_non_null("measured_at", day_window),
        "prev_value": previous_non_null("value", day_window),
        "next_time": next_non_null("measured_at", day_window),
        "next_value": next_non_null("value", day_window),
    }
    timestamped = readings_with_day.withColumn("measured_at", _measured_at())
    return timestamped.withColumns(neighbour_cols).drop("measured_at")


def _get_day_boundary_neighbours(
    readings_with_day: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Return one row per series and day, with the nearest measured readings outside that day."""
    day_bounds = readings_with_day.groupBy(*series, DAY_COLUMN).agg(
        F.min(_measured_at()).alias("first_time"),
        min_by("value", _measured_at()).alias("first_value"),
        F.max(_measured_at()).alias("last_time"),
        max_by("value", _measured_at()).alias("last_value"),
    )
    series_window = Window.partitionBy(*series).orderBy(DAY_COLUMN)
    return day_bounds.select(
        *series,
        DAY_COLUMN,
        previous_non_null("last_time", series_window).alias("day_prev_time"),
        previous_non_null("last_value", series_window).alias("day_prev_value"),
        next_non_null("first_time", series_window).alias("day_next_time"),
        next_non_null("first_value", series_window).alias("day_next_value"),
    )
