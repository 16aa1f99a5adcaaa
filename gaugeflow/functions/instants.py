"""Date and timestamp arithmetic in UTC.

Spark's ``to_date`` and timestamp subtraction use the session time zone, which shifts day boundaries
and distorts durations across DST transitions. These functions use epoch time instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from gaugeflow.defaults import SECONDS_PER_DAY

# The service's ISO 8601 format: a date, optionally followed by a time and an optional UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_MICROS_PER_SECOND = 1_000_000
_WATER_YEAR_FIRST_MONTH = 10


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp. The zone defaults to UTC and the time to midnight.

    Any other format returns null, including the partial dates that a plain cast would accept.
    """
    normalized = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Shift a timestamp by a number of elapsed seconds, which may be negative."""
    return timestamp_micros(unix_micros(instant) + seconds * _MICROS_PER_SECOND)


def slot_number(instant: Column | str, slot_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time slot containing the timestamp."""
    return floor(unix_seconds(instant) / slot_seconds)


def slot_offset(instant: Column | str, slot_seconds: int) -> Column:
    """Return the seconds since the start of the timestamp's slot, or 0 on a slot boundary."""
    return (
        pmod(unix_micros(instant), slot_seconds * _MICROS_PER_SECOND)
        / _MICROS_PER_SECOND
    )


def epoch_day(instant: Column | str) -> Column:
    """Return the number of whole UTC days since the epoch."""
    return slot_number(instant, SECONDS_PER_DAY)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(epoch_day(instant).cast("int"))


def start_of_day(day: str) -> Column:
    """Return the timestamp of midnight UTC for a date string."""
    return lit(f"{day}T00:00:00Z").cast("timestamp")


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return trunc(day, "week")


def dates_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def water_year(day: Column | str) -> Column:
    """Return a date's hydrological year, labelled by the year in which it starts on 1 October."""
    return year(day) - (month(day) < _WATER_YEAR_FIRST_MONTH).cast("int")
