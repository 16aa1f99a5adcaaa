"""Deduplicate readings that the service has delivered more than once.

Deduplication is an aggregation. ``get_current_readings`` partially aggregates before the shuffle,
so a reading repeated a billion times shuffles one row per input split. When readings have only a
few duplicates each, it is cheaper to repartition by day first (``days.gathered``). Every input
column is used as a tie-breaker, which makes the result deterministic; select only the columns you
need first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, struct, unix_date

from gaugeflow.defaults import STATION_KEYS
from gaugeflow.operators import days
from gaugeflow.operators.days import DAY_COLUMN
from gaugeflow.operators.readings import has_key
from gaugeflow.operators.skew import estimate_sort_partitions

# Prefer delivered rows over generated grid rows, then the latest delivery, the largest value, and
# the smallest quality and measure. Nulls always sort last.
_PRECEDENCE_COLUMNS = ("is_added", "ingest_date", "value", "quality", "measure_id")


def get_current_readings(
    deliveries: DataFrame, series: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Return the latest revision for each series and timestamp, even if its value is null."""
    return _deduplicate_by_precedence(
        deliveries.filter(has_key(series)), [*series, "date_time"]
    )


def current_by_date(
    deliveries: DataFrame, series: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Return the current readings, range-partitioned by date for writing to a weekly table."""
    partitioned = days.gathered_by_date(deliveries, [*series, "date_time"])
    return get_current_readings(partitioned, [*series, DAY_COLUMN]).drop(DAY_COLUMN)


def get_current_values(
    deliveries: DataFrame,
    *extra_cols: str,
    series: Sequence[str] = STATION_KEYS,
    margin_seconds: int = 0,
) -> DataFrame:
    """Return the current readings with only their key columns, ``value`` and ``extra_cols``.

    The result stays partitioned as in ``days.gathered``, so per-day steps need no further shuffle.
    Set ``margin_seconds`` to use ``days.repartition_with_overlap`` instead, for steps that need
    that much lookback and lookahead.
    """
    projected = deliveries.select(
        *series, "date_time", "value", *extra_cols, "ingest_date"
    )
    if margin_seconds:
        partitioned = days.repartition_with_overlap(
            projected, series, margin_seconds, estimate_sort_partitions(projected)
        )
        return get_current_readings(partitioned, [*series, DAY_COLUMN]).drop(
            "ingest_date"
        )
    return get_current_readings(
        days.gathered(projected, series), [*series, DAY_COLUMN]
    ).drop("ingest_date", DAY_COLUMN)


def upsert_deliveries(
    current: DataFrame, deliveries: DataFrame, series: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Upsert ``deliveries`` into ``current``. Calls are idempotent and order-independent.

    The result is partitioned as in ``current_by_date``.
    """
    return current_by_date(
        current.unionByName(deliveries.select(*current.columns)), series
    )


def deduplicate_prefer_non_null(
    readings: DataFrame, series: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Deduplicate by series and timestamp, preferring non-null values regardless of ingest date."""
    return get_current_readings(readings.drop("ingest_date"), series)


def deduplicate_per_ingest_date(
    deliveries: DataFrame, series: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Deduplicate by series, timestamp and ``ingest_date``, as each nightly load would."""
    return _deduplicate_by_precedence(
        deliveries.filter(has_key(series)), [*series, "date_time", "ingest_date"]
    )


def preferred_row_struct(**columns: Column) -> Column:
    """Build an aggregate that returns ``columns`` of the group's top-ranked row as a struct.

    The column names determine the sort precedence and direction.
    """
    precedence_cols = [name for name in _PRECEDENCE_COLUMNS if name in columns]
    sort_key = []
    for name in precedence_cols + [
        name for name in columns if name not in precedence_cols
    ]:
        sort_key.append(columns[name].isNull().alias(f"no_{name}"))
        sort_key.append(_ascending_sort_key(name, columns[name]).alias(name))
    preferred_row = F.min(struct(*sort_key))
    return struct(
        *(
            _ascending_sort_key(name, preferred_row[name]).alias(name)
            for name in columns
        )
    )


def _deduplicate_by_precedence(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = {name: col(name) for name in df.columns if name not in keys}
    if not value_cols:
        return df.distinct()
    deduplicated = df.groupBy(*keys).agg(
        preferred_row_struct(**value_cols).alias("best")
    )
    return deduplicated.select(*keys, "best.*").select(*df.columns)


def _ascending_sort_key(name: str, column: Column) -> Column:
    """Negate columns that rank in descending order. Applying this twice restores the column."""
    if name == "ingest_date":
        return date_from_unix_date(-unix_date(column))
    return -column if name == "value" else column
