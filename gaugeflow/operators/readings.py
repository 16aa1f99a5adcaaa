"""Parse response bodies into typed, validated readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, when
from pyspark.sql.types import NumericType, TimestampType

from gaugeflow.defaults import QUALITY_GOOD, STATION_KEYS, QUALITY_SUSPECT
from gaugeflow.functions import documents
from gaugeflow.functions.instants import parse_instant
from gaugeflow.functions.text import parse_number, station_key


def flatten_items(payloads: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row of strings per item, with its position as ``item_index``.

    Other payload columns are passed through for lineage. A malformed body produces no rows.
    """
    lineage_cols = [name for name in payloads.columns if name != "body"]
    items = documents.parse_reading_items("body")
    item = col("item")
    return payloads.select(
        *lineage_cols, posexplode(items).alias("item_index", "item")
    ).select(
        *lineage_cols,
        "item_index",
        item["measure"]["@id"].alias("measure_id"),
        item["dateTime"].alias("date_time"),
        item["value"].alias("value"),
        item["quality"].alias("quality"),
    )


def enforce_schema(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the ``carry`` columns, then the five reading columns cast to their canonical types.

    An unparseable timestamp or value becomes null. ``quality`` may be absent from the input.
    """
    date_time = col("date_time")
    value = col("value")
    if not isinstance(df.schema["date_time"].dataType, TimestampType):
        date_time = parse_instant(date_time.cast("string"))
    if not isinstance(df.schema["value"].dataType, NumericType):
        value = parse_number(value.cast("string"))
    quality = col("quality") if "quality" in df.columns else lit(None)
    typed_cols = {
        "station_id": col("station_id").cast("string"),
        "measure_id": col("measure_id").cast("string"),
        "date_time": date_time,
        "value": value.cast("double"),
        "quality": quality.cast("string"),
    }
    return df.withColumns(typed_cols).select(*carry, *typed_cols)


def parse_typed_items(payloads: DataFrame) -> DataFrame:
    """Parse items into canonical readings, keeping lineage and the unparsed ``raw_time``."""
    lineage_cols = [name for name in payloads.columns if name != "body"]
    items = flatten_items(payloads).withColumns(
        {"station_id": station_key(col("measure_id")), "raw_time": col("date_time")}
    )
    return enforce_schema(items, carry=[*lineage_cols, "item_index", "raw_time"])


def has_key(series_keys: Sequence[str] = STATION_KEYS) -> Column:
    """Check that ``date_time`` and all ``series_keys`` are non-null. ``value`` may be null."""
    condition = col("date_time").isNotNull()
    for name in series_keys:
        condition &= col(name).isNotNull()
    return condition


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid rows and rejected rows with a ``reason``. No rows are dropped."""
    reason = when(col("station_id").isNull(), "no_station").otherwise("bad_time")
    return readings.filter(has_key()), readings.filter(~has_key()).withColumn(
        "reason", reason
    )


def filter_measured(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null value."""
    return readings.filter(col("value").isNotNull())


def drop_suspect(readings: DataFrame) -> DataFrame:
    """Return the measured readings that the service has not flagged as suspect."""
    return filter_measured(readings).filter(~col("quality").eqNullSafe(QUALITY_SUSPECT))


def filter_verified(
    silver: DataFrame, qualities: Sequence[str] = (QUALITY_GOOD,)
) -> DataFrame:
    """Return the readings suitable for design work: verified by the service and not imputed."""
    return silver.filter(~col("is_imputed") & col("quality").isin(*qualities)).drop(
        "is_imputed"
    )
