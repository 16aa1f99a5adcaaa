"""Daily and monthly aggregates per series, and volume profiles of raw deliveries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    mean,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeflow.defaults import CADENCE_SECONDS, STATION_KEYS, SECONDS_PER_DAY
from gaugeflow.functions.instants import dates_between, slot_number, utc_date
from gaugeflow.operators.readings import has_key

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def daily_summary(
    readings: DataFrame,
    series_keys: Sequence[str] = STATION_KEYS,
    cadence_seconds: int = CADENCE_SECONDS,
) -> DataFrame:
    """Compute the minimum, maximum, mean and count of values per series and UTC date.

    ``completeness`` divides the count by the count expected at this cadence, exposing missing rows.
    ``imputed_count`` is included if the readings have an ``is_imputed`` column.
    """
    aggregations = [
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        mean("value").alias("mean_value"),
        count("value").alias("reading_count"),
    ]
    if "is_imputed" in readings.columns:
        aggregations.append(count_if("is_imputed").alias("imputed_count"))
    expected_count = SECONDS_PER_DAY / cadence_seconds
    aggregations.append(
        F.round(count("value") / expected_count, 3).alias("completeness")
    )
    return readings.groupBy(*series_keys, utc_date("date_time").alias("date")).agg(
        *aggregations
    )


def fill_missing_dates(
    daily_counts: DataFrame,
    count_col: str,
    series_keys: Sequence[str] = STATION_KEYS,
    until: Column | None = None,
) -> DataFrame:
    """Fill gaps in a table of one count per series and ``date``, with ``count_col`` set to zero.

    Each series spans its first date to its last, or extends to ``until`` if that column is given.
    """
    next_date = lead("date").over(Window.partitionBy(*series_keys).orderBy("date"))
    fill_end_date = coalesce(
        date_sub(next_date, 1), col("date") if until is None else until
    )
    return (
        daily_counts.withColumn("covers_until", fill_end_date)
        .withColumn("day", explode(dates_between("date", "covers_until")))
        .select(
            *series_keys,
            col("day").alias("date"),
            when(col("day") == col("date"), col(count_col))
            .otherwise(0)
            .alias(count_col),
        )
    )


def monthly_completeness(
    readings: DataFrame,
    series_keys: Sequence[str] = STATION_KEYS,
    cadence_seconds: int = CADENCE_SECONDS,
) -> DataFrame:
    """Compute the monthly fraction of reporting slots with a value, including days with no data.

    A series is expected to report on every date from its first reading to its last. Multiple
    readings in one slot count once, so completeness never exceeds 1.
    """
    slots_per_day = SECONDS_PER_DAY // cadence_seconds
    slot = when(col("value").isNotNull(), slot_number("date_time", cadence_seconds))
    daily_counts = (
        readings.withColumn("date", utc_date("date_time"))
        .repartition(*series_keys, "date")
        .groupBy(*series_keys, "date")
        .agg(count_distinct(slot).alias("slots"))
    )
    return (
        fill_missing_dates(daily_counts, "slots", series_keys)
        .groupBy(*series_keys, trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("expected_days"),
            count_if(col("slots") == 0).alias("empty_days"),
            F.sum("slots").alias("covered_slots"),
            (F.sum("slots") / (slots_per_day * count("*"))).alias("completeness"),
        )
    )


def daily_profile(readings: DataFrame) -> DataFrame:
    """Count raw rows per UTC date ``d`` across all stations. Null timestamps get a null date.

    Overlapping loads show up as doubled counts and telemetry dropouts as low counts.
    """
    return readings.groupBy(utc_date("date_time").alias("d")).agg(
        count("*").alias("row_count")
    )


def overlap_profile(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct readings and stations, per UTC date and overall (null date).

    Only fixed-size HyperLogLog sketches are shuffled. The overall row merges the daily sketches.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _SKETCH_PRECISION)

    daily = (
        deliveries.filter(has_key())
        .groupBy(utc_date("date_time").alias("date"))
        .agg(
            count("*").alias("rows"),
            build_sketch("station_id", "date_time").alias("keys"),
            build_sketch("station_id").alias("stations"),
        )
    )
    overall = daily.agg(
        zeroifnull(F.sum("rows")).alias("rows"),
        hll_union_agg("keys").alias("keys"),
        hll_union_agg("stations").alias("stations"),
    )
    return daily.unionByName(overall, allowMissingColumns=True).select(
        "date",
        col("rows").alias("row_count"),
        hll_sketch_estimate("keys").alias("approx_readings"),
        hll_sketch_estimate("stations").alias("approx_stations"),
    )


def row_counts(**tables: DataFrame) -> DataFrame:
    """Count each table's rows in a single query, returning one row with a column per keyword.

    Collecting the counts with ``observe`` is cheaper, but stage retries inflate those metrics.
    """
    labelled_dfs = (df.select(lit(name).alias("table")) for name, df in tables.items())
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, labelled_dfs).agg(*counts)
