"""Daily, monthly and full-history statistics for each station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import scratch
from gaugeflow.defaults import MAX_FILL_SECONDS, SENSOR_KEYS, STATION_KEYS
from gaugeflow.operators import distributions, summaries
from gaugeflow.operators.dedup import get_current_values
from gaugeflow.operators.gaps import fill_short_gaps
from gaugeflow.queries.inputs import all_deliveries, current_levels, create_empty_store
from gaugeflow.session import small_scan_partitions
from gaugeflow.sources.datasets import load


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the levels, then write and return each station's daily statistics and completeness."""
    silver = _deduplicate_and_interpolate(
        load(spark, data_dir, "level_readings"), STATION_KEYS
    )
    table = create_empty_store(spark).summary
    table.overwrite(summaries.daily_summary(silver))
    return table.read()


def daily_summary_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily level and flow statistics, treating each sensor as a separate series."""
    silver = _deduplicate_and_interpolate(all_deliveries(spark, data_dir), SENSOR_KEYS)
    with small_scan_partitions(spark):
        return scratch.snapshot(summaries.daily_summary(silver, SENSOR_KEYS))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per station and month, including days with no readings."""
    return summaries.monthly_completeness(current_levels(spark, data_dir))


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw level rows per reading date across all stations."""
    return summaries.daily_profile(load(spark, data_dir, "level_readings"))


def approx_overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and estimate distinct readings and stations, per day and overall."""
    return summaries.overlap_profile(load(spark, data_dir, "level_readings"))


def approx_level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's level percentiles using a quantile sketch."""
    return distributions.approx_percentiles(current_levels(spark, data_dir))


def robust_level_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's level range after removing outliers by sigma clipping."""
    return distributions.compute_robust_limits(current_levels(spark, data_dir))


def _deduplicate_and_interpolate(
    deliveries: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Keep each reading's latest value and interpolate short gaps. Both steps share one shuffle."""
    deduped = get_current_values(
        deliveries, series=series_keys, margin_seconds=MAX_FILL_SECONDS
    )
    return fill_short_gaps(deduped, series_keys, has_margins=True)
