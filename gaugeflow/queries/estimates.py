"""Queries that fit models to the readings and return their estimates."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import scratch
from gaugeflow.models import drift, forecast, rating, regimes, suspects
from gaugeflow.operators.hydrology import daily_flows
from gaugeflow.queries.inputs import current_flows, current_levels
from gaugeflow.sources.datasets import load


def rating_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law rating curve relating level to flow for each station."""
    curves = rating.fit_rating_curves(*_levels_and_flows(spark, data_dir))
    return curves.select(
        "station_id", "pair_count", "coefficient", "exponent", "r_squared"
    )


def provisional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flows from levels for the weeks that the service has not yet published."""
    levels, flows = _levels_and_flows(spark, data_dir)
    return rating.estimate_provisional_flows(
        levels, rating.fit_rating_curves(levels, flows)
    )


def suspect_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each level's probability of being flagged suspect, using labels from other days."""
    return suspects.score_with_holdout(load(spark, data_dir, "level_readings"))


def level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hour-ahead forecasts against the observed levels of the last three days."""
    return forecast.backtest(current_levels(spark, data_dir))


def flow_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by seasonal flow profile."""
    flows = daily_flows(load(spark, data_dir, "archive_flows"))
    return regimes.cluster_profiles(regimes.compute_seasonal_profiles(flows))


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each level gauge for gradual drift relative to nearby gauges."""
    levels = current_levels(spark, data_dir, "quality")
    return drift.detect_drift(levels, load(spark, data_dir, "gauge_stations"))


def _levels_and_flows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    levels = scratch.snapshot(current_levels(spark, data_dir, "quality"))
    return levels, scratch.snapshot(current_flows(spark, data_dir, "quality"))
