"""Hydrology queries for site studies: floods, low flows and gauge network topology."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import hydrology, neighbours, network
from gaugeflow.operators.pairing import join_as_of
from gaugeflow.operators.readings import drop_suspect
from gaugeflow.queries.inputs import current_flows, current_levels
from gaugeflow.sources.datasets import load


def annual_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum verified daily flow per station and water year."""
    return hydrology.annual_maxima(_daily_flows(spark, data_dir))


def flood_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's flood flows for return periods of 2, 10, 50 and 100 years."""
    stations = load(spark, data_dir, "gauge_stations")
    return hydrology.flood_frequency(annual_maxima(spark, data_dir), stations)


def flood_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each station's annual maxima for a trend, which would make design floods unreliable."""
    return hydrology.flood_trend(annual_maxima(spark, data_dir))


def flow_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily flow at fixed exceedance percentages."""
    return hydrology.flow_duration_curve(_daily_flows(spark, data_dir))


def low_flow_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum 7-day mean of verified flows per station and calendar year."""
    return hydrology.low_flow_minima(_daily_flows(spark, data_dir))


def high_water_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group verified levels above each station's 90th percentile into events, with their peaks."""
    levels = current_levels(spark, data_dir, "quality")
    return hydrology.high_water_events(levels)


def level_flow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each flow to its station's latest level within the preceding hour."""
    levels = current_levels(spark, data_dir)
    return join_as_of(levels, current_flows(spark, data_dir))


def upstream_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flood wave travel time from each gauge to the next one downstream."""
    levels = drop_suspect(current_levels(spark, data_dir, "quality"))
    return neighbours.travel_times(levels, load(spark, data_dir, "gauge_stations"))


def upstream_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gauges directly or transitively upstream of each gauge."""
    return network.find_upstream_stations(load(spark, data_dir, "gauge_stations"))


def river_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's basin and outlet."""
    return network.assign_river_basins(load(spark, data_dir, "gauge_stations"))


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data quality issues in the gauge register for its maintainers."""
    stations = load(spark, data_dir, "gauge_stations")
    return network.find_register_faults(
        stations, load(spark, data_dir, "level_readings")
    )


def _daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hydrology.daily_flows(load(spark, data_dir, "archive_flows"))
