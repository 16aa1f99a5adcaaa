"""Queries that detect sensor faults in the current level readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.defaults import SENSOR_KEYS
from gaugeflow.operators import anomalies, flatlines, neighbours
from gaugeflow.operators.dedup import get_current_values
from gaugeflow.queries.inputs import current_levels, create_empty_store
from gaugeflow.sources.datasets import load


def flatline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an alert for every reading that ends a run of 24 identical values."""
    table = create_empty_store(spark).alerts
    table.overwrite(flatlines.flatline_alerts(current_levels(spark, data_dir)))
    return table.read()


def alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flatline alerts by station and stuck value."""
    return flatlines.group_alerts(
        flatlines.flatline_alerts(current_levels(spark, data_dir))
    )


def first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest flatline alert across all stations."""
    return flatlines.first_alert(
        flatlines.flatline_alerts(current_levels(spark, data_dir))
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stations' readings for the seven hours up to the earliest flatline alert."""
    levels = current_levels(spark, data_dir)
    return flatlines.get_alert_context(levels, flatlines.flatline_alerts(levels))


def flatline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per continuous period in which a sensor was stuck."""
    return flatlines.flatline_episodes(current_levels(spark, data_dir))


def flatline_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use adjacent gauges to classify each flatline as a stuck sensor or a steady river level."""
    stations = load(spark, data_dir, "gauge_stations")
    return neighbours.check_flatlines(current_levels(spark, data_dir), stations)


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single readings that deviate sharply from both the previous and the next reading."""
    return anomalies.detect_spikes(current_levels(spark, data_dir))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a station sent less than half its daily volume of the preceding week."""
    return anomalies.detect_low_volume(current_levels(spark, data_dir))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a station's timestamps were off the 15-minute grid or days ahead."""
    return anomalies.detect_clock_faults(load(spark, data_dir, "level_readings"))


def sensor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily difference between level sensors at stations with more than one."""
    sensor_readings = get_current_values(
        load(spark, data_dir, "level_readings"), series=SENSOR_KEYS
    )
    return anomalies.compute_sensor_disagreement(sensor_readings)
