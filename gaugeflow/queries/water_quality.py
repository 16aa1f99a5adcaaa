"""Star schema ETL and reporting queries for dissolved oxygen and conductivity readings."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from gaugeflow import scratch
from gaugeflow.defaults import WATER_QUALITY_PARAMETERS
from gaugeflow.operators import star, water_quality
from gaugeflow.plans import star as loading
from gaugeflow.sources.datasets import load
from gaugeflow.sources.service import ReplayedService
from gaugeflow.sources.store import Warehouse


def discover_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the water-quality measures and station attributes from each station document."""
    return water_quality.discover_measures(load(spark, data_dir, "station_documents"))


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the items of each successful readings response into typed rows."""
    return water_quality.response_readings(load(spark, data_dir, "measure_responses"))


def usable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each discovered measure as usable or with the reason it cannot be loaded."""
    responses = load(spark, data_dir, "measure_responses")
    return water_quality.measure_outcomes(discover_measures(spark, data_dir), responses)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings for each measure."""
    return water_quality.latest_readings(project_readings(spark, data_dir))


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the discovered measures' readings to their cleaned station and measure attributes."""
    measures = discover_measures(spark, data_dir)
    return water_quality.enrich(measures, project_readings(spark, data_dir))


def water_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings for each parameter and unit by river and month, with subtotals."""
    return water_quality.monthly_rollup(enrich_readings(spark, data_dir))


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension, with dense surrogate keys in order of first appearance."""
    return _build_unfiltered_star(spark, data_dir).dim_stations


def dim_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the measure dimension, with dense surrogate keys in order of first appearance."""
    return _build_unfiltered_star(spark, data_dir).dim_measures


def fact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for the station and measure dimensions, without rejecting any rows."""
    return _build_unfiltered_star(spark, data_dir).fact_readings


def star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to both dimensions in SQL to add station name, parameter and unit."""
    _build_unfiltered_star(spark, data_dir).register()
    return star.named_readings(spark)


def star_guarded_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unfiltered star schema only if it is valid, and report constraint violations."""
    warehouse = Warehouse(spark, scratch.create_temp_dir(spark))
    violations = loading.load_if_valid(
        warehouse, _build_unfiltered_star(spark, data_dir)
    )
    report = pa.table(
        {"rule_name": list(violations), "violations": list(violations.values())}
    )
    return spark.createDataFrame(report).withColumn(
        "loaded", lit(not any(violations.values()))
    )


def star_etl(
    spark: SparkSession, data_dir: str, parameters: str = WATER_QUALITY_PARAMETERS
) -> DataFrame:
    """Load a warehouse, quarantining invalid readings, and return its fact table."""
    warehouse = Warehouse(spark, scratch.create_temp_dir(spark))
    documents = load(spark, data_dir, "station_documents")
    loading.run_etl(
        warehouse, documents, load(spark, data_dir, "measure_responses"), parameters
    )
    return loading.read_star(warehouse).fact_readings


def star_service_load(
    spark: SparkSession, data_dir: str, parameters: str = WATER_QUALITY_PARAMETERS
) -> DataFrame:
    """Load a warehouse by replaying recorded HTTP responses, and return denormalised facts."""
    stations = load(spark, data_dir, "station_responses")
    url = format_string(loading.MEASURE_READINGS_URL, "measure_url")
    readings = load(spark, data_dir, "measure_responses").withColumn("request_url", url)
    service = ReplayedService(stations.unionByName(readings.drop("measure_url")))

    warehouse = Warehouse(spark, scratch.create_temp_dir(spark))
    loading.run_etl_from_service(
        warehouse, service, stations.select("request_url"), parameters
    )
    return star.with_dimensions(loading.read_star(warehouse)).select(
        "fact_id",
        "station_name",
        "station_url",
        "parameter",
        "unit",
        "measure_notation",
        *water_quality.READING_FIELDS,
    )


def _build_unfiltered_star(spark: SparkSession, data_dir: str) -> star.StarSchema:
    responses = load(spark, data_dir, "measure_responses")
    return star.StarSchemaBuilder(
        discover_measures(spark, data_dir), responses
    ).whole_star()
