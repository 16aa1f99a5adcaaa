"""Load the water-quality star schema as a full refresh, validating it before writing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnotnull, isnull, when

from gaugeflow import scratch
from gaugeflow.concurrency import alongside
from gaugeflow.defaults import WATER_QUALITY_PARAMETERS
from gaugeflow.operators import water_quality
from gaugeflow.operators.numbering import with_row_number
from gaugeflow.operators.star import StarSchema, StarSchemaBuilder, count_violations
from gaugeflow.plans.ingest import fetch_stations
from gaugeflow.sources.service import Service
from gaugeflow.sources.store import Warehouse

# API endpoint for all of a measure's readings.
MEASURE_READINGS_URL = "%s/readings.json"


class NoMeasuresDiscovered(ValueError):
    """Raised when no station lists a requested parameter, to avoid emptying the warehouse."""


class ConstraintsViolated(RuntimeError):
    """Raised when a star schema is not loaded because it violates its constraints."""


def run_etl(
    warehouse: Warehouse,
    station_documents: DataFrame,
    responses: DataFrame,
    parameters: str | Sequence[str] = WATER_QUALITY_PARAMETERS,
) -> None:
    """Fully refresh the warehouse with readings for ``parameters`` (list or comma-separated).

    Readings that would violate a constraint are written to the ``rejected`` table instead.
    """
    measures = water_quality.discover_measures(station_documents, parameters)
    if measures.isEmpty():
        raise NoMeasuresDiscovered(f"no station measures any of {parameters!r}")
    with scratch.workspace() as stage:
        star, rejected = StarSchemaBuilder(measures, responses, stage).loadable_star()
        violations = load_if_valid(warehouse, star, rejected)
    if failed_constraints := {
        rule: count for rule, count in violations.items() if count
    }:
        raise ConstraintsViolated(failed_constraints)


def run_etl_from_service(
    warehouse: Warehouse,
    service: Service,
    stations: DataFrame,
    parameters: str | Sequence[str] = WATER_QUALITY_PARAMETERS,
) -> None:
    """Fetch each station's ``request_url``, then fetch and load its requested measures' readings.

    Stations that cannot be fetched are skipped. ``warehouse.fetch_report`` gets one row per skipped
    station and per requested measure, even if the load later fails.
    """
    station_requests = with_row_number(
        stations.select("request_url").distinct(), ["request_url"], "doc_id"
    )
    station_responses = fetch_stations(service, station_requests)
    station_documents = station_responses.filter(isnull("error"))
    measures = water_quality.discover_measures(station_documents, parameters)
    readings_url = format_string(MEASURE_READINGS_URL, "measure_url").alias(
        "request_url"
    )
    readings_requests = (
        measures.filter(col("measure_url") != "")
        .select("measure_url", readings_url)
        .distinct()
    )

    with scratch.temporary_snapshot(service.fetch(readings_requests)) as responses:
        outcomes = water_quality.measure_outcomes(measures, responses)
        report = station_responses.drop("body").join(
            outcomes.hint("merge"), "doc_id", "left"
        )
        outcome = when(isnotnull("error"), "station_aborted").otherwise(col("outcome"))
        report = report.withColumn("outcome", outcome).dropna(subset="outcome")
        warehouse.fetch_report.overwrite(report)
        run_etl(warehouse, station_documents, responses, parameters)


def load_if_valid(
    warehouse: Warehouse, star: StarSchema, rejected: DataFrame | None = None
) -> dict[str, int]:
    """Validate and write the star schema, dimensions first, then publish its tables together.

    Returns the violation count per constraint. Nothing is written if any count is non-zero.
    """
    with scratch.temporary_snapshot(star.fact_readings) as facts:
        violations = count_violations(star._replace(fact_readings=facts))
        if not any(violations.values()):
            with warehouse.next_load() as load:
                rejected_df = load.rejected.no_rows() if rejected is None else rejected
                with alongside(
                    warehouse.spark, lambda: load.rejected.overwrite(rejected_df)
                ):
                    load.dim_stations.overwrite(star.dim_stations)
                    load.dim_measures.overwrite(star.dim_measures)
                    load.fact_readings.overwrite(facts)
    return violations


def read_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema from the latest completed load."""
    load = warehouse.current()
    return StarSchema(
        load.dim_stations.read(), load.dim_measures.read(), load.fact_readings.read()
    )
