"""Run the jobs from a shell or a scheduler."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.defaults import (
    MAX_CONNECTIONS,
    SENSOR_KEYS,
    STATION_KEYS,
    WATER_QUALITY_PARAMETERS,
)
from gaugeflow.operators.expectations import Expectations
from gaugeflow.plans import nightly, quarantine, star
from gaugeflow.plans.settings import Settings
from gaugeflow.session import build_session
from gaugeflow.sources.bronze import Bronze
from gaugeflow.sources.datasets import load
from gaugeflow.sources.service import HttpService
from gaugeflow.sources.store import Store, Warehouse
from gaugeflow.streaming.silver import BronzeToSilver

_Command = Callable[[SparkSession, argparse.Namespace], None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. Job failures propagate, so the process exits with a non-zero status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    options.run(spark or build_session(local_cores=options.local), options)


def _nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch, land and refine one nightly batch."""
    store = _build_store(spark, options)
    if options.first_watermark:
        store.watermark.seed(options.first_watermark)
    service = HttpService(options.service_url, options.connections)
    measures = spark.read.text(options.measures).toDF("measure_notation")
    nightly.load(store, service, measures, options.run_date, _build_settings(options))


def _run_refine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refine a nightly batch that has already been landed."""
    nightly.refine(
        _build_store(spark, options), options.run_date, _build_settings(options)
    )


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver from all landed files, then all downstream tables."""
    store = _build_store(spark, options)
    settings = _build_settings(options)
    nightly.rebuild_silver(store, settings)
    nightly.publish(store, settings)


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover the quarantined readings that lack only their measure."""
    store = _build_store(spark, options)
    quarantine.replay_quarantine(
        store, quarantine.read_fetch_lineage(store), _build_settings(options)
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge newly landed files into a silver table."""
    payloads = Bronze(spark, options.bronze).read_stream(options.max_files)
    BronzeToSilver(spark, options.output).start(
        payloads, options.every
    ).awaitTermination()


def _run_star(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the water-quality star schema from fetched documents."""
    documents = load(spark, options.data_dir, "station_documents")
    responses = load(spark, options.data_dir, "measure_responses")
    star.run_etl(
        Warehouse(spark, options.warehouse), documents, responses, options.parameters
    )


def _run_fetch_star(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch stations and all their readings, and load the water-quality star schema."""
    service = HttpService(options.service_url, options.connections)
    stations = (
        spark.read.text(options.stations)
        .toDF("request_url")
        .filter("request_url <> ''")
    )
    warehouse = Warehouse(spark, options.warehouse)
    star.run_etl_from_service(warehouse, service, stations, options.parameters)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    result = options.query(spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(
        spark, options.store, SENSOR_KEYS if options.per_sensor else STATION_KEYS
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        gate=Expectations() if options.gate else None,
        complete_grid=options.grid,
        episodes=options.episodes,
        fail_on_new_alerts=options.fail_on_alerts,
        incremental=options.incremental,
        per_measure_watermarks=options.per_sensor,
    )


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"gaugeflow.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"gaugeflow.queries has no {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeflow", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: _Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    store_parser = argparse.ArgumentParser(add_help=False)
    add_arg = store_parser.add_argument
    add_arg(
        "--store",
        required=True,
        help="root folder of the bronze, silver and gold tables",
    )
    add_arg(
        "--per-sensor",
        action="store_true",
        help="keep a series and watermark per measure",
    )
    add_arg(
        "--gate", action="store_true", help="fail on a batch with too many missing keys"
    )
    add_arg(
        "--grid",
        action="store_true",
        help="store a null row for each absent quarter hour",
    )
    add_arg(
        "--episodes", action="store_true", help="store one row per stuck-sensor spell"
    )
    add_arg(
        "--fail-on-alerts",
        action="store_true",
        help="fail once when there are new alerts",
    )
    add_arg(
        "--incremental",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="refresh gold only where silver changed",
    )

    service_parser = argparse.ArgumentParser(add_help=False)
    service_parser.add_argument(
        "--service-url", required=True, help="base address, ending in a slash"
    )
    service_parser.add_argument("--connections", type=int, default=MAX_CONNECTIONS)

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    add_arg = warehouse_parser.add_argument
    add_arg("--warehouse", required=True, help="root folder of the star schema")
    add_arg("--parameters", default=WATER_QUALITY_PARAMETERS, help="comma-separated")

    add_arg = add_command("nightly", _nightly, store_parser, service_parser)
    add_arg("--run-date", required=True, type=date.fromisoformat)
    add_arg(
        "--measures", required=True, help="text file with one measure notation per line"
    )
    add_arg(
        "--first-watermark",
        type=_parse_utc_timestamp,
        help="used only if the store has none",
    )

    add_arg = add_command("refine", _run_refine, store_parser)
    add_arg(
        "--run-date", type=date.fromisoformat, help="default: the newest landed night"
    )

    add_command("rebuild", _run_rebuild, store_parser)
    add_command("replay", _run_replay, store_parser)

    add_arg = add_command("stream", _run_stream)
    add_arg("--bronze", required=True, help="folder that holds the ingest_date folders")
    add_arg(
        "--output", required=True, help="root folder of the job's tables and progress"
    )
    add_arg("--every", help="keep polling at an interval such as '5 minutes'")
    add_arg("--max-files", type=int, help="most files in one batch")

    add_arg = add_command("star", _run_star, warehouse_parser)
    add_arg("--data-dir", required=True)

    add_arg = add_command(
        "fetch-star", _run_fetch_star, warehouse_parser, service_parser
    )
    add_arg(
        "--stations", required=True, help="text file with one station address per line"
    )

    add_arg = add_command("query", _run_query)
    add_arg("query", type=_resolve_query, help="such as summaries.daily_summary")
    add_arg("--data-dir", required=True)
    add_arg(
        "--output",
        help="new Parquet folder for the result; default: print its first rows",
    )
    return parser
