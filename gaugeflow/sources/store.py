"""Storage paths, schemas and partitioning for the tables of a deployment."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gaugeflow import schemas
from gaugeflow.defaults import STATION_KEYS
from gaugeflow.sources import files
from gaugeflow.sources.bronze import Bronze
from gaugeflow.sources.ledger import RefreshLog
from gaugeflow.sources.tables import (
    PartitionedTable,
    Table,
    WeeklyTable,
    partition_by_column,
)
from gaugeflow.sources.watermark import Watermark


class Store:
    """The bronze, silver, gold and meta layers under one ``root`` on any Hadoop file system.

    ``series`` lists the key columns of a time series. By default, a station's sensors share one
    series; pass ``defaults.SENSOR_KEYS`` to keep levels and flows separate.
    """

    def __init__(
        self, spark: SparkSession, root: str, series: Sequence[str] = STATION_KEYS
    ) -> None:
        self.spark = spark
        self.root = root
        self.series = tuple(series)

    @property
    def bronze(self) -> Bronze:
        """The raw API responses."""
        return Bronze(self.spark, f"{self.root}/bronze/readings")

    @property
    def quarantine(self) -> PartitionedTable:
        """Rejected items that could not be assigned to a time series."""
        schema = f"source_file string, {schemas.REJECT}, quality string"
        return self._nightly("silver/quarantine", schema)

    @property
    def replay_outcomes(self) -> Table:
        """The outcome of each item in the latest quarantine replay."""
        return self._whole("silver/replay_outcomes", schemas.REPLAY_OUTCOME)

    @property
    def silver(self) -> WeeklyTable:
        """Cleaned readings, one row per series and timestamp."""
        return self._weekly("silver/readings", schemas.STORED_SILVER, "date_time")

    @property
    def summary(self) -> WeeklyTable:
        """The daily summary of the silver readings."""
        schema = self._per_series(schemas.DAILY_SUMMARY)
        return self._weekly("gold/daily_summary", schema, "date")

    @property
    def alerts(self) -> WeeklyTable:
        """Flatline alerts derived from the silver readings."""
        return self._weekly(
            "gold/quality_alerts", self._per_series(schemas.ALERT), "window_end"
        )

    @property
    def episodes(self) -> Table:
        """Flatline episodes: periods in the silver readings when a sensor was stuck."""
        return self._whole("gold/flatline_episodes", self._per_series(schemas.EPISODE))

    @property
    def ledger(self) -> RefreshLog:
        """The gold refresh log, reloaded from storage on each access."""
        return RefreshLog(self.spark, f"{self.root}/meta/ledger.json")

    @property
    def fetch_log(self) -> PartitionedTable:
        """The outcome of each page request, by ingest date."""
        return self._nightly("meta/fetch_log", schemas.FETCH_LOG)

    @property
    def findings(self) -> PartitionedTable:
        """Data quality check results for each nightly batch."""
        return self._nightly("meta/quality_findings", schemas.QUALITY_METRICS)

    @property
    def audit(self) -> PartitionedTable:
        """Row counts per stage for each nightly run."""
        return self._nightly("meta/run_audit", schemas.RUN_AUDIT)

    @property
    def watermark(self) -> Watermark:
        """The latest timestamp in silver as of the last completed run."""
        return Watermark(self.spark, f"{self.root}/meta/watermark.json")

    @property
    def measure_watermarks(self) -> Table:
        """The latest timestamp in silver for each measure as of the last completed run."""
        return self._whole("meta/measure_watermarks", schemas.MEASURE_WATERMARK)

    def _per_series(self, schema: str) -> str:
        return schemas.with_series_columns(self.series, schema)

    def _whole(self, path: str, schema: str) -> Table:
        return Table(self.spark, f"{self.root}/{path}", schema)

    def _nightly(self, path: str, schema: str) -> PartitionedTable:
        partitioning = partition_by_column("ingest_date", "date")
        return PartitionedTable(self.spark, f"{self.root}/{path}", schema, partitioning)

    def _weekly(self, path: str, schema: str, time_key: str) -> WeeklyTable:
        return WeeklyTable(
            self.spark, f"{self.root}/{path}", schema, self.series, time_key
        )


class StarLoad:
    """The dimension and fact tables of one star schema load, plus its rejected readings."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.dim_stations = Table(spark, f"{root}/dim_stations", schemas.DIM_STATION)
        self.dim_measures = Table(spark, f"{root}/dim_measures", schemas.DIM_MEASURE)
        self.fact_readings = Table(spark, f"{root}/fact_readings", schemas.FACT)
        self.rejected = Table(spark, f"{root}/rejected_readings", schemas.REJECTED_FACT)


class Warehouse:
    """The water-quality star schema under one ``root``.

    Surrogate keys are regenerated on every load, so all tables must be published together. Loads
    alternate between blue and green directories, and the ``current`` file points to the active one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.fetch_report = Table(spark, f"{root}/fetch_report", schemas.STAR_FETCH)

    def current(self) -> StarLoad:
        """Return the latest completed load. Its tables are empty before the first load."""
        return StarLoad(self.spark, f"{self.root}/{self._current_folder()}")

    @contextmanager
    def next_load(self) -> Iterator[StarLoad]:
        """Yield the inactive tables to overwrite, and publish them if the block succeeds."""
        inactive_dir = "green" if self._current_folder() == "blue" else "blue"
        yield StarLoad(self.spark, f"{self.root}/{inactive_dir}")
        files.write_text(self.spark, f"{self.root}/current", inactive_dir)

    def _current_folder(self) -> str:
        return files.read_text(self.spark, f"{self.root}/current") or "blue"
