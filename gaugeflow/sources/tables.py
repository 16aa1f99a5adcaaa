"""Parquet tables with a declared schema, and upserts that rewrite only the affected partitions.

Every write is staged and swapped in when its job commits, so failed tasks and lost executors
leave the table unchanged. Plain Parquet is not transactional, though: a table supports one
writer at a time, and a DataFrame read before a write must be read again after it.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from gaugeflow.defaults import SECONDS_PER_DAY
from gaugeflow.functions.instants import add_seconds, start_of_day, utc_date, week_start
from gaugeflow.operators import days, merge
from gaugeflow.session import small_scan_partitions
from gaugeflow.sources import files

PartitionValue = date | int | str


class InvalidBatch(ValueError):
    """Raised when a batch has duplicate or null keys, which would make an upsert ambiguous."""


class Partitioning(NamedTuple):
    """A partition column's name, its type and the ``value`` expression that computes it.

    ``lane`` is the rebalance key for writes: rows of one partition with different keys can be
    written by different tasks. If it is ``None``, rows are written without a shuffle.
    """

    column: str
    data_type: str
    value: Column
    lane: Column | None


def partition_by_column(column: str, data_type: str) -> Partitioning:
    """Partition by the values of an existing column."""
    return Partitioning(column, data_type, col(column), lane=col(column))


def partition_by_hash(column: str, num_buckets: int = 8) -> Partitioning:
    """Hash-partition a table with no time column into fixed buckets. Each may hold many files."""
    return Partitioning(
        "bucket", "bigint", pmod(xxhash64(column), num_buckets), lane=col(column)
    )


class PartitionedTable:
    """A table updated by overwriting individual partitions. It reads as empty until written.

    ``keys`` uniquely identify a row, and must determine its partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partitioning = partitioning
        self.keys = list(keys)

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return self.schema.fieldNames()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame of this schema that the optimizer can prune from joins."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def read(self, partitions: Sequence[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in any others."""
        names = self.partition_names()
        if partitions is not None:
            names = sorted(set(names) & set(map(str, partitions)))
        if not names:
            return self.no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, names)).select(*self.columns)

    def partition_names(self) -> list[str]:
        """Return the existing partition values as strings."""
        return files.partition_names(self.spark, self.path, self.partitioning.column)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as sorted strings."""
        return sorted(df.select(collect_set(self._name())).first()[0])

    def row_counts(self, partitions: Sequence[str]) -> dict[str, int]:
        """Count the rows in each of the given partitions."""
        counts = self.read(partitions).groupBy(self._name()).count().collect()
        return dict.fromkeys(partitions, 0) | dict(counts)

    def create(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Write the initial rows. Do nothing if the table already has a partition.

        For ``arranged``, see ``rewrite``.
        """
        if not self.partition_names():
            self._write(df, arranged)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all partitions, including those with no rows in ``df``."""
        self.replace_partitions(df, self.partition_names())

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others in ``partitions``.

        ``df`` may be derived from this same table.
        """
        partition_dirs = [self._folder(value) for value in partitions]
        old_files = {
            path: files.find_data_file(self.spark, path) for path in partition_dirs
        }
        self._write(df)

        # Dynamic overwrite skips partitions with no new rows, which would leave stale rows behind.
        for path, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                empty_df = self.no_rows().drop(self.partitioning.column)
                empty_df.write.mode("overwrite").parquet(path)

    def upsert(self, batch: DataFrame, insert_only: Sequence[str] = ()) -> None:
        """Update existing rows whose keys are in ``batch`` and insert its other rows.

        Raises ``InvalidBatch`` before writing anything if the batch has duplicate or null keys.
        The batch is evaluated several times, so materialize it first if it is expensive. For
        ``insert_only``, see ``merge.upsert``.
        """
        partitions = self._checked_partitions(batch)
        updates_df = self._conform(batch)
        self.rewrite(
            partitions,
            lambda existing_df: merge.upsert(
                existing_df, updates_df, self.keys, insert_only
            ),
            arranged="date_time" in self.keys,
        )

    def rewrite(
        self,
        partitions: Sequence[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
        *,
        arranged: bool = False,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, which must preserve every key.

        Set ``arranged`` to skip the shuffle if each task already holds only a few table partitions.
        """
        self._write(transform(self.read(partitions)), arranged)

    def _name(self) -> Column:
        # Cast to string, because a faulty clock can produce a date outside Python's range.
        return self.partitioning.value.cast("string")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).to(self.schema)

    def _checked_partitions(self, batch: DataFrame) -> list[str]:
        is_invalid = col("count") > 1
        for key in self.keys:
            is_invalid |= isnull(key)
        keys_df = batch.select(*self.keys)
        if "date_time" in self.keys:
            keys_df = days.gathered(keys_df, merge.get_series_keys(self.keys))
        partitions, invalid_key = (
            keys_df.groupBy(*keys_df.columns)
            .count()
            .select(
                collect_set(self._name()),
                F.min(when(is_invalid, struct(*self.keys).cast("string"))),
            )
            .first()
        )
        if invalid_key is not None:
            raise InvalidBatch(
                f"repeated or incomplete key {invalid_key} in a batch for {self.path}"
            )
        return partitions

    def _folder(self, value: PartitionValue) -> str:
        return f"{self.path}/{self.partitioning.column}={value}"

    def _write(self, df: DataFrame, arranged: bool = False) -> None:
        column, data_type, value, rebalance_key = self.partitioning
        df = self._conform(df).withColumn(column, value.cast(data_type))
        if rebalance_key is not None and not arranged:
            # Rebalancing merges small shuffle partitions and splits large ones for even file sizes.
            df = (
                df.withColumn("lane", rebalance_key)
                .hint("rebalance", "lane")
                .drop("lane")
            )
        writer = df.sortWithinPartitions(column, *self.keys).write.partitionBy(column)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


class Table(PartitionedTable):
    """A table that is overwritten in full. It uses one partition so its writes are also staged."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(
            spark, path, schema, Partitioning("part", "string", lit("all"), None)
        )


class WeeklyTable(PartitionedTable):
    """A time series table keyed by ``series`` and a date or timestamp column, partitioned by week.

    A nightly batch affects about six weeks, however long the history. ``day`` is a row's UTC date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        series: Sequence[str],
        time_key: str,
    ) -> None:
        is_date = isinstance(StructType.fromDDL(schema)[time_key].dataType, DateType)
        self.day = col(time_key) if is_date else utc_date(time_key)
        partitioning = Partitioning("week", "date", week_start(self.day), lane=self.day)
        super().__init__(spark, path, schema, partitioning, keys=[*series, time_key])

    def weeks_from(self, week: str) -> list[str]:
        """Return the existing weekly partitions on or after ``week``."""
        return [name for name in self.partition_names() if name >= week]

    def replace_from(self, week: str, df: DataFrame, back_seconds: int = 0) -> None:
        """Replace rows from ``back_seconds`` before ``week`` onwards with that range of ``df``."""
        is_in_range = col(self.keys[-1]) >= add_seconds(
            start_of_day(week), -back_seconds
        )
        lookback_days = 7 * math.ceil(back_seconds / (7 * SECONDS_PER_DAY))
        weeks = self.weeks_from(str(np.datetime64(week) - lookback_days))
        retained_df = self.read([name for name in weeks if name < week]).filter(
            ~is_in_range
        )
        self.replace_partitions(
            retained_df.unionByName(self._conform(df).filter(is_in_range)), weeks
        )

    def _write(self, df: DataFrame, arranged: bool = False) -> None:
        with small_scan_partitions(self.spark):
            super()._write(df, arranged)
