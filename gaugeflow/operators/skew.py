"""Skew-aware joins that salt hot keys to avoid straggler tasks.

These joins also decide explicitly what to broadcast. By default Spark relies on file sizes, and
readings compress so well that a file under the broadcast threshold can expand to gigabytes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gaugeflow import scratch

ROWS_PER_SALT_BUCKET = 10_000

# About 250 MB of full readings, which a task can sort without spilling.
ROWS_PER_TASK = 1_000_000

_SALT = "_salt"
_NUM_SALTS = "_ways"
_SALT_BUCKETS = 16

_MAX_BROADCAST_ROWS = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap has under a ten-thousandth of the
# rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000


def is_broadcastable(row_count: int) -> bool:
    """Return whether a table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= _MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is small enough, otherwise a sort-merge join."""
    return lookup.hint("broadcast" if is_broadcastable(row_count) else "merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join potentially skewed ``rows`` to a much smaller ``lookup``.

    The lookup is counted first, so it should be cheap to read, and is broadcast if it is small.
    Otherwise every key is salted with a hash of ``spread_by``, which is deterministic across task
    retries, and the lookup is replicated to every salt bucket. Adaptive query execution splits
    any bucket that is still too large. ``how`` is inner, left, semi or anti.
    """
    if lookup.count() <= _MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on), how)
    return _join_with_salt(rows, lookup, on, how, spread_by, lit(_SALT_BUCKETS))


class HotKeys:
    """Keys with too many rows for one task, detected once and reusable across joins.

    A key with more than ``rows_per_share`` rows gets as many salt buckets as it needs, up to a cap
    based on the task count. If ``rows`` has one row per key, ``counted`` names its count column.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        rows_per_share: int = ROWS_PER_SALT_BUCKET,
        counted: str | None = None,
    ):
        key_counts = (
            rows if counted else rows.groupBy(*on).agg(count("*").alias(_NUM_SALTS))
        )
        required_salts = ceil(col(counted or _NUM_SALTS) / rows_per_share)
        num_salts = (
            least(required_salts, lit(_SALT_BUCKETS * shuffle_partition_count(rows)))
            .cast("int")
            .alias(_NUM_SALTS)
        )
        hot_keys = key_counts.select(*on, num_salts).filter(col(_NUM_SALTS) > 1)
        self._on, self._busiest = list(on), None
        if not hot_keys.isEmpty():
            top_keys = hot_keys.orderBy(desc(_NUM_SALTS)).limit(_MAX_SALTED_KEYS)
            self._busiest = broadcast(scratch.snapshot(top_keys))

    def __bool__(self) -> bool:
        """Return whether any key is hot."""
        return self._busiest is not None

    def salted(
        self, rows: DataFrame, salt_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``salt_col`` with each row's salt bucket, or null if its key is not hot."""
        if not self:
            return rows.withColumn(salt_col, lit(None).cast("int"))
        joined = rows.join(self._busiest, self._on, "left")
        return joined.withColumn(
            salt_col, _salt_bucket(spread_by, col(_NUM_SALTS))
        ).drop(_NUM_SALTS)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        *,
        spread_by: Sequence[str],
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join with hot keys salted in ``rows`` and replicated to each salt bucket in ``other``."""
        on = [*self._on, *also_on]
        if not self:
            return rows.join(other.hint("merge"), on, how)
        rows, other = (
            side.join(self._busiest, self._on, "left") for side in (rows, other)
        )
        return _join_with_salt(
            rows, other, on, how, spread_by, coalesce(_NUM_SALTS, lit(1))
        )


def split_hot_keys_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join like ``lookup_join`` when ``other`` is too large to replicate in full.

    Only ``HotKeys`` are salted. The keys of ``rows`` are counted first, so it should be cheap to
    read.
    """
    return HotKeys(rows, on, rows_per_share).join(rows, other, how, spread_by=spread_by)


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count before an operation that multiplies rows.

    Adaptive query execution sizes partitions by input bytes, so it would otherwise coalesce them.
    """
    return rows.repartition(shuffle_partition_count(rows), *keys)


def shuffle_partition_count(rows: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate partitions for an in-memory sort. Counts ``rows``, so it should be cheap to read."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() / ROWS_PER_TASK), parallelism)


def _salt_bucket(spread_by: Sequence[str], num_salts: Column) -> Column:
    return pmod(xxhash64(*spread_by), num_salts).cast("int")


def _join_with_salt(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    num_salts: Column,
) -> DataFrame:
    salted = rows.withColumn(_SALT, _salt_bucket(spread_by, num_salts))
    replicated = other.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(
        _SALT, _NUM_SALTS
    )
