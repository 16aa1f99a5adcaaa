"""SparkSession creation and performance tuning."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cache more generated code, since nightly runs and batches reuse the same query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    # Local tasks are cheap, so even a small scan or shuffle is split across all cores.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing local files on the driver is faster than starting a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

# Scale the file open cost with the partition size, so each task still reads as many small files.
_SMALL_SCAN_CONFIG = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 256 * 2**10,
}


def build_session(
    name: str = "gaugeflow",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: local if ``local_cores`` is set, else on the configured master.

    The library gives the same results in any session; these settings only affect performance.
    """
    builder = SparkSession.builder.appName(name).config(map=_COMMON_CONFIG)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=_LOCAL_CONFIG)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the scan partition size within a ``with`` block so each task's readings fit in memory.

    A reading takes a few bytes in Parquet but about 200 in memory. A shuffle with over 200
    partitions buffers each scan task's output, and would spill nearly all of it at the default
    partition size.
    """
    return sizes_at_most(spark, _SMALL_SCAN_CONFIG)


@contextmanager
def sizes_at_most(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Cap byte-size settings at ``limits`` for a ``with`` block. Lower values are unchanged."""
    original = {key: spark.conf.get(key) for key in limits}
    keys_to_cap = [
        key for key, limit in limits.items() if _parse_byte_size(original[key]) > limit
    ]
    try:
        for key in keys_to_cap:
            spark.conf.set(key, limits[key])
        yield
    finally:
        for key in keys_to_cap:
            spark.conf.set(key, original[key])


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
