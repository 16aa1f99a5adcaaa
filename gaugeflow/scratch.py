"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory, setting it as the checkpoint directory if none is set.

    Only local mode may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gaugeflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    path = f"{shared_root(spark).rstrip('/')}/gaugeflow-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet, one file per task, and read the result back.

    Downstream steps benefit from column pruning, and Spark plans joins using the actual data size.
    """
    return _write_and_read(rows, create_temp_dir(rows.sparkSession))


def temporary_snapshot(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Create a ``snapshot`` scoped to a ``with`` block, for jobs that create one per batch."""
    return staged_parts([rows])


@contextmanager
def staged_parts(parts: Iterable[DataFrame]) -> Iterator[DataFrame]:
    """Like ``temporary_snapshot``, for the union of one or more DataFrames written sequentially."""
    parts = iter(parts)
    first_part = next(parts)
    temp_dir = create_temp_dir(first_part.sparkSession)
    try:
        for part in parts:
            part.write.mode("append").parquet(f"{temp_dir}/rows")
        yield _write_and_read(first_part, temp_dir)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(
            first_part.sparkSession, temp_dir
        )
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def workspace() -> Iterator[Stage]:
    """Yield a function that creates temporary snapshots, all deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_snapshot(rows))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block. Spark recomputes any partitions an executor loses."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.mode("append").option("maxRecordsPerFile", 0).parquet(
        f"{directory}/rows"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")
