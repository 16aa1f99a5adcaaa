"""Compute global row numbers and prefix sums without a single-partition sort.

Rows are range-partitioned and numbered or summed within each partition, then offset by the totals
of the preceding partitions. Spark picks range boundaries from a random sample, so the partitions
are materialised before their totals are computed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from gaugeflow import scratch

_RANGE_COLUMN = "_range"
_OFFSETS_COLUMN = "_offsets"

# monotonically_increasing_id stores a row counter in this many low bits and the partition ID above.
_COUNTER_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    *,
    tasks: int | None = None,
    piece: str | None = None,
) -> DataFrame:
    """Prepend a 1-based row number, ``output_col``, ordered by ``order_by``, which must be unique.

    The output partitions are in sort order unless a ``piece`` column is requested. In that case the
    ranges are stored as Parquet, which is far smaller, and the column's ``range`` and ``start``
    fields order the file splits: runs of consecutive rows that each lie in one partition.
    """
    partitioned = (
        df.repartitionByRange(tasks, *order_by)
        if tasks
        else df.repartitionByRange(*order_by)
    )
    indexed = partitioned.sortWithinPartitions(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    materialise = scratch.snapshot if piece else scratch.checkpoint
    ranges = materialise(indexed).withColumn(
        _RANGE_COLUMN, shiftright(output_col, _COUNTER_BITS)
    )
    if piece:
        block_start = col("_metadata.file_block_start").alias("start")
        ranges = ranges.withColumn(
            piece, struct(col(_RANGE_COLUMN).alias("range"), block_start)
        )
    row_number = (
        col(_OFFSETS_COLUMN)[output_col]
        + col(output_col).bitwiseAND(2**_COUNTER_BITS - 1)
        + 1
    )
    other_cols = ranges.drop(output_col, _RANGE_COLUMN).columns
    return _with_offsets(ranges, {output_col: lit(1)}).select(
        row_number.alias(output_col), *other_cols
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column per entry in ``amounts``. ``order_by`` must be unique."""
    ranges = scratch.snapshot(
        df.repartitionByRange(*order_by).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    range_window = Window.partitionBy(_RANGE_COLUMN).orderBy(*order_by)
    prefix_sums = [
        (
            col(_OFFSETS_COLUMN)[name] + _exclusive_prefix_sum(amount, range_window)
        ).alias(name)
        for name, amount in amounts.items()
    ]
    return _with_offsets(ranges, amounts).select(*df.columns, *prefix_sums)


def _with_offsets(ranges: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Join the totals of preceding ranges. The offsets table has one row per shuffle partition."""
    totals = ranges.groupBy(_RANGE_COLUMN).agg(
        *(F.sum(amounts[name]).alias(name) for name in amounts)
    )
    offset_exprs = (
        _exclusive_prefix_sum(col(name), Window.orderBy(_RANGE_COLUMN)).alias(name)
        for name in amounts
    )
    offsets = totals.select(_RANGE_COLUMN, struct(*offset_exprs).alias(_OFFSETS_COLUMN))
    return ranges.join(broadcast(offsets), _RANGE_COLUMN)


def _exclusive_prefix_sum(amount: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(amount).over(preceding_rows), lit(0))
