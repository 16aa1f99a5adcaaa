"""Upserts and change detection for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from gaugeflow.operators import days
from gaugeflow.operators.days import DAY_COLUMN
from gaugeflow.operators.sieve import bloom_filter_by_keys
from gaugeflow.operators.skew import estimate_sort_partitions


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    placeholder_flag: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target``: update matched rows, insert new rows and keep the rest.

    Batch values overwrite the target even when null, except in the ``insert_only`` columns, which
    keep their original value. A row whose ``placeholder_flag`` column is true only replaces another
    placeholder. Both inputs must be unique on ``keys``. If ``date_time`` is a key, both are scanned
    several times and the result is partitioned as in ``days.gathered_by_date``.
    """
    value_cols = [name for name in target.columns if name not in keys]
    preferred_row, original_row = coalesce("new", "old"), coalesce("old", "new")
    if placeholder_flag:
        keep_original = col("new")[placeholder_flag] & ~col("old")[
            placeholder_flag
        ].eqNullSafe(True)
        preferred_row = when(keep_original, original_row).otherwise(preferred_row)
    merged_cols = {
        name: (original_row if name in insert_only else preferred_row)[name]
        for name in value_cols
    }
    unioned = _union_sides(target, batch, keys, value_cols)
    if "date_time" in keys:
        unioned = days.gathered_by_date(unioned, keys)
    return _align_by_key(unioned).withColumns(merged_cols).select(*target.columns)


def find_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of ``before`` updated or deleted in ``after``, using null-safe equality.

    Time series are first compared by a 64-bit checksum of each day's rows, so that only the days
    that differ are shuffled for a row-level comparison.
    """
    value_cols = [name for name in before.columns if name not in keys]
    unioned = _union_sides(before, after, keys, value_cols)
    if "date_time" in keys:
        candidates = _filter_changed_days(unioned, keys, value_cols)
        unioned = days.gathered(
            candidates, get_series_keys(keys), estimate_sort_partitions(unioned)
        )
    is_changed = isnotnull("old") & ~col("old").eqNullSafe(col("new"))
    return _align_by_key(unioned).filter(is_changed).select(*keys)


def get_series_keys(keys: Sequence[str]) -> list[str]:
    """Return the key columns other than ``date_time``."""
    return [name for name in keys if name != "date_time"]


def _union_sides(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Union both inputs, packing ``value_cols`` into an ``old`` or ``new`` struct by source."""
    value_struct = struct(*value_cols)
    return old_df.select(*keys, value_struct.alias("old")).unionByName(
        new_df.select(*keys, value_struct.alias("new")), allowMissingColumns=True
    )


def _align_by_key(unioned: DataFrame) -> DataFrame:
    """Return one row per key with ``old`` and ``new`` structs, null where that side has no row."""
    side_aggs = (first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
    return unioned.groupBy(*unioned.drop("old", "new").columns).agg(*side_aggs)


def _filter_changed_days(
    unioned: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    rows_with_day = days.with_day(unioned)
    day_keys = [*get_series_keys(keys), DAY_COLUMN]
    fields = [coalesce("old", "new")[name] for name in value_cols]
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent null column.
    row_hash = xxhash64(*keys, *fields, *map(isnull, fields))
    checksums = rows_with_day.groupBy(*day_keys).agg(bit_xor(row_hash).alias("balance"))
    return bloom_filter_by_keys(
        rows_with_day, checksums.filter(col("balance") != 0), day_keys
    )
