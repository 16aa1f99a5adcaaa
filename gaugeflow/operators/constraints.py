"""Constraint checks for file-based tables, which cannot enforce constraints themselves.

Each check returns key usage rows: a ``key``, a usage count (``uses``) and a limit (``allowed``).
Usage above a key's maximum limit counts as violations, so a single aggregation can evaluate any
number of checks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

_UNLIMITED_COUNT = 2**62


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Build a check that counts each null in ``columns`` as a violation."""
    null_count = sum(isnull(name).cast("int") for name in columns)
    return _build_key_usage(df.filter(null_count > 0), lit(None), null_count, allowed=0)


def unique(df: DataFrame, column: str) -> DataFrame:
    """Build a check for duplicates after each value's first row. As in SQL, nulls may repeat."""
    return check_primary_key(df.dropna(subset=column), column)


def check_primary_key(df: DataFrame, column: str) -> DataFrame:
    """Build a check for null keys and for duplicates after each key's first row."""
    return _build_key_usage(df, col(column), uses=1, allowed=isnotnull(column))


def check_foreign_key(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Build a check for rows whose non-null key is missing from ``parent_df``."""
    child_usage = _build_key_usage(
        df.dropna(subset=column), col(column), uses=1, allowed=0
    )
    return child_usage.union(
        _build_key_usage(parent_df, col(column), uses=0, allowed=_UNLIMITED_COUNT)
    )


def count_violations(rules: Mapping[str, Sequence[DataFrame]]) -> dict[str, int]:
    """Return the number of violations per rule, summed across its checks."""
    labelled_checks = (
        check.withColumns({"rule": lit(name), "check": lit(index)})
        for name, checks in rules.items()
        for index, check in enumerate(checks)
    )
    violation_counts = (
        reduce(DataFrame.union, labelled_checks)
        .groupBy("rule", "check", "key")
        .agg((F.sum("uses") - F.max("allowed")).alias("excess"))
        .filter(col("excess") > 0)
        .groupBy("rule")
        .agg(F.sum("excess"))
    )
    return dict.fromkeys(rules, 0) | dict(violation_counts.collect())


def _build_key_usage(
    df: DataFrame, key: Column, uses: Column | int, allowed: Column | int
) -> DataFrame:
    return df.select(
        key.cast("string").alias("key"),
        lit(uses).cast("bigint").alias("uses"),
        lit(allowed).cast("bigint").alias("allowed"),
    )
