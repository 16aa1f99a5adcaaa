"""Aggregates that return a defined value or null on a constant series instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide


def has_variation(values: Column | str) -> Column:
    """Check whether any values differ. Unlike a variance, this has no floating-point error."""
    return F.min(values) < F.max(values)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Compute the Pearson correlation of two non-null columns.

    In ANSI mode, Spark's built-in ``corr`` fails the whole query if any group is constant.
    """
    return try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
