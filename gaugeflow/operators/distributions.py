"""Per-station percentiles and outlier limits that scale to heavily skewed stations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from gaugeflow import scratch
from gaugeflow.defaults import STATION_KEYS
from gaugeflow.operators import days
from gaugeflow.operators.readings import filter_measured
from gaugeflow.operators.skew import lookup_join

# A quantile sketch has a relative rank error of at most 1/accuracy. The margin is five times that.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY


def nearest_rank(percent: Column | int, count: Column) -> Column:
    """Return a percentile's 1-based rank among ``count`` values: ceil(percent * count / 100)."""
    return call_function("div", percent * count + 99, lit(100))


def approx_percentiles(
    readings: DataFrame,
    percents: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Return an observed value per station and percentile, within ``1/accuracy`` in relative rank."""
    quantiles = [percent / 100 for percent in percents]
    percentiles_df = (
        filter_measured(readings)
        .groupBy("station_id")
        .agg(
            F.count("value").alias("reading_count"),
            percentile_approx("value", quantiles, accuracy).alias("values"),
        )
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "values"))
    return percentiles_df.select(
        "*", by_percent.alias("percent_point", "level_value")
    ).select("station_id", "percent_point", "reading_count", "level_value")


def filter_above_percentile(readings: DataFrame, percent: int) -> DataFrame:
    """Return readings strictly above their station's exact percentile, added as ``threshold``.

    A quantile sketch first bounds the percentile. Readings below the lower bound are filtered out
    and those above the upper bound are only counted, so only the distinct values in between, at
    most about 0.1% of the station's readings, are ranked.
    """
    measured = scratch.snapshot(filter_measured(readings))
    quantile = percent / 100
    quantile_bounds = [
        max(quantile - _BRACKET_MARGIN, 0.0),
        min(quantile + _BRACKET_MARGIN, 1.0),
    ]
    value_bounds = percentile_approx("value", quantile_bounds, _SKETCH_ACCURACY)
    count = F.count("value")
    station_bounds = measured.groupBy("station_id").agg(
        (count - nearest_rank(percent, count) + 1).alias("rank_from_top"),
        value_bounds[0].alias("low"),
        # With few readings the interval is narrower than one rank, so omit the upper bound.
        when(count > _SKETCH_ACCURACY, value_bounds[1]).alias("high"),
    )
    candidates = scratch.snapshot(
        _with_station_stats(measured, station_bounds).filter(col("value") >= col("low"))
    )

    descending_window = days.cumulative_window(
        Window.partitionBy("station_id").orderBy(desc("step"))
    )
    thresholds = (
        candidates.groupBy(
            "station_id", "rank_from_top", least("value", "high").alias("step")
        )
        .count()
        .withColumn("reached", F.sum("count").over(descending_window))
        .filter(col("reached") >= col("rank_from_top"))
        .groupBy("station_id")
        .agg(F.max("step").alias("threshold"))
    )
    joined = _with_station_stats(candidates.select(*readings.columns), thresholds)
    return joined.filter(col("value") > col("threshold"))


def compute_robust_limits(
    readings: DataFrame, deviations: float = 4.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each station's typical value range by iterative sigma clipping.

    Each iteration drops values more than ``deviations`` standard deviations from the mean of the
    remaining values. These always form a contiguous range, so each iteration is one aggregation
    over a histogram of distinct values, and only includes stations that have not yet converged.
    """
    if deviations < 1:
        raise ValueError(
            "under one deviation, a pass could drop all of a station's values"
        )
    value = col("value")
    # The tolerance prevents floating-point error from dropping a value exactly on the limit.
    is_inlier = F.abs(value - col("mean_value")) <= deviations * col("deviation") + 1e-9
    is_retained = value.between(col("low_limit"), col("high_limit")) & is_inlier

    with scratch.workspace() as stage:
        histogram = stage(
            filter_measured(readings).groupBy("station_id", "value").count()
        )

        def join_stats(stats: DataFrame) -> DataFrame:
            return lookup_join(histogram, stats, STATION_KEYS, spread_by=["value"])

        count_aggs = (F.sum("count").alias(name) for name in ("total", "kept_count"))
        initial_stats = stage(histogram.groupBy("station_id").agg(*count_aggs, _mode()))
        unconverged, converged = (
            stage(_summarise_histogram(join_stats(initial_stats))),
            [],
        )
        for _ in range(max_iterations):
            stats = stage(
                _summarise_histogram(join_stats(unconverged).filter(is_retained))
            )
            converged.append(stats.filter(~col("shrank")))
            unconverged = stats.filter("shrank")
            if unconverged.isEmpty():
                break
        return scratch.snapshot(
            reduce(DataFrame.union, converged, unconverged).select(
                "station_id",
                "kept_count",
                (col("total") - col("kept_count")).alias("dropped_count"),
                "low_limit",
                "high_limit",
                "mean_value",
            )
        )


def _with_station_stats(readings: DataFrame, station_stats: DataFrame) -> DataFrame:
    checkpointed = scratch.checkpoint(station_stats)
    return lookup_join(readings, checkpointed, STATION_KEYS, spread_by=["date_time"])


def _mode() -> Column:
    return max_by("value", struct("count", "value")).alias("mode")


def _summarise_histogram(histogram: DataFrame) -> DataFrame:
    """Compute station statistics, taking moments about the previous ``mode`` for precision."""

    def weighted_mean(column: Column) -> Column:
        return F.sum(col("count") * column) / F.sum("count")

    offset = col("value") - col("mode")
    variance = weighted_mean(offset * offset) - weighted_mean(offset) ** 2
    return histogram.groupBy("station_id", "total").agg(
        (F.sum("count") < F.max("kept_count")).alias("shrank"),
        sqrt(greatest(variance, lit(0.0))).alias("deviation"),
        F.sum("count").alias("kept_count"),
        F.min("value").alias("low_limit"),
        F.max("value").alias("high_limit"),
        weighted_mean(col("value")).alias("mean_value"),
        _mode(),
    )
