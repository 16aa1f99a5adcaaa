"""Flood and drought statistics, computed from verified readings only and without imputation.

The archive statistics take the output of ``daily_flows``, which is unique by station and date.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    flatten,
    get,
    lit,
    log,
    mean,
    sequence,
    shiftright,
    signum,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeflow.defaults import QUALITY_GOOD, SECONDS_PER_HOUR
from gaugeflow.functions.instants import utc_date, water_year
from gaugeflow.operators import days
from gaugeflow.operators.distributions import filter_above_percentile, nearest_rank
from gaugeflow.operators.readings import has_key, filter_measured
from gaugeflow.operators.sessions import sessions

RETURN_PERIOD_YEARS = (2, 10, 50, 100)
EXCEEDANCE_PERCENTS = (1, 5, 10, 50, 70, 95, 99)

_EULER_GAMMA = 0.5772156649


def daily_flows(archive: DataFrame) -> DataFrame:
    """Return each station's maximum verified ``flow`` per UTC ``date``."""
    return (
        filter_measured(archive)
        .filter(has_key() & (col("quality") == QUALITY_GOOD))
        .groupBy("station_id", utc_date("date_time").alias("date"))
        .agg(F.max("value").alias("flow"))
    )


def annual_maxima(flows: DataFrame, min_days: int = 270) -> DataFrame:
    """Return the maximum daily flow per station and water year, and the first date it occurred.

    A year with fewer than ``min_days`` flows may have missed its flood, so it is not ``usable``.
    """
    peak = F.min(struct((-col("flow")).alias("lowered"), "date"))
    return flows.groupBy("station_id", water_year("date").alias("water_year")).agg(
        F.max("flow").alias("max_flow"),
        peak["date"].alias("peak_date"),
        F.count("*").alias("day_count"),
        (F.count("*") >= min_days).alias("usable"),
    )


def flood_frequency(
    maxima: DataFrame,
    stations: DataFrame,
    return_years: Sequence[int] = RETURN_PERIOD_YEARS,
    min_years: int = 5,
) -> DataFrame:
    """Estimate design floods from a method-of-moments Gumbel fit to the usable annual maxima."""
    moments = (
        maxima.filter("usable")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("year_count"),
            mean("max_flow").alias("mean"),
            stddev_samp("max_flow").alias("deviation"),
        )
        .filter(col("year_count") >= min_years)
    )
    reduced_variate = -log(-log(1 - 1 / col("return_years")))
    scale = col("deviation") * (math.sqrt(6) / math.pi)
    design_flow = col("mean") + scale * (reduced_variate - _EULER_GAMMA)
    area = col("catchment_km2")
    return (
        moments.join(stations.select("station_id", area), "station_id", "left")
        .withColumn("return_years", explode(lit(list(return_years))))
        .select(
            "station_id",
            "return_years",
            "year_count",
            design_flow.alias("design_flow"),
            when(area > 0, design_flow / area).alias("flow_per_km2"),
        )
    )


def flood_trend(
    maxima: DataFrame, min_years: int = 5, critical_z: float = 1.96
) -> DataFrame:
    """Compute the Mann-Kendall test and Sen's slope for each station's usable annual maxima.

    Both are defined over all pairs of a station's years. A station has one maximum per year, so the
    pairs are built in an array column and are never shuffled.
    """
    years = col("years")
    slopes = col("slopes")
    count = col("year_count")

    def compute_pairwise_slopes(later: Column, index: Column) -> Column:
        return transform(
            F.slice(years, 1, index),
            lambda earlier: (later["max_flow"] - earlier["max_flow"])
            / (later["water_year"] - earlier["water_year"]),
        )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def compute_tie_term(year: Column) -> Column:
        tie_count = size(
            F.filter(years, lambda other: other["max_flow"] == year["max_flow"])
        )
        return (tie_count - 1.0) * (2 * tie_count + 5)

    kendall_s = col("kendall_s")
    z_score = col("z_score")
    tie_correction = sum_array(transform(years, compute_tie_term))
    variance = (count * (count - 1) * (2 * count + 5) - tie_correction) / 18
    middle_slopes = [
        get(slopes, shiftright(size(slopes) - offset, 1)) for offset in (0, 1)
    ]
    trend = when(z_score > critical_z, "rising").when(z_score < -critical_z, "falling")
    return (
        maxima.filter("usable")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("year_count"),
            sort_array(collect_list(struct("water_year", "max_flow"))).alias("years"),
        )
        .filter(count >= min_years)
        .withColumn(
            "slopes", sort_array(flatten(transform(years, compute_pairwise_slopes)))
        )
        .withColumn(
            "kendall_s",
            sum_array(transform(slopes, lambda x: signum(x))).cast("bigint"),
        )
        .withColumn("slope_per_year", sum(middle_slopes) / 2)
        .withColumn(
            "z_score",
            zeroifnull(try_divide(kendall_s - signum(kendall_s), sqrt(variance))),
        )
        .withColumn("trend", trend.otherwise("none"))
        .drop("years", "slopes")
    )


def flow_duration_curve(
    flows: DataFrame, percents: Sequence[int] = EXCEEDANCE_PERCENTS
) -> DataFrame:
    """Return the observed flow that each station equals or exceeds on each percentage of days.

    Only a station's distinct flows are ranked, so there is at most one row per day on record.
    """
    station_window = Window.partitionBy("station_id")
    ranked = (
        flows.groupBy("station_id", "flow")
        .count()
        .withColumns(
            {
                "last_rank": F.sum("count").over(
                    days.cumulative_window(station_window.orderBy(desc("flow")))
                ),
                "day_count": F.sum("count").over(station_window),
            }
        )
    )
    rank = nearest_rank(col("exceedance_percent"), col("day_count"))
    return (
        ranked.withColumn("exceedance_percent", explode(lit(list(percents))))
        .filter(rank.between(col("last_rank") - col("count") + 1, col("last_rank")))
        .select("station_id", "exceedance_percent", "flow", "day_count")
    )


def low_flow_minima(flows: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each station's annual minimum of mean flow over ``window_days`` consecutive days.

    A window belongs to the calendar year it ends in, so a year's last days also count in the next.
    """
    lookback_days = window_days - 1
    years = sequence(F.year("date"), F.year(date_add("date", lookback_days)))
    window = (
        Window.partitionBy("station_id", "calendar_year")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, 0)
    )
    return (
        flows.withColumn("calendar_year", explode(years))
        .withColumns(
            {"days": F.count("flow").over(window), "mean": mean("flow").over(window)}
        )
        .filter((col("days") == window_days) & (F.year("date") == col("calendar_year")))
        .groupBy("station_id", "calendar_year")
        .agg(F.count("*").alias("window_count"), F.min("mean").alias("min_mean_flow"))
    )


def high_water_events(
    readings: DataFrame, percent: int = 90, max_gap_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionise verified readings above their station's ``percent`` percentile into events.

    A gap longer than ``max_gap_seconds`` starts a new event. The peak is the earliest maximum.
    """
    verified = readings.filter(col("quality") == QUALITY_GOOD).select(
        "station_id", "date_time", "value"
    )
    peak = struct("value", (-unix_micros("date_time")).alias("earliness"), "date_time")
    exceedances = filter_above_percentile(verified, percent).withColumn("peak", peak)
    return sessions(exceedances, max_gap_seconds, maxima=["peak", "threshold"]).select(
        "station_id",
        "start_time",
        "end_time",
        "reading_count",
        col("peak.value").alias("peak_value"),
        col("peak.date_time").alias("peak_time"),
        "threshold",
    )
