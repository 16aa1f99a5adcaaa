"""Detect sensor drift by comparing each gauge with its neighbours on the same river.

Weather affects neighbouring gauges similarly, so a gauge's daily low is regressed on a neighbour's
low and on a ramp that increases by one per day from a candidate onset. The ramp coefficient
captures the change that the neighbour does not explain. Gauges agree best between floods, so dry
days have the highest weight. Several onsets are tested and the most significant is selected.
Divergence within a pair is symmetric, so it is attributed to the gauge whose own trend accounts for
most of it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    median,
    percentile,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeflow import scratch
from gaugeflow.functions.instants import utc_date
from gaugeflow.operators import network
from gaugeflow.operators.neighbours import NEIGHBOURS_PER_SALT
from gaugeflow.operators.readings import drop_suspect
from gaugeflow.operators.skew import HotKeys

# Candidate drift durations, as fractions of a gauge's date range measured back from its last date.
_DRIFT_DURATION_FRACTIONS = [0.8**step for step in range(12)]

# Gauges have millimetre resolution, which sets a lower bound on the residual error of a fit.
_RESOLUTION = 0.001

# The daily low is this quantile of the day's levels, so it is robust to a few downward spikes.
_LOW_QUANTILE = 0.1


@dataclass(frozen=True)
class DriftCriteria:
    """Thresholds for drift detection.

    Attributes:
        nearest: Number of upstream or downstream gauges to use as neighbours. Gauges with too few
            valid days are skipped and do not count towards this limit.
        min_daily_share: Minimum fraction of a gauge's median daily reading count for a valid day.
        min_days: Minimum number of valid days a gauge and its neighbour must share after the onset.
        min_coupling: Minimum partial correlation of their levels, controlling for the ramp. This
            excludes neighbours driven by another signal, such as the tide.
        min_t_score: Minimum absolute t-score of the drift. The threshold is high because
            consecutive days are autocorrelated.
        min_total_drift: Minimum cumulative drift over the shared days, in metres.
    """

    nearest: int = 3
    min_daily_share: float = 0.5
    min_days: int = 10
    min_coupling: float = 0.7
    min_t_score: float = 5.0
    min_total_drift: float = 0.07


def detect_drift(
    readings: DataFrame, stations: DataFrame, criteria: DriftCriteria = DriftCriteria()
) -> DataFrame:
    """Return one row per station with level data, with a ``verdict``: drifting, steady or unknown.

    A station is drifting if it diverges from at least half of its ``neighbour_count`` comparable
    gauges. ``drift_per_day`` (metres, since ``onset``) and ``t_score`` are precision-weighted means
    over those comparisons. Without a comparable gauge the verdict is unknown, and ``reason`` is
    short_record, no_reporting_neighbour, too_few_shared_days or neighbours_move_differently.
    """
    with scratch.workspace() as stage:
        daily_lows = stage(_compute_daily_lows(readings, criteria.min_daily_share))
        has_min_days = (count("*") >= criteria.min_days).alias("long_enough")
        coverage = stage(daily_lows.groupBy("station_id").agg(has_min_days))
        eligible_network = network.contract_network(
            stations, coverage.filter("long_enough")
        )
        pairs = network.find_upstream_stations(eligible_network, criteria.nearest)
        fits = _fit_ramps(_join_neighbour_days(daily_lows, pairs))
        findings = _classify_drift(
            fits.filter(col("ramp_days") >= criteria.min_days), criteria
        )

        paired_ids = pairs.select(
            explode(array("station_id", "upstream_id")).alias("station_id")
        )
        reason = (
            when(~col("long_enough"), "short_record")
            .when(isnull("count"), "no_reporting_neighbour")
            .when(isnull("finding"), "too_few_shared_days")
            .when(col("finding.neighbour_count") == 0, "neighbours_move_differently")
        )
        verdict = (
            when(isnotnull("reason"), "unknown")
            .when(2 * col("diverging_count") >= col("neighbour_count"), "drifting")
            .otherwise("steady")
        )
        return scratch.snapshot(
            coverage.join(
                paired_ids.groupBy("station_id").count(), "station_id", "left"
            )
            .join(findings, "station_id", "left")
            .select("station_id", "finding.*", reason.alias("reason"))
            .fillna(0, ["neighbour_count", "diverging_count"])
            .withColumn("verdict", verdict)
        )


def _classify_drift(fits: DataFrame, criteria: DriftCriteria) -> DataFrame:
    """Return each station's ``finding`` at its most significant onset, from correlated gauges."""
    is_correlated = col("coupling") >= criteria.min_coupling
    drift = col("drift")
    t_score = try_divide("drift", "error")
    is_diverging = (
        is_correlated
        & (F.abs(t_score) >= criteria.min_t_score)
        & (F.abs(drift) * col("ramp_height") >= criteria.min_total_drift)
        & (try_divide("own_trend", drift) > 0.5)
    )
    precision = when(is_correlated, col("error") ** -2)
    per_onset = fits.groupBy("station_id", "onset").agg(
        count_if(is_correlated).alias("neighbour_count"),
        count_if(is_diverging).alias("diverging_count"),
        (F.sum(drift * precision) / F.sum(precision)).alias("drift_per_day"),
        (F.sum(t_score * precision) / F.sum(precision)).alias("t_score"),
    )
    finding = struct(
        "neighbour_count", "diverging_count", "onset", "drift_per_day", "t_score"
    )
    most_significant = max_by(finding, struct(F.abs("t_score"), "onset"))
    return per_onset.groupBy("station_id").agg(most_significant.alias("finding"))


def _compute_daily_lows(readings: DataFrame, min_daily_share: float) -> DataFrame:
    """Return the low ``level``, ``dryness`` weight and station date range per valid station-day."""
    by_station = Window.partitionBy("station_id")
    level = col("level")
    scaled_level = try_divide(
        level - F.min(level).over(by_station), stddev_pop(level).over(by_station)
    )
    return (
        drop_suspect(readings)
        .withColumn("date", utc_date("date_time"))
        .repartition("station_id", "date")
        .groupBy("station_id", "date")
        .agg(
            percentile("value", _LOW_QUANTILE).alias("level"),
            count("*").alias("readings"),
        )
        .withColumn("usual_readings", median("readings").over(by_station))
        .filter(col("readings") >= min_daily_share * col("usual_readings"))
        .withColumns(
            {
                "first": F.min("date").over(by_station),
                "last": F.max("date").over(by_station),
                "dryness": (1 + 2 * zeroifnull(scaled_level)) ** -2,
            }
        )
    )


def _join_neighbour_days(daily_lows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each gauge pair on date, emitting one ``own``/``other`` row in each direction."""
    day_struct = struct("station_id", "level", "first", "last", "dryness")
    upstream = daily_lows.select(
        col("station_id").alias("upstream_id"), "date", day_struct.alias("upper")
    )
    downstream = daily_lows.select("station_id", "date", day_struct.alias("lower"))
    directed_pairs = [
        struct(col(own).alias("own"), col(other).alias("other"))
        for own, other in [("upper", "lower"), ("lower", "upper")]
    ]
    joined = HotKeys(pairs, ["station_id"], NEIGHBOURS_PER_SALT).join(
        pairs.join(upstream.hint("merge"), "upstream_id"),
        downstream,
        spread_by=["upstream_id"],
        also_on=["date"],
    )
    return joined.select("date", inline(array(*directed_pairs)))


def _fit_ramps(paired_days: DataFrame) -> DataFrame:
    """Fit ``own = intercept + gain * other + drift * ramp`` per gauge, neighbour and onset."""
    duration = col("share") * date_diff("own.last", "own.first")
    days_since_onset = duration - date_diff("own.last", "date")
    own = col("own.level")
    other = col("other.level")
    ramp = greatest(days_since_onset, lit(0))

    def weighted_mean(column: Column) -> Column:
        return F.sum(col("other.dryness") * column) / F.sum("other.dryness")

    def cov(left: Column, right: Column) -> Column:
        return weighted_mean(left * right) - weighted_mean(left) * weighted_mean(right)

    def ramp_slope(level: Column) -> Column:
        return try_divide(cov(level, ramp), cov(ramp, ramp))

    def partial_cov(left: Column, right: Column) -> Column:
        """Return the partial covariance of two levels, controlling for the ramp."""
        return cov(left, right) - ramp_slope(left) * cov(right, ramp)

    gain = try_divide(partial_cov(own, other), partial_cov(other, other))
    residual_variance = partial_cov(own, own) - gain * partial_cov(own, other)
    drift_variance = try_divide(
        greatest(residual_variance, lit(_RESOLUTION**2)) * cov(other, other),
        (count("*") - 3) * cov(ramp, ramp) * partial_cov(other, other),
    )
    std_product = sqrt(
        greatest(partial_cov(own, own) * partial_cov(other, other), lit(0.0))
    )
    return (
        paired_days.withColumn("share", explode(lit(_DRIFT_DURATION_FRACTIONS)))
        .groupBy(
            col("own.station_id").alias("station_id"),
            col("other.station_id").alias("neighbour_id"),
            date_sub("own.last", floor(duration).cast("int")).alias("onset"),
            "share",
        )
        .agg(
            count_if(days_since_onset >= 0).alias("ramp_days"),
            (F.max(ramp) - F.min(ramp)).alias("ramp_height"),
            ramp_slope(own).alias("own_trend"),
            (ramp_slope(own) - gain * ramp_slope(other)).alias("drift"),
            sqrt(drift_variance).alias("error"),
            try_divide(partial_cov(own, other), std_product).alias("coupling"),
        )
    )
