"""Rating curves: the power law ``flow = coefficient * level ** exponent`` of each station.

Both inputs are current readings with a ``quality`` column. They are scanned several times, so
materialise them first if they are expensive to compute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from gaugeflow import scratch
from gaugeflow.defaults import STATION_KEYS, QUALITY_SUSPECT
from gaugeflow.functions.statistics import correlation, has_variation
from gaugeflow.operators import days
from gaugeflow.operators.skew import lookup_join


def fit_rating_curves(
    levels: DataFrame, flows: DataFrame, min_pairs: int = 30
) -> DataFrame:
    """Fit each station's curve by log-log least squares on readings with matching timestamps.

    Each row contains the curve parameters, ``r_squared``, the range of levels used in the fit, and
    the timestamp of the latest flow published by the service.
    """
    usable_levels = levels.filter(_is_usable()).select(
        "station_id", "date_time", col("value").alias("level")
    )
    published_flows = flows.select(
        "station_id",
        "date_time",
        when(_is_usable(), col("value")).alias("flow"),
        lit(True).alias("is_published"),
    )
    combined = published_flows.unionByName(usable_levels, allowMissingColumns=True)
    is_paired = isnotnull("flow") & isnotnull("level")
    candidates = (
        days.gathered(combined, STATION_KEYS)
        .groupBy("station_id", days.DAY_COLUMN, "date_time")
        .agg(*(F.max(name).alias(name) for name in ("level", "flow", "is_published")))
        .filter("is_published")
        .withColumns({name: when(is_paired, col(name)) for name in ("level", "flow")})
    )
    log_level = log("level")
    log_flow = log("flow")
    return (
        candidates.groupBy("station_id")
        .agg(
            count("level").alias("pair_count"),
            regr_intercept(log_flow, log_level).alias("log_coefficient"),
            regr_slope(log_flow, log_level).alias("exponent"),
            (correlation(log_flow, log_level) ** 2).alias("r_squared"),
            F.min("level").alias("lowest_level"),
            F.max("level").alias("highest_level"),
            F.max("date_time").alias("published_until"),
            (has_variation("level") & has_variation("flow")).alias("both_vary"),
        )
        .filter(col("both_vary") & (col("pair_count") >= min_pairs))
        .withColumn("coefficient", exp("log_coefficient"))
        .drop("both_vary")
    )


def estimate_provisional_flows(levels: DataFrame, curves: DataFrame) -> DataFrame:
    """Estimate a flow for every usable level after its station's last published flow.

    ``extrapolated`` flags levels outside the range that the curve was fitted to.
    """
    level = col("value")
    log_flow = col("log_coefficient") + col("exponent") * log(level)
    checkpointed_curves = scratch.checkpoint(curves)
    return (
        lookup_join(
            levels.filter(_is_usable()),
            checkpointed_curves,
            STATION_KEYS,
            spread_by=["date_time"],
        )
        .filter(col("date_time") > col("published_until"))
        .select(
            "station_id",
            "date_time",
            level.alias("level_value"),
            exp(log_flow).alias("estimated_flow"),
            (~level.between(col("lowest_level"), col("highest_level"))).alias(
                "extrapolated"
            ),
        )
    )


def _is_usable() -> Column:
    return (col("value") > 0) & ~col("quality").eqNullSafe(QUALITY_SUSPECT)
