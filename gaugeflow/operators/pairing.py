"""Join a station's flows to its levels by time. Each input has one row per station and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, when

from gaugeflow.defaults import STATION_KEYS, SECONDS_PER_HOUR
from gaugeflow.functions.instants import seconds_between
from gaugeflow.operators import days
from gaugeflow.operators.readings import filter_measured


def join_as_of(
    levels: DataFrame, flows: DataFrame, tolerance_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Join each measured flow to the latest measured level up to ``tolerance_seconds`` before it.

    Unmatched flows get null level columns. The tables are unioned and the level is forward-filled
    in time order, which avoids the candidate pairs that a range join would generate.
    """
    level_rows = filter_measured(levels).select(
        "station_id",
        "date_time",
        col("date_time").alias("level_time"),
        col("value").alias("level_value"),
    )
    flow_rows = filter_measured(flows).select(
        "station_id", "date_time", col("value").alias("flow_value")
    )
    timeline = days.with_overlap(level_rows, back=tolerance_seconds).unionByName(
        days.with_day(flow_rows), allowMissingColumns=True
    )
    # Nulls sort first, so a level precedes a flow with the same timestamp.
    window = days.cumulative_window(
        days.day_window(STATION_KEYS).orderBy("date_time", "flow_value")
    )
    level_cols = ("level_time", "level_value")
    forward_filled = timeline.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in level_cols}
    )
    within_tolerance = seconds_between("level_time", "date_time") <= tolerance_seconds
    return forward_filled.filter(col("flow_value").isNotNull()).select(
        "station_id",
        "date_time",
        "flow_value",
        *(when(within_tolerance, col(name)).alias(name) for name in level_cols),
    )


def pair_simultaneous(readings: DataFrame) -> DataFrame:
    """Pair measured levels and flows that share a station and timestamp.

    ``readings`` holds both, distinguished by ``kind``. ``updated_on`` is the later ``ingest_date``.
    """
    pivot_exprs = {
        f"{kind}_value": F.max(when(col("kind") == kind, col("value")))
        for kind in ("level", "flow")
    }
    return (
        days.gathered(readings, STATION_KEYS)
        .groupBy("station_id", days.DAY_COLUMN, "date_time")
        .agg(
            *(expr.alias(name) for name, expr in pivot_exprs.items()),
            F.max("ingest_date").alias("updated_on"),
        )
        .dropna(subset=list(pivot_exprs))
        .drop(days.DAY_COLUMN)
    )
