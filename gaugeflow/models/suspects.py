"""Predict which new readings the service will later flag as suspect.

The service's quality checks reject two patterns: long runs of a constant value, and jumps away from
both adjacent readings. Each reading is bucketed into a grid cell by run length and jump size, and
the model is the smoothed suspect rate per cell. This captures sharp thresholds that a linear model
would miss, gives calibrated probabilities, and trains in a single aggregation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    when,
)

from gaugeflow import scratch
from gaugeflow.defaults import (
    CADENCE_SECONDS,
    FLATLINE_READINGS,
    QUALITY_GOOD,
    STATION_KEYS,
    QUALITY_SUSPECT,
)
from gaugeflow.functions.instants import utc_date
from gaugeflow.operators import days
from gaugeflow.operators.revisions import get_first_and_last_delivery
from gaugeflow.operators.skew import estimate_sort_partitions

# Buckets are log-scaled. The last ones hold runs of 23+ readings and jumps of about 1 m or more.
_RUN_BUCKETS = 10
_JUMP_BUCKETS = 11
_CONTEXT_SECONDS = FLATLINE_READINGS * CADENCE_SECONDS


@dataclass(frozen=True)
class SuspectModel:
    """The probability of a suspect label for each ``cell`` from ``with_feature_cells``."""

    chances: tuple[float, ...]

    @classmethod
    def fit(cls, training_data: DataFrame, smoothing: float = 2.0) -> "SuspectModel":
        """Fit on the rows with a ``label``, smoothing sparse cells towards the overall rate."""
        counts = (
            training_data.dropna(subset="label")
            .groupBy("cell")
            .agg(F.sum("label"), count("*"))
        )
        counts_by_cell = {
            cell: (num_suspect, num_rows)
            for cell, num_suspect, num_rows in counts.collect()
        }
        total_suspect = sum(num_suspect for num_suspect, _ in counts_by_cell.values())
        total_rows = sum(num_rows for _, num_rows in counts_by_cell.values())
        prior = (total_suspect + 1) / (total_rows + 2)

        def estimate_probability(cell: int) -> float:
            num_suspect, num_rows = counts_by_cell.get(cell, (0, 0))
            return (num_suspect + smoothing * prior) / (num_rows + smoothing)

        return cls(
            tuple(map(estimate_probability, range(_RUN_BUCKETS * _JUMP_BUCKETS)))
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Add each reading's suspect probability as ``score`` and drop the ``cell`` column."""
        return readings.withColumn("score", get(lit(list(self.chances)), "cell")).drop(
            "cell"
        )


def score_with_holdout(deliveries: DataFrame, test_every_days: int = 4) -> DataFrame:
    """Score all readings with a model trained without the ``is_test`` rows.

    Whole days are held out to avoid leakage, as adjacent readings tend to share a fault and label.
    """
    is_test = dayofmonth(utc_date("date_time")) % test_every_days == 0
    labelled = label_readings(deliveries).withColumn("is_test", is_test)
    readings = scratch.snapshot(
        with_feature_cells(labelled, estimate_sort_partitions(deliveries))
    )
    return SuspectModel.fit(readings.filter(~col("is_test"))).score(readings)


def label_readings(deliveries: DataFrame) -> DataFrame:
    """Return each reading's first delivered ``raw_value`` and a ``label`` from its latest quality.

    The label is 1 for suspect, 0 for good and null otherwise. Revised values are excluded because
    they are not available when a new reading is scored.
    """
    quality = col("last.quality")
    return (
        get_first_and_last_delivery(deliveries)
        .select(
            "station_id",
            "date_time",
            col("first.value").alias("raw_value"),
            when(quality == QUALITY_SUSPECT, 1)
            .when(quality == QUALITY_GOOD, 0)
            .alias("label"),
        )
        .dropna(subset="raw_value")
    )


def with_feature_cells(
    readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add the grid ``cell`` for each ``raw_value``, based on values in the surrounding hours."""
    window = days.day_window(STATION_KEYS)
    value = col("raw_value")
    row_number = col("place")
    overlapped = days.repartition_with_overlap(
        readings, STATION_KEYS, _CONTEXT_SECONDS, num_partitions
    )
    with_diffs = overlapped.withColumns(
        {
            "place": F.row_number().over(window),
            "step_in": value - lag(value).over(window),
            "step_out": value - lead(value).over(window),
        }
    )
    with_run_bounds = with_diffs.withColumns(
        {
            "run_start": when(~col("step_in").eqNullSafe(0), row_number),
            "run_end": when(~col("step_out").eqNullSafe(0), row_number),
        }
    )
    run_end = coalesce("run_end", days.next_non_null("run_end", window))
    run_length = run_end - F.max("run_start").over(days.cumulative_window(window)) + 1
    diff_columns = ("step_in", "step_out")
    jump = greatest(least(*diff_columns), -greatest(*diff_columns), lit(0.0))
    cell = _log2_bucket(run_length**2, _RUN_BUCKETS) * _JUMP_BUCKETS + _log2_bucket(
        1 + jump * 1000, _JUMP_BUCKETS
    )
    return days.drop_overlap(with_run_bounds.withColumn("cell", cell)).select(
        *readings.columns, "cell"
    )


def _log2_bucket(value: Column, num_buckets: int) -> Column:
    return floor(least(log2(value), lit(num_buckets - 1))).cast("int")
