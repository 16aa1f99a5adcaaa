"""Forecast a gauge's level an hour ahead from its own recent readings.

A linear model predicts the change from the current level using four features, with weights shared
across all gauges. Trends are medians of first differences, so they are robust to recent spikes. A
spike in the current reading is a separate feature, so the model can learn to correct for it.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    unix_seconds,
    when,
    zeroifnull,
)

from gaugeflow import scratch
from gaugeflow.defaults import CADENCE_SECONDS, STATION_KEYS, SECONDS_PER_HOUR
from gaugeflow.functions.instants import slot_offset
from gaugeflow.operators import days
from gaugeflow.operators.readings import filter_measured
from gaugeflow.operators.watermarks import max_timestamp

HORIZON_SECONDS = SECONDS_PER_HOUR
FEATURE_COLUMNS = ("recent_trend", "earlier_trend", "surge", "spike")

_HISTORY_READINGS = 6
_HISTORY_SECONDS = 2 * SECONDS_PER_HOUR

# Maximum plausible deviation from the trend between consecutive readings, in metres.
_MAX_SURGE = 0.2


@dataclass(frozen=True)
class ForecastModel:
    """A linear model with one weight for each feature in ``FEATURE_COLUMNS``."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, training_data: DataFrame, half_weight_metres: float = 1.0
    ) -> "ForecastModel":
        """Fit by weighted least squares on the ``with_features`` rows with a non-null ``actual``.

        A row's weight decays smoothly with its largest absolute change, reaching 0.5 at
        ``half_weight_metres``. Floods still contribute, but outliers such as logger error codes of
        thousands of metres cannot dominate the fit. The normal equations are computed in a single
        aggregation. Without usable rows the weights are zero, so the model predicts the current
        level.
        """
        terms = [*map(col, FEATURE_COLUMNS), col("actual") - col("value")]
        row_weight = 1 / (1 + (greatest(*map(F.abs, terms)) / half_weight_metres) ** 4)
        products = (
            row_weight * col(feature) * term
            for feature in FEATURE_COLUMNS
            for term in terms
        )
        sums = training_data.filter(isnotnull("actual")).select(
            *(zeroifnull(F.sum(product)) for product in products)
        )
        equations = np.reshape(list(sums.first()), (len(FEATURE_COLUMNS), len(terms)))
        weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=None)[0]
        return cls(tuple(weights.tolist()))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``forecast`` column and drop the feature columns."""
        terms = zip(FEATURE_COLUMNS, self.weights, strict=True)
        change = sum(col(feature) * weight for feature, weight in terms)
        return features.withColumn("forecast", col("value") + change).drop(
            *FEATURE_COLUMNS
        )


def backtest(readings: DataFrame, test_days: int = 3) -> DataFrame:
    """Forecast the last ``test_days`` UTC dates with a model trained on all earlier dates.

    Returns one row per test reading whose ``actual`` level an hour later is known.
    """
    levels = scratch.snapshot(filter_on_grid(readings))
    latest_time = max_timestamp(levels) or datetime.fromtimestamp(0, UTC)
    test_start = datetime.combine(
        latest_time.date() - timedelta(days=test_days - 1), time.min, UTC
    )

    date_time = col("date_time")
    model = ForecastModel.fit(with_features(levels.filter(date_time < test_start)))
    test_data = with_features(
        levels.filter(date_time >= test_start - timedelta(seconds=_HISTORY_SECONDS))
    )
    return model.predict(
        test_data.filter((date_time >= test_start) & isnotnull("actual"))
    )


def filter_on_grid(readings: DataFrame) -> DataFrame:
    """Return the measured readings whose timestamps align exactly with the reporting interval."""
    aligned = filter_measured(readings).filter(
        slot_offset("date_time", CADENCE_SECONDS) == 0
    )
    return aligned.select("station_id", "date_time", "value")


def with_features(levels: DataFrame) -> DataFrame:
    """Add ``FEATURE_COLUMNS``, which use no future data, and the ``actual`` level an hour later."""
    window = days.day_window(STATION_KEYS).orderBy("second")
    epoch_seconds = col("second")
    value = col("value")

    def get_lagged_value(offset: int) -> Column:
        is_recent = (
            epoch_seconds - F.lag(epoch_seconds, offset).over(window)
            <= _HISTORY_SECONDS
        )
        return when(is_recent, F.lag(value, offset).over(window))

    lagged = {
        f"earlier_{lag}": get_lagged_value(lag)
        for lag in range(1, _HISTORY_READINGS + 1)
    }
    actual = F.max(value).over(window.rangeBetween(HORIZON_SECONDS, HORIZON_SECONDS))
    overlapped = days.with_overlap(levels, back=_HISTORY_SECONDS, ahead=HORIZON_SECONDS)
    with_lags = days.drop_overlap(
        overlapped.withColumn("second", unix_seconds("date_time")).withColumns(
            {**lagged, "actual": actual}
        )
    )

    diffs = [
        zeroifnull(col(new) - col(old)) for new, old in pairwise(["value", *lagged])
    ]
    with_trends = with_lags.withColumns(
        {
            "recent_trend": _median_of_three(*diffs[:3]),
            "earlier_trend": _median_of_three(*diffs[3:]),
        }
    )
    # Deviation of the current level from the level implied by the last two readings and the trend.
    trend = col("recent_trend")
    deviation = _median_of_three(
        lit(0.0), diffs[0] - trend, diffs[0] + diffs[1] - 2 * trend
    )
    is_spike = F.abs("departure") > _MAX_SURGE
    return (
        with_trends.withColumn("departure", deviation)
        .withColumns(
            {
                "surge": when(is_spike, 0.0).otherwise(col("departure")),
                "spike": when(is_spike, col("departure")).otherwise(0.0),
            }
        )
        .select(*levels.columns, "actual", *FEATURE_COLUMNS)
    )


def _median_of_three(first: Column, second: Column, third: Column) -> Column:
    return greatest(least(first, second), least(greatest(first, second), third))
