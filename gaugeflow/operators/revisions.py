"""Track revisions to readings across deliveries and their effect on the incremental load.

Windows here cover either one reading's deliveries or the list of ingest dates, so no window
partition holds more than one row per ingest date.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    explode,
    isnull,
    lag,
    lead,
    lit,
    mean,
    row_number,
    unix_date,
    when,
)

from gaugeflow.defaults import STATION_KEYS
from gaugeflow.functions.instants import utc_date
from gaugeflow.operators import days
from gaugeflow.operators.dedup import deduplicate_per_ingest_date, preferred_row_struct
from gaugeflow.operators.readings import has_key

# Levels and flows are separate series of a station.
KIND_STATION_KEYS = ("kind", "station_id")

CANDIDATE_LOOKBACK_DAYS = (0, 7, 14, 21, 28, 35, 42, 56)


def union_kinds(**tables: DataFrame) -> DataFrame:
    """Union delivery tables, setting each row's ``kind`` to its table's keyword argument name."""
    labelled = (df.withColumn("kind", lit(kind)) for kind, df in tables.items())
    return reduce(DataFrame.unionByName, labelled)


def classify_deliveries(
    deliveries: DataFrame, series_keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Deduplicate per reading and ingest date; set ``change`` to inserted, revised or unchanged."""
    projected = deliveries.select(
        *series_keys, "date_time", "value", "quality", "ingest_date"
    )
    deduplicated = deduplicate_per_ingest_date(
        days.repartition_by_salted_day(projected, series_keys),
        [*series_keys, days.SALT_COLUMN],
    )
    window = _revision_window(series_keys)
    matches_previous = [
        col(name).eqNullSafe(lag(name).over(window)) for name in ("value", "quality")
    ]
    change = (
        when(row_number().over(window) == 1, "inserted")
        .when(matches_previous[0] & matches_previous[1], "unchanged")
        .otherwise("revised")
    )
    return deduplicated.withColumn("change", change).drop(days.SALT_COLUMN)


def build_revision_history(
    deliveries: DataFrame, series_keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Build an SCD Type 2 history, valid from each ingest date until ``valid_to`` (exclusive)."""
    window = _revision_window(series_keys)
    return (
        days.with_day_salt(classify_deliveries(deliveries, series_keys))
        .filter(col("change") != "unchanged")
        .select(
            *series_keys,
            "date_time",
            row_number().over(window).alias("version"),
            "value",
            "quality",
            col("ingest_date").alias("valid_from"),
            lead("ingest_date").over(window).alias("valid_to"),
        )
    )


def snapshot_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ``build_revision_history`` versions current after the load on ``as_of_date``."""
    still_valid = isnull("valid_to") | (col("valid_to") > as_of_date)
    return history.filter((col("valid_from") <= as_of_date) & still_valid)


def count_merge_changes(deliveries: DataFrame) -> DataFrame:
    """Count inserted, revised and unchanged readings per ingest date, with a running row total."""
    change_types = ("inserted", "revised", "unchanged")
    counts = (
        classify_deliveries(deliveries)
        .groupBy("ingest_date")
        .agg(*(count_if(col("change") == name).alias(name) for name in change_types))
    )
    return counts.withColumn(
        "silver_rows",
        F.sum("inserted").over(days.cumulative_window(_ingest_date_window())),
    )


def get_first_and_last_delivery(deliveries: DataFrame) -> DataFrame:
    """Return each reading's ``first`` and ``last`` value and quality, with a ``resent`` flag."""
    value_cols = {"value": col("value"), "quality": col("quality")}
    negated_ingest_date = date_from_unix_date(-unix_date("ingest_date"))
    return (
        days.gathered(deliveries, STATION_KEYS)
        .filter(has_key())
        .groupBy("station_id", days.DAY_COLUMN, "date_time")
        .agg(
            preferred_row_struct(ingest_date=negated_ingest_date, **value_cols).alias(
                "first"
            ),
            preferred_row_struct(ingest_date=col("ingest_date"), **value_cols).alias(
                "last"
            ),
            (F.min("ingest_date") < F.max("ingest_date")).alias("resent"),
        )
        .withColumns(
            {name: col(name).dropFields("ingest_date") for name in ("first", "last")}
        )
        .drop(days.DAY_COLUMN)
    )


def quality_transitions(deliveries: DataFrame) -> DataFrame:
    """Compare the first and last delivery of each resent reading, grouped by quality flag pair."""
    resent = get_first_and_last_delivery(deliveries).filter("resent")
    old = col("first.value")
    new = col("last.value")
    return resent.groupBy(
        col("first.quality").alias("first_quality"),
        col("last.quality").alias("last_quality"),
    ).agg(
        count("*").alias("reading_count"),
        count_if(old != new).alias("corrected_count"),
        count_if(old.isNotNull() & new.isNull()).alias("withdrawn_count"),
        count_if(old.isNull() & new.isNotNull()).alias("supplied_count"),
        mean(when(old != new, F.abs(new - old))).alias("mean_abs_correction"),
    )


def publication_lag(deliveries: DataFrame) -> DataFrame:
    """Return the distribution of days from reading date to first ingest date, per ``kind``."""
    lag_counts = (
        deliveries.filter(has_key())
        .groupBy(*KIND_STATION_KEYS, "date_time")
        .agg(date_diff(F.min("ingest_date"), utc_date("date_time")).alias("lag_days"))
        .groupBy("kind", "lag_days")
        .agg(count("*").alias("reading_count"))
    )
    kind_window = Window.partitionBy("kind")
    cumulative_count = F.sum("reading_count").over(
        days.cumulative_window(kind_window.orderBy("lag_days"))
    )
    return lag_counts.withColumn(
        "cumulative_share", cumulative_count / F.sum("reading_count").over(kind_window)
    )


def lookback_coverage(
    deliveries: DataFrame, lookback_days: Sequence[int] = CANDIDATE_LOOKBACK_DAYS
) -> DataFrame:
    """Count the new or revised readings each candidate lookback would have missed, per ``kind``.

    Each load fetches from that many days before the watermark: the latest reading date, of any
    kind, in earlier loads. The first load has no watermark and misses nothing.
    """
    by_reading_date = (
        classify_deliveries(deliveries, KIND_STATION_KEYS)
        .filter(col("change") != "unchanged")
        .groupBy("kind", "ingest_date", utc_date("date_time").alias("date"))
        .agg(count("*").alias("changes"))
    )
    watermarks = (
        deliveries.filter(has_key())
        .groupBy("ingest_date")
        .agg(utc_date(F.max("date_time")).alias("latest"))
        .select(
            "ingest_date",
            F.max("latest").over(days.before(_ingest_date_window())).alias("watermark"),
        )
    )
    is_missed = date_diff("watermark", "date") > col("lookback_days")
    return (
        by_reading_date.join(watermarks, "ingest_date")
        .withColumn("lookback_days", explode(lit(list(lookback_days))))
        .groupBy("kind", "lookback_days")
        .agg(
            F.sum("changes").alias("change_count"),
            F.sum(when(is_missed, col("changes")).otherwise(0)).alias("missed_count"),
        )
    )


def find_restatements(deliveries: DataFrame, load_date: date) -> DataFrame:
    """Return previously published station-days whose values the load on ``load_date`` changed."""
    ingest_date = col("ingest_date")
    is_published = ingest_date < load_date
    published_cols = {
        name: when(is_published, col(name)) for name in ("ingest_date", "value")
    }
    versions = (
        deliveries.filter(has_key() & (ingest_date <= load_date))
        .groupBy("station_id", "date_time")
        .agg(
            preferred_row_struct(**published_cols).alias("old"),
            preferred_row_struct(ingest_date=ingest_date, value=col("value")).alias(
                "new"
            ),
        )
    )
    old, new = col("old.value"), col("new.value")
    return (
        versions.groupBy("station_id", utc_date("date_time").alias("date"))
        .agg(
            count("old.ingest_date").alias("published_count"),
            count_if(~old.eqNullSafe(new)).alias("changed_count"),
            mean(old).alias("old_mean"),
            mean(new).alias("new_mean"),
            F.max(old).alias("old_max"),
            F.max(new).alias("new_max"),
        )
        .filter((col("published_count") > 0) & (col("changed_count") > 0))
        .drop("published_count")
    )


def get_latest_ingest_date(deliveries: DataFrame) -> date | None:
    """Return the latest ``ingest_date``, or ``None`` if there are no rows."""
    return deliveries.select(F.max("ingest_date")).first()[0]


def _revision_window(series_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_keys, days.SALT_COLUMN, "date_time").orderBy(
        "ingest_date"
    )


def _ingest_date_window() -> WindowSpec:
    return Window.orderBy("ingest_date")
