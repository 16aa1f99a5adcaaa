"""Compare each gauge with its upstream and downstream neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from gaugeflow import scratch
from gaugeflow.defaults import (
    CADENCE_SECONDS,
    STATION_KEYS,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
)
from gaugeflow.functions.instants import (
    add_seconds,
    epoch_day,
    slot_number,
    slot_offset,
)
from gaugeflow.functions.statistics import correlation, has_variation
from gaugeflow.operators import days, network
from gaugeflow.operators.days import DAY_COLUMN
from gaugeflow.operators.flatlines import flatline_episodes
from gaugeflow.operators.readings import filter_measured
from gaugeflow.operators.sieve import bloom_filter_by_keys
from gaugeflow.operators.skew import (
    HotKeys,
    repartition_for_fan_out,
    lookup_join,
    split_hot_keys_join,
)

_EPISODE_KEYS = ["station_id", "start_time", "end_time"]
_HOURS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_HOUR

# Readings are joined as arrays that each cover one span. Every array overlaps the next and produces
# partial aggregates for every lag, so the overhead dominates if spans are too short.
_SPAN_SECONDS = 7 * SECONDS_PER_DAY
_SLOTS_PER_SPAN = _SPAN_SECONDS // CADENCE_SECONDS

# Neighbours compared per task when salting a gauge that has many tributaries.
NEIGHBOURS_PER_SALT = 8


def check_flatlines(
    readings: DataFrame, stations: DataFrame, calm_range: float = 0.02
) -> DataFrame:
    """Classify each flatline episode with a ``verdict``: stuck, calm or unknown.

    A sensor is stuck if an adjacent gauge varied by more than ``calm_range`` during the episode.
    Only neighbours with at least two readings in the episode are considered.
    """
    values = scratch.snapshot(
        filter_measured(readings).select("station_id", "date_time", "value")
    )
    by_day = days.gathered(values, STATION_KEYS)
    episodes = scratch.snapshot(flatline_episodes(by_day).select(*_EPISODE_KEYS))
    reporting_ids = values.select(col("station_id").alias("neighbour_id")).distinct()
    neighbour_pairs = split_hot_keys_join(
        network.get_neighbour_pairs(stations),
        reporting_ids,
        ["neighbour_id"],
        "semi",
        spread_by=STATION_KEYS,
    )
    episode_neighbours = lookup_join(
        neighbour_pairs, episodes, STATION_KEYS, spread_by=["neighbour_id"]
    )
    neighbour_stats = (
        _compute_neighbour_ranges(scratch.snapshot(episode_neighbours), values)
        .filter(col("readings") >= 2)
        .groupBy(*_EPISODE_KEYS)
        .agg(count("*").alias("neighbour_count"), F.max("range").alias("largest_range"))
    )
    verdict = (
        when(isnull("largest_range"), "unknown")
        .when(col("largest_range") > calm_range, "stuck")
        .otherwise("calm")
    )
    return (
        episodes.join(neighbour_stats, _EPISODE_KEYS, "left")
        .fillna(0, ["neighbour_count"])
        .withColumn("verdict", verdict)
    )


def travel_times(
    readings: DataFrame,
    stations: DataFrame,
    max_lag_seconds: int = 6 * SECONDS_PER_HOUR,
    min_pairs: int = 96,
) -> DataFrame:
    """Return the lag with the highest correlation between each gauge and the next one downstream.

    Candidate lags are multiples of the reporting interval up to ``max_lag_seconds``. Each requires
    at least ``min_pairs`` pairs of readings exactly that far apart.
    """
    candidates = (
        _build_lagged_pairs(readings, stations, max_lag_seconds)
        .groupBy("station_id", "downstream_id", "lag")
        .agg(
            correlation("value", "follower").alias("correlation"),
            count("*").alias("pair_count"),
            (has_variation("value") & has_variation("follower")).alias("both_vary"),
        )
        .filter(col("both_vary") & (col("pair_count") >= min_pairs))
        .withColumn("lag_minutes", col("lag") * (CADENCE_SECONDS // 60))
    )
    # Compare correlations to nine decimal places and break ties by the shorter lag.
    ranking = struct(
        -F.round("correlation", 9), "lag_minutes", "correlation", "pair_count"
    )
    return (
        candidates.groupBy("station_id", "downstream_id")
        .agg(F.min(ranking).alias("best"))
        .select(
            "station_id",
            "downstream_id",
            "best.lag_minutes",
            "best.correlation",
            "best.pair_count",
        )
    )


def _compute_neighbour_ranges(
    episode_neighbours: DataFrame, values: DataFrame
) -> DataFrame:
    """Compute the count and range of each neighbour's values during each episode.

    Interior hours use hourly aggregates, so individual readings are joined only for an episode's
    first and last hour. Days that overlap no episode are filtered out at the scan.
    """
    neighbour_pairs = episode_neighbours.select("neighbour_id", "station_id").distinct()
    hot_neighbours = HotKeys(neighbour_pairs, ["neighbour_id"], NEIGHBOURS_PER_SALT)
    episode_days = sequence(epoch_day("start_time"), epoch_day("end_time"))
    neighbour_values = bloom_filter_by_keys(
        days.with_day(values).withColumnRenamed("station_id", "neighbour_id"),
        episode_neighbours.withColumn(DAY_COLUMN, explode(episode_days)),
        ["neighbour_id", DAY_COLUMN],
    )
    episode_neighbours = repartition_for_fan_out(
        episode_neighbours, "neighbour_id", *_EPISODE_KEYS
    )
    reading_stats = neighbour_values.select(
        "neighbour_id",
        slot_number("date_time", SECONDS_PER_HOUR).alias("hour"),
        "date_time",
        lit(1).alias("readings"),
        col("value").alias("low"),
        col("value").alias("high"),
    )
    agg_exprs = [
        F.sum("readings").alias("readings"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    first_hour, last_hour = (
        slot_number(name, SECONDS_PER_HOUR) for name in ("start_time", "end_time")
    )
    day_start_hour = col(DAY_COLUMN) * _HOURS_PER_DAY

    boundary_hours = episode_neighbours.withColumn(
        "hour", explode(array_distinct(array(first_hour, last_hour)))
    )
    # Salt only the hot hours, since a key's individual readings are replicated to every bucket.
    hot_hours = HotKeys(boundary_hours, ["neighbour_id", "hour"], NEIGHBOURS_PER_SALT)
    boundary_stats = (
        hot_hours.join(boundary_hours, reading_stats, spread_by=STATION_KEYS)
        .filter(col("date_time").between(col("start_time"), col("end_time")))
        .drop("date_time")
    )
    interior_hours = (
        episode_neighbours.withColumn(DAY_COLUMN, explode(episode_days))
        .withColumn(
            "hour",
            explode(sequence(day_start_hour, day_start_hour + _HOURS_PER_DAY - 1)),
        )
        .filter((col("hour") > first_hour) & (col("hour") < last_hour))
        .drop(DAY_COLUMN)
    )
    hourly_stats = reading_stats.groupBy("neighbour_id", "hour").agg(*agg_exprs)
    interior_stats = hot_neighbours.join(
        interior_hours, hourly_stats, spread_by=STATION_KEYS, also_on=["hour"]
    )
    return (
        boundary_stats.unionByName(interior_stats)
        .groupBy(*_EPISODE_KEYS, "neighbour_id")
        .agg(*agg_exprs)
        .withColumn("range", F.round(col("high") - col("low"), 3))
    )


def _build_lagged_pairs(
    readings: DataFrame, stations: DataFrame, max_lag_seconds: int
) -> DataFrame:
    """Pair each ``value`` with the downstream value (``follower``) exactly ``lag`` intervals later.

    Readings are joined once as weekly arrays and the lags are exploded afterwards, so the shuffle
    size is not multiplied by the number of lags.
    """
    span_keys = ["span", "phase"]
    packed = scratch.snapshot(_pack_spans(filter_measured(readings), max_lag_seconds))
    links = network.get_declared_links(stations)
    upstream = lookup_join(packed, links, STATION_KEYS, spread_by=span_keys)
    # A hot key's readings are replicated to every salt bucket, so size the buckets per phase.
    link_phases = upstream.select("downstream_id", "phase", "station_id").distinct()
    hot_keys = HotKeys(link_phases, ["downstream_id", "phase"], NEIGHBOURS_PER_SALT)
    downstream = packed.select(
        col("station_id").alias("downstream_id"),
        *span_keys,
        _to_slot_array(col("points")).alias("followers"),
    )
    num_lags = max_lag_seconds // CADENCE_SECONDS + 1
    return (
        hot_keys.join(upstream, downstream, spread_by=STATION_KEYS, also_on=["span"])
        .select("station_id", "downstream_id", "followers", inline("points"))
        .filter(col("slot") < _SLOTS_PER_SPAN)
        .select(
            "station_id",
            "downstream_id",
            "value",
            posexplode(F.slice("followers", col("slot") + 1, num_lags)).alias(
                "lag", "follower"
            ),
        )
        .filter(col("follower").isNotNull())
    )


def _pack_spans(readings: DataFrame, lookahead_seconds: int) -> DataFrame:
    """Collect readings into a sorted ``points`` array per station, ``span`` and ``phase``.

    The phase is a reading's offset from the reporting grid. Only readings with the same phase can
    be whole intervals apart, so a row has at most one point per slot of its span and lookahead.
    """
    first_span = slot_number(
        add_seconds("date_time", -lookahead_seconds), _SPAN_SECONDS
    )
    spans = explode(sequence(first_span, slot_number("date_time", _SPAN_SECONDS)))
    slot = slot_number("date_time", CADENCE_SECONDS) - col("span") * _SLOTS_PER_SPAN
    point = struct(slot.cast("int").alias("slot"), "value")
    return (
        repartition_for_fan_out(
            readings.withColumn("span", spans), "station_id", "span"
        )
        .groupBy(
            "station_id",
            "span",
            slot_offset("date_time", CADENCE_SECONDS).alias("phase"),
        )
        .agg(sort_array(collect_list(point)).alias("points"))
    )


def _to_slot_array(points: Column) -> Column:
    """Convert sparse points to a dense array of values indexed by slot, with nulls in the gaps."""

    def pad_with_nulls(point: Column, index: Column) -> Column:
        previous_slot = coalesce(get(points, index - 1)["slot"], lit(-1))
        padding = array_repeat(
            lit(None).cast("double"), point["slot"] - previous_slot - 1
        )
        return array_append(padding, point["value"])

    return flatten(transform(points, pad_with_nulls))
