"""Graph operations on the river network defined by the station register's ``downstream_id`` links.

Every gauge has at most one outgoing link, so paths can be traversed by pointer doubling: each
iteration covers twice the distance of the previous one, and a chain of a million gauges takes
twenty iterations. The register may contain cycles; both traversals still terminate.

Every iteration is materialised to truncate lineage. Paths converge at confluences, which makes
them hot keys, so joins on them are salted.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    least,
    lit,
    struct,
    when,
)

from gaugeflow import scratch
from gaugeflow.operators.skew import split_hot_keys_join


def get_declared_links(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``downstream_id`` pairs, excluding nulls and self-links."""
    links = stations.select("station_id", "downstream_id")
    return links.filter(col("station_id") != col("downstream_id"))


def get_registered_links(stations: DataFrame) -> DataFrame:
    """Return the declared links whose downstream station exists in the register."""
    registered_ids = stations.select(col("station_id").alias("downstream_id"))
    return split_hot_keys_join(
        get_declared_links(stations),
        registered_ids,
        ["downstream_id"],
        "left_semi",
        spread_by=["station_id"],
    )


def get_neighbour_pairs(stations: DataFrame) -> DataFrame:
    """Return the declared links in both directions as ``station_id``, ``neighbour_id`` pairs."""
    links = get_declared_links(stations)
    reversed_links = links.select("downstream_id", "station_id")
    return links.union(reversed_links).toDF("station_id", "neighbour_id").distinct()


def contract_network(stations: DataFrame, members: DataFrame) -> DataFrame:
    """Contract the network to ``members``, linking each to its nearest downstream member."""
    member_flags = members.select("station_id", lit(True).alias("is_member"))
    flagged = stations.select("station_id", "downstream_id").join(
        member_flags, "station_id", "left"
    )
    non_member_link = when(isnull("is_member"), col("downstream_id"))
    terminals = _find_terminal_stations(
        flagged.withColumn("downstream_id", non_member_link)
    )
    next_members = terminals.select(
        col("station_id").alias("downstream_id"), "terminus"
    )
    joined = split_hot_keys_join(
        flagged.filter("is_member").fillna("", ["downstream_id"]),
        next_members.filter(col("downstream_id") != ""),
        ["downstream_id"],
        "left",
        spread_by=["station_id"],
    )
    return scratch.snapshot(
        joined.select("station_id", col("terminus").alias("downstream_id"))
    )


def find_upstream_stations(
    stations: DataFrame, max_hops: float = math.inf
) -> DataFrame:
    """Return every ``upstream_id`` that drains to each ``station_id``, with the minimum ``hops``.

    Each iteration extends the longest known paths with all known paths. This generates every new
    path exactly once, so the work is proportional to the output size.
    """
    with scratch.workspace() as stage:
        return scratch.snapshot(_transitive_closure(stations, max_hops, stage))


def assign_river_basins(stations: DataFrame) -> DataFrame:
    """Return each station's basin (minimum station ID and size), outlet and hops to the outlet.

    A basin that drains into a cycle has a null outlet, which exposes the fault in the register.
    """
    terminals = _find_terminal_stations(stations)
    basins = terminals.groupBy("terminus").agg(
        F.min("station_id").alias("basin_id"), count("*").alias("basin_size")
    )
    has_outlet = col("drains")
    return split_hot_keys_join(
        terminals, basins, ["terminus"], spread_by=["station_id"]
    ).select(
        "station_id",
        "basin_id",
        "basin_size",
        when(has_outlet, col("terminus")).alias("outlet_id"),
        when(has_outlet, col("hops")).cast("int").alias("hops_to_outlet"),
    )


def find_register_faults(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Validate the register's river network, returning one row per ``station_id`` and ``fault``.

    The faults are self_link, unlisted_downstream, no_outlet (the station drains into a cycle),
    catchment_shrinks (the downstream gauge has a smaller catchment) and unlisted_with_readings.
    """
    links = stations.filter(col("station_id") != col("downstream_id"))
    downstream_catchments = stations.select(
        col("station_id").alias("downstream_id"), struct("catchment_km2").alias("below")
    )
    joined = split_hot_keys_join(
        links,
        downstream_catchments,
        ["downstream_id"],
        "left",
        spread_by=["station_id"],
    )
    reporting_ids = readings.select("station_id").dropna().distinct()
    stations_by_fault = {
        "self_link": stations.filter(col("station_id") == col("downstream_id")),
        "unlisted_downstream": joined.filter(isnull("below")),
        "no_outlet": _find_terminal_stations(stations).filter(~col("drains")),
        "catchment_shrinks": joined.filter(
            col("below.catchment_km2") < col("catchment_km2")
        ),
        "unlisted_with_readings": reporting_ids.join(
            stations, "station_id", "left_anti"
        ),
    }
    fault_dfs = (
        df.select("station_id", lit(fault).alias("fault"))
        for fault, df in stations_by_fault.items()
    )
    return reduce(DataFrame.union, fault_dfs)


def _transitive_closure(
    stations: DataFrame, max_hops: float, stage: scratch.Stage
) -> DataFrame:
    paths = stage(
        get_registered_links(stations).select(
            col("downstream_id").alias("station_id"),
            col("station_id").alias("upstream_id"),
            lit(1).alias("hops"),
        )
    )
    depth = 1
    while (
        depth < max_hops
        and not (frontier := paths.filter(col("hops") == depth)).isEmpty()
    ):
        prefixes = frontier.select("upstream_id", col("station_id").alias("via"))
        suffixes = paths.withColumnRenamed("upstream_id", "via")
        joined = split_hot_keys_join(
            prefixes, suffixes, ["via"], spread_by=["upstream_id"]
        )
        extended = joined.withColumn("hops", col("hops") + depth).drop("via")
        # Only cycles can produce a path that returns to its start or duplicates a shorter one.
        paths = stage(
            paths.unionByName(extended)
            .filter(
                (col("station_id") != col("upstream_id")) & (col("hops") <= max_hops)
            )
            .groupBy("station_id", "upstream_id")
            .agg(F.min("hops").alias("hops"))
        )
        depth *= 2
    return paths


def _find_terminal_stations(stations: DataFrame) -> DataFrame:
    """Find each station's ``terminus``: its outlet if it ``drains``, else its cycle's minimum ID.

    Each downstream path tracks its current endpoint (``arrived``), its length (``hops``) and the
    minimum station ID visited (``smallest``). An outlet is a zero-length link to itself. Traversal
    converges when an iteration neither merges any paths nor finds a smaller ID: every path has then
    reached an outlet or covered a whole cycle.
    """
    with scratch.workspace() as stage:
        return scratch.snapshot(_traverse_downstream(stations, stage))


def _traverse_downstream(stations: DataFrame, stage: scratch.Stage) -> DataFrame:
    is_outlet = isnull("downstream_id")
    paths = stage(
        stations.select("station_id")
        .join(get_registered_links(stations), "station_id", "left")
        .select(
            "station_id",
            coalesce("downstream_id", "station_id").alias("arrived"),
            (~is_outlet).cast("bigint").alias("hops"),
            col("station_id").alias("smallest"),
        )
    )
    previous_endpoint_count = None
    while True:
        suffixes = paths.select(
            col("station_id").alias("arrived"),
            struct("arrived", "hops", "smallest").alias("onward"),
        )
        paths = stage(
            split_hot_keys_join(
                paths, suffixes, ["arrived"], spread_by=["station_id"]
            ).select(
                "station_id",
                "onward.arrived",
                (col("hops") + col("onward.hops")).alias("hops"),
                least("smallest", "onward.smallest").alias("smallest"),
                (col("onward.smallest") < col("smallest")).alias("improved"),
                col("onward.smallest").alias("terminus"),
                (col("onward.hops") == 0).alias("drains"),
            )
        )
        endpoint_count, improved = paths.select(
            count_distinct("arrived"), bool_or("improved")
        ).first()
        if endpoint_count == previous_endpoint_count and not improved:
            return paths.select("station_id", "terminus", "drains", "hops")
        previous_endpoint_count = endpoint_count
