"""Shared similarity-join steps: deduplicate rows, compare in tiles and assign duplicate classes.

Exact duplicates are collapsed into one item, so they add no comparisons. Items to be compared are
hash-partitioned into blocks, and each pair of blocks forms a tile of bounded size. Each tile emits
per-item link counts and a spanning forest, so matching pairs are never materialised as rows.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gaugeflow import scratch
from gaugeflow.llm.batches import map_groups
from gaugeflow.llm.components import NODES_PER_SALT, connected_components, union_edges
from gaugeflow.operators.skew import HotKeys

TILE_KEYS = ("low_block", "high_block")

# Takes the two blocks of a tile and returns a boolean matrix of which row pairs are linked.
CompareFn = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def content_digest(*columns: Column) -> Column:
    """Return a 128-bit hash of ``columns`` for identifying exact duplicates."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def distinct_items(members: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate ``members`` to one item per non-null ``digest``.

    Each item has a ``node`` id, a ``copies`` count, the minimum ``identity`` and ``content_cols``.
    Node ids are non-deterministic, so the result must be materialised before use.
    """
    valid_members = members.filter(col("digest").isNotNull())
    items = valid_members.groupBy("digest").agg(
        F.min("identity").alias("identity"),
        count("*").alias("copies"),
        *(first(column).alias(column) for column in content_cols),
    )
    return items.withColumn("node", monotonically_increasing_id())


def replicate_to_tiles(items: DataFrame, num_blocks: Column) -> DataFrame:
    """Hash a group's items into ``num_blocks`` blocks and replicate each to its block's tiles."""
    partitioned = items.withColumn("block", pmod(xxhash64("node"), num_blocks))
    replicated = partitioned.withColumn(
        "partner", explode(sequence(lit(0), num_blocks - 1))
    )
    tile_coords = (least("block", "partner"), greatest("block", "partner"))
    return replicated.withColumns(dict(zip(TILE_KEYS, tile_coords, strict=True))).drop(
        "partner"
    )


def link_in_tiles(
    items: DataFrame, group_keys: Sequence[str], num_blocks: Column, compare: CompareFn
) -> DataFrame:
    """Compare each pair of items in a group once and return ``node``, ``parent`` and ``links``.

    An item gets one row per tile in which it has links. ``links`` counts every exact duplicate of
    the items it matches.
    """

    def compute_links(tiles: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        block_masks = [
            tiles["block"].to_numpy() == tiles[key].to_numpy() for key in TILE_KEYS
        ]
        link_counts = np.zeros_like(nodes)
        parents = nodes.copy()
        for start, end in pairwise(offsets):
            low_indices, high_indices = (
                start + np.flatnonzero(mask[start:end]) for mask in block_masks
            )
            if len(low_indices) == 0 or len(high_indices) == 0:
                continue
            low_block = tiles.take(low_indices)
            if low_indices[0] == high_indices[0]:
                is_match = np.triu(compare(low_block, low_block), 1)
            else:
                is_match = compare(low_block, tiles.take(high_indices))
            left, right = np.nonzero(is_match)
            left = low_indices[left]
            right = high_indices[right]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_edges(np.arange(end - start), left - start, right - start)
            parents[start:end] = nodes[start + roots]
        return pa.record_batch(
            {"node": nodes, "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)

    tiles = replicate_to_tiles(items, num_blocks)
    return map_groups(
        tiles,
        [*group_keys, *TILE_KEYS],
        compute_links,
        "node long, parent long, links long",
    )


def with_component_aggregate(
    nodes: DataFrame, agg_expr: Column, stage: scratch.Stage
) -> DataFrame:
    """Join a per-``component`` aggregate onto materialised ``nodes``, salting large components."""
    aggregates = stage(
        nodes.groupBy("component").agg(agg_expr, count("*").alias("nodes"))
    )
    hot_keys = HotKeys(aggregates, ["component"], NODES_PER_SALT, counted="nodes")
    return hot_keys.join(nodes, aggregates.drop("nodes"), spread_by=["node"])


def assign_duplicate_classes(
    members: DataFrame, items: DataFrame, tile_links: DataFrame, stage: scratch.Stage
) -> DataFrame:
    """Return ``identity``, ``n_links`` and ``leader`` for each row of ``members``.

    ``leader`` is the minimum identity in the row's duplicate class. ``tile_links`` is the output of
    ``link_in_tiles``. Exact duplicates are linked to each other, and rows with a null digest have
    no links. The result is materialised, so it outlives the intermediate data in ``stage``.
    """
    tile_links = stage(tile_links)
    linked_items = stage(
        tile_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(tile_links, stage).hint("merge"), "node", "left")
        .join(
            items.select("node", "digest", "identity", "copies").hint("merge"),
            "node",
            "right",
        )
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
    )
    classes = with_component_aggregate(
        linked_items, F.min("identity").alias("leader"), stage
    )
    non_null_digest = coalesce("digest", content_digest(col("identity")))
    assignments = HotKeys(linked_items, ["digest"], counted="copies").join(
        members.select("identity", non_null_digest.alias("digest")),
        classes.select("digest", "leader", "n_links"),
        "left",
        spread_by=["identity"],
    )
    return scratch.snapshot(
        assignments.select(
            "identity",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("leader", "identity").alias("leader"),
        )
    )
