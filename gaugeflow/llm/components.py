"""Distributed connected components for graphs of any size.

This alternates the two star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which never increase the edge count. The small-star step is extended to a union-find
over each batch of edges, so shallow graphs, such as near-duplicate graphs, converge in a few passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from gaugeflow.llm.batches import map_batches
from gaugeflow.operators.skew import split_hot_keys_join
from gaugeflow.scratch import Stage

# Few rows have any edges, so even a component of this size causes skew and is salted.
NODES_PER_SALT = 100


def connected_components(edges: DataFrame, materialize: Stage) -> DataFrame:
    """Assign each ``node`` its ``component``, given edges between ``node`` and ``parent``.

    A component's id is its smallest node, which has no row of its own in the result.
    """
    while True:
        by_node = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(
            map_batches(by_node, _contract_edges, "node long, parent long")
        )
        if _is_forest_of_stars(edges):
            return edges.withColumnRenamed("parent", "component")
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = split_hot_keys_join(
            edges,
            grandparents,
            ["parent"],
            "left",
            spread_by=["node"],
            rows_per_share=NODES_PER_SALT,
        )
        edges = edges.withColumn("parent", coalesce("grandparent", "parent"))


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest that maps each index to the smallest in its component."""
    roots = roots.copy()
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node at the smallest node it is connected to within its batch.

    The last node's edges may continue in the next batch, so its contracted edge is carried over.
    """
    pending = []
    for batch in batches:
        edges = pa.concat_batches([*pending, batch])
        nodes, endpoints = np.unique(
            np.append(edges["node"], edges["parent"]), return_inverse=True
        )
        parents = nodes[union_edges(np.arange(len(nodes)), *np.split(endpoints, 2))]
        star_edges = pa.record_batch([nodes, parents], schema=batch.schema)
        has_parent = parents != nodes
        is_last = nodes == batch["node"][-1].as_py()
        pending = [star_edges.filter(has_parent & is_last)]
        yield star_edges.filter(has_parent & ~is_last)
    yield from pending


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return node_stats.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
