"""Generate candidates for a set similarity join using the chosen-path method.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is
represented by its MinHash tokens. A bucket is split by sampling token positions, and sets that
share the sampled token go to the same child bucket. Enough positions are sampled that a pair at the
threshold shares one child in expectation, while dissimilar pairs are pruned. Small buckets are
brute-forced. The search is repeated to reach the target recall, with all runs in the same jobs.

Spark splits buckets until they fit in a task, which continues splitting locally. A bucket that is
still oversized at the last level, such as a large near-duplicate cluster, is partitioned into tiles
that cover all its pairs.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from gaugeflow.llm.batches import flatten_to_bytes, map_groups, positions_in_runs
from gaugeflow.llm.components import union_edges
from gaugeflow.llm.links import TILE_KEYS, replicate_to_tiles
from gaugeflow.llm.shingles import mix64
from gaugeflow.operators.skew import HotKeys
from gaugeflow.scratch import Stage

SIGNATURE_LENGTH = 128

# Depth planning assumes each split shrinks a bucket of dissimilar sets by at least this factor.
_SHRINK_FACTOR = 4
_SAMPLING_BUCKETS = 2**20


@dataclass(frozen=True)
class ChosenPathSearch:
    """A search that finds a pair of similarity ``threshold`` with probability ``recall``."""

    threshold: float = 0.8
    recall: float = 0.999
    task_sets: int = 2048
    brute_force_sets: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    def candidate_edges(self, sets: DataFrame, materialize: Stage) -> DataFrame:
        """Return edges from ``node`` to ``parent`` that connect all candidate matches.

        ``sets`` has ``node``, ``signature`` (4 bytes per token) and ``sketch`` (1 byte per token).
        """
        spark_levels = _num_levels(sets.count(), self.task_sets)
        depth = spark_levels + _num_levels(self.task_sets, self.brute_force_sets)
        root_paths = explode(sequence(lit(1), lit(self.runs(depth))))
        pending = sets.select("node", "signature", root_paths.alias("path"))

        leaf_buckets = []
        is_oversized = col("count") > self.task_sets
        for level in range(1, spark_levels + 1):
            children = materialize(self._split(pending))
            sizes = materialize(
                children.groupBy("path").count().filter(col("count") > 1)
            )
            hot_keys = HotKeys(sizes, ["path"], self.task_sets, counted="count")
            members = hot_keys.join(children, sizes, spread_by=["node"])
            members = members.withColumn("levels_left", lit(depth - level))
            if level == spark_levels or not hot_keys:
                leaf_buckets.append(members)
                break
            members = materialize(members)
            leaf_buckets.append(members.filter(~is_oversized))
            pending = members.filter(is_oversized).join(sets.hint("merge"), "node")

        sketches = sets.select("node", "sketch").hint("merge")
        buckets = reduce(DataFrame.unionByName, leaf_buckets).join(sketches, "node")
        num_blocks = when(is_oversized, ceil(2 * col("count") / self.task_sets))
        tiles = replicate_to_tiles(buckets, num_blocks.otherwise(1)).select(
            xxhash64("path", *TILE_KEYS).alias("path"), "node", "sketch", "levels_left"
        )
        return map_groups(
            tiles, ["path"], self._search_buckets, "node long, parent long"
        )

    def runs(self, depth: int) -> int:
        """Return the runs needed to reach ``recall`` at the threshold after ``depth`` splits."""
        agreement = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        extra_prob, base_samples = math.modf(1 / self.threshold)
        survival_prob = (
            np.arange(SIGNATURE_LENGTH + 1) >= self._least_agreement()
        ).astype(float)
        for _ in range(depth):
            miss_prob = 1 - agreement * survival_prob
            survival_prob = 1 - miss_prob**base_samples * (
                1 - extra_prob + extra_prob * miss_prob
            )
        num_runs = 1
        agreement_pmf = self._agreement_chances()
        while agreement_pmf @ (1 - survival_prob) ** num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        matches = np.arange(SIGNATURE_LENGTH + 1)
        coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, count)) for count in matches]
        )
        return (
            coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** (SIGNATURE_LENGTH - matches)
        )

    def _least_agreement(self) -> int:
        """Return a candidate's minimum matching tokens, using 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 100
            )
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Sample 1 / threshold positions per ``path`` and hash their tokens into child paths."""
        uniform_draw = (
            pmod(xxhash64("path"), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
        )
        samples = explode(sequence(lit(1), floor(uniform_draw + 1 / self.threshold)))
        position = pmod(xxhash64("path", "sample"), lit(SIGNATURE_LENGTH)).cast("int")
        token = substring("signature", position * 4 + 1, 4)
        child_path = xxhash64("path", "sample", token).alias("path")
        return members.withColumn("sample", samples).select("node", child_path)

    def _search_buckets(self, batch: pa.RecordBatch, _: np.ndarray) -> pa.RecordBatch:
        """Continue splitting within a task, vectorized across all buckets in the batch."""
        nodes, first_idx, members = np.unique(
            batch["node"], return_index=True, return_inverse=True
        )
        sketches = flatten_to_bytes(batch["sketch"])[0].reshape(-1, SIGNATURE_LENGTH)[
            first_idx
        ]
        paths = batch["path"].to_numpy().view(np.uint64)
        levels_left = batch["levels_left"].to_numpy()
        roots = np.arange(len(nodes))
        while len(members):
            _, buckets, sizes = np.unique(
                paths, return_inverse=True, return_counts=True
            )
            is_leaf = (sizes[buckets] <= self.brute_force_sets) | (levels_left == 0)
            roots = self._brute_force(
                members[is_leaf], buckets[is_leaf], sketches, roots
            )

            uniform_draws = mix64(paths) % _SAMPLING_BUCKETS / _SAMPLING_BUCKETS
            samples = np.where(is_leaf, 0, uniform_draws + 1 / self.threshold).astype(
                int
            )
            members = np.repeat(members, samples)
            levels_left = np.repeat(levels_left, samples) - 1
            hashes = mix64(
                np.repeat(paths, samples) + positions_in_runs(samples).view("u8") + 1
            )
            paths = mix64(hashes + sketches[members, hashes % SIGNATURE_LENGTH])
        parents = nodes[roots]
        return pa.record_batch({"node": nodes, "parent": parents}).filter(
            parents != nodes
        )

    def _brute_force(
        self,
        members: np.ndarray,
        buckets: np.ndarray,
        sketches: np.ndarray,
        roots: np.ndarray,
    ) -> np.ndarray:
        """Compare all pairs in each bucket by increasing offset, skipping connected pairs."""
        order = np.argsort(buckets)
        members = members[order]
        _, starts, sizes = np.unique(
            buckets[order], return_index=True, return_counts=True
        )
        ends = np.repeat(starts + sizes, sizes)
        min_matches = self._least_agreement()
        rows, offset = np.arange(len(members)), 1
        while len(rows := rows[rows + offset < ends[rows]]):
            left = members[rows]
            right = members[rows + offset]
            disconnected = roots[left] != roots[right]
            left = left[disconnected]
            right = right[disconnected]
            similar = (sketches[left] == sketches[right]).sum(
                axis=1, dtype=np.uint8
            ) >= min_matches
            if similar.any():
                roots = union_edges(roots, left[similar], right[similar])
                unmerged = roots[members] != np.repeat(roots[members[starts]], sizes)
                rows = rows[
                    np.repeat(np.logical_or.reduceat(unmerged, starts), sizes)[rows]
                ]
            offset += 1
        return roots


def _num_levels(num_sets: int, target_size: int) -> int:
    return math.ceil(
        math.log(max(num_sets / target_size, _SHRINK_FACTOR), _SHRINK_FACTOR)
    )
