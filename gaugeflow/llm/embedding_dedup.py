"""Near-duplicate detection for embeddings using randomly rotated binary codes.

Quantisation follows Gao and Long, "RaBitQ" (2024). Each unit vector is randomly rotated, and its
sign bits are stored with one correction factor. Together they give an unbiased estimate of its
inner product with any other vector, and an error bound. The exact cosine similarity is computed
only for pairs whose upper bound reaches the threshold.

To avoid quadratic cost on large labels, random-hyperplane locality-sensitive hashing (LSH) first
assigns vectors to buckets of about one block each, using enough bands to meet the target recall.
Each pair is verified only in the first band where it collides. Oversized buckets are split into
tiles that cover all their pairs.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    log1p,
    log2,
    posexplode,
    size,
    struct,
    when,
)

from gaugeflow import scratch
from gaugeflow.llm import links
from gaugeflow.llm.batches import flatten_to_bytes, map_batches
from gaugeflow.operators.skew import lookup_join

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_PAIR_BATCH_SIZE = 4096


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    deviations: float = 6.0,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if they have the same ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. There are no false positives. A pair exactly at
    the threshold shares a bucket with probability ``recall``, and is then missed only if its
    estimate is ``deviations`` standard errors too low. ``component_id`` is the smallest id in the
    connected component, and the row with that id is marked ``kept``.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other and get the same result. Null ids sort first. Empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    label, vector = col("label"), col("embedding")
    is_valid = label.isNotNull() & _is_finite_nonzero(vector)
    members = embeddings.select(
        struct("vec_id").alias("identity"),
        when(is_valid, links.content_digest(label, vector)).alias("digest"),
        label,
        size(vector).alias("dimensions"),
        vector,
    )
    with scratch.workspace() as stage:
        items = stage(links.distinct_items(members, *_VECTOR_SPACE_KEYS, "embedding"))
        lsh_params = _compute_lsh_params(items, threshold, recall, block_vectors)
        lsh_items = lookup_join(
            items.drop("digest", "identity"),
            lsh_params,
            _VECTOR_SPACE_KEYS,
            spread_by=["node"],
        )
        schema = f"{lsh_items.schema.toDDL()}, code binary, factor double, buckets array<long>"
        encoded = stage(
            map_batches(lsh_items, partial(_encode_batches, seed=seed), schema)
        )

        bucket_keys = [*_VECTOR_SPACE_KEYS, "band", "bucket"]
        bucketed = encoded.select("*", posexplode("buckets").alias("band", "bucket"))
        oversized_buckets = stage(
            bucketed.groupBy(*bucket_keys)
            .count()
            .filter(col("count") > 2 * block_vectors)
        )
        tile_links = links.link_in_tiles(
            lookup_join(
                bucketed, oversized_buckets, bucket_keys, "left", spread_by=["node"]
            ),
            bucket_keys,
            coalesce(ceil(col("count") / block_vectors), lit(1)),
            partial(
                _match_vectors, threshold=threshold, deviations=deviations, seed=seed
            ),
        )
        classes = links.assign_duplicate_classes(members, items, tile_links, stage)
    return classes.select(
        "identity.vec_id",
        "n_links",
        col("leader.vec_id").alias("component_id"),
        (col("identity") == col("leader")).alias("kept"),
    )


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's bit-packed code and correction factor.

    The factor is the cosine similarity between the vector and its quantised form.
    """
    rotated = _normalise_and_rotate(vectors, seed)
    factors = np.abs(rotated).sum(axis=1) / math.sqrt(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), factors


def estimate_cosine(
    codes: np.ndarray, factors: np.ndarray, queries: np.ndarray, seed: int
) -> np.ndarray:
    """Return an unbiased cosine similarity estimate for each encoded vector and each query."""
    dimensions = queries.shape[1]
    signs = 2.0 * np.unpackbits(codes, axis=1, count=dimensions) - 1
    corrected = signs / (factors[:, None] * math.sqrt(dimensions))
    return (
        corrected.astype(np.float32)
        @ _normalise_and_rotate(queries, seed).astype(np.float32).T
    )


def standard_error(factors: np.ndarray, dimensions: int, cosine: float) -> np.ndarray:
    """Return the standard error of ``estimate_cosine`` for pairs with similarity ``cosine``.

    The error is smaller for more similar pairs.
    """
    quantisation_error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
    rounding_error = dimensions * np.finfo(np.float32).eps
    return (
        quantisation_error * math.sqrt((1 - cosine**2) / max(dimensions - 1, 1))
        + rounding_error
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & exists(vector, lambda x: x != 0)


def _compute_lsh_params(
    items: DataFrame, threshold: float, recall: float, block_vectors: int
) -> DataFrame:
    """Compute the number of hyperplanes per band and of bands for each label and dimension count.

    A group that fits in a single block needs no hyperplanes.
    """
    num_planes = greatest(ceil(log2(count("*") / block_vectors)), lit(0))
    collision_prob = F.pow(1 - math.acos(threshold) / math.pi, num_planes)
    num_bands = when(
        num_planes > 0, ceil(math.log1p(-recall) / log1p(-collision_prob))
    ).otherwise(1)
    return items.groupBy(*_VECTOR_SPACE_KEYS).agg(
        num_planes.alias("planes"), num_bands.alias("bands")
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.column_stack(
            [batch[name] for name in ("bands", "planes", "dimensions")]
        )
        for shape in np.unique(shapes, axis=0):
            rows = batch.filter((shapes == shape).all(axis=1))
            vectors = _to_scaled_matrix(rows)
            codes, factors = encode(vectors, seed)
            hyperplanes = np.random.default_rng([seed, *shape]).standard_normal(shape)
            hash_bits = np.tensordot(vectors, hyperplanes, axes=(1, 2)) > 0
            yield (
                rows.append_column("code", pa.array(map(bytes, codes), pa.binary()))
                .append_column("factor", pa.array(factors))
                .append_column(
                    "buckets", pa.array(list(hash_bits @ (1 << np.arange(shape[1]))))
                )
            )


def _match_vectors(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    threshold: float,
    deviations: float,
    seed: int,
) -> np.ndarray:
    left_vectors = _to_scaled_matrix(left)
    right_vectors = _to_scaled_matrix(right)
    codes = flatten_to_bytes(left["code"])[0].reshape(len(left), -1)
    factors = left["factor"].to_numpy()
    cutoffs = threshold - deviations * standard_error(
        factors, left_vectors.shape[1], threshold
    )
    is_match = (
        estimate_cosine(codes, factors, right_vectors, seed)
        >= cutoffs.astype(np.float32)[:, None]
    )

    band = left["band"][0].as_py()
    left_buckets, right_buckets = (
        _lists_to_matrix(batch["buckets"])[:, :band] for batch in (left, right)
    )
    left_norms, right_norms = (
        np.linalg.norm(vectors, axis=1) for vectors in (left_vectors, right_vectors)
    )
    candidates = np.flatnonzero(is_match)
    for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
        i, j = np.divmod(candidates[start : start + _PAIR_BATCH_SIZE], len(right))
        is_match[i, j] = is_first_collision = (left_buckets[i] != right_buckets[j]).all(
            axis=1
        )
        i = i[is_first_collision]
        j = j[is_first_collision]
        dot_products = np.einsum("ij,ij->i", left_vectors[i], right_vectors[j])
        is_match[i, j] = dot_products / (left_norms[i] * right_norms[j]) >= threshold
    return is_match


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as doubles, each scaled exactly by a power of two.

    Scaling prevents overflow when the elements are squared.
    """
    vectors = _lists_to_matrix(batch["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_and_rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ _random_rotation_matrix(vectors.shape[1], seed)


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix, seeded so that every task gets the same one."""
    gaussian = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(gaussian)
    return q * np.sign(np.diag(r))
