"""Word shingle hashing, MinHash signatures and exact Jaccard similarity."""

import numpy as np
from xxhash import xxh3_64_intdigest

from gaugeflow.llm.batches import sizes_to_offsets

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Intersection sizes are computed as matrix products over this many distinct shingles at a time.
_SHINGLE_BATCH_SIZE = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that each input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Hash each lower-cased ``width``-word shingle to 64 bits. A shorter text is one shingle."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes[:-1] * _GOLDEN_GAMMA + word_hashes[offset:]
    return hashes


def minhash_signatures(
    sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return a row of ``num_hashes`` 32-bit MinHash values per set. All sets must be non-empty."""
    hashes = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32)
    starts = sizes_to_offsets(np.array(list(map(len, sets))))[:-1]
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=num_hashes, dtype=np.uint32)
        | 1
    )
    return np.stack(
        [np.minimum.reduceat(hashes * m, starts) for m in multipliers], axis=1
    )


def pairwise_jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute exact Jaccard similarity for all left-right pairs. Sets must have no duplicates."""
    sizes = np.array(list(map(len, left + right)))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    values, columns = np.unique(np.concatenate(left + right), return_inverse=True)

    # Only values that occur on both sides can contribute to an intersection.
    present_by_side = np.zeros((2, len(values)), bool)
    present_by_side[(set_indices >= len(left)).astype(int), columns] = True
    on_both_sides = present_by_side.all(axis=0)
    is_shared = on_both_sides[columns]
    set_indices = set_indices[is_shared]
    columns = (np.cumsum(on_both_sides) - 1)[columns[is_shared]]

    intersections = np.zeros((len(left), len(right)))
    batch_size = max(_SHINGLE_BATCH_SIZE, _SHINGLE_BATCH_SIZE**2 // len(sizes))
    for start in range(0, num_shared := on_both_sides.sum(), batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        membership = np.zeros(
            (len(sizes), min(batch_size, num_shared - start)), np.float32
        )
        membership[set_indices[in_batch], columns[in_batch] - start] = 1
        intersections += membership[: len(left)] @ membership[len(left) :].T
    return intersections / (
        sizes[: len(left), None] + sizes[len(left) :] - intersections
    )
