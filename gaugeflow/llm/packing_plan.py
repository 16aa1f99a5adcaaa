"""Compute a sequence packing plan from a histogram of piece lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate all
combinations of a few lengths that fill the window, use non-negative least squares to find repeat
counts that match the histogram, and round those counts. Remaining pieces are packed greedily. The
cost depends on the window size, not on the number of pieces.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``pieces`` maps each length to its piece count."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(
    histogram: Mapping[int, int], window: int, depth: int = 3, bins: int = 256
) -> list[PackingPattern]:
    """Return patterns of at most ``window`` tokens that exactly cover the pieces in ``histogram``.

    For the least-squares fit, lengths are rounded up into about ``bins`` buckets, and a combination
    has at most ``depth`` lengths. Capacity left unused by the rounding is filled afterwards.
    """
    pool, patterns = _PiecePool(histogram), []
    for slots, repeats in fit_length_combinations(histogram, window, depth, bins):
        while repeats and (pieces := pool.fill(slots, window)):
            patterns.append(pool.withdraw(pieces, repeats))
            repeats -= patterns[-1].repeats
    while pieces := pool.fill([], window):
        patterns.append(pool.withdraw(pieces, math.inf))
    return patterns


def fit_length_combinations(
    histogram: Mapping[int, int], window: int, depth: int, bins: int
) -> list[tuple[list[int], int]]:
    """Return slot lengths and rounded repeat counts, longest first. Residuals are in tokens."""
    bin_width = max(window // bins, 1)
    num_bins = window // bin_width
    bin_counts = np.zeros(num_bins + 1)
    for length, count in histogram.items():
        bin_counts[min(math.ceil(length / bin_width), num_bins)] += count

    combinations = list(_integer_partitions(num_bins, depth, num_bins))
    packing_matrix = np.zeros((num_bins + 1, len(combinations)))
    for column, combination in enumerate(combinations):
        for part in combination:
            packing_matrix[part, column] += 1

    weights = np.arange(num_bins + 1) / num_bins
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], bin_counts * weights
        )
    )
    return [
        ([part * bin_width for part in combinations[column]], int(repeats[column]))
        for column in np.flatnonzero(repeats)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise |matrix x - target| subject to x >= 0 with the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    active = np.array([], int)
    tolerance = 1e-8 * np.abs(target @ matrix).max()
    for _ in range(3 * len(solution)):
        gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, entering := gradient.argmax())
        while len(active):
            columns = matrix[:, active]
            current = solution[active]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            if (trial >= 0).all():
                solution[active] = trial
                break
            step_sizes = np.full(len(active), np.inf)
            np.divide(current, current - trial, out=step_sizes, where=trial < 0)
            solution[active] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            solution[active[step_sizes.argmin()]] = 0
            active = np.delete(active, step_sizes.argmin())
        if entering not in active:
            break
    return solution


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield partitions of ``total`` into up to ``max_parts`` descending parts <= ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), math.ceil(total / max_parts) - 1, -1):
            for rest in _integer_partitions(total - first, max_parts - 1, first):
                yield first, *rest


class _PiecePool:
    """Counts of the pieces that are not yet packed, keyed by length."""

    def __init__(self, histogram: Mapping[int, int]):
        self._counts = {length: count for length, count in histogram.items() if count}
        self._lengths = sorted(self._counts)

    def fill(self, slots: Sequence[int], window: int) -> Counter[int]:
        """Pick the best-fit piece per slot, carrying over unused capacity, then fill greedily."""
        pieces: Counter[int] = Counter()
        capacity = 0
        for slot in slots:
            capacity += slot
            if length := self._longest(capacity, pieces):
                pieces[length] += 1
                capacity -= length
        capacity += window - sum(slots)
        while length := self._longest(capacity, pieces):
            copies = min(capacity // length, self._counts[length] - pieces[length])
            pieces[length] += copies
            capacity -= copies * length
        return pieces

    def withdraw(self, pieces: Counter[int], max_repeats: float) -> PackingPattern:
        """Remove ``pieces`` from the pool as many times as possible, up to ``max_repeats``."""
        repeats = min(
            max_repeats, *(self._counts[length] // pieces[length] for length in pieces)
        )
        for length, copies in pieces.items():
            self._counts[length] -= copies * repeats
            if not self._counts[length]:
                del self._lengths[bisect_right(self._lengths, length) - 1]
        return PackingPattern(pieces, repeats)

    def _longest(self, capacity: int, reserved: Counter[int]) -> int | None:
        for index in reversed(range(bisect_right(self._lengths, capacity))):
            if self._counts[length := self._lengths[index]] > reserved[length]:
                return length
        return None
