"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

Sequences with the same layout are planned together, so time and memory depend on the sequence
capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) ``runs`` and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack all pieces, first into exactly full sequences and then by best fit.

    In descending order, each length is combined with up to three available pieces that exactly fill
    the remaining capacity, for as many sequences as the available piece counts allow.
    """
    length_index = _LengthSumIndex(counts, capacity)
    exact_patterns = []
    for length in sorted(counts, reverse=True):
        while runs := length_index.exact_fill(length):
            num_sequences = min(
                length_index.counts[piece_length] // count
                for piece_length, count in runs.items()
            )
            length_index.consume(runs, num_sequences)
            exact_patterns.append(PackingPattern(tuple(runs.items()), num_sequences))
    return exact_patterns + best_fit(length_index.counts, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing: longest piece first, into the fullest sequence it fits in."""
    bins: list[tuple[int, PackingPattern]] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, target = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, PackingPattern((), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(target.sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern((*target.runs, (length, per_sequence)), num_filled),
                ),
            )
            if target.runs and num_filled < target.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(target.runs, target.sequences - num_filled),
                    ),
                )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in bins]


class _LengthSumIndex:
    """Index of the available pieces by the sums of one, two and three of their lengths.

    ``_ways[k, s]`` counts the ordered selections of k available lengths that sum to s. Sums index
    the array directly, so one lookup tells whether a gap can be filled.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = +Counter(counts)
        self._capacity = capacity
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        self._ways[1, list(self.counts)] = 1
        for size in (2, 3):
            self._ways[size] = np.convolve(self._ways[size - 1], self._ways[1])[
                : capacity + 1
            ]

    def exact_fill(self, length: int) -> Counter | None:
        """Find the fewest available pieces, including one of ``length``, that exactly fill a sequence."""
        for size in range(len(self._ways)) if self.counts[length] else ():
            for complement in self._combinations(
                size, self._capacity - length, self._capacity
            ):
                runs = Counter((length, *complement))
                if all(
                    self.counts[piece_length] >= count
                    for piece_length, count in runs.items()
                ):
                    return runs
        return None

    def consume(self, runs: Counter, num_sequences: int) -> None:
        """Deduct the pieces for ``num_sequences`` sequences and drop exhausted lengths from the index."""
        for length, count in runs.items():
            self.counts[length] -= count * num_sequences
            if not self.counts[length]:
                self._forget(length)

    def _combinations(
        self, size: int, total: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths that sum to ``total``, most balanced first to conserve short pieces."""
        if not self._ways[size, total]:
            return
        if not size:
            yield ()
            return
        candidates = np.arange(-(-total // size), min(total, max_length) + 1)
        is_feasible = (
            self._ways[1, candidates] * self._ways[size - 1, total - candidates] > 0
        )
        for first in candidates[is_feasible].tolist():
            for rest in self._combinations(size - 1, total - first, first):
                yield first, *rest

    def _forget(self, length: int) -> None:
        """Remove ``length`` from the index by subtracting selections that use it one to three times."""
        for size, coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                sum_counts = self._ways[size, multiplicity * length :]
                sum_counts -= (
                    coefficient * self._ways[size - multiplicity, : len(sum_counts)]
                )
