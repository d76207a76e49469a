"""Bin packing of training sequences from a histogram of piece lengths.

The cost depends on the sequence capacity rather than the number of pieces: each pattern of lengths
is chosen once and repeated while enough pieces remain.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence's piece counts by length, and the number of `sequences` packed that way."""

    pieces: Counter
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack every piece exactly once. Lengths must be from 1 to `capacity`.

    In descending length order, each piece is combined with one, two or three others (as few as
    possible) to fill a sequence exactly. Pieces with no exact fit fall back to best-fit decreasing.
    Pairs and triples can exhaust short pieces needed later, so plans without them are also built,
    and the plan with the fewest sequences is returned.
    """
    plans = (_build_plan(counts, capacity, max_parts) for max_parts in (3, 2, 1))
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _build_plan(
    counts: Mapping[int, int], capacity: int, max_parts: int
) -> list[PackingPattern]:
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    for length in sorted(counts, reverse=True):
        while inventory.counts[length] and (
            lengths := inventory.complete(length, max_parts)
        ):
            pieces = Counter(lengths)
            n_sequences = min(
                int(inventory.counts[size]) // copies for size, copies in pieces.items()
            )
            patterns.append(PackingPattern(pieces, n_sequences))
            for size, copies in pieces.items():
                inventory.take(size, copies * n_sequences)
    return patterns + best_fit_decreasing(
        {size: int(inventory.counts[size]) for size in counts}, capacity
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""

    def get_free_space(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    groups = [(capacity, PackingPattern(Counter(), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (pieces, n_sequences) = groups.pop(
                bisect_left(groups, length, key=get_free_space)
            )
            copies = min(free_space // length, remaining)
            n_updated = min(n_sequences, remaining // copies)
            remaining -= copies * n_updated
            updated_pattern = PackingPattern(
                pieces + Counter({length: copies}), n_updated
            )
            insort(
                groups,
                (free_space - copies * length, updated_pattern),
                key=get_free_space,
            )
            if n_updated < n_sequences:
                insort(
                    groups,
                    (free_space, PackingPattern(pieces, n_sequences - n_updated)),
                    key=get_free_space,
                )
    return [pattern for _, pattern in groups if pattern.pieces]


class _PieceInventory:
    """Counts of unassigned pieces, with lookup tables of the reachable sums of their lengths.

    `ways[n][total]` is the number of ways to write `total` as a sum of n available lengths.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((4, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            self._index(length, 1 if count else 0)

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            self._index(length, -1)

    def complete(self, length: int, max_parts: int) -> list[int] | None:
        """Return `length` plus the fewest other lengths that fill a sequence exactly.

        Returns None if there is no exact fit with at most `max_parts` additional pieces.
        """
        gap = self.capacity - length
        part_counts = (
            n_parts for n_parts in range(max_parts + 1) if self.ways[n_parts, gap]
        )
        return next(
            filter(
                None, (self._fill([length], gap, n_parts) for n_parts in part_counts)
            ),
            None,
        )

    def _fill(self, selected: list[int], gap: int, n_parts: int) -> list[int] | None:
        """Fill the gap with lengths as equal as possible, to save short pieces for later."""
        if not n_parts:
            return selected
        candidates = np.arange(gap // n_parts, 0, -1)
        is_feasible = (self.counts[candidates] > 0) & (
            self.ways[n_parts - 1, gap - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            if self.counts[length] > selected.count(length):
                if solution := self._fill(
                    [*selected, length], gap - length, n_parts - 1
                ):
                    return solution
        return None

    def _index(self, length: int, delta: int) -> None:
        """Add (`delta=1`) or remove (`delta=-1`) a length in `ways` using the binomial theorem."""
        for n_parts in (3, 2, 1):
            for copies in range(1, min(n_parts, self.capacity // length) + 1):
                remainder_ways = self.ways[
                    n_parts - copies, : self.capacity + 1 - copies * length
                ]
                self.ways[n_parts, copies * length :] += (
                    math.comb(n_parts, copies) * delta**copies * remainder_ways
                )
