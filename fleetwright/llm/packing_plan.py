"""Build a sequence bin-packing plan from a histogram of piece lengths.

Each pattern is repeated as often as the remaining counts allow, so plan size and planning time
depend on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILL_PIECES = 3


class PackingPattern(NamedTuple):
    """A sequence layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly ``counts[length]`` pieces of each length.

    Each sequence starts with the longest remaining piece and is completed by up to three pieces that fill the
    remaining capacity exactly. Pieces with no exact fill are packed afterwards with best-fit decreasing. The plan
    never uses more sequences than best-fit decreasing alone.
    """
    index = _SubsetSumIndex(counts, capacity)
    patterns, residual = [], Counter()
    while longest := index.longest(capacity):
        pieces = index.take_exact_fill(longest)
        if pieces:
            repeats = min(index.counts[length] // n for length, n in pieces.items())
            for length, n in pieces.items():
                index.add(length, -n * repeats)
            patterns.append(PackingPattern(pieces, repeats + 1))
        else:
            residual[longest] = index.counts[longest]
            index.add(longest, -residual[longest])
    return _pack_residual(patterns, residual, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces, longest first, into the fullest sequence they fit in. Identical sequences are updated as a group."""
    groups = [(capacity, PackingPattern(Counter(), sum(counts.values())))]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            free_space, (pieces, n_sequences) = groups.pop(
                bisect_left(groups, length, key=_remaining_capacity)
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            n_remaining -= per_sequence * n_filled
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    PackingPattern(pieces + Counter({length: per_sequence}), n_filled),
                ),
                key=_remaining_capacity,
            )
            if n_filled < n_sequences:
                insort(
                    groups,
                    (free_space, PackingPattern(pieces, n_sequences - n_filled)),
                    key=_remaining_capacity,
                )
    return [pattern for _, pattern in groups if pattern.pieces]


def _pack_residual(
    exact_fills: list[PackingPattern], residual: Counter, capacity: int
) -> list[PackingPattern]:
    """Pack residual pieces with best-fit decreasing, undoing the latest exact fills if that saves sequences.

    Exact fills can consume short pieces that would have packed well with the residual ones. While the plan is
    above the lower bound, each iteration undoes twice as many exact fills as the last, until none remain.
    """
    lower_bound = _count_sequences(exact_fills) - (
        -sum(length * count for length, count in residual.items()) // capacity
    )
    best_plan = exact_fills + best_fit_decreasing(residual, capacity)
    retained = exact_fills
    n_to_undo = 1
    while retained and _count_sequences(best_plan) > lower_bound:
        for pieces, n_sequences in retained[-n_to_undo:]:
            residual.update(
                {length: count * n_sequences for length, count in pieces.items()}
            )
        retained = retained[:-n_to_undo]
        n_to_undo = n_to_undo * 2
        best_plan = min(
            best_plan,
            retained + best_fit_decreasing(residual, capacity),
            key=_count_sequences,
        )
    return best_plan


def _count_sequences(patterns: list[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def _remaining_capacity(group: tuple[int, PackingPattern]) -> int:
    return group[0]


class _SubsetSumIndex:
    """Subset-sum index of the remaining pieces: ``_ways[k, s]`` counts the combinations of k lengths that sum to s."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts: Counter = Counter()
        self._ways = np.zeros((_MAX_FILL_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, delta: int) -> None:
        """Adjust the piece count for ``length`` by ``delta`` and update the index."""
        old_count = min(self.counts[length], _MAX_FILL_PIECES)
        self.counts[length] += delta
        new_count = min(self.counts[length], _MAX_FILL_PIECES)
        if old_count != new_count:
            for size in range(1, _MAX_FILL_PIECES + 1):
                self._count_choices(length, old_count, size, -1)
            for size in range(_MAX_FILL_PIECES, 0, -1):
                self._count_choices(length, new_count, size, 1)

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self._ways[1, : max_length + 1]).max(initial=0))

    def take_exact_fill(self, first_length: int) -> Counter | None:
        """Remove and return pieces that exactly fill a sequence, starting with one of ``first_length``.

        If the gap cannot be filled with up to three pieces, the longest piece that fits is added first.
        Returns None and leaves the index unchanged if no exact fill is found.
        """
        selected = Counter()
        gap = self.capacity
        length = first_length
        while length:
            copies = max(1, min(self.counts[length], gap // length - _MAX_FILL_PIECES))
            self.add(length, -copies)
            selected[length] += copies
            gap -= copies * length
            if not gap:
                return selected
            length = self._part_of_complement(gap) or self.longest(gap)
        for length, copies in selected.items():
            self.add(length, copies)
        return None

    def _part_of_complement(self, gap: int) -> int:
        """Return a length from the smallest subset summing to ``gap``, or 0. Prefer even splits to save short pieces."""
        for size in range(1, _MAX_FILL_PIECES + 1):
            if self._ways[size, gap]:
                lengths = np.flatnonzero(
                    self._ways[1, : gap + 1] * self._ways[size - 1, gap::-1]
                )
                for length in lengths[lengths * size >= gap].tolist():
                    self.add(length, -1)
                    is_feasible = self._ways[size - 1, gap - length] > 0
                    self.add(length, 1)
                    if is_feasible:
                        return length
        return 0

    def _count_choices(self, length: int, available: int, size: int, sign: int) -> None:
        """Add or subtract the combinations of ``size`` pieces that include at least one piece of ``length``."""
        for copies in range(1, min(available, size, self.capacity // length) + 1):
            self._ways[size, copies * length :] += (
                sign * self._ways[size - copies, : -copies * length]
            )
