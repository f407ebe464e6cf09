"""Bin packing of piece lengths into sequences, using only the length histogram.

The plan has a few patterns per distinct length, so its size depends on the capacity and not on the corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences. ``pieces`` maps each length to its count per sequence."""

    pieces: Counter[int]
    n_sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover exactly the pieces in ``histogram``, which maps lengths to counts.

    Each sequence starts with the longest remaining piece, and the sum index finds up to three others that fill it
    exactly. The pattern is repeated while enough pieces remain. A piece with no exact complement is reserved along
    with the closest-fitting pieces, so other patterns cannot consume them. Best-fit decreasing packs these residuals.
    """
    sum_index = _SumIndex(histogram, capacity)
    patterns = []
    residuals = Counter()
    for length in sorted(histogram, reverse=True):
        while sum_index.counts[length]:
            pieces, is_exact = _fill_sequence(sum_index, length, capacity)
            n_repeats = sum_index.repeats(pieces)
            sum_index.take(pieces, n_repeats)
            if is_exact:
                patterns.append(PackingPattern(pieces, n_repeats))
            else:
                residuals.update(
                    {
                        piece_length: count * n_repeats
                        for piece_length, count in pieces.items()
                    }
                )
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing sequences that share a pattern as one batch."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.pieces.items()
        )

    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(patterns, length, key=free_space)
            target = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else PackingPattern(Counter(), remaining)
            )
            per_sequence = min(free_space(target) // length, remaining)
            n_filled = min(target.n_sequences, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    target.pieces + Counter({length: per_sequence}), n_filled
                ),
                key=free_space,
            )
            if target.pieces and n_filled < target.n_sequences:
                insort(
                    patterns,
                    PackingPattern(target.pieces, target.n_sequences - n_filled),
                    key=free_space,
                )
            remaining -= per_sequence * n_filled
    return patterns


def split_into_phases(
    patterns: list[PackingPattern], n_phases: int
) -> list[PackingPattern]:
    """Reorder the sequences into ``n_phases`` phases, each with a roughly equal share of every length."""
    phases: list[list[PackingPattern]] = [[] for _ in range(n_phases)]
    surplus = defaultdict(lambda: np.zeros(n_phases, np.int64))
    total_extra = np.zeros(n_phases, np.int64)
    for pieces, n_sequences in patterns:
        per_phase, remainder = divmod(n_sequences, n_phases)
        extra = np.zeros(n_phases, np.int64)
        extra[
            np.lexsort([total_extra, sum(surplus[length] for length in pieces)])[
                :remainder
            ]
        ] = 1
        total_extra += extra
        for length, count in pieces.items():
            surplus[length] += count * extra
        for phase, n_assigned in zip(phases, (per_phase + extra).tolist()):
            if n_assigned:
                phase.append(PackingPattern(pieces, n_assigned))
    return [pattern for phase in phases for pattern in phase]


class _SumIndex:
    """A k-sum index of unassigned pieces. ``ways[k][total]`` counts the ways ``k`` available lengths sum to a total."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.array(
            [histogram.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self.ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(_MAX_COMPLEMENT):
            self.ways.append(
                np.convolve(self.ways[-1], self.counts > 0)[: capacity + 1]
            )

    def complements(self, total: int, k: int) -> Iterator[tuple[int, ...]]:
        """Yield tuples of ``k`` lengths that sum to ``total``, most frequent first to avoid exhausting lengths."""
        if not self.ways[k][total]:
            return
        if k == 0:
            yield ()
            return
        lengths = np.flatnonzero(
            self.ways[1][: total + 1] * self.ways[k - 1][total::-1]
        )
        for length in lengths[
            np.argsort(-self.counts[lengths], kind="stable")
        ].tolist():
            yield from (
                (length, *rest) for rest in self.complements(total - length, k - 1)
            )

    def repeats(self, pieces: Counter[int]) -> int:
        """Return how many copies of ``pieces`` can be formed from the remaining counts."""
        return min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )

    def take(self, pieces: Counter[int], n_repeats: int) -> None:
        """Remove ``n_repeats`` copies of ``pieces`` and drop every sum that depends on an exhausted length."""
        for length, count in pieces.items():
            self.counts[length] -= count * n_repeats
            for k in range(1, _MAX_COMPLEMENT + 1) if self.counts[length] == 0 else ():
                for uses in range(1, k + 1):
                    self.ways[k][uses * length :] -= (
                        math.comb(k, uses) * self.ways[k - uses][: -uses * length]
                    )


def _fill_sequence(
    sum_index: _SumIndex, longest: int, capacity: int
) -> tuple[Counter[int], bool]:
    """Select available pieces for one sequence, and return them with whether they fill it exactly.

    If the free space has no exact complement, add the longest piece that fits and retry.
    """
    selected = Counter()
    free_space = capacity
    length = longest
    while length:
        selected[length] += 1
        free_space -= length
        for k in range(_MAX_COMPLEMENT + 1):
            for complement in sum_index.complements(free_space, k):
                if sum_index.repeats(pieces := selected + Counter(complement)):
                    return pieces, True
        candidates = np.flatnonzero(sum_index.counts[: free_space + 1])[::-1].tolist()
        length = next(
            (
                candidate
                for candidate in candidates
                if sum_index.counts[candidate] > selected[candidate]
            ),
            0,
        )
    return selected, False
