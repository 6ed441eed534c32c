"""Choose bin-packing patterns from a histogram of piece lengths.

Each pattern is repeated as often as the counts allow, which exhausts or nearly exhausts one of its
lengths. Runtime and the number of patterns therefore depend on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int
    gap: int = 0


def choose_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly, longest pieces first, then pack the rest with best-fit decreasing."""
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    residual = {}
    while longest := inventory.longest(capacity):
        if pieces := inventory.exact_fill(longest):
            n_sequences = min(
                int(inventory.counts[length]) // n for length, n in pieces.items()
            )
            patterns.append(PackingPattern(pieces, n_sequences))
            for length, n in pieces.items():
                inventory.change(length, -n * n_sequences)
        else:
            residual[longest] = int(inventory.counts[longest])
            inventory.change(longest, -residual[longest])
    return patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the sequence with the smallest gap that fits it."""
    by_gap: list[PackingPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(by_gap, length, key=lambda pattern: pattern.gap)
            fits = best_index < len(by_gap)
            target = (
                by_gap.pop(best_index)
                if fits
                else PackingPattern(Counter(), remaining, capacity)
            )
            per_sequence = min(target.gap // length, remaining)
            n_sequences = min(target.sequences, remaining // per_sequence)
            if fits and n_sequences < target.sequences:
                by_gap.insert(
                    best_index,
                    target._replace(sequences=target.sequences - n_sequences),
                )
            pieces = target.pieces + Counter({length: per_sequence})
            updated = PackingPattern(
                pieces, n_sequences, target.gap - per_sequence * length
            )
            insort(by_gap, updated, key=lambda pattern: pattern.gap)
            remaining -= per_sequence * n_sequences
    return by_gap


class _PieceInventory:
    """Counts of unassigned pieces, with a subset-sum index over up to three pieces.

    ``ways[k][total]`` is the number of k-piece subsets whose lengths sum to ``total``. Totals are
    small enough to index the array directly. At most three pieces per length are indexed, since no
    subset needs more.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, n in counts.items():
            self.change(length, n)

    def change(self, length: int, delta: int) -> None:
        before = min(self.counts[length], _MAX_COMPLEMENT_PIECES)
        self.counts[length] += delta
        after = min(self.counts[length], _MAX_COMPLEMENT_PIECES)
        for _ in range(before, after):
            for k in range(_MAX_COMPLEMENT_PIECES, 0, -1):
                self.ways[k, length:] += self.ways[k - 1, :-length]
        for _ in range(after, before):
            for k in range(1, _MAX_COMPLEMENT_PIECES + 1):
                self.ways[k, length:] -= self.ways[k - 1, :-length]

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def exact_fill(self, first_length: int) -> Counter | None:
        """Return available lengths, including ``first_length``, that sum to the capacity, or None.

        While no subset of up to three pieces fills the gap, add another long piece to reduce it.
        """
        selected = []
        gap = self.capacity
        length = first_length
        while length:
            self.change(length, -1)
            selected.append(length)
            gap -= length
            length = gap and (self._towards_complement(gap) or self.longest(gap // 2))
        for length in selected:
            self.change(length, 1)
        return None if gap else Counter(selected)

    def _towards_complement(self, gap: int) -> int:
        """Return one length from a smallest indexed subset that sums to ``gap``, or 0 if none does.

        Prefer pieces of similar length, which saves short pieces for small gaps.
        """
        for k in np.flatnonzero(self.ways[:, gap])[:1]:
            candidates = np.flatnonzero(
                (self.counts[: gap + 1] > 0) & (self.ways[k - 1, gap::-1] > 0)
            )
            for length in candidates[
                np.argsort(np.abs(candidates * k - gap), kind="stable")
            ].tolist():
                self.change(length, -1)
                has_complement = self.ways[k - 1, gap - length] > 0
                self.change(length, 1)
                if has_complement:
                    return length
        return 0
