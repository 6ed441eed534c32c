"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Alignment = list[tuple[int, int]]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> Alignment:
    """Return ``(text index, template index)`` pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are candidate anchors. Their longest increasing
    subsequence is kept, and the gaps between anchors are aligned the same way, since more words are
    unique within a gap. A gap without anchors is matched on its common prefix and suffix.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if not (text_range and template_range):
            continue
        unique = _unique_positions(template, template_range)
        shared = [
            (i, unique[w])
            for w, i in _unique_positions(text, text_range).items()
            if w in unique
        ]
        anchors = longest_increasing_subsequence(shared)
        if not anchors:
            ends = (
                (text_range[0], template_range[0]),
                (text_range[-1], template_range[-1]),
            )
            # Try the suffix first in the leading gap: only the end next to the anchor is aligned.
            ends = ends[::-1] if text_range.start == 0 else ends
            anchors = [(i, j) for i, j in ends if text[i] == template[j]][:1]
        if anchors:
            pairs += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += (
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(bounds)
            )
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Alignment) -> Alignment:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    reversed_pairs = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _unique_positions(words: Sequence[Hashable], indices: range) -> dict:
    counts = Counter(words[indices.start : indices.stop])
    return {words[i]: i for i in indices if counts[words[i]] == 1}
