"""Detect license texts and notices by patience alignment against templates.

A match spans at most 1.6 times its template's word count, or the word count plus ten if that is
larger. Words spread over a longer span do not count as a single notice.

The scan is a single pass with no shuffle. Two bag-of-words prefilters skip nearly all alignments
without missing any such match: first the text, then a window within it, must contain enough of the
template's words.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeout.llm.license_templates import SYNONYMS, TEMPLATES, Template
from fadeout.llm.patience import Alignment, align
from fadeout.llm.texts import (
    ALPHANUMERIC,
    tokenize_alphanumeric,
    select_id_and_text,
    slice_batches,
)

_WORD_PATTERN = regex.compile(f"[{ALPHANUMERIC}]+")
_MATCH_SCHEMA = "struct<start: long, end: long, license: string, coverage: double>"
_RESULT_SCHEMA = f"doc_id long, matches array<{_MATCH_SCHEMA}>"
# Maximum span of a match, as a multiple of its template's word count.
_MAX_SPAN_RATIO = 1.6
# Always allow this many inserted words, even for short templates.
_SLACK_WORDS = 10


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and their ``matches`` in text order for each row.

    Each match has a ``license``, ``start`` and ``end`` offsets in code points, and ``coverage``:
    the fraction of template words that align, ignoring case and punctuation. Overlapping matches
    are resolved by the highest score (aligned words minus missing words), with ties broken by
    template order. A match spanning more than 1.6 template lengths ranks below those that do not,
    and is discarded if its inserted words include "license", since they then name another license.
    Rows are scanned independently; null or empty text has no matches.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    index = _TemplateIndex(templates, min_coverage)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            candidate_mask = index.possible(batch["text"])
            matches = [[] for _ in candidate_mask]
            for row in np.flatnonzero(candidate_mask.any(axis=1)):
                matches[row] = index.matches(
                    batch["text"][row].as_py(), candidate_mask[row]
                )
            yield pa.record_batch([batch["doc_id"], matches], schema=schema)

    scanned = select_id_and_text(docs).mapInArrow(scan_partition, _RESULT_SCHEMA)
    licenses = F.sort_array(F.array_distinct("matches.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")


class _EncodedTemplate(NamedTuple):
    """A template encoded as token IDs, with term frequencies and the minimum alignment length."""

    license: str
    words: list[int]
    key_words: list[int]
    counts: np.ndarray
    needed: int

    @property
    def stretched(self) -> int:
        return math.ceil(len(self.words) * _MAX_SPAN_RATIO)

    def is_loose(self, alignment: Alignment) -> bool:
        return alignment[-1][0] - alignment[0][0] >= self.stretched

    def alignments(self, token_ids: np.ndarray) -> Iterator[Alignment]:
        """Yield the best qualifying alignment in each region of ``token_ids``, left to right."""
        window_size = max(self.stretched, len(self.words) + _SLACK_WORDS)
        upper_bounds = self._shared_words(token_ids, window_size)
        starts = np.flatnonzero(
            (upper_bounds >= self.needed) & (self.counts[token_ids] > 0)
        )

        def align_window(start: int, length: int) -> Alignment:
            alignment = align(token_ids[start : start + length].tolist(), self.words)
            has_keywords = {self.words[j] for _, j in alignment}.issuperset(
                self.key_words
            )
            is_match = has_keywords and len(alignment) >= self.needed
            return [(start + i, j) for i, j in alignment] if is_match else []

        def align_from(start: int) -> Alignment:
            # Try each length, since the widest window may overlap the next notice and lose anchors.
            lengths = range(self.stretched, window_size + 1)
            return reduce(
                _select_best_alignment,
                (align_window(start, length) for length in lengths),
            )

        while len(starts):
            candidates = starts[: np.searchsorted(starts, starts[0] + self.needed)]
            best = []
            for start in candidates[
                np.argsort(-upper_bounds[candidates], kind="stable")
            ].tolist():
                if upper_bounds[start] > len(best):
                    best = _select_best_alignment(best, align_from(start))
            # A window that starts too early may truncate the match or begin it at an unrelated word.
            for start, _ in best[: len(best) - self.needed + 1]:
                if upper_bounds[start] >= len(best):
                    best = _select_best_alignment(align_from(start), best)
            if best:
                yield best
            starts = starts[
                np.searchsorted(
                    starts, best[-1][0] if best else candidates[-1], "right"
                ) :
            ]

    def _shared_words(self, token_ids: np.ndarray, window_size: int) -> np.ndarray:
        """Count the template words in the sliding window starting at each position.

        Within a window, each word's count is capped at its frequency in the template.
        """
        positions = np.flatnonzero(self.counts[token_ids])
        positions = positions[np.argsort(token_ids[positions], kind="stable")]
        lag_indices = np.arange(len(positions)) - self.counts[token_ids[positions]]
        lag_positions = positions[lag_indices.clip(0)]
        same_word = (lag_indices >= 0) & (
            token_ids[lag_positions] == token_ids[positions]
        )
        first_window = (
            np.maximum(positions - window_size, np.where(same_word, lag_positions, -1))
            + 1
        )
        increments = np.bincount(first_window, minlength=len(token_ids) + 1)
        decrements = np.bincount(positions + 1, minlength=len(token_ids) + 1)
        return np.cumsum(increments - decrements)[:-1]


class _TemplateIndex:
    """Templates encoded with a shared vocabulary, where ID 0 means out of vocabulary."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        tokenized = [
            [SYNONYMS.get(word, word) for word in _tokenize_lowercase(t.text)]
            for t in templates
        ]
        if not (tokenized and all(tokenized) and 0 < min_coverage <= 1):
            raise ValueError(
                "need templates that have words, and a min_coverage above 0 up to 1"
            )
        self.numbers = {
            word: n for n, word in enumerate(sorted(set().union(*tokenized)), 1)
        }
        self.size = len(self.numbers) + 1
        self.numbers |= {
            word: self.numbers.get(canonical, 0) for word, canonical in SYNONYMS.items()
        }
        self.wordings = []
        for template in templates:
            token_ids = self._numbered(template.text)
            keyword_ids = self._numbered(template.key_words)
            counts = np.bincount(token_ids, minlength=self.size)
            min_aligned = math.ceil(round(min_coverage * len(token_ids), 9))
            self.wordings.append(
                _EncodedTemplate(
                    template.license, token_ids, keyword_ids, counts, min_aligned
                )
            )

    def possible(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-template mask of pairs with all keywords and enough word overlap."""
        tokens = tokenize_alphanumeric(texts)
        vocab_indices = pc.index_in(
            tokens.distinct, pa.array(list(self.numbers), tokens.distinct.type)
        )
        token_ids = np.array([*self.numbers.values(), 0])[
            vocab_indices.fill_null(-1).to_numpy()
        ][tokens.codes]
        counts = np.zeros((self.size, len(texts)), np.int32)
        np.add.at(counts, (token_ids[token_ids > 0], tokens.rows[token_ids > 0]), 1)

        def passes_prefilter(template: _EncodedTemplate) -> np.ndarray:
            template_vocab = np.flatnonzero(template.counts)
            overlap = np.minimum(
                counts[template_vocab], template.counts[template_vocab, None]
            ).sum(axis=0)
            return (overlap >= template.needed) & counts[template.key_words].all(axis=0)

        return np.column_stack(
            [passes_prefilter(template) for template in self.wordings]
        )

    def matches(self, text: str, candidate_mask: np.ndarray) -> list[tuple]:
        """Return ``(start, end, license, coverage)`` for the best non-overlapping alignments."""
        token_ids = np.array(self._numbered(text), int)
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        templates = (self.wordings[i] for i in np.flatnonzero(candidate_mask))
        candidates = [
            (template, alignment)
            for template in templates
            for alignment in template.alignments(token_ids)
        ]
        is_covered = np.zeros(len(token_ids), bool)
        matches = []
        for template, alignment in sorted(
            candidates, key=lambda match: _alignment_sort_key(*match)
        ):
            first, last = alignment[0][0], alignment[-1][0]
            if template.is_loose(alignment):
                inserted = np.delete(
                    token_ids[first : last + 1], [i - first for i, _ in alignment]
                )
                if self.numbers.get("license", -1) in inserted:
                    continue
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                coverage = len(alignment) / len(template.words)
                matches.append(
                    (spans[first][0], spans[last][1], template.license, coverage)
                )
        return sorted(matches)

    def _numbered(self, text: str) -> list[int]:
        return [self.numbers.get(word, 0) for word in _tokenize_lowercase(text)]


def _select_best_alignment(one: Alignment, other: Alignment) -> Alignment:
    """Return the longer alignment, or the earlier if disjoint (the later is handled separately)."""
    if one and other and (one[-1][0] < other[0][0] or other[-1][0] < one[0][0]):
        return min(one, other)
    return max(one, other, key=len)


def _alignment_sort_key(
    template: _EncodedTemplate, alignment: Alignment
) -> tuple[bool, int]:
    return template.is_loose(alignment), len(template.words) - 2 * len(alignment)


def _tokenize_lowercase(text: str) -> Iterator[str]:
    return map(str.lower, _WORD_PATTERN.findall(text))
