"""Word shingling, MinHash signatures, and exact Jaccard comparison within small groups."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.llm.bloom import BloomFilter
from fadeout.llm.skew import checkpoint_and_count
from fadeout.llm.texts import tokenize_whitespace, slice_batches

SIGNATURE_TOKENS = 128
_MAX_MATRIX_CELLS = 1 << 22


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bijection to unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single
    shingle, and a text with no words yields none.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    # Zero-pad each text so that a short one still forms a full shingle.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.rows] = words.hashes()
    hashes = sum(
        padded[k : k - width] * factor
        for k, factor in enumerate(_odd_multipliers(width))
    )

    n_words = np.bincount(words.rows, minlength=len(texts))
    starts = np.cumsum(n_words + width) - n_words - width
    stops = starts + np.maximum(n_words - width + 1, n_words > 0)
    runs = (
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [np.concatenate((run[:1], run[1:][run[1:] != run[:-1]])) for run in runs]


def compute_signatures(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_digest`` and the MinHash ``signature`` of each text.

    Identical shingle sets share a ``set_digest``. The signature stores 16 bits of the minimum hash
    under each of ``SIGNATURE_TOKENS`` permutations.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets])
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            shingles = (np.concatenate(sets) >> 32).astype(np.uint32)
            signatures = np.zeros((len(sets), SIGNATURE_TOKENS), np.uint16)
            for k, factor in enumerate(
                _odd_multipliers(SIGNATURE_TOKENS).astype(np.uint32)
            ):
                signatures[sizes > 0, k] = np.minimum.reduceat(
                    shingles * factor, starts
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "signature": [row.tobytes() for row in signatures],
                }
            )

    schema = "doc_id long, n_shingles long, set_digest binary, signature binary"
    return texts.mapInArrow(process_partition, schema)


def link_within_groups(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Link documents by exact pairwise Jaccard similarity within each group of ``members``.

    ``members`` has the columns ``group, doc_id``, and each group must fit in one task. Pairs with
    a similarity of at least ``threshold`` are connected. The result has fewer edges than members:
    each maps a document to the smallest id in its connected component within the group.
    """
    members, _ = checkpoint_and_count(members)
    pruned = texts.filter(BloomFilter.of(members, "doc_id").might_hold("doc_id"))
    # Deduplicate by doc_id so that duplicate rows do not fan out the join.
    with_texts = members.join(
        pruned.groupBy("doc_id").agg(F.min("text").alias("text")), "doc_id"
    )
    grouped = with_texts.repartition("group").sortWithinPartitions("group", "doc_id")
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            yield from zip(
                batch["group"].to_pylist(), batch["doc_id"].to_pylist(), sets
            )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, rows in groupby(shingle_rows(batches), itemgetter(0)):
            _, ids, sets = zip(*rows)
            roots = _component_roots(_jaccard_adjacency(sets, min_similarity))
            yield from (
                (ids[i], ids[root]) for i, root in enumerate(roots) if root != i
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(generate_edges(batches), 10_000):
            yield pa.record_batch(list(zip(*edges)), ["doc_id", "component_id"])

    return grouped.mapInArrow(process_partition, "doc_id long, component_id long")


def _odd_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(count, dtype=np.uint64)) | 1


def _jaccard_adjacency(sets: tuple[np.ndarray, ...], threshold: Fraction) -> np.ndarray:
    """Flag the pairs that meet the Jaccard threshold, using blockwise incidence matrix products."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = shingles[order[1:]] == shingles[order[:-1]]
    eq_prev = np.append(False, is_duplicate)
    eq_next = np.append(is_duplicate, False)
    # Shingles unique to one document contribute to no intersection, so they get no column.
    rows = rows[eq_prev | eq_next]
    columns = np.cumsum(~eq_prev[eq_prev | eq_next]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    block_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for offset in range(0, columns.max(initial=-1) + 1, block_size):
        start, stop = np.searchsorted(columns, [offset, offset + block_size])
        incidence = np.zeros((len(sets), columns[stop - 1] - offset + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop] - offset] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _component_roots(adjacency: np.ndarray) -> list[int]:
    roots = np.arange(len(adjacency))
    for root in np.flatnonzero(np.triu(adjacency, 1).any(axis=1)):
        frontier = [root] if roots[root] == root else []
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots != root))
            roots[frontier] = root
    return roots.tolist()
