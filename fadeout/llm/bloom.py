"""Bloom filters for identifying rows that can skip a shuffle."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 128 << 20

# Ten cells per key and three hash functions give a 1.7% false positive rate.
_CELLS_PER_KEY = 10
_NUM_HASHES = 3
_NUM_SHARDS = 64


@dataclass(frozen=True)
class BloomFilter:
    """Membership test for keys that reach a minimum count, with possible false positives."""

    bits: Broadcast

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column | str,
        times: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """Build a filter of the keys that occur in at least ``times`` rows.

        Each cell is a counter that saturates at ``times``. Tasks emit only the cells they hit, at
        most ``times`` times per batch, so hot keys do not cause skew. Executors aggregate the
        shards, and one bit per cell is broadcast. The filter never exceeds ``max_bytes``: above
        0.8 rows per byte the false positive rate rises, but there are no false negatives.
        """
        return cls.of_hashes(df, F.xxhash64(key), times, max_bytes)

    @classmethod
    def of_hashes(
        cls,
        df: DataFrame,
        hash_col: Column,
        times: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """Like :meth:`of`, but for precomputed 64-bit hashes. Probe it with :meth:`holds`."""
        target_bytes = math.ceil(df.count() * _CELLS_PER_KEY / 8)
        shard_size = 8 * max(1, min(target_bytes, max_bytes) // _NUM_SHARDS)

        def emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = np.sort(
                    _cell_indices(batch["hash"], shard_size * _NUM_SHARDS), axis=None
                )
                capped = np.append(
                    cells[:times], cells[times:][cells[times:] != cells[:-times]]
                )
                shard_ids, starts = np.unique(capped // shard_size, return_index=True)
                indices = (capped % shard_size).astype(np.int32)
                cells_by_shard = pa.ListArray.from_arrays(
                    np.append(starts, len(indices)), indices
                )
                yield pa.record_batch({"shard": shard_ids, "cells": cells_by_shard})

        def build_shard(
            shard: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shard_size, np.uint8)
            for batch in batches:
                cells, hits = np.unique(
                    batch["cells"].flatten().to_numpy(), return_counts=True
                )
                counts[cells] = np.minimum(counts[cells] + hits, times)
            bitmap = np.packbits(counts == times, bitorder="little")
            yield pa.record_batch(
                {"shard": [shard[0].as_py()], "bits": [bitmap.tobytes()]}
            )

        hashes = df.select(hash_col.alias("hash"))
        cell_hits = hashes.mapInArrow(emit_cells, "shard long, cells array<int>")
        shards = cell_hits.groupBy("shard").applyInArrow(
            build_shard, "shard long, bits binary"
        )
        bits_by_shard = dict(shards.collect())
        empty_shard = bytes(shard_size // 8)
        bits = b"".join(
            bits_by_shard.get(shard, empty_shard) for shard in range(_NUM_SHARDS)
        )
        return cls(df.sparkSession.sparkContext.broadcast(bits))

    def holds(self, hashes: np.ndarray | pa.Array) -> np.ndarray:
        """Probe the filter from inside a task."""
        bits = np.frombuffer(self.bits.value, np.uint8)
        cells = _cell_indices(hashes, 8 * len(bits))
        return (bits[cells >> 3] >> (cells & 7) & 1).all(axis=1)

    def might_hold(self, key: Column | str) -> Column:
        """Test ``key`` for membership. It must have the type the filter was built from."""

        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(self.holds(hashes))

        # Mark as nondeterministic so Catalyst does not copy the probe to the other side of a join
        # or push it below a coalesce, where a task holds a row buffer for every partition it reads.
        return probe.asNondeterministic()(F.xxhash64(key))


def _cell_indices(hashes: np.ndarray | pa.Array, n_cells: int) -> np.ndarray:
    base_hashes = np.asarray(hashes).view(np.uint64)[:, None]
    offsets = np.arange(_NUM_HASHES, dtype=np.uint64) * (base_hashes >> 32 | 1)
    return ((base_hashes + offsets) % n_cells).astype(np.int64)
