"""Chosen-path trees, based on Christiani, Pagh and Sivertsen's set similarity join (2018).

Each node samples MinHash signature positions, ``1 / threshold`` on average, and routes each of its
documents to one child per position, keyed by the document's token there. Two documents at the
threshold thus share one child on average at any depth, while less similar ones quickly diverge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.shingles import SIGNATURE_TOKENS, splitmix64

LEVELS_PER_SHUFFLE = 4


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for finding pairs with a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair in the worst case: exactly at the threshold, and
    in nodes that stay oversized down to ``max_depth``. It determines the number of trees. With the
    defaults, the miss rate outside such nodes is below one in a million. ``leaf_size`` is the
    maximum document count of a small node; a long document counts once per thousand shingles.
    """

    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 500
    max_depth: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )
        if (
            self.leaf_size < 2
            or self.max_depth < 1
            or self.max_depth % LEVELS_PER_SHUFFLE
        ):
            raise ValueError(
                f"need leaf_size > 1 and max_depth in steps of {LEVELS_PER_SHUFFLE}"
            )

    @property
    def trees(self) -> int:
        return next(
            n for n in count(1) if self.miss_rate(n, self.max_depth) <= 1 - self.recall
        )

    def miss_rate(self, n_trees: int, depth: int) -> float:
        """Return the probability that a threshold pair shares no node at ``depth`` in any tree."""
        n, p = SIGNATURE_TOKENS, self.threshold
        pmf = np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        match_rate = np.arange(n + 1) / n
        miss_prob = np.zeros(n + 1)
        for _ in range(depth):
            branch_miss = 1 - match_rate * (1 - miss_prob)
            miss_prob = (
                1 - self._fork_rate
            ) * branch_miss + self._fork_rate * branch_miss**2
        return float(pmf @ miss_prob**n_trees)

    def roots(self) -> Column:
        """Return the array of root node ids, one per tree, shared by all documents."""
        return F.array(
            *(F.xxhash64(F.lit(self.seed), F.lit(tree)) for tree in range(self.trees))
        )

    def descend(self, assignments: DataFrame) -> DataFrame:
        """Route documents ``LEVELS_PER_SHUFFLE`` levels down the trees.

        Maps ``doc_id, load, signature, nodes`` to ``doc_id, load, node``. A node's id is a hash of
        its path and also determines the positions it samples, so documents are routed
        independently, without a shuffle.
        """
        fork_threshold = int(self._fork_rate * 2**32)

        def descend_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = np.frombuffer(
                    b"".join(batch["signature"].to_pylist()), np.uint16
                )
                tokens = tokens.reshape(-1, SIGNATURE_TOKENS)
                row_indices = pc.list_parent_indices(batch["nodes"]).to_numpy()
                nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
                for _ in range(LEVELS_PER_SHUFFLE):
                    fork_mask = nodes >> 32 < fork_threshold
                    row_indices = np.append(row_indices, row_indices[fork_mask])
                    hashes = splitmix64(np.append(nodes, ~nodes[fork_mask]))
                    nodes = splitmix64(
                        hashes + tokens[row_indices, hashes % SIGNATURE_TOKENS]
                    )
                documents = batch.select(["doc_id", "load"]).take(row_indices)
                yield documents.append_column("node", pa.array(nodes.view(np.int64)))

        return assignments.mapInArrow(
            descend_partition, "doc_id long, load long, node long"
        )

    @property
    def _fork_rate(self) -> float:
        """Fraction of nodes that sample a second signature position."""
        return 1 / self.threshold - 1
