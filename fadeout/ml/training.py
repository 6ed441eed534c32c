"""Training data, sampled and partitioned for iterative model fitting."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.operators.ordering import with_position


@dataclass(frozen=True)
class TrainingSet:
    """Rows with ``uid``, ``inputs`` and a boolean ``label``, along with the class counts."""

    rows: DataFrame
    churned: int
    retained: int

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        """Wrap ``df`` with its class counts. It should be checkpointed or cheap to recompute."""
        churned, total = df.agg(F.count_if("label"), F.count("label")).first()
        return cls(df, churned, total - churned)

    def placed(self, max_rows: int, partitions: int, seed: int) -> DataFrame:
        """Sample up to ``max_rows`` rows by a seeded uid hash and repartition into ``partitions``.

        A row's partition and order depend only on its rank, not on the input order or the number
        of cores. Rows with a duplicate uid are distributed like any other rows.
        """
        uid_hash = F.xxhash64(F.lit("fit"), F.lit(seed), "uid")
        subset_df = self._lowest(uid_hash, max_rows)
        ranked_df, _ = with_position(
            subset_df, uid_hash, "uid", "label", "inputs", ranges=partitions
        )
        sample_df = ranked_df.filter(F.col("position") < max_rows).repartition(
            partitions, "position"
        )
        return sample_df.sortWithinPartitions("position").drop("position")

    def _lowest(self, uid_hash: Column, min_rows: int) -> DataFrame:
        """Return at least ``min_rows`` rows with the lowest 64-bit ``uid_hash``, without sorting.

        Hashes are uniformly distributed, so the first threshold nearly always selects enough rows.
        If a few heavily duplicated uids leave too few, the threshold is raised.
        """
        expected_rows = min_rows + min_rows // 20 + 100
        while expected_rows < self.size:
            subset_df = self.rows.filter(
                uid_hash < (expected_rows << 64) // self.size - (1 << 63)
            )
            if subset_df.count() >= min_rows:
                return subset_df
            expected_rows *= 2
        return self.rows

    @property
    def size(self) -> int:
        return self.churned + self.retained

    @property
    def smaller_class(self) -> int:
        return min(self.churned, self.retained)

    @property
    def log_odds(self) -> float:
        return math.log(self.churned / self.retained)
