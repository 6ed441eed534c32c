"""Exact percentiles of many columns, without sorting or collecting their values.

Spark's built-in ``percentile`` holds every distinct value of a column in one task. This module
locates the target ranks by iterative histogram refinement instead. The first pass counts values in
log-scale buckets. Each later pass reads only the unresolved columns and splits each bucket that
contains a target rank into about a thousand smaller ones. A rank is resolved once it is the first
or last in its bucket, or the bucket has a single distinct value, so ties add no cost. A billion
rows take about four passes, and the number of buckets collected to the driver does not depend on
the row count.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.session import create_local_df

BUCKETS_PER_LOG_UNIT = 128
BUCKETS_PER_SPLIT = 1024


class _Bucket(NamedTuple):
    """A histogram bucket spanning values ``low`` to ``high`` and ranks ``first`` to ``last``."""

    column: str
    low: float
    high: float
    first: int
    last: int

    def nearest_end(self, rank: int) -> tuple[int, float]:
        return min((rank - self.first, self.low), (self.last - rank, self.high))


def find_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Return each column's value at rank ``q * (n - 1)`` for every quantile ``q`` in ``shares``.

    Fractional ranks are interpolated linearly. Columns may be SQL expressions. Null and non-finite
    values are ignored, and a column without values yields None. The input is scanned several
    times, so it should be materialized or checkpointed.

    The result is exact by default. ``rank_error`` sets the allowed error as a fraction of the row
    count and lets the search stop early, usually after one pass for a percentile in a sparse tail.
    """
    if not all(0 <= q <= 1 for q in shares):
        raise ValueError(f"shares must lie between 0 and 1, not {shares}")
    columns = list(dict.fromkeys(columns))
    buckets = _log_scale_buckets(df, columns)
    max_ranks = {bucket.column: bucket.last for bucket in buckets}
    positions = {
        c: [Fraction(str(q)) * max_rank for q in shares]
        for c, max_rank in max_ranks.items()
    }
    pending_ranks = {
        c: {f(p) for p in ps for f in (math.floor, math.ceil)}
        for c, ps in positions.items()
    }

    rank_values = {}
    while buckets:
        buckets_to_split = set()
        for bucket in buckets:
            for rank in [
                r
                for r in pending_ranks[bucket.column]
                if bucket.first <= r <= bucket.last
            ]:
                distance, nearest_value = bucket.nearest_end(rank)
                if (
                    distance > rank_error * max_ranks[bucket.column]
                    and bucket.low < bucket.high
                ):
                    buckets_to_split.add(bucket)
                else:
                    rank_values[bucket.column, rank] = nearest_value
                    pending_ranks[bucket.column].remove(rank)
        buckets = (
            _split_buckets(df, sorted(buckets_to_split)) if buckets_to_split else []
        )

    def interpolate(column: str, position: Fraction) -> float:
        lower = rank_values[column, math.floor(position)]
        upper = rank_values[column, math.ceil(position)]
        return float(
            Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1)
        )

    return {
        c: (
            [interpolate(c, p) for p in positions[c]]
            if c in positions
            else [None] * len(shares)
        )
        for c in columns
    }


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    columns_sql = ", ".join(f"double({column})" for column in columns)
    unpivoted_df = df.selectExpr(f"posexplode(array({columns_sql})) AS (series, value)")
    return unpivoted_df.filter("abs(value) < double('inf')")


def _log_scale_buckets(df: DataFrame, columns: Sequence[str]) -> list[_Bucket]:
    bucket_sql = f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_LOG_UNIT})"
    bucketed_df = _unpivot_finite_values(df, columns).selectExpr(
        "series AS parent", f"{bucket_sql} AS cell", "value"
    )
    return _count_buckets(bucketed_df, [(column, 0) for column in columns])


def _split_buckets(df: DataFrame, buckets: Sequence[_Bucket]) -> list[_Bucket]:
    columns = sorted({bucket.column for bucket in buckets})
    bounds = create_local_df(
        df.sparkSession,
        [
            (n, columns.index(bucket.column), bucket.low, bucket.high)
            for n, bucket in enumerate(buckets)
        ],
        "parent int, series int, low double, high double",
    )
    bucket_sql = f"floor((value - low) / (high - low) * {BUCKETS_PER_SPLIT})"
    bucketed_df = (
        _unpivot_finite_values(df, columns)
        .join(F.broadcast(bounds), "series")
        .filter("value >= low AND value <= high")
        .selectExpr("parent", f"{bucket_sql} AS cell", "value")
    )
    return _count_buckets(
        bucketed_df, [(bucket.column, bucket.first) for bucket in buckets]
    )


def _count_buckets(
    bucketed_df: DataFrame, parents: Sequence[tuple[str, int]]
) -> list[_Bucket]:
    """Return non-empty buckets in ascending order. Each parent is a (column, first rank) pair."""
    histogram = bucketed_df.groupBy("parent", "cell").agg(
        F.count("*"), F.min("value"), F.max("value")
    )
    rank_offsets, buckets = defaultdict(int), []
    for parent, _, count, low, high in sorted(histogram.collect()):
        column, parent_first_rank = parents[parent]
        first_rank = parent_first_rank + rank_offsets[parent]
        buckets.append(_Bucket(column, low, high, first_rank, first_rank + count - 1))
        rank_offsets[parent] += count
    return buckets
