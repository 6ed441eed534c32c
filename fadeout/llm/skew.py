"""Joins and prefix sums that stay parallel under key skew."""

from operator import add

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from fadeout.session import create_local_df
from fadeout.storage import checkpoint

BROADCAST_ROWS = 250_000
NUM_SALTS = 128
ROWS_PER_TASK = 100_000


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a narrow DataFrame and count its rows in one pass for :func:`skew_safe_left_join`.

    A filtered table is often tiny, in which case it is coalesced to one partition per core.
    """
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, F.count("*").alias("rows")))
    n_rows = observation.get["rows"]
    cores = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(max(cores, n_rows // ROWS_PER_TASK, 2)), n_rows


def skew_safe_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    table_rows: int | None = None,
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to ``lookup_df``, which has one narrow row per ``key``.

    The lookup table is broadcast if its row count, ``table_rows``, is given and is at most
    ``BROADCAST_ROWS``. Otherwise the join key is salted with a hash of the ``spread_by`` column.
    Lookup rows are replicated only for the salts that occur, so rare keys need no extra copies.
    """
    if table_rows is not None and table_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, "left")
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def with_prefix_sums(df: DataFrame, order_by: list, **sum_cols: str) -> DataFrame:
    """Add an exclusive prefix sum, ordered by ``order_by``, for each ``name=column``.

    Rows are range-partitioned and summed per partition; only the partition totals are collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("part", F.spark_partition_id())
    )
    offsets, running_totals = [], [0] * len(sum_cols)
    for partition_id, *totals in sorted(
        sorted_df.groupBy("part").sum(*sum_cols.values()).collect()
    ):
        offsets.append((partition_id, *running_totals))
        running_totals = list(map(add, running_totals, totals))
    schema = ", ".join(["part int", *(f"{name} long" for name in sum_cols)])
    offsets_df = create_local_df(df.sparkSession, offsets, schema)
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: F.col(name) + F.sum(column).over(window) - F.col(column)
        for name, column in sum_cols.items()
    }
    return (
        sorted_df.join(F.broadcast(offsets_df), "part")
        .withColumns(prefix_sums)
        .drop("part")
    )
