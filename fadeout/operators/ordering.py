"""Distributed row numbering in a global sort order."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.storage import checkpoint


def with_position(
    df: DataFrame, *order_by: Column | str, ranges: int | None = None
) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` in the given order and return the result and its row count.

    An unpartitioned ``row_number`` would sort everything in one task. Instead, rows are range
    partitioned and numbered within each partition, offset by the row count of earlier partitions.
    The sort is stable, and tied rows can span partitions, so they do not cause skew.

    Spark samples a few hundred keys per partition to find the range bounds. If the keys are wide
    and the table size is known, set ``ranges`` to the number of partitions needed.
    """
    indexed_df = df.withColumn("arrival", F.monotonically_increasing_id())
    sort_keys = [*order_by, "arrival"]
    if ranges:
        sorted_df = indexed_df.repartitionByRange(
            ranges, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = indexed_df.orderBy(*sort_keys)
    sorted_df = checkpoint(sorted_df.drop("arrival"))
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    partitions = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate(
            (partition_sizes.get(partition, 0) for partition in partitions), initial=0
        )
    )
    offset_sql = f"array({', '.join(f'{n}L' for n in offsets)})[spark_partition_id()]"
    # The lower 33 bits of this id are the row's number within its partition.
    position_sql = f"{offset_sql} + monotonically_increasing_id() % {1 << 33}L"
    return sorted_df.withColumn("position", F.expr(position_sql)), offsets[-1]
