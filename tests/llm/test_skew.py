"""Tests for skew-safe joins and prefix sums."""

from itertools import accumulate

from pyspark.sql import functions as F

from fadeout.llm.skew import BROADCAST_ROWS, skew_safe_left_join, with_prefix_sums
from tests.helpers import assert_same_rows
from tests.llm.corpora import get_executed_plan


def test_large_table_join_spreads_hot_key_across_partitions(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 10 = 0, nullif(id, 0), 7) AS key", "id"
    )
    lookup_df = spark.range(0, 1000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_safe_left_join(
        skewed_df, lookup_df, "key", "id", table_rows=BROADCAST_ROWS + 1
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "Broadcast" not in get_executed_plan(joined_df) and max(sizes) < 0.25 * sum(
        sizes
    )


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(0, 1000, numPartitions=5).selectExpr(
        "id", "id % 7 AS a", "1L AS b"
    )
    result_df = with_prefix_sums(df, [F.desc("id")], a_before="a", b_before="b")
    ids = range(999, -1, -1)
    expected = zip(ids, accumulate((i % 7 for i in ids), initial=0), range(1000))
    assert_same_rows(result_df.select("id", "a_before", "b_before"), expected)
    assert "SinglePartition" not in get_executed_plan(result_df)
