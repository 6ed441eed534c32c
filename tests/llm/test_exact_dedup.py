"""Tests for exact deduplication and the Bloom filters it uses."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fadeout.llm import queries, queries_sql
from fadeout.llm.bloom import BloomFilter
from fadeout.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)


def test_query_matches_reference_sql(spark, small_data):
    result_df = queries.exact_copies(spark, small_data)
    assert_matches_sql(result_df, small_data, queries_sql.EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize("max_filter_bytes", [1, 1 << 20])
def test_normalization_only_collapses_ascii_whitespace(spark, max_filter_bytes):
    texts = [
        "a b",
        "a\tb",
        "a \r\n\v\f b",
        " a b",
        "\na  b",
        "a b ",
        "A b",
        "a b",
        "ab",
    ]
    result_df = find_exact_duplicates(documents(spark, texts), max_filter_bytes)
    assert collect_by_id(result_df, "keep_id") == dict(
        enumerate([0, 0, 0, 3, 3, 5, 6, 7, 8])
    )
    assert collect_by_id(result_df, "text_sha256")[2] == sha256(b"a b").hexdigest()


def test_handles_edge_case_rows(spark):
    extra_rows = [(7, LONG_TEXT, "c"), (8, LONG_TEXT + ".", "c"), (None, "lowest", "c")]
    docs_df = make_edge_case_documents(spark, EDGE_CASE_ROWS + extra_rows)
    min_id, max_id = -(2**63), 2**63 - 1
    expected = [
        *((i, i, 1, True) for i in (3, 5, 8, None, max_id)),
        *((i, i, 2, True) for i in (1, 4, 6, 6, min_id)),
        *((i, keep_id, 2, False) for i, keep_id in ((2, 1), (7, 4), (None, min_id))),
    ]
    assert_same_rows(find_exact_duplicates(docs_df).drop("text_sha256"), expected)

    deduped_df = drop_exact_duplicates(docs_df)
    expected_deduped = {
        row
        for row in docs_df.collect()
        if row.doc_id not in (2, 7) and row[:3] != extra_rows[2]
    }
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, expected_deduped)


def test_handles_empty_input(spark):
    docs_df = make_edge_case_documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )


def test_bloom_filter_flags_all_duplicates_across_partitions_with_few_false_positives(
    spark,
):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 < 3 THEN id % 15000 ELSE id END AS key"
    df = spark.range(0, 30_000, numPartitions=7).selectExpr(key_expr)
    is_candidate = BloomFilter.of(df, "key", times=2).might_hold("key").cast("int")
    counts_df = df.groupBy("key").count().withColumn("suspect", is_candidate)
    positive_rates = dict(
        counts_df.groupBy(F.col("count") > 1).avg("suspect").collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.03


def test_bloom_filter_respects_max_bytes_without_false_negatives(spark):
    df = spark.range(20_000)
    bloom_filter = BloomFilter.of(df, "id", max_bytes=4096)
    assert (
        len(bloom_filter.bits.value) == 4096
        and df.filter(bloom_filter.might_hold("id")).count() == 20_000
    )
