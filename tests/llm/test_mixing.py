"""Tests for source mixing: token targets, block packing and even interleaving."""

import math
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fadeout.llm import queries, skew
from fadeout.llm.mixing import (
    round_robin_weights,
    golden_stride,
    mix_sources,
    named_weights,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)

WEIGHTS = {"web": 6, "books": 3, None: 1}
ROWS = [
    (n, generate_text(5 + n % 40, n), [*WEIGHTS, "spam"][n % 4]) for n in range(800)
]


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_reference_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1))))
    targets = {}
    while True:
        rate = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 2.0 * sizes[s]
            for s, weight in weights.items()
            if rate * weight > 2 * sizes[s]
        }
        if not capped:
            return sizes, targets | {s: rate * weight for s, weight in weights.items()}
        targets |= capped
        weights = {s: weight for s, weight in weights.items() if s not in capped}


def assert_meets_targets(usage_df, rows: list[tuple]) -> None:
    sizes, targets = compute_reference_targets(rows)
    usage_rows = usage_df.collect()
    sampled_tokens = Counter()
    expected = [
        (i, count_tokens(text), sizes[source], targets[source])
        for i, text, source in rows
    ]
    assert_same_rows([row[:4] for row in usage_rows], expected)
    for row in usage_rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert dict(sampled_tokens) == pytest.approx(targets, abs=1)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_edge_case_documents(spark, ROWS),
        named_weights(WEIGHTS),
        0.7,
        block_words=16,
    )


def test_query_meets_every_source_target(spark, small_data):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(small_data)
    ]
    assert_meets_targets(queries.source_mix(spark, small_data), rows)


def test_slots_contain_full_blocks_and_every_prefix_matches_weights(mix):
    segments = (
        mix.segments.drop("identity")
        .orderBy("slot", "block_offset")
        .toPandas()
        .fillna("")
    )
    slots = segments.groupby("slot")
    assert (slots.words.cumsum() - segments.words == segments.block_offset).all()
    assert (slots.words.sum() != 16).sum() <= len(WEIGHTS) and (
        slots.source.nunique() == 1
    ).all()
    assert list(slots.groups) == list(range(len(slots))) and len(slots) > 700
    for source, weight in WEIGHTS.items():
        source_mask = slots.source.first() == (source or "")
        assert abs(np.cumsum(source_mask - weight / 10)).max() < 5
        assert segments[segments.source == (source or "")].epoch.is_monotonic_increasing


def test_reshuffles_each_epoch(mix):
    web_df = mix.segments.where("source = 'web' AND first_word = 0").orderBy(
        "slot", "block_offset"
    )
    rows = web_df.collect()
    first_epoch, second_epoch = (
        [row.doc_id for row in rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != sorted(first_epoch) == list(range(0, 800, 4))
    assert len(second_epoch) > 100 and second_epoch != first_epoch[: len(second_epoch)]


def test_mix_is_independent_of_row_order_partitioning_and_join_strategy(
    spark, mix, monkeypatch, many_partitions
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    docs_df = make_edge_case_documents(spark, ROWS[::-1]).repartition(5)
    recomputed_mix = mix_sources(docs_df, named_weights(WEIGHTS), 0.7, block_words=16)
    assert_same_rows(recomputed_mix.segments.drop("row"), mix.segments.drop("row"))


def test_repeats_whole_documents_according_to_usage(spark, mix):
    docs_df = make_edge_case_documents(spark, ROWS)
    mixed_rows = mix.documents(docs_df, in_slot_order=True).collect()
    expected_counts = {
        row.doc_id: math.floor(row.taken / row.size + 0.5)
        for row in mix.usage().collect()
    }
    assert Counter(row.doc_id for row in mixed_rows) == Counter(expected_counts)
    assert set(mixed_rows) <= set(docs_df.collect()) and {
        row.source for row in mixed_rows[:30]
    } == set(WEIGHTS)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    mix = queries.training_mix(docs_df)
    assert_meets_targets(mix.usage(), EDGE_CASE_ROWS)
    mixed_df = mix.documents(docs_df)
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs_df.columns and doc_counts[6] in (2, 3, 4)
    assert [doc_counts[i] for i in (1, 2, 3, 5, None)] == [0, 0, 0, 2, 2]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_handles_empty_or_blank_input(spark, rows):
    usage_df = mix_sources(
        make_edge_case_documents(spark, rows), round_robin_weights(1)
    ).usage()
    assert [row[1:5] for row in usage_df.collect()] == [(0, 0, 0, 0)] * len(rows)


def test_oversized_budget_is_capped_at_max_epochs(spark):
    mix = mix_sources(
        make_edge_case_documents(spark, ROWS[:20]),
        F.sqrt("source_size"),
        9,
        max_epochs=3,
    )
    assert all(row.taken == 3 * row.size for row in mix.usage().collect())


@given(st.integers(1, 10**13))
def test_stride_is_coprime_with_slot_count_and_approximates_golden_ratio(n_slots):
    stride = golden_stride(n_slots)
    assert (
        math.gcd(stride, n_slots) == 1
        and abs(stride - n_slots * (5**0.5 - 1) / 2) <= 65
    )
