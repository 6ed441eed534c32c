"""Tests for near-duplicate detection against a brute-force reference, including oversized nodes."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fadeout.llm import near_dedup, queries, queries_sql, skew
from fadeout.llm.chosen_path import ChosenPathConfig
from fadeout.llm.components import connected_components
from fadeout.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fadeout.llm.shingles import link_within_groups, shingle_sets, compute_signatures
from fadeout.session import create_local_df
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def plain_shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_connected_components(ids, edges) -> dict:
    components = {i: {i} for i in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {i: min(members) for i, members in components.items()}


def cluster_by_brute_force(texts: list[str], threshold_pct: int) -> dict:
    indexed_sets = list(enumerate(map(plain_shingles, texts)))
    pairs = combinations(indexed_sets, 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return reference_connected_components(range(len(texts)), edges)


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture
def group_sizes(monkeypatch) -> list[list[int]]:
    """Record the sizes of the groups compared pairwise in each ``link_within_groups`` call."""
    sizes = []

    def record_sizes(members_df, *args):
        sizes.append(
            [row["count"] for row in members_df.groupBy("group").count().collect()]
        )
        return link_within_groups(members_df, *args)

    monkeypatch.setattr(near_dedup, "link_within_groups", record_sizes)
    return sizes


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.near_copies(spark, small_data),
        small_data,
        queries_sql.NEAR_DUPLICATES_SQL,
    )


@given(st.lists(st.text("aAbÉé \t\n\x0b\x1c ", max_size=30), min_size=2, max_size=5))
def test_hashing_preserves_shingle_set_and_intersection_sizes(texts):
    set_pairs = list(zip(shingle_sets(pa.array(texts), 5), map(plain_shingles, texts)))
    assert all(len(hashed) == len(reference) for hashed, reference in set_pairs)
    assert all(
        len(np.intersect1d(a, b)) == len(x & y)
        for (a, x), (b, y) in pairwise(set_pairs)
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    def make_text(pair_id: int, n_shingles: int) -> str:
        return " ".join(f"{pair_id}-{n}" for n in range(n_shingles + 4))

    texts = [
        make_text(pair_id, n) for pair_id in range(400) for n in (100, 85 - pair_id % 2)
    ]
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts), ChosenPathConfig(0.85)),
        "component_id",
    )
    assert actual == {i: i - 1 if i % 4 == 1 else i for i in range(800)}


def test_recall_with_few_trees_matches_theoretical_estimate(spark):
    config = ChosenPathConfig(0.85, recall=0.9, max_depth=4)
    texts = [
        " ".join(f"{pair_id}-{i}" for i in range(n))
        for pair_id in range(1000)
        for n in (104, 89)
    ]
    signatures_df = compute_signatures(documents(spark, texts), 5).withColumnRenamed(
        "n_shingles", "load"
    )
    paths_df = config.descend(signatures_df.withColumn("nodes", config.roots()))
    collisions_df = (
        paths_df.groupBy(F.expr("doc_id div 2 AS pair"), "node")
        .count()
        .filter("count = 2")
    )
    recall = collisions_df.select("pair").distinct().count() / 1000
    assert (
        recall == pytest.approx(1 - config.miss_rate(config.trees, 4), abs=0.12)
        and recall < 1
    )
    assert (
        queries.NEAR_DEDUP_CONFIG.miss_rate(queries.NEAR_DEDUP_CONFIG.trees, 4) < 1e-6
    )


def test_oversized_nodes_match_brute_force_with_bounded_group_sizes(spark, group_sizes):
    template = generate_text(200, 1)
    chain_words = generate_text(600, 2).split()
    texts = [mutate_text(template, 1 + n % 7, n) for n in range(300)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), ChosenPathConfig(0.8, 0.9999, 12, max_depth=8)
    )
    assert collect_by_id(result_df, "component_id") == cluster_by_brute_force(texts, 80)
    assert len(group_sizes) == 2 and max(map(max, group_sizes)) <= 4 * 12


def test_large_near_duplicate_cluster_scales_linearly(spark, group_sizes):
    texts = [f"{generate_text(100, 3)} {n}" for n in range(1500)]
    result_df = find_near_duplicates(
        documents(spark, texts), ChosenPathConfig(0.85, leaf_size=50)
    )
    assert set(collect_by_id(result_df, "component_id").values()) == {0}
    (sizes,) = group_sizes
    assert max(sizes) <= 150 and sum(sizes) < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (7, LONG_TEXT + " more", "c"),
        (8, LONG_TEXT[:1_500_000], "c"),
        (9, "SAID  twice\nover", "c"),
        (10, "said twice", "c"),
        (None, "lowest", "c"),
    ]
    docs_df = make_edge_case_documents(spark, EDGE_CASE_ROWS + extra_rows)
    duplicate_of = {7: 4, 9: 6}
    expected = [
        (
            i,
            len(plain_shingles(text or "")),
            duplicate_of.get(i, i),
            i not in duplicate_of,
        )
        for i, text, _ in EDGE_CASE_ROWS + extra_rows
    ]
    assert_same_rows(find_near_duplicates(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df, [row for row in docs_df.collect() if row.doc_id not in duplicate_of]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_edge_case_documents(spark, [])).collect() == []


@pytest.mark.parametrize("broadcast_rows", [0, 10_000], ids=["salted", "broadcast"])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    ids = random.Random(1).sample(range(-200, 200), 400)
    edges = [
        *pairwise(ids[:60]),
        *((max(ids[60:]), i) for i in ids[60:300]),
        (ids[399], ids[399]),
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    expected = reference_connected_components(ids, edges)
    assert_same_rows(
        result_df,
        [
            (i, component_id)
            for i, component_id in expected.items()
            if i != component_id
        ],
    )
