"""Tests that compare scaled sketches with exact shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from fadeout.llm.fingerprints import (
    downsample_sketch,
    containment,
    fingerprint_documents,
    merge_sketches,
    jaccard_similarity,
    scaled_sketch,
)
from fadeout.llm.tables import read_corpus_table
from fadeout.session import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def sketch_text_pairs(spark, pairs: list[tuple[str, str]], scale: int):
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    return pairs_df.select(
        *(scaled_sketch(column, scale).alias(column) for column in "ab")
    )


def test_estimates_are_exact_at_scale_one(spark):
    text = generate_text(60, 1)
    pairs = [
        (text, f"{text[100:].upper()}\n{generate_text(30, 2)}"),
        ("a b", "A  b"),
        ("a b", "ab"),
    ]
    metrics = (
        containment("a", "b", 1),
        jaccard_similarity("a", "b"),
        F.size(merge_sketches("a", "b", scale=1)),
    )
    set_pairs = [(shingles(a), shingles(b)) for a, b in pairs]
    expected = [
        (len(a & b) / len(a), len(a & b) / len(a | b), len(a | b)) for a, b in set_pairs
    ]
    assert sketch_text_pairs(spark, pairs, 1).select(*metrics).collect() == expected


def test_containment_detects_short_passage_in_long_text(spark):
    passage = " ".join(LONG_TEXT.split()[-400:])
    unrelated_text = " ".join(map(str, range(400)))
    pairs = [
        (text, LONG_TEXT)
        for text in (passage, f"{passage} {unrelated_text}", unrelated_text)
    ]
    actual = (
        sketch_text_pairs(spark, pairs, 8)
        .select(containment("a", "b"), F.size("b"))
        .collect()
    )
    assert [row[0] for row in actual] == [1, pytest.approx(0.5, abs=0.15), 0]
    assert actual[0][1] == pytest.approx(len(shingles(LONG_TEXT)) / 8, rel=0.02)


def test_merged_and_downsampled_sketches_match_full_text_sketch(spark):
    words = generate_text(900, 3).split()
    halves_df = sketch_text_pairs(
        spark, [(" ".join(words[:504]), " ".join(words[500:]))], 4
    )
    (full_sketch,) = (
        sketch_text_pairs(spark, [(" ".join(words), "")], 20).select("a").first()
    )
    assert (
        halves_df.select(downsample_sketch(merge_sketches("a", "b"), 20)).first()[0]
        == full_sketch
        != []
    )


def test_empty_sketches_match_each_other_and_have_null_containment(spark):
    sketches_df = sketch_text_pairs(spark, [(None, ""), (" ", generate_text(99, 4))], 8)
    actual = sketches_df.select(
        jaccard_similarity("a", "b"), containment("a", "b")
    ).collect()
    assert actual == [(1, None), (0, None)]


def test_distinguishes_short_texts_with_no_sampled_hash(spark):
    sketches_df = sketch_text_pairs(
        spark, [(f"good morning {n}", f"cheap shoes {n}") for n in range(100)], 8
    )
    metrics_df = sketches_df.select(
        F.size("a"), jaccard_similarity("a", "b"), jaccard_similarity("a", "a")
    )
    assert set(metrics_df.collect()) == {(1, 0, 1)}
    assert {row[0] for row in sketches_df.select(containment("a", "a")).collect()} == {
        1,
        None,
    }
    for a, b, merged in sketches_df.select(
        "a", "b", merge_sketches("a", "b")
    ).collect():
        assert merged == (
            sorted(value for value in a + b if value < 2**60) or [min(a + b)]
        )


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (7, LONG_TEXT, None),
        (8, f"{LONG_TEXT} {generate_text(99, 5)}", None),
    ]
    result_df = fingerprint_documents(
        make_edge_case_documents(spark, EDGE_CASE_ROWS + extra_rows)
    )
    actual = collect_by_id(result_df, "fingerprint")
    assert (
        result_df.count() == len(EDGE_CASE_ROWS + extra_rows)
        and actual[1] == actual[2] == actual[3] == ""
    )
    assert actual[4] == actual[7] != actual[8] and re.fullmatch(
        "([0-9a-f]{16})+", actual[4]
    )
    assert fingerprint_documents(make_edge_case_documents(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, tiny_data):
    plan = get_executed_plan(fingerprint_documents(read_corpus_table(spark, tiny_data)))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
