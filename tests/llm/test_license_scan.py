"""Tests for patience alignment and license detection in synthetic text."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fadeout.llm import queries
from fadeout.llm.license_scan import find_licenses
from fadeout.llm.license_templates import TEMPLATES, Template
from fadeout.llm.patience import align, longest_increasing_subsequence
from tests.helpers import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

MIT = next(
    t.text for t in TEMPLATES if t.text.startswith("Permission is hereby granted")
)
NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
}


def test_query_finds_all_notice_spans_without_false_positives(spark, small_data):
    matches_by_id = collect_by_id(queries.license_matches(spark, small_data), "matches")
    for row in corpora.read_parquet_rows(small_data):
        offsets = [(row["text"].find(notice), notice) for notice in NOTICES]
        expected = [
            (start, start + len(n), NOTICES[n], 1.0)
            for start, n in sorted(offsets)
            if start >= 0
        ]
        assert matches_by_id.pop(row["doc_id"]) == expected
    assert not matches_by_id


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"The 𝒳 {generate_text(30, n)}\n{t.text.upper()}\nof the end"
        for n, t in enumerate(TEMPLATES)
    ]
    matches_by_id = collect_by_id(find_licenses(documents(spark, texts)), "matches")
    for n, template in enumerate(TEMPLATES):
        start = texts[n].index("\n") + 1
        assert [(m.start, *m[2:]) for m in matches_by_id[n]] == [
            (start, template.license, 1)
        ], template


def test_coverage_counts_words_matched_in_order(spark):
    words = MIT.replace("/", " ").split()
    reworded = [f"other{n}" if n % 10 == 5 else word for n, word in enumerate(words)]
    commented = [
        f"{word}\n * remark" if n % 5 == 0 else word for n, word in enumerate(words)
    ]
    variants = (reworded, commented, words[:40], words[::-1], words[45:] + words[:45])
    matches_by_id = collect_by_id(
        find_licenses(documents(spark, map(" ".join, variants))), "matches"
    )
    coverages = [[match.coverage for match in matches_by_id[n]] for n in range(5)]
    assert coverages == [[pytest.approx(0.9, abs=0.01)], [1], [], [], []]


def test_matches_short_notices_with_inserted_words(spark):
    verbose_notice = "Licensed under the terms and conditions of the MIT License"
    texts = [
        verbose_notice,
        *(f"Licensed under the {'very ' * n}MIT License" for n in range(11)),
    ]
    matches_by_id = collect_by_id(find_licenses(documents(spark, texts)), "matches")
    assert matches_by_id == {
        n: [(0, len(text), "MIT", 1.0)] for n, text in enumerate(texts)
    }


def test_insertion_tolerance_does_not_merge_adjacent_notices(spark):
    notice = "Licensed under the MIT License"
    texts = [
        f"Licensed under the terms and conditions of the MIT License. {notice}",
        f"It is under the MIT License, and so is this: {notice}",
        f"{notice}, which is much shorter than Apache License Version 2.0",
    ]
    matches_by_id = collect_by_id(find_licenses(documents(spark, texts)), "matches")
    assert [[m.license for m in matches_by_id[n]] for n in range(3)] == [
        ["MIT"] * 2,
        ["MIT"] * 2,
        ["MIT"],
    ]


def test_other_license_name_is_not_treated_as_insertion(spark):
    text = "Released under the Zlib License, which is much like the MIT License"
    assert find_licenses(documents(spark, [text])).first().licenses == []


def test_ignores_unrelated_text_with_similar_wording(spark):
    texts = ["Released under the Zlib License", "MIT is under the river"]
    licenses_by_id = collect_by_id(find_licenses(documents(spark, texts)), "licenses")
    assert licenses_by_id == {0: [], 1: []}


def test_breaks_ties_by_template_order(spark):
    templates = [Template(name, "free for all to use") for name in ("first", "second")]
    result_df = find_licenses(documents(spark, ["Free for all to use"]), templates)
    assert result_df.first().licenses == ["first"]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (7, f"{LONG_TEXT} {MIT} {MIT}", None),
        (8, "All rights reserved. " * 500, None),
    ]
    result_df = find_licenses(
        make_edge_case_documents(spark, EDGE_CASE_ROWS + extra_rows)
    )
    counts_df = result_df.selectExpr(
        "doc_id", "size(matches)", "array_min(matches.coverage)"
    )
    assert_same_rows(
        counts_df,
        [*((i, 0, None) for i, *_ in EDGE_CASE_ROWS), (7, 2, 1.0), (8, 500, 1.0)],
    )
    assert find_licenses(make_edge_case_documents(spark, [])).collect() == []


def test_aligns_words_unique_only_within_a_gap():
    text = "x a the y b z the c".split()
    template = "a q the q b q the c".split()
    assert align(text, template) == [(1, 0), (2, 2), (4, 4), (6, 6), (7, 7)]


@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_align_pairs_equal_words_in_order_and_fully_matches_identical_text(
    text, template
):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(pairs))
    assert len(align(template, template)) == len(template)


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert not any(
        list(c) == sorted(c) for c in combinations(values, len(subsequence) + 1)
    )
