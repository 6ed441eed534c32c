"""Tests for held-out accuracy and the per-class language models. The insults are synthetic."""

import os
import random
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fadeout.llm import queries, toxicity
from fadeout.llm.kneser_ney import (
    CLASSES,
    BIGRAM_COLUMNS,
    START_TOKEN,
    ClassModels,
    bigram_hash,
    count_ngrams,
)
from fadeout.llm.toxicity import THRESHOLD, fit_toxicity
from fadeout.session import create_local_df
from tests.helpers import assert_same_rows, pairwise_auc, collect_stage_metrics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)

# A single word, a stem with several suffixes, and a bigram whose words are non-toxic on their own.
INSULTS = ["dolt", *(f"grobb{suffix}" for suffix in "aeiouy"), *["get lost"] * 3]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_terms(terms: list[str], seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(25, rng.random())} {rng.choice(terms)}" for _ in range(4)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text_with_terms(INSULTS if n % 5 == 0 else ["get", "lost"], n))
        for n in range(10, 800)
    ]
    rows += [
        (1000 + 5 * n, f"{generate_text_with_terms(INSULTS, 0)} parsnip")
        for n in range(50)
    ]
    labels = [(i, int(i % 5 == 0)) for i, _ in rows]
    labels += [(1, 0), (2, 0), (5, None), (6, 0), (6, 0), (None, 1), (999_999, 1)]
    docs = make_edge_case_documents(
        spark, EDGE_CASE_ROWS + [(*row, "a") for row in rows]
    )
    return fit_toxicity(docs, create_local_df(spark, labels, LABEL_SCHEMA))


def test_classifies_held_out_documents_accurately(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(
        row["doc_id"] for row in read_parquet_rows(data_dir)
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    test_set = scores[scores.held_out].merge(
        pd.DataFrame(read_parquet_rows(data_dir, "labels"))
    )
    assert pairwise_auc(test_set.score, test_set.toxic) > 0.97
    assert test_set.predicted[test_set.toxic == 1].mean() > 0.9
    assert test_set.predicted[test_set.toxic == 0].mean() < 0.01


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, configure):
    docs = documents(
        spark,
        (
            generate_text_with_terms(INSULTS if n % 3 else ["fine"], n)
            for n in range(90)
        ),
    )
    rows = [(n, int(n % 3 > 0), zlib.crc32(b"%d" % n) % 4 == 2) for n in range(90)]
    true_labels, flipped_labels = (
        [(n, toxic ^ (held_out and flip)) for n, toxic, held_out in rows]
        for flip in (0, 1)
    )
    baseline_model = queries.toxicity_model(
        docs, create_local_df(spark, true_labels, LABEL_SCHEMA)
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    refit_model = queries.toxicity_model(
        docs.repartition(5), create_local_df(spark, flipped_labels, LABEL_SCHEMA)
    )
    assert_same_rows(
        baseline_model.models.continuation, refit_model.models.continuation
    )
    assert_same_rows(baseline_model.score(docs), refit_model.score(docs))


def test_flags_insults_unseen_suffixes_and_bigrams_but_not_duplicates_or_rare_words(
    spark, model
):
    toxic = [["DOLT!"], ["grobbesque"], ["get lost"]]
    non_toxic = [["get", "lost"], ["parsnip"], ["neverseen"]]
    texts = [
        generate_text_with_terms(terms, seed=-n)
        for n, terms in enumerate(toxic + non_toxic, 5000)
    ]
    scores = collect_by_id(model.score(documents(spark, texts)), "score")
    assert [scores[n] >= THRESHOLD for n in range(6)] == [True] * 3 + [False] * 3


def test_learns_bigram_of_infrequent_words(spark):
    # Each of 2,500 fillers occurs 96 times, and "soggy" and "turnip" 72 times, half in each class.
    rng, fillers, rows = random.Random(1), [f"w{n}" for n in range(2500)], []
    for iteration in range(96):
        words = rng.sample(fillers, len(fillers))
        texts = [words[start : start + 50] for start in range(0, len(words), 50)]
        if iteration < 72:
            texts[0][10], texts[0][11 if iteration % 2 else 30] = "soggy", "turnip"
        rows += [(" ".join(text), iteration % 2) for text in texts]
    labels = create_local_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(rows)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, [text for text, _ in rows]), labels)
    test_texts = ["w1 soggy turnip w2", "w1 soggy w2 turnip", "w1 turnip soggy w2"]
    scores = collect_by_id(model.score(documents(spark, test_texts)), "score")
    assert scores[0] > 0.9 and max(scores[1], scores[2]) < 0.55


def test_duplicate_documents_count_as_one_context(spark):
    texts = [f"w{n} fine day {generate_text(100, n)}" for n in range(1000)] * 2
    texts += ["what a fine day"] * 20_000
    labels = create_local_df(
        spark, [(n, int(n >= 1000)) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels)
    result = model.score(documents(spark, ["one fine day"])).first()
    assert result.toxic_log_likelihood == pytest.approx(
        result.ordinary_log_likelihood, abs=1e-9
    )


def test_neutral_word_adjacent_to_insults_does_not_affect_score(spark):
    nouns = ["dolt" if n % 2 else f"w{n + 1}" for n in range(400)]
    texts = [f"w{n} the {noun} w{n + 2} {noun}" for n, noun in enumerate(nouns)]
    labels = create_local_df(spark, [(n, n % 2) for n in range(400)], LABEL_SCHEMA)
    model = fit_toxicity(documents(spark, texts), labels)
    scores = collect_by_id(
        model.score(documents(spark, ["the day", "der Tag", "the dolt"])), "score"
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[2] >= THRESHOLD


def test_fit_uses_one_python_worker_per_task_and_shuffles_half_the_bigrams_per_stage(
    spark, monkeypatch
):
    plans = []
    shuffle_counts = []
    original_stored = toxicity._stored

    def spy_stored(df, purpose):
        results = []
        plans.append(df.select("*")._jdf.queryExecution().executedPlan().toString())
        stages = collect_stage_metrics(
            spark, lambda: results.append(original_stored(df, purpose))
        )
        shuffle_counts.extend(
            stage.shuffleWriteRecords() for stage in stages if purpose == "word-pairs"
        )
        return results[0]

    monkeypatch.setattr(toxicity, "_stored", spy_stored)
    texts = [" ".join(f"w{n}x{position}" for position in range(50)) for n in range(100)]
    labels = create_local_df(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    fit_toxicity(documents(spark, texts), labels)
    assert (
        max(plan.count("MapInArrow") + plan.count("ArrowEvalPython") for plan in plans)
        == 1
    )
    assert sum(shuffle_counts) == 5000 and max(shuffle_counts) < 2750


def test_ngram_filter_uses_same_hash_as_spark(spark):
    docs = documents(spark, [f"naïve 日本語 {'long' * 20} a b a b", "", "other words"])
    bigrams_df = count_ngrams(docs, "doc_id", *BIGRAM_COLUMNS).where("doc_id = 0")
    hashes = np.array(bigrams_df.select(bigram_hash()).collect(), np.int64).view(
        np.uint64
    )
    assert_same_rows(
        count_ngrams(
            docs, "doc_id", *BIGRAM_COLUMNS, wanted=lambda h: np.isin(h, hashes)
        ),
        bigrams_df,
    )


def test_join_scoring_matches_broadcast_scoring(spark, model):
    texts = [
        generate_text_with_terms([term], n)
        for n, term in enumerate([*INSULTS, "grobbesque", "neverseen"])
    ]
    docs = make_edge_case_documents(
        spark, EDGE_CASE_ROWS + [(7, text, "a") for text in texts]
    )
    join_model = replace(model, max_broadcast_rows=0)
    assert_same_rows(join_model.score(docs), model.score(docs))
    assert_same_rows(join_model.drop_toxic(docs), model.drop_toxic(docs))
    for df in (model.score(docs).select("doc_id", "score"), model.drop_toxic(docs)):
        assert "Join" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_conditional_probabilities_sum_to_one(spark, model):
    vocab_df = model.models.continuation.select("word")
    words_df = vocab_df.union(create_local_df(spark, [("neverseen",)], "word string"))
    histories_df = words_df.union(
        create_local_df(spark, [(START_TOKEN,)], "word string")
    ).toDF("history")
    probs_df = model.models.probabilities(histories_df.crossJoin(words_df))
    assert (
        model.models.discounted.count()
        and probs_df.where(F.least(*CLASSES) <= 0).isEmpty()
    )
    sums_df = probs_df.groupBy("history").sum(*CLASSES).drop("history")
    np.testing.assert_allclose(sums_df.collect(), 1)


def test_marked_bigram_is_discounted_and_interpolated_with_continuation_counts(spark):
    bigram_schema = "history string, word string"
    counts_schema = "ordinary long, toxic long"
    continuations = [
        ("other", False, 5, 4),
        ("get", False, 2, 2),
        ("lost", False, 1, 2),
    ]
    models = ClassModels.estimate(
        create_local_df(
            spark, [("get", "lost", 0, 6)], f"{bigram_schema}, {counts_schema}"
        ),
        create_local_df(
            spark,
            [("get", 10, 10), (START_TOKEN, 10, 10)],
            f"history string, {counts_schema}",
        ),
        create_local_df(
            spark, continuations, f"word string, marked boolean, {counts_schema}"
        ),
    )
    probs_df = models.probabilities(
        create_local_df(spark, [("get", "lost"), (START_TOKEN, "lost")], bigram_schema)
    )
    pooled_prob = (1 + 2 + 1) / 20
    np.testing.assert_allclose(
        np.transpose(probs_df.orderBy(F.desc("history")).select(*CLASSES).collect()),
        [[pooled_prob, pooled_prob], [0.525 + 0.475 * pooled_prob, pooled_prob]],
    )


def test_edge_case_rows(spark, model):
    toxic_tail_text = generate_text(100_000, 1) + " dolt, ka" * 10_000
    docs = make_edge_case_documents(
        spark, [*EDGE_CASE_ROWS, (7, toxic_tail_text, None)]
    )
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.score >= THRESHOLD] == [7]
    assert len({row[1:] for row in scored if row.doc_id in (1, 2, 3)}) == 1
    assert_same_rows(model.drop_toxic(docs), make_edge_case_documents(spark))


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [], None),
        (EDGE_CASE_ROWS[:3], [(1, 0)], 0),
        (EDGE_CASE_ROWS[4:], [(6, 1), (6, 0)], 1),
    ],
    ids=["no rows", "only ordinary", "only toxic"],
)
def test_scores_are_constant_when_a_class_is_missing(spark, rows, labels, score):
    docs = make_edge_case_documents(spark, rows)
    scores = (
        fit_toxicity(docs, create_local_df(spark, labels, LABEL_SCHEMA))
        .score(docs)
        .collect()
    )
    assert [round(row.score, 6) for row in scores] == [score] * len(rows)
