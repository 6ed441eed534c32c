"""Tests for the tree model queries: hyperparameters, scoring, comparison and feature importance."""

import pytest

from fadeout.ml.bayes import NaiveBayes
from fadeout.ml.linear import Logistic
from fadeout.ml.models import MODELS
from fadeout.queries import models
from fadeout.session import run_concurrently
from fadeout.sources.tables import read_cohort
from tests.helpers import pairwise_auc

RANDOM_FOREST_PARAMS = {
    "featureSubsetStrategy": "4",
    "impurity": "gini",
    "bootstrap": True,
    "subsamplingRate": 1,
}
GBT_PARAMS = {"stepSize": 0.1, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}
GBT_PARAMS |= {"lossType": "logistic", "minInfoGain": 0}


def get_tree_size_params(estimators: list, fixed_params: dict) -> tuple[int, int, int]:
    """Check the fixed MLlib params and return (total trees, max depth, min instances per node)."""
    assert all(
        {name: e.getOrDefault(name) for name in fixed_params} == fixed_params
        for e in estimators
    )
    (size_params,) = {(e.getMaxDepth(), e.getMinInstancesPerNode()) for e in estimators}
    return (
        sum(
            e.getMaxIter() if fixed_params is GBT_PARAMS else e.getNumTrees()
            for e in estimators
        ),
        *size_params,
    )


def get_forest_size_params(forest) -> tuple[int, int, int]:
    return get_tree_size_params(
        [block.estimator() for block in forest.blocks()], RANDOM_FOREST_PARAMS
    )


def test_models_have_expected_hyperparameters(spark):
    l2, l1, bayes, forest, *gbts = MODELS.values()
    assert (l2, l1, bayes) == (
        Logistic("l2", 10),
        Logistic("l1", 0.01),
        NaiveBayes(0.5),
    )
    assert get_forest_size_params(forest) == (200, 25, 10)
    assert [get_tree_size_params([gbt.estimator()], GBT_PARAMS) for gbt in gbts] == [
        (80, 5, 4),
        (200, 8, 24),
    ]
    assert all(
        m.max_train_rows >= 100_000 and m.partitions > 1 for m in (forest, *gbts)
    )


def test_full_size_models_score_all_users_and_meet_recency_baseline(spark, small_data):
    auc_tolerances = {
        models.random_forest: 0.05,
        models.boosted_trees: 0.1,
        models.boosted_trees_tuned: 0.1,
    }
    cohort_pdf = read_cohort(spark, small_data).toPandas()
    for query, result in zip(
        auc_tolerances,
        run_concurrently(spark, lambda q: q(spark, small_data), auc_tolerances),
    ):
        columns = (
            "uid:bigint,split:string,label:boolean,score:double,prediction:boolean"
        )
        assert result.schema.simpleString() == f"struct<{columns}>"
        scores_pdf = result.toPandas()
        assert (
            sorted(scores_pdf.uid) == sorted(cohort_pdf.uid)
            and scores_pdf.score.between(0, 1).all()
        )
        assert (scores_pdf.prediction == (scores_pdf.score > 0.5)).all()
        test_pdf = scores_pdf[scores_pdf.split == "test"].merge(cohort_pdf)
        baseline_auc = pairwise_auc(test_pdf.days_from_lastplay, test_pdf.label)
        assert (
            pairwise_auc(test_pdf.score, test_pdf.label)
            >= baseline_auc - auc_tolerances[query]
        )


def test_model_comparison_ranks_one_model_per_family(spark, small_data, few_trees):
    ranked_pdf = (
        models.model_comparison(spark, small_data).orderBy("auc_rank").toPandas()
    )
    assert len(ranked_pdf) == 8 and ranked_pdf.auc_scores.min() > 0.7
    for _, group in ranked_pdf.groupby("split"):
        assert (
            list(group.auc_rank) == [1, 2, 3, 4]
            and group.auc_scores.is_monotonic_decreasing
        )
    assert {*ranked_pdf.model} == {
        "logistic_l1",
        "naive_bayes",
        "random_forest",
        "boosted_trees_tuned",
    }


def test_importances_cover_all_features_of_both_tree_models(
    spark, tiny_data, few_trees
):
    by_model = (
        models.tree_feature_importance(spark, tiny_data).toPandas().groupby("model")
    )
    assert dict(by_model.feature.nunique()) == {
        "boosted_trees_tuned": 23,
        "random_forest": 23,
    }
    assert list(by_model.importance.sum()) == pytest.approx([1, 1])
