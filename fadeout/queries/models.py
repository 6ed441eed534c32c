"""Queries that train, tune, evaluate and apply churn models.

Unless stated otherwise, models are fitted on the cohort's training split, with features
standardized over the whole cohort, and score users in both splits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.ml import ablation, explain, metrics
from fadeout.ml.models import MODELS, apply_model, fit_on_split
from fadeout.ml.preparation import Scaler, get_test_rows, get_train_rows, with_split
from fadeout.ml.search import GRIDS, LOSS_FACTORS, tune
from fadeout.operators.profile import unpivot_features, reindex_by_feature
from fadeout.periods import DEFAULT_CALENDAR
from fadeout.plans import backtest, model_job, retraining, scoring
from fadeout.queries.features import BACKTEST_ANCHORS
from fadeout.schema import PLAY
from fadeout.session import run_concurrently
from fadeout.sources.feature_csv import parse_valid_csv_rows
from fadeout.sources.tables import read_cohort, read_events, read_table
from fadeout.storage import create_scratch_dir

COMPARISON_MODELS = (
    "logistic_l1",
    "naive_bayes",
    "random_forest",
    "boosted_trees_tuned",
)
EARLIER_ANCHOR = date(2017, 4, 19)
SCORING_DAY = date(2017, 5, 13)


def logistic_l2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users with the baseline L2-regularized logistic regression."""
    return _fit_and_score(spark, sf_dir, "logistic_l2")


def logistic_l1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users with the tuned L1-regularized logistic regression."""
    return _fit_and_score(spark, sf_dir, "logistic_l1")


def naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users with multinomial naive Bayes, fitting min-max scaling on the training split."""
    return _fit_and_score(spark, sf_dir, "naive_bayes")


def random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users with a random forest of 200 deep trees."""
    return _fit_and_score(spark, sf_dir, "random_forest")


def boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users with the baseline boosted model (80 shallow trees)."""
    return _fit_and_score(spark, sf_dir, "boosted_trees")


def boosted_trees_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users with the tuned boosted model (200 deeper trees)."""
    return _fit_and_score(spark, sf_dir, "boosted_trees_tuned")


def logistic_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 5-fold CV AUCs for 12 penalty settings and the refitted best model's test AUC."""
    return tune(_split_cohort(spark, sf_dir), GRIDS["logistic"]).report


def forest_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 5-fold CV AUCs for 10 random forests and the refitted best model's test AUC."""
    return tune(_split_cohort(spark, sf_dir), GRIDS["forest"]).report


def boosted_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 5-fold CV AUCs for 3 boosted tree depths and the refitted best model's test AUC."""
    return tune(_split_cohort(spark, sf_dir), GRIDS["boosted"]).report


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return train and test metrics for one model per family, ranked by AUC."""
    cohort = _split_cohort(spark, sf_dir)
    models = {name: MODELS[name] for name in COMPARISON_MODELS}
    output = create_scratch_dir(spark, "comparison")
    metrics_df = model_job.measure_models(
        cohort, Scaler.standard(cohort), models, output
    )
    return model_job.with_auc_rank(metrics_df)


def coefficient_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by their signed coefficient in the tuned logistic model."""
    model = fit_on_split(_split_cohort(spark, sf_dir), MODELS["logistic_l1"])
    return explain.weight_ranking(spark, model)


def churn_risk_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to three risk factors per user predicted to churn by the tuned logistic model."""
    cohort = _split_cohort(spark, sf_dir)
    return explain.top_risk_factors(fit_on_split(cohort, MODELS["logistic_l1"]), cohort)


def logistic_l1_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the L1 regularization path to show the order in which features enter the model."""
    cohort = _split_cohort(spark, sf_dir)
    return explain.lasso_path(
        get_train_rows(cohort), Scaler.standard(cohort), LOSS_FACTORS
    )


def feature_group_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the baseline logistic model without each feature group (log, window or recency)."""
    return ablation.ablate_groups(_split_cohort(spark, sf_dir))


def tree_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by importance in the random forest and the tuned boosted model."""
    cohort = _split_cohort(spark, sf_dir)
    names = ("random_forest", "boosted_trees_tuned")
    models = run_concurrently(
        spark, lambda name: fit_on_split(cohort, MODELS[name]), names
    )
    return explain.importance_ranking(spark, dict(zip(names, models)))


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the baseline rule, which predicts churn for users with no third-window plays."""
    is_inactive = F.col(PLAY.recency) > len(DEFAULT_CALENDAR.windows[2].days)
    predictions = _split_cohort(spark, sf_dir).withColumn("prediction", is_inactive)
    return metrics.prediction_metrics(predictions, ["split"])


def auc_from_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each raw feature used on its own as a churn score."""
    scores = unpivot_features(read_cohort(spark, sf_dir), "label").withColumnRenamed(
        "value", "score"
    )
    aucs = reindex_by_feature(metrics.roc_auc(scores, ["feature_id"]))
    return aucs.fillna(0, ["positives", "negatives"])


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute naive Bayes test precision, recall and false positive rate at 101 thresholds."""
    return metrics.sweep_thresholds(get_test_rows(naive_bayes(spark, sf_dir)))


def churn_lift_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute lift and cumulative gain by naive Bayes score decile on the test split."""
    return metrics.lift_by_decile(get_test_rows(naive_bayes(spark, sf_dir)))


def batch_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the exported cohort with a saved and reloaded naive Bayes model."""
    exported_df = parse_valid_csv_rows(read_table(spark, sf_dir, "feature_csv"))
    model = fit_on_split(_split_cohort(spark, sf_dir), MODELS["naive_bayes"])
    if model is None:
        return apply_model(None, exported_df, "uid")
    output = create_scratch_dir(spark, "predictions")
    model.save(spark, f"{output}/model")
    return scoring.score_with_saved_model(exported_df, f"{output}/model", output)


def out_of_time_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the baseline logistic model on one snapshot and evaluate it on one 12 days later."""
    plays, downloads = read_events(spark, sf_dir)
    return backtest.validate_out_of_time(
        plays, downloads, EARLIER_ANCHOR, DEFAULT_CALENDAR.anchor
    )


def model_retrain_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain at three weekly anchors, promoting each model only if it beats the current one."""
    events = read_events(spark, sf_dir)
    model_dir = create_scratch_dir(spark, "models")
    versions = [
        retraining.retrain(*events, anchor, model_dir) for anchor in BACKTEST_ANCHORS
    ]
    return retraining.build_version_table(spark, versions)


def score_current_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users active in the last 33 days with a model trained on the labelled period."""
    output = create_scratch_dir(spark, "current-scores")
    return scoring.score_users_on(*read_events(spark, sf_dir), SCORING_DAY, output)


def _split_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_split(read_cohort(spark, sf_dir))


def _fit_and_score(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    cohort = _split_cohort(spark, sf_dir)
    return apply_model(
        fit_on_split(cohort, MODELS[name]), cohort, "uid", "split", "label"
    )
