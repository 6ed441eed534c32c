"""Batch scoring of a new cohort, or of users as of a given date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.ml.models import MODELS, ChurnModel, Learner, apply_model, fit_model
from fadeout.operators.features import DEFAULT_RULES, ChurnRules, labelled_snapshots
from fadeout.schema import PLAY
from fadeout.storage import checkpoint, write_table


def score_with_saved_model(
    features_df: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score raw features using only a saved model, and write the result to ``output/scores``."""
    model = ChurnModel.load(features_df.sparkSession, model_path)
    return write_table(model.score(features_df, "uid"), f"{output}/scores")


def score_users_on(
    plays: DataFrame,
    downloads: DataFrame,
    score_date: date,
    output: str,
    learner: Learner = MODELS["logistic_l1"],
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on the calendar's labelled snapshot, then score users observed before ``score_date``.

    Overwrites only that date's partition of ``output/scores``; other partitions are left unchanged.
    """
    train_anchor = rules.calendar.anchor
    snapshots = checkpoint(
        labelled_snapshots(plays, downloads, [train_anchor, score_date], rules)
    )
    model = fit_model(snapshots.filter(F.col("anchor") == train_anchor), learner)
    scores = apply_model(
        model, snapshots.filter(F.col("anchor") == score_date), "uid", PLAY.recency
    )
    return write_table(scores, f"{output}/scores/score_date={score_date}")
