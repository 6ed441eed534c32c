"""Labelled snapshots at multiple anchor dates, feature drift and out-of-time validation."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.ml.metrics import roc_auc
from fadeout.ml.models import MODELS, Learner, apply_model, fit_model
from fadeout.ml.preparation import TEST, TRAIN, get_train_rows
from fadeout.operators.features import DEFAULT_RULES, ChurnRules, labelled_snapshots
from fadeout.operators.profile import population_stability
from fadeout.session import run_concurrently
from fadeout.storage import checkpoint, write_table


def write_snapshots(
    plays: DataFrame,
    downloads: DataFrame,
    anchors: Sequence[date],
    output: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one partition of ``output/snapshots`` per anchor date and return their union.

    An anchor with no users gets an empty partition. Partitions of other anchors are left unchanged.
    """
    snapshots = checkpoint(labelled_snapshots(plays, downloads, anchors, rules))

    def write_partition(anchor: date) -> DataFrame:
        snapshot_df = snapshots.filter(F.col("anchor") == anchor).drop("anchor")
        written_df = write_table(snapshot_df, f"{output}/snapshots/anchor={anchor}")
        return written_df.select(F.lit(anchor).alias("anchor"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(plays.sparkSession, write_partition, sorted(set(anchors))),
    )


def compute_snapshot_drift(
    plays: DataFrame,
    downloads: DataFrame,
    baseline_anchor: date,
    current_anchor: date,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each feature's population stability between two snapshots. Needs no current labels."""
    snapshots = checkpoint(
        labelled_snapshots(plays, downloads, [baseline_anchor, current_anchor], rules)
    )
    return population_stability(
        snapshots.filter(F.col("anchor") == baseline_anchor),
        snapshots.filter(F.col("anchor") == current_anchor),
    )


def validate_out_of_time(
    plays: DataFrame,
    downloads: DataFrame,
    train_anchor: date,
    test_anchor: date,
    learner: Learner = MODELS["logistic_l2"],
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit the scaler and model on the training snapshot only, then evaluate on both snapshots."""
    if rules.calendar.moved_to(train_anchor).windows[-1].last >= test_anchor:
        raise ValueError("the training labels must be known before the test anchor")
    split = F.when(F.col("anchor") == train_anchor, TRAIN).otherwise(TEST)
    snapshots = labelled_snapshots(plays, downloads, [train_anchor, test_anchor], rules)
    labelled_df = checkpoint(snapshots).withColumn("split", split)

    scored_df = apply_model(
        fit_model(get_train_rows(labelled_df), learner),
        labelled_df,
        "split",
        "anchor",
        "label",
    )
    split_stats = scored_df.groupBy("split", "anchor").agg(
        F.count("*").alias("users"),
        F.count_if("label").alias("churned"),
        F.avg("score").alias("mean_score"),
    )
    return split_stats.join(
        roc_auc(scored_df, ["split"]).selectExpr("split", "auc AS auc_scores"), "split"
    )
