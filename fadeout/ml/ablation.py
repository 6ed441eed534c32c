"""Feature ablation: measure each feature group's importance by refitting the model without it.

Coefficients cannot show this for correlated features, because the others compensate for a
dropped one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.ml.linear import Logistic
from fadeout.ml.metrics import roc_auc
from fadeout.ml.models import MODELS, fit_model
from fadeout.ml.preparation import TEST, TRAIN, Scaler, get_test_rows, get_train_rows
from fadeout.schema import DOWN, FEATURES, PLAY, WINDOW_SUFFIXES
from fadeout.session import run_concurrently, create_local_df
from fadeout.storage import checkpoint

FEATURE_GROUPS = {
    "none": (),
    "plays": (*PLAY.window_features, PLAY.recency),
    "downloads": (*DOWN.window_features, DOWN.recency),
    **{
        f"window_{number}": tuple(name for name in FEATURES if name.endswith(suffix))
        for number, suffix in enumerate(WINDOW_SUFFIXES, 1)
    },
    "recency": (PLAY.recency, DOWN.recency),
}

_REPORT_SCHEMA = "dropped string, n_features int, train_loss double, test_loss double, test_auc double"


def ablate_groups(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    estimator: Logistic = MODELS["logistic_l2"],
) -> DataFrame:
    """Return mean log losses and test AUC with each group dropped. Requires a ``split`` column."""
    scaler = Scaler.standard(df)

    def score_without(group: str) -> DataFrame | None:
        # A feature with no scaler range is set to 0 for every row.
        ranges = {
            name: pair
            for name, pair in scaler.ranges.items()
            if name not in groups[group]
        }
        model = fit_model(get_train_rows(df), estimator, replace(scaler, ranges=ranges))
        if model is None:
            return None
        # Compute the loss from the log-odds so it stays finite when a score rounds to 0 or 1.
        neg_margin = (
            F.when(F.col("label"), -1).otherwise(1) * model.classifier.log_odds()
        )
        return checkpoint(
            model.score(df, "split", "label", "inputs").select(
                F.lit(group).alias("dropped"),
                F.lit(len(FEATURES) - len(groups[group])).alias("n_features"),
                *("split", "label", "score"),
                (
                    F.greatest(neg_margin, F.lit(0))
                    + F.log1p(F.exp(-F.abs(neg_margin)))
                ).alias("loss"),
            )
        )

    results = run_concurrently(df.sparkSession, score_without, groups)
    if any(result is None for result in results):
        return create_local_df(df.sparkSession, [], _REPORT_SCHEMA)
    scored = reduce(DataFrame.union, results)
    mean_losses = (
        F.expr(f"avg(if(split = '{s}', loss, NULL)) AS {s}_loss") for s in (TRAIN, TEST)
    )
    aucs = roc_auc(get_test_rows(scored), ["dropped"]).selectExpr(
        "dropped", "auc AS test_auc"
    )
    return (
        scored.groupBy("dropped", "n_features")
        .agg(*mean_losses)
        .join(aucs, "dropped", "left")
    )
