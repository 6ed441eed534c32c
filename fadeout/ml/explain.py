"""Churn explainability: feature rankings, per-user risk factors and feature correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession

from fadeout.functions.text import double
from fadeout.ml.linear import TERMS, Logistic
from fadeout.ml.models import ChurnModel, build_training_set
from fadeout.ml.preparation import Scaler
from fadeout.schema import MODEL_FEATURES
from fadeout.session import create_local_df


def rank_features(values: Sequence[float]) -> list[tuple[str, float, int]]:
    """Return (feature, value, rank) tuples, sorted by signed value descending and then by name."""
    ordered = sorted(
        zip(MODEL_FEATURES, values, strict=True), key=lambda p: (-p[1], p[0])
    )
    return [(feature, value, rank) for rank, (feature, value) in enumerate(ordered, 1)]


def weight_ranking(spark: SparkSession, model: ChurnModel | None) -> DataFrame:
    """Rank a linear model's weights, starting with the one that increases churn risk most."""
    rows = rank_features(model.classifier.weights) if model else []
    return create_local_df(
        spark, rows, "feature string, weight double, weight_rank int"
    )


def importance_ranking(
    spark: SparkSession, models: Mapping[str, ChurnModel | None]
) -> DataFrame:
    """Rank the feature importances of each tree model. They sum to 1 per model."""
    rows = [
        (name, *ranked)
        for name, model in models.items()
        if model
        for ranked in rank_features(model.classifier.importances())
    ]
    schema = "model string, feature string, importance double, importance_rank int"
    return create_local_df(spark, rows, schema)


def top_risk_factors(
    model: ChurnModel | None, df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top risk factors for each user that a linear model predicts will churn.

    ``contribution`` is what a feature adds to the log-odds, relative to an average user. Only
    positive contributions are included.
    """
    if model is None:
        schema = "uid bigint, score double, reason_rank int, feature string, contribution double"
        return create_local_df(df.sparkSession, [], schema)
    terms = ", ".join(
        f"struct({double(-weight)} * inputs[{index}] AS relief, '{feature}' AS feature)"
        for index, (feature, weight) in enumerate(
            zip(MODEL_FEATURES, model.classifier.weights)
        )
    )
    top_terms = (
        f"posexplode(slice(sort_array(array({terms})), 1, {top_n:d})) AS (place, term)"
    )
    return (
        model.score(df, "uid", "inputs")
        .filter("prediction")
        .selectExpr("uid", "score", top_terms)
        .filter("term.relief < 0")
        .selectExpr(
            *("uid", "score", "place + 1 AS reason_rank"),
            *("term.feature", "-term.relief AS contribution"),
        )
    )


def lasso_path(
    train_df: DataFrame, scaler: Scaler, c_values: Sequence[float]
) -> DataFrame:
    """Return L1 logistic coefficients and objective per inverse regularisation strength ``c``."""
    training_set = build_training_set(train_df, scaler)
    rows = []
    if training_set.smaller_class:
        models = Logistic.fit_all(training_set, [Logistic("l1", c) for c in c_values])
        for c, model in zip(c_values, models):
            coefficients = zip(TERMS, [*model.weights, model.intercept])
            rows += [
                (c, term, weight, model.objective) for term, weight in coefficients
            ]
    schema = "c double, term string, weight double, objective double"
    return create_local_df(train_df.sparkSession, rows, schema)


def input_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of the 23 inputs; null if one is constant."""
    scaler = Scaler.standard(df)
    varying = {
        name: index
        for index, name in enumerate(MODEL_FEATURES)
        if name in scaler.ranges
    }
    vectors_df = scaler.with_inputs(df).select(
        array_to_vector("inputs").alias("inputs")
    )
    matrix = None
    if varying:
        matrix = Correlation.corr(vectors_df, "inputs").first()[0].toArray().clip(-1, 1)
    rows = [
        (
            a,
            b,
            matrix[varying[a], varying[b]] if a in varying and b in varying else None,
        )
        for a, b in combinations(sorted(MODEL_FEATURES), 2)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return create_local_df(df.sparkSession, rows, schema)
