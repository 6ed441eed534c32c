"""Summary statistics and drift metrics for the features of a labelled table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.operators.percentiles import find_percentiles
from fadeout.schema import FEATURES
from fadeout.session import create_local_df

# Percentiles reported in a profile, keyed by output column name.
PERCENTILES = {
    "p1": 0.01,
    "p2_5": 0.025,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p97_5": 0.975,
    "p99": 0.99,
}
RANK_ERROR = 0.001


def unpivot_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one row per user and feature, with its index (``feature_id``) and ``value``."""
    features_sql = ", ".join(f"double({name})" for name in FEATURES)
    return df.selectExpr(
        *passthrough_cols, f"posexplode(array({features_sql})) AS (feature_id, value)"
    )


def reindex_by_feature(
    stats_df: DataFrame,
    extra_cols: Sequence[str] = (),
    extra_values: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Turn at most one row per ``feature_id`` into exactly one row per named ``feature``.

    ``extra_values`` maps each feature to its values for the double columns in ``extra_cols``.
    """
    feature_lookup = create_local_df(
        stats_df.sparkSession,
        [
            (n, name, *(extra_values[name] if extra_cols else ()))
            for n, name in enumerate(FEATURES)
        ],
        ", ".join(
            ["feature_id int, feature string", *(f"{c} double" for c in extra_cols)]
        ),
    )
    return feature_lookup.join(F.broadcast(stats_df), "feature_id", "left").drop(
        "feature_id"
    )


def profile_features(
    df: DataFrame, percentiles: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Return each feature's count, mean, sample standard deviation, min, max and exact percentiles.

    Pass precomputed ``percentiles`` to skip the scans needed to compute them.
    """
    percentiles = percentiles or find_percentiles(
        df, FEATURES, list(PERCENTILES.values())
    )
    stats_df = (
        unpivot_features(df)
        .groupBy("feature_id")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return reindex_by_feature(stats_df, list(PERCENTILES), percentiles).selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        "mean",
        "stddev",
        "min_value",
        *PERCENTILES,
        "max_value",
    )


def approximate_percentiles(
    df: DataFrame,
    quantiles: Sequence[float] = tuple(PERCENTILES.values()),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return an ``estimate`` per feature and quantile ``q`` in one pass, via mergeable sketches."""
    # Target half the allowed error, since merging sketches across many partitions adds more.
    percentile_expr = F.percentile_approx(
        "value", list(quantiles), round(2 / rank_error)
    )
    estimates_df = (
        unpivot_features(df)
        .groupBy("feature_id")
        .agg(F.count("value").alias("n"), percentile_expr.alias("estimates"))
    )
    return (
        reindex_by_feature(estimates_df)
        .select(
            "*", F.posexplode(F.lit([float(q) for q in quantiles])).alias("index", "q")
        )
        .selectExpr(
            "feature", "q", "coalesce(n, 0) AS n", "estimates[index] AS estimate"
        )
    )


def compare_classes(df: DataFrame) -> DataFrame:
    """Return each feature's mean and median by churn class, and its correlation with the label."""
    class_exprs = {
        f: (f"if(label, {f}, NULL)", f"if(NOT label, {f}, NULL)") for f in FEATURES
    }
    percentiles = find_percentiles(
        df, [c for pair in class_exprs.values() for c in pair], [0.5]
    )
    medians = {
        feature: [percentiles[c][0] for c in pair]
        for feature, pair in class_exprs.items()
    }
    correlation_sql = """
        if(min(value) < max(value) AND min(label) < max(label),
           covar_pop(value, double(label)) / (stddev_pop(value) * stddev_pop(double(label))),
           NULL)
    """
    stats_df = (
        unpivot_features(df, "label")
        .groupBy("feature_id")
        .agg(
            F.expr("avg(if(label, value, NULL)) AS mean_churned"),
            F.expr("avg(if(NOT label, value, NULL)) AS mean_retained"),
            F.expr(f"{correlation_sql} AS label_corr"),
        )
    )
    return reindex_by_feature(
        stats_df, ["median_churned", "median_retained"], medians
    ).select(
        *("feature", "mean_churned", "mean_retained"),
        *("median_churned", "median_retained", "label_corr"),
    )


def population_stability(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each feature's mean in two cohorts and its population stability index (PSI).

    Values are binned at the baseline cohort's exact deciles, with duplicate edges removed. Bin
    counts are smoothed by adding 0.5 so that the PSI stays finite when a bin is empty. As a rule of
    thumb, a PSI above 0.25 means that a model trained on the baseline cohort should be retrained.
    """
    deciles = find_percentiles(
        baseline_df, FEATURES, [decile / 10 for decile in range(1, 10)]
    )
    bin_edges = create_local_df(
        baseline_df.sparkSession,
        [(n, sorted(set(deciles[name]) - {None})) for n, name in enumerate(FEATURES)],
        "feature_id int, edges array<double>",
    )
    combined_df = baseline_df.withColumn("is_later", F.lit(False)).unionByName(
        current_df.withColumn("is_later", F.lit(True))
    )
    bin_number = " + ".join(f"if(value > get(edges, {n}), 1, 0)" for n in range(9))
    bin_stats = (
        unpivot_features(combined_df, "is_later")
        .join(F.broadcast(bin_edges), "feature_id")
        .groupBy("feature_id", F.expr(bin_number))
        .agg(
            F.expr("count_if(NOT is_later) AS n_earlier"),
            F.expr("count_if(is_later) AS n_later"),
            F.expr("sum(if(is_later, 0, value)) AS sum_earlier"),
            F.expr("sum(if(is_later, value, 0)) AS sum_later"),
        )
    )
    proportion_exprs = (
        f"(n_{cohort} + 0.5D) / sum(n_{cohort} + 0.5D) OVER (PARTITION BY feature_id) AS {cohort}"
        for cohort in ("earlier", "later")
    )
    return reindex_by_feature(
        bin_stats.selectExpr("*", *proportion_exprs)
        .groupBy("feature_id")
        .agg(
            F.expr("try_divide(sum(sum_earlier), sum(n_earlier)) AS mean_earlier"),
            F.expr("try_divide(sum(sum_later), sum(n_later)) AS mean_later"),
            F.expr("sum((later - earlier) * ln(later / earlier)) AS stability_index"),
        )
    )
