"""DuckDB SQL for profiling, outlier trimming, feature transforms and the train/test split."""

from fadeout.schema import FEATURES, MODEL_FEATURES


def format_columns(template: str, names=FEATURES, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def unpivot_features_sql(table: str) -> str:
    return f"""(
        UNPIVOT (SELECT * REPLACE ({format_columns("{0}::DOUBLE AS {0}")}) FROM {table})
        ON {format_columns("{0}")} INTO NAME feature VALUE value)"""


def thresholds(table: str) -> str:
    return f"(SELECT {format_columns('quantile_cont({0}::DOUBLE, 0.99) AS limit_{0}')} FROM {table})"


def trim_outliers_sql(
    table: str, comparison: str = "<", fitted_on: str | None = None
) -> str:
    predicate = format_columns(
        f"{{0}} {comparison} (SELECT limit_{{0}} FROM limits)", separator=" AND "
    )
    return f"WITH limits AS {thresholds(fitted_on or table)} SELECT * FROM {table} WHERE {predicate}"


def cap_and_log_sql(table: str) -> str:
    cap_cols = [f for f in FEATURES if f.startswith("play_sum")]
    log_cols = [f for f in FEATURES if f.startswith(("play_freq", "down_singers"))]
    log_cols += ["play_songs_3rd", "play_singers_3rd"]
    return f"""
        SELECT * REPLACE ({format_columns("least({0}, 475000) AS {0}", cap_cols)},
                          {format_columns("CASE WHEN {0} > 0 THEN ln({0}) ELSE -1 END AS {0}", log_cols)})
        FROM {table}
    """


def z_scores_sql(fit_filter: str) -> str:
    def window_agg(aggregate: str) -> str:
        return f"{aggregate}({{0}}) FILTER ({fit_filter}) OVER ()"

    z_score = f"({{0}} - {window_agg('avg')}) / {window_agg('stddev_pop')}"
    return format_columns(
        f"if({window_agg('min')} < {window_agg('max')}, {z_score}, 0) AS {{0}}",
        MODEL_FEATURES,
    )


SPLIT = "if(('0x' || md5('16:' || uid)[:8])::BIGINT % 100 < 70, 'train', 'test')"
SPLIT_COHORT = f"(SELECT *, {SPLIT} AS split FROM user_features)"
TRAIN_TEST_SPLIT = f"SELECT uid, label, split FROM {SPLIT_COHORT}"

FEATURE_PROFILE = f"""
    SELECT feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
           min(value) AS min_value,
           quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.025) AS p2_5,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.975) AS p97_5,
           quantile_cont(value, 0.99) AS p99, max(value) AS max_value
    FROM {unpivot_features_sql("user_features")} GROUP BY feature
"""

FEATURE_STATS_BY_CLASS = f"""
    SELECT feature,
           avg(value) FILTER (label) AS mean_churned,
           avg(value) FILTER (NOT label) AS mean_retained,
           median(value) FILTER (label) AS median_churned,
           median(value) FILTER (NOT label) AS median_retained,
           nullif(corr(value, label::INT), 'nan'::DOUBLE) AS label_corr
    FROM {unpivot_features_sql("user_features")} GROUP BY feature
"""

CAPPED_LOG_FEATURES = cap_and_log_sql("user_features")

INPUT_CORRELATIONS = f"""
    WITH inputs AS {unpivot_features_sql(f"({CAPPED_LOG_FEATURES})")}
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
    FROM inputs a JOIN inputs b ON a.uid = b.uid AND a.feature < b.feature GROUP BY ALL
"""

MASKED_COHORT = f"""
    WITH limits AS {thresholds("user_features")}
    SELECT uid, {format_columns("if({0} < (SELECT limit_{0} FROM limits), {0}, NULL) AS {0}")}, label
    FROM user_features
"""

STRICT_TRIM = trim_outliers_sql("user_features")
INCLUSIVE_TRIM = trim_outliers_sql("user_features", "<=")

TRIM_IMPACT = f"""
    WITH cells AS {unpivot_features_sql("user_features")},
    limits AS (SELECT feature, quantile_cont(value, 0.99) AS threshold FROM cells GROUP BY ALL),
    judged AS (
        SELECT *, count(*) FILTER (value >= threshold) OVER (PARTITION BY uid) AS removals
        FROM cells JOIN limits USING (feature))
    SELECT feature, threshold,
           count(*) FILTER (value > threshold) AS above,
           count(*) FILTER (value = threshold) AS tied,
           count(*) FILTER (value >= threshold AND label) AS removed_churned,
           count(*) FILTER (value >= threshold AND removals = 1) AS removed_alone
    FROM judged GROUP BY ALL
"""

DESIGN_MATRIX = f"""
    SELECT uid, {z_scores_sql("true")}, label::DOUBLE AS label FROM ({CAPPED_LOG_FEATURES})
"""

TRAIN_ONLY_PREPARATION = f"""
    WITH cohort AS {SPLIT_COHORT},
    kept AS ({trim_outliers_sql("cohort", fitted_on="(SELECT * FROM cohort WHERE split = 'train')")})
    SELECT uid, split, {z_scores_sql("split = 'train'")}, label FROM ({cap_and_log_sql("kept")})
"""
