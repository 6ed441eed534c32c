"""DuckDB SQL for naive Bayes and model metrics. Iterative fits cannot be expressed this way."""

from fadeout.queries.preparation_sql import (
    SPLIT_COHORT,
    cap_and_log_sql,
    unpivot_features_sql,
)
from fadeout.schema import FEATURES, INTEGER_FEATURES

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_csv_feature_sql(position: int, name: str) -> str:
    value = f"TRY_CAST(f[{position}] AS DOUBLE)"
    is_valid = f"regexp_full_match(f[{position}], '{_NUMBER_PATTERN}') AND isfinite({value}) AND {value} >= 0"
    if name in INTEGER_FEATURES:
        return f"if({is_valid} AND {value} % 1 = 0, TRY_CAST({value} AS BIGINT), NULL) AS {name}"
    return f"if({is_valid}, {value}, NULL) AS {name}"


VALID_CSV_LINES = rf"""(
    SELECT * FROM (
        SELECT file_name, line_no,
               if(regexp_full_match(f[2], '[+-]?[0-9]+'), TRY_CAST(f[2] AS BIGINT), NULL) AS uid,
               {", ".join(_parse_csv_feature_sql(n, name) for n, name in enumerate(FEATURES, 3))},
               CASE lower(f[26]) WHEN 'true' THEN true WHEN 'false' THEN false END AS label
        FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM feature_csv)
        WHERE len(f) = 26)
    WHERE COLUMNS(*) IS NOT NULL)"""


def _naive_bayes_scores_sql(table: str, keys: str) -> str:
    scaled = "if(high > low, least(greatest((value - low) / (high - low), 0), 1), 0)"
    return f"""
        WITH train AS (
            SELECT * FROM {unpivot_features_sql(f"({cap_and_log_sql(SPLIT_COHORT)})")}
            WHERE split = 'train'),
        ranges AS (SELECT feature, min(value) AS low, max(value) AS high FROM train GROUP BY ALL),
        sums AS (
            SELECT label AS class, feature, low, high, sum({scaled}) AS total, count(*) AS members
            FROM train JOIN ranges USING (feature) GROUP BY ALL),
        thetas AS (
            SELECT *, (total + 0.5) / (sum(total) OVER (PARTITION BY class) + 11.5) AS theta
            FROM sums),
        likelihoods AS (
            SELECT {keys}, class, any_value(members) * product(pow(theta, {scaled})) AS likelihood
            FROM {unpivot_features_sql(f"({cap_and_log_sql(table)})")} JOIN thetas USING (feature)
            GROUP BY ALL)
        SELECT {keys}, sum(likelihood) FILTER (class) / sum(likelihood) AS score,
               score > 0.5 AS prediction
        FROM likelihoods GROUP BY {keys} HAVING count(*) = 2
    """


NAIVE_BAYES_SCORES = _naive_bayes_scores_sql(SPLIT_COHORT, "uid, split, label")

EXPORT_SCORES = f"""
    SELECT uid, score, prediction
    FROM ({_naive_bayes_scores_sql(VALID_CSV_LINES, "file_name, line_no, uid")})
"""

_CONFUSION_MATRIX = """
    count(*) FILTER (label AND predicted) AS tp, count(*) FILTER (NOT label AND predicted) AS fp,
    count(*) FILTER (label AND NOT predicted) AS fn,
    count(*) FILTER (NOT label AND NOT predicted) AS tn
"""
_PRECISION = "if(tp > 0, tp / (tp + fp), 0) AS precision"
_RECALL = "if(tp > 0, tp / (tp + fn), 0) AS recall"
_F1 = "if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1"

INACTIVITY_BASELINE_METRICS = f"""
    SELECT split, count(*) AS users, count(*) FILTER (label) AS churned, {_CONFUSION_MATRIX},
           (tp + tn) / users AS accuracy, {_PRECISION}, {_RECALL}, {_F1},
           (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc_labels
    FROM (SELECT *, days_from_lastplay > 11 AS predicted FROM {SPLIT_COHORT}) GROUP BY split
"""

FEATURE_AUCS = f"""
    SELECT feature, count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
           (sum(mid_rank) FILTER (label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                    + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
          FROM {unpivot_features_sql("user_features")})
    GROUP BY feature
"""

THRESHOLD_SWEEP = f"""
    SELECT threshold_pct::INT AS threshold_pct, {_CONFUSION_MATRIX}, {_PRECISION}, {_RECALL},
           if(fp > 0, fp / (fp + tn), 0) AS false_positive_rate, {_F1}
    FROM (SELECT *, score > threshold_pct / 100 AS predicted
          FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM ({NAIVE_BAYES_SCORES}))
          WHERE split = 'test')
    GROUP BY threshold_pct
"""

LIFT_BY_DECILE = f"""
    WITH ranked AS (
        SELECT *, 10 * (row_number() OVER (ORDER BY score DESC, uid) - 1) // count(*) OVER () + 1
                  AS tenth
        FROM ({NAIVE_BAYES_SCORES}) WHERE split = 'test'),
    deciles AS (
        SELECT tenth::INT AS decile, count(*) AS users, count(*) FILTER (label) AS churned,
               avg(score) AS mean_score, avg(label::INT) AS churn_rate
        FROM ranked GROUP BY tenth)
    SELECT *, churn_rate / (SELECT nullif(avg(label::INT), 0) FROM ranked) AS lift,
           sum(churned) OVER (ORDER BY decile) / nullif(sum(churned) OVER (), 0) AS captured
    FROM deciles
"""
