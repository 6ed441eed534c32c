"""DuckDB reference SQL for log data quality, activity over time and churn by segment."""

from fadeout.queries.features_sql import (
    ACTIVITY,
    IN_LABEL_WINDOW,
    LABELLED_TABLE,
    IN_OBSERVATION_PERIOD,
    valid_plays_sql,
)
from fadeout.queries.logs_sql import WINDOW_ID
from fadeout.queries.preparation_sql import trim_outliers_sql


def _daily_quality_sql(
    kind: str, integer_columns: list[str], is_out_of_range: str
) -> str:
    columns_sql = ", ".join(integer_columns)
    return f"""
        SELECT '{kind}' AS kind, log_date, count(*) AS n_rows,
               count(*) FILTER (NOT complete) AS incomplete,
               count(*) FILTER (complete AND {is_out_of_range}) AS out_of_range,
               count(*) FILTER (complete AND NOT {is_out_of_range}) AS valid,
               count(*) - count(DISTINCT ({columns_sql}, device, song_name, singer)) AS repeated,
               count(*) FILTER (make_timestamp(epoch_us(loaded_at))::DATE > log_date + 1) AS late
        FROM (SELECT *, log_date IS NOT NULL
                        AND list_count([{columns_sql}]) = {len(integer_columns)} AS complete
              FROM {kind}_events)
        GROUP BY ALL
    """


DAILY_QUALITY = " UNION ALL ".join(
    [
        _daily_quality_sql(
            "play",
            ["uid", "song_id", "song_type", "play_time", "song_length", "paid_flag"],
            "(song_length <= 0 OR play_time < 0)",
        ),
        _daily_quality_sql("down", ["uid", "song_id", "some_flag"], "false"),
    ]
)

HEAVY_USERS = f"""
    WITH days AS (
        SELECT uid, log_date, count(*) AS n, sum(play_time::DOUBLE) AS seconds
        FROM {valid_plays_sql()} GROUP BY ALL)
    SELECT uid, sum(n)::BIGINT AS plays, count(*) AS active_days,
           count(*) FILTER (seconds > 86400) AS impossible_days,
           max(n) AS max_day_plays, max(seconds) AS max_day_seconds,
           sum(n) / (SELECT sum(n) FROM days) AS play_share
    FROM days GROUP BY uid HAVING impossible_days > 0
"""

PRESENCE_PATTERNS = f"""
    WITH seen AS (SELECT kind, uid, list({WINDOW_ID}) AS windows FROM {ACTIVITY} GROUP BY ALL),
    patterns AS (
        SELECT kind, array_to_string([list_contains(windows, w)::INT FOR w IN [1, 2, 3, 4]], '')
               AS pattern
        FROM seen)
    SELECT kind, pattern, count(*) AS users, pattern[:3] != '000' AS in_cohort,
           count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share
    FROM patterns WHERE pattern != '0000' GROUP BY kind, pattern
"""

COHORT_FUNNEL = f"""
    WITH cohort AS ({LABELLED_TABLE}), activity AS {ACTIVITY},
    users AS (
        SELECT uid, uid IN (SELECT uid FROM activity WHERE {IN_LABEL_WINDOW}) AS active,
               CASE WHEN uid IN (SELECT uid FROM ({trim_outliers_sql("cohort")})) THEN 'kept'
                    WHEN uid IN (SELECT uid FROM cohort) THEN 'trimmed'
                    WHEN uid IN (SELECT uid FROM activity WHERE kind = 'down' AND {IN_OBSERVATION_PERIOD})
                        THEN 'download_only'
                    WHEN uid IN (SELECT uid FROM activity WHERE {IN_LABEL_WINDOW})
                        THEN 'label_window_only'
                    ELSE 'no_valid_event' END AS outcome
        FROM (SELECT uid FROM play_events UNION SELECT uid FROM down_events) WHERE uid IS NOT NULL)
    SELECT outcome, count(uid) AS users, count(*) FILTER (NOT active) AS inactive
    FROM (VALUES ('kept'), ('trimmed'), ('download_only'), ('label_window_only'),
                 ('no_valid_event')) outcomes(outcome)
    LEFT JOIN users USING (outcome) GROUP BY outcome
"""

DAILY_ENGAGEMENT = f"""
    SELECT log_date, count(DISTINCT uid) AS active_users,
           count(DISTINCT uid) FILTER (kind = 'play') AS players,
           count(DISTINCT uid) FILTER (kind = 'down') AS downloaders,
           count(*) FILTER (kind = 'play') AS plays, count(*) FILTER (kind = 'down') AS downloads,
           sum(seconds) AS play_sum, avg(ratio) AS play_perc
    FROM {ACTIVITY} GROUP BY log_date
"""

COHORT_RETENTION = f"""
    WITH firsts AS (SELECT uid, min(log_date) AS first_day FROM {ACTIVITY} GROUP BY uid),
    sizes AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
    SELECT first_day, log_date - first_day AS day_offset, cohort_users,
           count(DISTINCT uid) AS active_users, count(DISTINCT uid) / cohort_users AS retention
    FROM {ACTIVITY} JOIN firsts USING (uid) JOIN sizes USING (first_day)
    GROUP BY first_day, day_offset, cohort_users
"""

INACTIVITY_GAPS = f"""(
    SELECT uid, log_date AS last_active, max(log_date) OVER () AS horizon,
           lead(log_date) OVER (PARTITION BY uid ORDER BY log_date) AS returned_on
    FROM (SELECT DISTINCT uid, log_date FROM {ACTIVITY}))"""

RETURN_RATES = f"""
    SELECT silent_days::INT AS silent_days, count(*) AS silences, count(returned_on) AS returned,
           count(returned_on) / count(*) AS return_rate
    FROM {INACTIVITY_GAPS} JOIN range(1, 34) lengths(silent_days)
      ON silent_days <= coalesce(returned_on - last_active - 1, horizon - last_active)
    GROUP BY ALL
"""

_CHURN_RATE_AGGREGATES = "count(*) AS users, count(*) FILTER (label) AS churned, avg(label::INT) AS churn_rate"

CHURN_BY_RECENCY = f"""
    SELECT days_from_lastplay,
           (sign(play_freq_1st) + sign(play_freq_2nd) + sign(play_freq_3rd))::INT AS active_windows,
           {_CHURN_RATE_AGGREGATES},
           avg(label::INT) / (SELECT nullif(avg(label::INT), 0) FROM user_features) AS lift
    FROM user_features GROUP BY days_from_lastplay, active_windows
"""

CHURN_BY_DEVICE = f"""
    WITH mains AS (
        SELECT uid, device FROM {valid_plays_sql()} WHERE {IN_OBSERVATION_PERIOD} GROUP BY uid, device
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, device) = 1)
    SELECT device, {_CHURN_RATE_AGGREGATES} FROM mains JOIN ({LABELLED_TABLE}) USING (uid) GROUP BY device
"""

CHURN_BY_SINGER = f"""
    SELECT singer, count(*) AS plays, count(DISTINCT uid) AS listeners,
           count(DISTINCT uid) FILTER (label) AS churned, churned / listeners AS churn_rate
    FROM {valid_plays_sql()} JOIN ({LABELLED_TABLE}) USING (uid) WHERE {IN_OBSERVATION_PERIOD} GROUP BY singer
"""

SURVIVAL_CURVE = f"""
    WITH days AS (SELECT DISTINCT uid, log_date FROM {ACTIVITY}),
    followed AS (
        SELECT *, max(log_date) OVER () AS horizon,
               lead(log_date) OVER (PARTITION BY uid ORDER BY log_date) AS next_day
        FROM days),
    users AS (
        SELECT min(log_date + 12) FILTER (log_date + 12 < coalesce(next_day, horizon + 1)) AS churn,
               (coalesce(churn, max(horizon)) - min(log_date))::INTEGER AS tenure
        FROM followed GROUP BY uid),
    counted AS (
        SELECT tenure_days, count(*) AS at_risk,
               count(churn) FILTER (tenure = tenure_days) AS churned,
               count(*) FILTER (tenure = tenure_days AND churn IS NULL) AS censored
        FROM (SELECT DISTINCT tenure AS tenure_days FROM users) JOIN users ON tenure >= tenure_days
        GROUP BY tenure_days)
    SELECT *, churned / at_risk AS hazard,
           product(1 - churned / at_risk) OVER (ORDER BY tenure_days) AS survival
    FROM counted
"""
