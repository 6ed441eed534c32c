"""DuckDB SQL for features and labels, using COUNT(DISTINCT) without pre-aggregation."""

from fadeout.queries.logs_sql import WINDOW_ID

# Inclusive start and end of each observation window, in days before the anchor date.
_WINDOWS = {"1st": (33, 23), "2nd": (22, 12), "3rd": (11, 1)}


def valid_plays_sql(events: str = "play_events") -> str:
    return f"""(
        SELECT * REPLACE (coalesce(singer, '') AS singer, coalesce(device, '') AS device),
               least(play_time / song_length, 1.0)::DOUBLE AS ratio
        FROM {events}
        WHERE log_date IS NOT NULL AND list_count([uid, song_id, song_type, paid_flag]) = 4
          AND song_length > 0 AND play_time >= 0)"""


def valid_downloads_sql(events: str = "down_events") -> str:
    return f"""(
        SELECT * REPLACE (coalesce(singer, '') AS singer) FROM {events}
        WHERE log_date IS NOT NULL AND list_count([uid, song_id, some_flag]) = 3)"""


def _get_sql_type(measure: str) -> str:
    return "DOUBLE" if measure in ("perc", "sum") else "BIGINT"


def _user_features_sql(
    kind: str, events: str, anchor: str, measures: dict[str, str]
) -> str:
    columns = ", ".join(
        f"coalesce({aggregate} FILTER (age BETWEEN {min_age} AND {max_age}), 0)::{_get_sql_type(name)}"
        f" AS {kind}_{name}_{suffix}"
        for suffix, (max_age, min_age) in _WINDOWS.items()
        for name, aggregate in measures.items()
    )
    return f"""
        SELECT uid, {columns}, min(age) FILTER (age > 0) AS days_from_last{kind},
               min(age) > 0 AS {kind}_label
        FROM (SELECT *, DATE '{anchor}' - log_date AS age FROM {events})
        WHERE age BETWEEN -11 AND 33 GROUP BY uid HAVING max(age) > 0
    """


def _window_features_sql(kind: str, events: str, measures: dict[str, str]) -> str:
    columns = ", ".join(
        f"{aggregate}::{_get_sql_type(name)} AS {kind}_{name}"
        for name, aggregate in measures.items()
    )
    return f"""
        SELECT uid, {WINDOW_ID} AS window_id, {columns}, max(log_date) AS last_{kind}
        FROM {events} WHERE window_id IS NOT NULL GROUP BY ALL
    """


_PLAY_MEASURES = {
    "freq": "count(*)",
    "perc": "avg(ratio)",
    "songs": "count(DISTINCT song_id)",
    "singers": "count(DISTINCT singer)",
    "sum": "sum(play_time)",
}
_DOWN_MEASURES = {"freq": "count(*)", "singers": "count(DISTINCT singer)"}


def labelled_table_sql(
    plays: str = "play_events",
    downloads: str = "down_events",
    anchor: str = "2017-05-01",
) -> str:
    count_cols = [
        f"down_{name}_{suffix}" for suffix in _WINDOWS for name in _DOWN_MEASURES
    ]
    return f"""
        SELECT p.* EXCLUDE (play_label), {", ".join(f"coalesce({c}, 0) AS {c}" for c in count_cols)},
               coalesce(days_from_lastdown, 60) AS days_from_lastdown,
               play_label AND down_label IS DISTINCT FROM false AS label
        FROM ({_user_features_sql("play", valid_plays_sql(plays), anchor, _PLAY_MEASURES)}) p
        LEFT JOIN ({_user_features_sql("down", valid_downloads_sql(downloads), anchor, _DOWN_MEASURES)}) d
        USING (uid)
    """


PLAY_COMPLETIONS = f"""
    SELECT log_date, {WINDOW_ID} AS window_id, uid, song_id, play_time, song_length,
           ratio AS completion_ratio
    FROM {valid_plays_sql()} WHERE window_id IS NOT NULL
"""

PLAY_WINDOW_FEATURES = _window_features_sql("play", valid_plays_sql(), _PLAY_MEASURES)
DOWN_WINDOW_FEATURES = _window_features_sql(
    "down", valid_downloads_sql(), _DOWN_MEASURES
)
PLAY_FEATURE_TABLE = _user_features_sql(
    "play", valid_plays_sql(), "2017-05-01", _PLAY_MEASURES
)
DOWN_FEATURE_TABLE = _user_features_sql(
    "down", valid_downloads_sql(), "2017-05-01", _DOWN_MEASURES
)
LABELLED_TABLE = labelled_table_sql()

IN_OBSERVATION_PERIOD = "log_date BETWEEN '2017-03-29' AND '2017-04-30'"
IN_LABEL_WINDOW = "log_date BETWEEN '2017-05-01' AND '2017-05-12'"

LABEL_RULES = f"""
    WITH p AS {valid_plays_sql()}, d AS {valid_downloads_sql()}
    SELECT uid, play_label, CASE WHEN downloader THEN no_download END AS down_label,
           play_label AND down_label IS DISTINCT FROM false AS label,
           play_label AND no_download AS label_any_activity
    FROM (SELECT DISTINCT uid,
                 uid NOT IN (SELECT uid FROM p WHERE {IN_LABEL_WINDOW}) AS play_label,
                 uid NOT IN (SELECT uid FROM d WHERE {IN_LABEL_WINDOW}) AS no_download,
                 uid IN (SELECT uid FROM d WHERE {IN_OBSERVATION_PERIOD}) AS downloader
          FROM p WHERE {IN_OBSERVATION_PERIOD})
"""

BACKTEST_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT DATE '{anchor}' AS anchor, * FROM ({labelled_table_sql(anchor=anchor)})"
    for anchor in ("2017-04-17", "2017-04-24", "2017-05-01")
)

ACTIVITY = f"""(
    SELECT 'play' AS kind, uid, log_date, play_time::DOUBLE AS seconds, ratio FROM {valid_plays_sql()}
    UNION ALL SELECT 'down', uid, log_date, 0, NULL FROM {valid_downloads_sql()})"""

USER_DAYS = f"""
    SELECT uid, log_date, count(*) FILTER (kind = 'play') AS plays,
           count(*) FILTER (kind = 'down') AS downloads,
           sum(seconds) AS play_sum, coalesce(sum(ratio), 0) AS ratio_sum
    FROM {ACTIVITY} GROUP BY ALL
"""

_INITIAL_LOAD_TEMPLATE = (
    "(SELECT * FROM {} WHERE epoch(loaded_at) < epoch(DATE '2017-05-14'))"
)
_CHANGE_DETECTION_COLUMNS = "[*COLUMNS('_freq_|_songs_|_singers_|days_from_')]"

REFRESHED_TABLE = f"""
    WITH first AS (
        SELECT uid, {_CHANGE_DETECTION_COLUMNS} AS counts_before, label AS previous_label
        FROM ({labelled_table_sql(_INITIAL_LOAD_TEMPLATE.format("play_events"), _INITIAL_LOAD_TEMPLATE.format("down_events"))})),
    latest AS (SELECT *, {_CHANGE_DETECTION_COLUMNS} AS counts FROM ({LABELLED_TABLE}))
    SELECT latest.* EXCLUDE (counts),
           CASE WHEN previous_label IS NULL THEN 'inserted'
                WHEN counts != counts_before OR label != previous_label THEN 'updated'
                ELSE 'unchanged' END AS change_type,
           previous_label
    FROM latest LEFT JOIN first USING (uid)
"""

_WITH_REPAIRED = "(FROM play_events UNION ALL FROM broken)"

REPAIRED_PLAYS = f"""
    WITH usual AS (
        SELECT song_id, song_length AS usual_length FROM {valid_plays_sql()} WHERE song_id != 0
        GROUP BY song_id, song_length
        QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, song_length) = 1),
    broken AS (
        SELECT * EXCLUDE (usual_length) REPLACE (usual_length AS song_length)
        FROM play_events LEFT JOIN usual USING (song_id)
        WHERE log_date IS NOT NULL AND list_count([uid, song_id, song_type, paid_flag]) = 4
          AND play_time >= 0 AND coalesce(play_events.song_length, 0) <= 0)
    SELECT uid, count(*) AS broken, count(song_length) AS repaired,
           avg(least(play_time / song_length, 1)) FILTER (song_length > 0) AS repaired_perc,
           any_value(earlier.label) AS label_before, any_value(later.label) AS label_after
    FROM broken LEFT JOIN ({LABELLED_TABLE}) earlier USING (uid)
    LEFT JOIN ({labelled_table_sql(_WITH_REPAIRED)}) later USING (uid)
    WHERE {IN_OBSERVATION_PERIOD} OR {IN_LABEL_WINDOW} GROUP BY uid
"""
