"""Feature and label queries over typed events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.operators import cohorts, features, sketches
from fadeout.plans import backtest, incremental, repair
from fadeout.schema import DOWN, PLAY
from fadeout.sources.tables import read_events, read_table
from fadeout.storage import create_scratch_dir

BACKTEST_ANCHORS = (date(2017, 4, 17), date(2017, 4, 24), date(2017, 5, 1))

# Predicates for each incremental load, and for events that arrived after the initial table build.
LOAD_FILTERS = {
    "until-mid-april": "loaded_at < TIMESTAMP'2017-04-15 00:00:00Z'",
    "rest-of-april": (
        "loaded_at >= TIMESTAMP'2017-04-15 00:00:00Z' "
        "AND loaded_at < TIMESTAMP'2017-05-01 00:00:00Z'"
    ),
    "since-may": "loaded_at >= TIMESTAMP'2017-05-01 00:00:00Z'",
}
LATE_LOAD_FILTER = "loaded_at >= TIMESTAMP'2017-05-14 00:00:00Z'"


def play_completion_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid plays with their window and completion ratio."""
    return features.play_completions(read_table(spark, sf_dir, "play_events"))


def play_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate plays per user and window.

    Includes play count, completion ratio, distinct songs and singers, seconds played and the last
    play date.
    """
    return features.window_features(read_table(spark, sf_dir, "play_events"), PLAY)


def down_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the download count, distinct singers and last download date per user and window."""
    return features.window_features(read_table(spark, sf_dir, "down_events"), DOWN)


def play_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of songs and singers per user and window."""
    return sketches.estimate_play_distinct_counts(
        read_table(spark, sf_dir, "play_events")
    )


def play_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 15 window features, recency and the inactivity flag per user with observed plays."""
    return features.feature_table(read_table(spark, sf_dir, "play_events"), PLAY)


def down_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 6 window features, recency and the inactivity flag per user with observed downloads."""
    return features.feature_table(read_table(spark, sf_dir, "down_events"), DOWN)


def churn_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the labelled table and register its inputs as views ``play_df`` and ``down_df``."""
    return features.labelled_table(*read_events(spark, sf_dir), views=True)


def churn_label_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's label under both churn definitions to show where they disagree."""
    status_df = cohorts.user_status(*read_events(spark, sf_dir))
    return status_df.select("uid", PLAY.flag, DOWN.flag, "label", "label_any_activity")


def churn_backtest_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return snapshots of the labelled table at three weekly anchor dates."""
    output = create_scratch_dir(spark, "snapshots")
    return backtest.write_snapshots(
        *read_events(spark, sf_dir), BACKTEST_ANCHORS, output
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the first and last anchor dates."""
    first_anchor = BACKTEST_ANCHORS[0]
    last_anchor = BACKTEST_ANCHORS[-1]
    return backtest.compute_snapshot_drift(
        *read_events(spark, sf_dir), first_anchor, last_anchor
    )


def play_repair_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing song lengths and report affected plays and before/after labels per user."""
    return repair.repair_plays(
        *read_events(spark, sf_dir), create_scratch_dir(spark, "repair")
    )


def user_day_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three incremental loads into the daily user activity table and return its rows."""
    plays, downloads = read_events(spark, sf_dir)
    table = incremental.open_user_day_table(
        spark, create_scratch_dir(spark, "user-days")
    )
    for load_id, predicate in LOAD_FILTERS.items():
        incremental.merge_load(
            table, plays.filter(predicate), downloads.filter(predicate), load_id
        )
    return table.read()


def feature_table_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the feature store with late events, flagging users with changed features or label."""
    plays, downloads = read_events(spark, sf_dir)
    is_late = F.expr(LATE_LOAD_FILTER)
    table = incremental.open_feature_store(
        spark, create_scratch_dir(spark, "feature-store")
    )
    incremental.initialize_feature_store(
        table, plays.filter(~is_late), downloads.filter(~is_late)
    )
    incremental.refresh_features(table, plays, downloads, is_late, "late-events")
    return table.read()
