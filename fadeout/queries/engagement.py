"""Engagement queries: log data quality, activity over time and churn by segment."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators import activity, cohorts, quality, segments, sketches
from fadeout.schema import DOWN, PLAY
from fadeout.sources.tables import read_events, read_table


def daily_event_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid, duplicate and late-arriving events per log kind and day."""
    plays, downloads = read_events(spark, sf_dir)
    return quality.daily_quality(plays, PLAY).union(
        quality.daily_quality(downloads, DOWN)
    )


def heavy_user_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users with over 24 hours of play time in a day: shared accounts, bots, faulty clients."""
    return quality.heavy_users(read_table(spark, sf_dir, "play_events"))


def window_presence_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users by activity pattern over the four windows: retained, lapsed, returning or new."""
    return cohorts.presence_patterns(*read_events(spark, sf_dir))


def cohort_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users included in the modelling table, and the excluded users by reason."""
    return cohorts.build_funnel(*read_events(spark, sf_dir))


def daily_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute active users, plays, downloads and listening time per day."""
    return activity.engagement_by_day(_read_activity(spark, sf_dir))


def rolling_active_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily active users and rolling 12-day active (not yet churned) users."""
    return sketches.estimate_rolling_active_users(_read_activity(spark, sf_dir))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily user retention by first-seen date."""
    return activity.retention_by_first_day(_read_activity(spark, sf_dir))


def silence_return_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute return rates by inactivity gap length, to validate the 12-day churn threshold."""
    return activity.return_rates(_read_activity(spark, sf_dir))


def churn_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the survival curve for time to first churn, accounting for right-censored users."""
    return activity.survival_curve(_read_activity(spark, sf_dir))


def churn_by_recency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the churn rate by days since the last play and number of active windows."""
    return segments.by_recency(read_table(spark, sf_dir, "user_features"))


def churn_by_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the churn rate by users' primary listening device."""
    return segments.by_device(*read_events(spark, sf_dir))


def churn_by_singer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the churn rate among each singer's listeners."""
    return segments.by_singer(*read_events(spark, sf_dir))


def _read_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.valid_activity(*read_events(spark, sf_dir))
