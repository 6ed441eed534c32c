"""Churn rates by user segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.functions.events import is_valid, text_or_empty
from fadeout.operators.cohorts import status_from_activity
from fadeout.operators.features import DEFAULT_RULES, ChurnRules
from fadeout.schema import DOWN, PLAY, WINDOW_SUFFIXES
from fadeout.storage import checkpoint


def by_recency(labelled_df: DataFrame) -> DataFrame:
    """Compute churn rate and lift by days since the last play and number of active windows."""
    active_windows_sql = " + ".join(
        f"int(play_freq_{suffix} > 0)" for suffix in WINDOW_SUFFIXES
    )
    overall_rate = labelled_df.select(F.avg(F.col("label").cast("double"))).scalar()
    rates = _compute_churn_rates(
        labelled_df.withColumn("active_windows", F.expr(active_windows_sql)),
        PLAY.recency,
        "active_windows",
    )
    return rates.withColumn("lift", F.try_divide("churn_rate", overall_rate))


def by_device(
    plays: DataFrame, downloads: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute churn rate by the device each user played on most, breaking ties alphabetically."""
    play_counts, labels = _get_play_counts_and_labels(plays, downloads, "device", rules)
    primary_devices = play_counts.groupBy("uid").agg(
        F.expr("min(struct(-plays, device)).device AS device")
    )
    return _compute_churn_rates(primary_devices.join(labels, "uid"), "device")


def by_singer(
    plays: DataFrame, downloads: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute churn rate by singer. A user is counted once for each singer they played."""
    play_counts, labels = _get_play_counts_and_labels(plays, downloads, "singer", rules)
    # A shared account may have played most of the catalogue, which skews the join. AQE only splits
    # skewed partitions if both sides come directly from the join's own shuffle, so use a derived
    # join key to force one.
    churned_users = labels.filter("label").selectExpr("~uid AS churned_user")
    return (
        play_counts.join(churned_users, F.expr("~uid = churned_user"), "left")
        .groupBy("singer")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("listeners"),
            F.count("churned_user").alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("listeners"))
    )


def _get_play_counts_and_labels(
    plays: DataFrame, downloads: DataFrame, segment_col: str, rules: ChurnRules
) -> tuple[DataFrame, DataFrame]:
    """Return observed play counts per user and segment, and churn labels, from a single scan."""
    calendar = rules.calendar
    play_counts = checkpoint(
        plays.filter(is_valid(PLAY) & calendar.covers())
        .groupBy(
            "uid",
            F.when(calendar.observes(), text_or_empty(segment_col)).alias(segment_col),
        )
        .agg(F.max("log_date").alias("log_date"), F.count("*").alias("plays"))
    )
    download_activity = downloads.filter(is_valid(DOWN)).select(
        "uid", "log_date", F.lit(0)
    )
    labels = status_from_activity(
        play_counts.drop(segment_col).union(download_activity), rules
    )
    return play_counts.filter(F.isnotnull(segment_col)), labels.select("uid", "label")


def _compute_churn_rates(users: DataFrame, *group_keys: str) -> DataFrame:
    return (
        users.groupBy(*group_keys)
        .agg(F.count("*").alias("users"), F.count_if("label").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("users"))
    )
