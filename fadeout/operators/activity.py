"""Engagement, retention and inactivity metrics over combined play and download events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadeout.functions.events import completion_ratio, is_valid, seconds_played
from fadeout.periods import CHURN_DAYS
from fadeout.schema import DOWN, PLAY
from fadeout.storage import checkpoint

USER_DAY_KEYS = ("uid", "log_date")
DAY_MEASURES = ("plays", "downloads", "play_sum", "ratio_sum")
MAX_INACTIVITY_DAYS = 33


def valid_activity(plays_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Return one row per valid play or download, with its user, date and additive measures."""
    valid_plays_df = plays_df.filter(is_valid(PLAY)).select(
        *USER_DAY_KEYS, F.lit(1), F.lit(0), seconds_played(), completion_ratio()
    )
    valid_downloads_df = downloads_df.filter(is_valid(DOWN)).selectExpr(
        *USER_DAY_KEYS, "0", "1", "0D", "0D"
    )
    return valid_plays_df.union(valid_downloads_df).toDF(*USER_DAY_KEYS, *DAY_MEASURES)


def aggregate_user_days(activity_df: DataFrame) -> DataFrame:
    """Aggregate activity to one row per user and day."""
    return activity_df.groupBy(*USER_DAY_KEYS).agg(
        *(F.sum(c).alias(c) for c in DAY_MEASURES)
    )


def active_days(activity_df: DataFrame) -> DataFrame:
    """Collect each user's distinct active dates into the sorted array ``days``."""
    return activity_df.groupBy("uid").agg(
        F.sort_array(F.collect_set("log_date")).alias("days")
    )


def inactivity_gaps(users_df: DataFrame) -> DataFrame:
    """Explode :func:`active_days` into each ``last_active`` day and the next active day, if any."""
    return users_df.selectExpr(
        "uid", "days", "posexplode(days) AS (index, last_active)"
    ).selectExpr("uid", "last_active", "get(days, index + 1) AS returned_on")


def engagement_by_day(activity_df: DataFrame) -> DataFrame:
    """Compute exact daily user and event counts, listening time and mean completion ratio."""
    return (
        aggregate_user_days(activity_df)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("plays") > 0).alias("players"),
            F.count_if(F.col("downloads") > 0).alias("downloaders"),
            F.sum("plays").alias("plays"),
            F.sum("downloads").alias("downloads"),
            F.sum("play_sum").alias("play_sum"),
            F.try_divide(F.sum("ratio_sum"), F.sum("plays")).alias("play_perc"),
        )
    )


def retention_by_first_day(activity_df: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active day."""
    counts_df = (
        active_days(activity_df)
        .selectExpr("days[0] AS first_day", "days")
        .selectExpr("first_day", "explode(days) AS day")
        .groupBy("first_day", F.expr("bigint(datediff(day, first_day)) AS day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every user in a cohort is active on its first day, so its size is its maximum count.
    cohort_size = F.max("active_users").over(Window.partitionBy("first_day"))
    return counts_df.select(
        "first_day", "day_offset", cohort_size.alias("cohort_users"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def return_rates(
    activity_df: DataFrame, max_gap_days: int = MAX_INACTIVITY_DAYS
) -> DataFrame:
    """Count the inactivity gaps reaching each length up to ``max_gap_days``, and how many end.

    An open gap is measured up to the latest active day across all users.
    """
    users_df, max_date = _active_days_and_max_date(activity_df)
    last_inactive_day = F.coalesce(F.date_sub("returned_on", 1), max_date)
    gap_days = F.least(
        F.datediff(last_inactive_day, "last_active"), F.lit(max_gap_days)
    )
    counts_df = (
        inactivity_gaps(users_df)
        .select(gap_days.alias("length"), "returned_on")
        .groupBy("length")
        .agg(F.count("*").alias("started"), F.count("returned_on").alias("ended"))
    )
    return (
        counts_df.selectExpr("*", "explode(sequence(0, length)) AS silent_days")
        .filter("silent_days > 0")
        .groupBy("silent_days")
        .agg(F.sum("started").alias("silences"), F.sum("ended").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("silences"))
    )


def long_inactivity_gaps(idle_days: int = CHURN_DAYS) -> Column:
    """Return the gaps in a user's :func:`active_days` that last through their ``alert_date``.

    The alert date is ``idle_days`` after ``last_active``. The final gap has a null ``returned_on``.
    """
    gaps_sql = f"""transform(days, (day, index) -> named_struct(
        'last_active', day,
        'alert_date', date_add(day, {idle_days:d}),
        'returned_on', get(days, index + 1)))"""
    return F.expr(
        f"filter({gaps_sql}, s -> (s.returned_on > s.alert_date) IS NOT FALSE)"
    )


def survival_curve(activity_df: DataFrame, idle_days: int = CHURN_DAYS) -> DataFrame:
    """Compute the Kaplan-Meier curve for the days from a user's first activity to first churn.

    A user churns after ``idle_days`` without activity. Users who have not churned by the latest
    active day in the data are right-censored there: they count as at risk while observed.
    """
    users_df, max_date = _active_days_and_max_date(activity_df)
    churn_day = F.col("churn_day")
    tenure = F.datediff(F.least(churn_day, max_date), F.col("days")[0])
    counts_df = (
        users_df.withColumn(
            "churn_day", long_inactivity_gaps(idle_days)[0]["alert_date"]
        )
        .groupBy(tenure.alias("tenure_days"))
        .agg(
            F.count("*").alias("users"),
            F.count_if(churn_day <= max_date).alias("churned"),
        )
    )
    # These unpartitioned windows cover at most one row per day of the logs.
    at_risk = F.sum("users").over(Window.orderBy(F.desc("tenure_days")))
    hazards_df = counts_df.withColumn("at_risk", at_risk).selectExpr(
        *("tenure_days", "at_risk", "churned"),
        *("users - churned AS censored", "churned / at_risk AS hazard"),
    )
    survival = F.product(1 - F.col("hazard")).over(Window.orderBy("tenure_days"))
    return hazards_df.withColumn("survival", survival)


def _active_days_and_max_date(activity_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return :func:`active_days` and the latest active date, scanning the logs only once."""
    users_df = checkpoint(active_days(activity_df))
    return users_df, F.lit(users_df.agg(F.max(F.array_max("days"))).first()[0]).cast(
        "date"
    )
