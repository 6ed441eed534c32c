"""Approximate distinct counts using bounded-size HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.operators.tallies import USER_WINDOW_KEYS, assign_event_windows
from fadeout.periods import CHURN_DAYS, DEFAULT_CALENDAR, Calendar
from fadeout.schema import PLAY

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and near exact.
HLL_LG_CONFIG_K = 14


def estimate_play_distinct_counts(
    plays: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count plays and estimate distinct songs and singers per user and window, in one shuffle."""

    def approx_distinct_sql(expression: str) -> str:
        return f"least(hll_sketch_estimate(hll_sketch_agg({expression}, {HLL_LG_CONFIG_K})), count(*))"

    # Hash the singer because sketches ignore empty strings, and an empty singer must be counted.
    singer_hash = "xxhash64(coalesce(singer, ''))"
    return (
        assign_event_windows(plays, PLAY, calendar)
        .groupBy(*USER_WINDOW_KEYS)
        .agg(
            F.count("*").alias("play_freq"),
            F.expr(approx_distinct_sql("song_id")).alias("play_songs"),
            F.expr(approx_distinct_sql(singer_hash)).alias("play_singers"),
        )
    )


def estimate_rolling_active_users(
    activity: DataFrame, window_days: int = CHURN_DAYS
) -> DataFrame:
    """Estimate daily and trailing ``window_days`` active users for each date with events.

    Events are aggregated into one sketch per day. Only those sketches are exploded to later dates.
    """
    daily_sketches = activity.groupBy("log_date").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("uid", HLL_LG_CONFIG_K).alias("users"),
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS age"
        )
        .groupBy(F.date_add("log_date", "age").alias("log_date"))
        .agg(
            F.expr("max(if(age = 0, events, NULL)) AS n_events"),
            F.expr("max(if(age = 0, hll_sketch_estimate(users), NULL)) AS users_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(
                f"users_{window_days}d"
            ),
        )
        .filter("n_events IS NOT NULL")
    )
