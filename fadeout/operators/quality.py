"""Data quality checks on parsed logs, run before feature engineering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.functions.events import (
    SECONDS_PER_DAY,
    is_complete,
    is_late,
    is_valid,
    seconds_played,
)
from fadeout.schema import PLAY, LogKind
from fadeout.storage import checkpoint


def daily_quality(events: DataFrame, kind: LogKind) -> DataFrame:
    """Count incomplete, out-of-range, valid, duplicate and late events per day."""
    distinct_events = events.groupBy("log_date", *kind.fields).agg(
        F.count("*").alias("copies"), F.count_if(is_late()).alias("late")
    )

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return distinct_events.groupBy(F.lit(kind.name).alias("kind"), "log_date").agg(
        F.sum("copies").alias("n_rows"),
        count_rows_where(~is_complete(kind)).alias("incomplete"),
        count_rows_where(is_complete(kind) & ~F.expr(kind.in_range)).alias(
            "out_of_range"
        ),
        count_rows_where(is_valid(kind)).alias("valid"),
        (F.sum("copies") - F.count("*")).alias("repeated"),
        F.sum("late").alias("late"),
    )


def heavy_users(
    plays: DataFrame, max_daily_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return users whose listening time exceeds ``max_daily_seconds`` on at least one day."""
    valid_plays = plays.filter(is_valid(PLAY))
    daily_totals = valid_plays.groupBy("uid", "log_date").agg(
        F.count("*").alias("day_plays"), F.sum(seconds_played()).alias("day_seconds")
    )
    user_stats = checkpoint(
        daily_totals.groupBy("uid").agg(
            F.sum("day_plays").alias("plays"),
            F.count("*").alias("active_days"),
            F.count_if(F.col("day_seconds") > max_daily_seconds).alias(
                "impossible_days"
            ),
            F.max("day_plays").alias("max_day_plays"),
            F.max("day_seconds").alias("max_day_seconds"),
        )
    )
    play_share = F.col("plays") / user_stats.select(F.sum("plays")).scalar()
    return user_stats.filter("impossible_days > 0").withColumn("play_share", play_share)
