"""Cohort membership and churn labels, for analyses that do not need features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fadeout.functions.events import is_valid
from fadeout.operators.activity import valid_activity
from fadeout.operators.features import (
    DEFAULT_RULES,
    JOINED_FLAGS,
    ChurnRules,
    labelled_table,
)
from fadeout.operators.outliers import Thresholds
from fadeout.operators.parsing import union_kinds
from fadeout.operators.tallies import assign_event_windows
from fadeout.periods import DEFAULT_CALENDAR, LABEL_WINDOW, Calendar
from fadeout.schema import DOWN, PLAY, LogKind
from fadeout.session import create_local_df
from fadeout.storage import checkpoint

FUNNEL_OUTCOMES = (
    "kept",
    "trimmed",
    "download_only",
    "label_window_only",
    "no_valid_event",
)


def user_status(
    plays: DataFrame, downloads: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return recencies, inactivity flags and churn labels per user.

    Only users with a play in an observation window are included. ``label`` follows the label rule
    in ``rules``. This is a single aggregation of four values per user that is insensitive to order
    and duplicates, so it also supports streaming inputs.
    """
    return status_from_activity(valid_activity(plays, downloads), rules)


def status_from_activity(
    activity: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`user_status` from ``uid``, ``log_date`` and ``plays`` (0 for a download)."""
    calendar = rules.calendar
    is_play = F.col("plays") > 0
    is_observed = calendar.observes()
    anchor = f"DATE'{calendar.anchor}'"
    user_activity = (
        activity.filter(calendar.covers())
        .groupBy("uid")
        .agg(
            F.max(F.when(is_play & is_observed, F.col("log_date"))).alias("last_play"),
            F.max(F.when(~is_play & is_observed, F.col("log_date"))).alias("last_down"),
            F.bool_or(is_play & ~is_observed).alias("played_on"),
            F.bool_or(~is_play & ~is_observed).alias("downloaded_on"),
        )
    )
    retained_by_download = "downloaded_on"
    if rules.label_rule == JOINED_FLAGS:
        retained_by_download += " AND last_down IS NOT NULL"
    down_recency = f"coalesce(datediff({anchor}, last_down), {rules.missing_recency:d})"
    return user_activity.filter("last_play IS NOT NULL").selectExpr(
        "uid",
        f"bigint(datediff({anchor}, last_play)) AS {PLAY.recency}",
        f"bigint({down_recency}) AS {DOWN.recency}",
        f"NOT played_on AS {PLAY.flag}",
        f"if(last_down IS NULL, NULL, NOT downloaded_on) AS {DOWN.flag}",
        f"NOT (played_on OR {retained_by_download}) AS label",
        "NOT (played_on OR downloaded_on) AS label_any_activity",
    )


def presence_patterns(
    plays: DataFrame, downloads: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count users by log kind and activity pattern; '1101' means inactive only in window 3."""

    def build_window_bitmasks(events: DataFrame, kind: LogKind) -> DataFrame:
        bit_sql = f"shiftleft(1, {LABEL_WINDOW} - window_id) AS bit"
        window_bits = assign_event_windows(events, kind, calendar).selectExpr(
            "uid", bit_sql
        )
        return window_bits.groupBy("uid").agg(F.bit_or("bit").alias("bits"))

    pattern_counts = (
        union_kinds(
            build_window_bitmasks(plays, PLAY), build_window_bitmasks(downloads, DOWN)
        )
        .groupBy("kind", "bits")
        .count()
    )
    return pattern_counts.select(
        "kind",
        F.lpad(F.bin("bits"), LABEL_WINDOW, "0").alias("pattern"),
        F.col("count").alias("users"),
        (F.col("bits") > 1).alias("in_cohort"),
        (F.col("count") / F.sum("count").over(Window.partitionBy("kind"))).alias(
            "share"
        ),
    )


def build_funnel(
    plays: DataFrame, downloads: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each user in the logs one of :data:`FUNNEL_OUTCOMES` and count users per outcome."""
    labelled_df = checkpoint(labelled_table(plays, downloads, rules))
    inlier_flags = labelled_df.select(
        "uid", Thresholds.fit(labelled_df).keeps().alias("kept")
    )

    def select_activity_flags(events: DataFrame, kind: LogKind) -> DataFrame:
        return events.filter("uid IS NOT NULL").select(
            "uid",
            (is_valid(kind) & rules.calendar.observes()).alias("observed"),
            (is_valid(kind) & rules.calendar.labels()).alias("active"),
        )

    outcome_sql = """
        CASE WHEN max(kept) THEN 'kept'
             WHEN NOT max(kept) THEN 'trimmed'
             WHEN max(observed) THEN 'download_only'
             WHEN max(active) THEN 'label_window_only'
             ELSE 'no_valid_event' END
    """
    outcome_counts = (
        select_activity_flags(plays, PLAY)
        .union(select_activity_flags(downloads, DOWN))
        .unionByName(inlier_flags, allowMissingColumns=True)
        .groupBy("uid")
        .agg(F.expr(outcome_sql).alias("outcome"), F.max("active").alias("active"))
        .groupBy("outcome")
        .agg(
            F.count("*").alias("users"), F.count_if(~F.col("active")).alias("inactive")
        )
    )
    outcomes = create_local_df(
        plays.sparkSession, [(o,) for o in FUNNEL_OUTCOMES], "outcome string"
    )
    return outcomes.join(F.broadcast(outcome_counts), "outcome", "left").fillna(0)
