"""Engagement features per user and window, and the labelled table used for model training."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.functions.events import completion_ratio, is_valid
from fadeout.operators.tallies import (
    USER_WINDOW_KEYS,
    aggregate_by_item,
    build_measure_expr,
    aggregate_by_anchor_and_item,
    assign_event_windows,
    collapse_label_window_items,
)
from fadeout.periods import DEFAULT_CALENDAR, LABEL_WINDOW, Calendar
from fadeout.schema import DOWN, PLAY, WINDOW_SUFFIXES, LogKind

JOINED_FLAGS = "joined_flags"
ANY_ACTIVITY = "any_activity"
LABEL_RULES = (JOINED_FLAGS, ANY_ACTIVITY)
EVENTS_PER_TASK = 500_000


@dataclass(frozen=True)
class ChurnRules:
    """Configuration for building a labelled table from events.

    ``missing_recency`` is the download recency imputed for users without downloads, and should
    exceed any real recency. With the 'joined_flags' label rule, a download in the label window
    marks a user as retained only if they also downloaded in an observation window. With
    'any_activity', it always does.
    """

    calendar: Calendar = DEFAULT_CALENDAR
    missing_recency: int = 60
    label_rule: str = JOINED_FLAGS

    def __post_init__(self):
        if self.label_rule not in LABEL_RULES:
            raise ValueError(
                f"label_rule must be one of {LABEL_RULES}, not {self.label_rule!r}"
            )


DEFAULT_RULES = ChurnRules()


def play_completions(
    plays: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each valid play in the calendar with its window and completion ratio."""
    return assign_event_windows(plays, PLAY, calendar).select(
        *("log_date", "window_id", "uid", "song_id", "play_time", "song_length"),
        completion_ratio().alias("completion_ratio"),
    )


def window_features(
    events: DataFrame, kind: LogKind, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the log kind's measures and last active date per user and active window."""
    return aggregate_per_window(
        aggregate_by_item(assign_event_windows(events, kind, calendar), kind), kind
    )


def feature_table(
    events: DataFrame, kind: LogKind, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the log kind's window features, recency and inactivity flag per observed user."""
    return _filter_observed_users(_aggregate_user_events(events, kind, calendar), kind)


def labelled_table(
    plays: DataFrame,
    downloads: DataFrame,
    rules: ChurnRules = DEFAULT_RULES,
    views: bool = False,
) -> DataFrame:
    """Return ``uid``, the 23 features and the churn ``label`` per user.

    Only users with a play in an observation window are included. If ``views`` is set, the two
    :func:`feature_table` results are also registered as the temp views ``play_df`` and ``down_df``.
    """
    play_features = _aggregate_user_events(plays, PLAY, rules.calendar)
    down_features = _aggregate_user_events(downloads, DOWN, rules.calendar)
    if views:
        _filter_observed_users(play_features, PLAY).createOrReplaceTempView("play_df")
        _filter_observed_users(down_features, DOWN).createOrReplaceTempView("down_df")
    return _join_sources(play_features, down_features, ["uid"], rules)


def labelled_snapshots(
    plays: DataFrame,
    downloads: DataFrame,
    anchors: Sequence[date],
    rules: ChurnRules = DEFAULT_RULES,
    events_per_task: int = EVENTS_PER_TASK,
) -> DataFrame:
    """Build a snapshot of the labelled table per ``anchor``, shifting the calendar to each date.

    An initial scan of the log dates sets the partition count so that each task aggregates about
    ``events_per_task`` events, counting each event once per anchor. A second scan then computes
    all snapshots.
    """
    if not anchors:
        raise ValueError("at least one anchor is needed")
    calendars = [rules.calendar.moved_to(anchor) for anchor in sorted(set(anchors))]
    in_any_calendar = reduce(or_, (calendar.covers() for calendar in calendars))
    anchor_windows = [
        F.struct(F.lit(c.anchor).alias("anchor"), c.window_id().alias("window_id"))
        for c in calendars
    ]

    def build_user_features(events: DataFrame, kind: LogKind) -> DataFrame:
        exploded_count = events.filter(in_any_calendar).count() * len(calendars)
        parallelism = events.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(exploded_count / events_per_task))
        valid_events = events.filter(is_valid(kind) & in_any_calendar)
        partial_aggs = aggregate_by_anchor_and_item(
            valid_events, kind, F.array(*anchor_windows), num_partitions
        )
        return aggregate_per_user(partial_aggs, kind)

    return _join_sources(
        build_user_features(plays, PLAY),
        build_user_features(downloads, DOWN),
        ["anchor", "uid"],
        rules,
    )


def aggregate_per_window(partial_aggs: DataFrame, kind: LogKind) -> DataFrame:
    """Roll up partial aggregates to one row of measures per user and window."""
    return partial_aggs.groupBy(*USER_WINDOW_KEYS).agg(
        *(
            build_measure_expr(name).alias(f"{kind.name}_{name}")
            for name in kind.measures
        ),
        F.max("last_day").alias(f"last_{kind.name}"),
    )


def aggregate_per_user(
    partial_aggs: DataFrame, kind: LogKind, anchor: date | None = None
) -> DataFrame:
    """Pivot partial aggregates to one wide row per user.

    Users active only in the label window have a null recency. If ``anchor`` is omitted, the input
    must have an ``anchor`` column, which becomes part of the grouping key.
    """
    group_keys, anchor_sql = (
        (["uid"], f"DATE'{anchor}'") if anchor else (["anchor", "uid"], "anchor")
    )
    last_observed = f"max(if(window_id < {LABEL_WINDOW}, last_day, NULL))"
    return partial_aggs.groupBy(*group_keys).agg(
        *(
            build_measure_expr(name, f"window_id = {window}").alias(
                f"{kind.name}_{name}_{suffix}"
            )
            for window, suffix in enumerate(WINDOW_SUFFIXES, 1)
            for name in kind.measures
        ),
        F.expr(f"bigint(datediff({anchor_sql}, {last_observed})) AS {kind.recency}"),
        F.expr(f"max(window_id) < {LABEL_WINDOW} AS {kind.flag}"),
    )


def build_labelled_from_counts(
    play_aggs: DataFrame, down_aggs: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Build the labelled table from partial aggregates of plays and downloads."""
    anchor = rules.calendar.anchor
    return _join_sources(
        aggregate_per_user(play_aggs, PLAY, anchor),
        aggregate_per_user(down_aggs, DOWN, anchor),
        ["uid"],
        rules,
    )


def _aggregate_user_events(
    events: DataFrame, kind: LogKind, calendar: Calendar
) -> DataFrame:
    partial_aggs = aggregate_by_item(
        collapse_label_window_items(assign_event_windows(events, kind, calendar)), kind
    )
    return aggregate_per_user(partial_aggs, kind, calendar.anchor)


def _filter_observed_users(users: DataFrame, kind: LogKind) -> DataFrame:
    return users.filter(f"{kind.recency} IS NOT NULL")


def _join_sources(
    play_features: DataFrame,
    down_features: DataFrame,
    join_keys: list[str],
    rules: ChurnRules,
) -> DataFrame:
    # Both sides are already partitioned by the join keys after aggregation, so a sort-merge join
    # adds no shuffle. A broadcast has no benefit and is risky: for fetched logs, Spark estimates
    # the size of the user table from the list of URLs.
    if rules.label_rule == JOINED_FLAGS:
        down_features = _filter_observed_users(down_features, DOWN)
    return (
        _filter_observed_users(play_features, PLAY)
        .join(down_features.hint("merge"), join_keys, "left")
        .selectExpr(
            *join_keys,
            *PLAY.window_features,
            PLAY.recency,
            *(f"coalesce({name}, 0) AS {name}" for name in DOWN.window_features),
            f"coalesce({DOWN.recency}, {rules.missing_recency:d}) AS {DOWN.recency}",
            f"{PLAY.flag} AND {DOWN.flag} IS NOT FALSE AS label",
        )
    )
