"""Mergeable partial aggregates per user and window.

Exact distinct counts are prone to skew, since one shared account can produce a large fraction of
all events. Events are therefore pre-aggregated to one row per user, window and *item* (a song or a
singer). This combines repeated items before the shuffle and spreads a heavy user over as many tasks
as there are items. Each row contributes 1 to its distinct count, so all downstream aggregates are
sums or maxima and no set of songs is ever held in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fadeout.functions.events import (
    completion_ratio,
    is_valid,
    split_seconds,
    text_or_empty,
)
from fadeout.periods import LABEL_WINDOW, Calendar
from fadeout.schema import LogKind

USER_WINDOW_KEYS = ("uid", "window_id")

# Maps each partial aggregate column to the SQL function that merges it.
MERGE_FUNCTIONS = {
    "events": "sum",
    "ratios": "sum",
    "seconds": "sum",
    "vast_seconds": "sum",
    "songs": "sum",
    "singers": "sum",
    "last_day": "max",
}


def assign_event_windows(
    events: DataFrame, kind: LogKind, calendar: Calendar
) -> DataFrame:
    """Filter to valid events within the calendar and add their ``window_id``."""
    valid_events = events.filter(is_valid(kind) & calendar.covers())
    return valid_events.withColumn("window_id", calendar.window_id())


def collapse_label_window_items(windowed_events: DataFrame) -> DataFrame:
    """Replace the song and singer with constants for all events in the label window.

    Per-user tables only check whether a user was active in that window, so one row is enough.
    """
    is_observed = f"window_id < {LABEL_WINDOW}"
    return windowed_events.withColumns(
        {
            "song_id": F.expr(f"if({is_observed}, song_id, 0)"),
            "singer": F.expr(f"if({is_observed}, singer, '')"),
        }
    )


def aggregate_by_item(
    windowed_events: DataFrame,
    kind: LogKind,
    group_keys: Sequence[str] = USER_WINDOW_KEYS,
    weight: str = "1L",
) -> DataFrame:
    """Pre-aggregate per key and singer, and also per key and song if the log kind measures songs.

    ``weight`` is a SQL expression for the number of times each event is counted.
    """
    item_cols = _get_item_columns(kind)
    normalized_df = windowed_events.withColumn("singer", text_or_empty("singer"))
    grouped_events = normalized_df.groupingSets(
        [[*group_keys, item_col] for item_col in item_cols], *group_keys, *item_cols
    )
    return _compute_partial_aggregates(grouped_events, kind, group_keys, weight)


def aggregate_by_anchor_and_item(
    events: DataFrame, kind: LogKind, anchor_windows: Column, num_partitions: int
) -> DataFrame:
    """Compute :func:`aggregate_by_item` per anchor, for events that fall in multiple calendars.

    ``anchor_windows`` is an array of (``anchor``, ``window_id``) structs, with a null ``window_id``
    outside that anchor's calendar. Events are repartitioned by user and item before being exploded
    into their windows and aggregated, so the data per task depends on ``num_partitions`` rather
    than on the size of the log files.
    """
    item_cols = _get_item_columns(kind)
    group_keys = ["anchor", *USER_WINDOW_KEYS]
    single_item_structs = (
        F.struct(
            *(
                F.when(F.lit(name == item_col), F.col(name)).alias(name)
                for name in item_cols
            )
        )
        for item_col in item_cols
    )
    passthrough_cols = (name for name in events.columns if name not in item_cols)
    windowed_events = (
        events.withColumn("singer", text_or_empty("singer"))
        .select(*passthrough_cols, F.inline(F.array(*single_item_structs)))
        .repartition(num_partitions, "uid", *item_cols)
        .select("*", F.inline(anchor_windows))
        .filter("window_id IS NOT NULL")
    )
    return _compute_partial_aggregates(
        windowed_events.groupBy(*group_keys, *item_cols), kind, group_keys
    )


def _get_item_columns(kind: LogKind) -> list[str]:
    return ["singer", "song_id"] if "songs" in kind.measures else ["singer"]


def _compute_partial_aggregates(
    grouped_events: GroupedData,
    kind: LogKind,
    group_keys: Sequence[str],
    weight: str = "1L",
) -> DataFrame:
    has_play_time = "play_time" in kind.fields
    playback_metrics = (
        (completion_ratio(), *split_seconds()) if has_play_time else (F.lit(0.0),) * 3
    )
    metrics = dict(
        zip(
            ("events", "ratios", "seconds", "vast_seconds"),
            (F.lit(1), *playback_metrics),
        )
    )
    aggregated_df = grouped_events.agg(
        *(
            F.sum(metric * F.expr(weight)).alias(name)
            for name, metric in metrics.items()
        ),
        F.max("log_date").alias("last_day"),
    )
    # Every event has a singer, so keep the sums only on singer rows to avoid double counting.
    return aggregated_df.selectExpr(
        *group_keys,
        *_get_item_columns(kind),
        *(f"if(singer IS NULL, 0, {name}) AS {name}" for name in metrics),
        "bigint(singer IS NULL) AS songs",
        "bigint(singer IS NOT NULL) AS singers",
        "last_day",
    )


def merge_partial_aggregates(
    partial_aggs: DataFrame, group_keys: Sequence[str] = USER_WINDOW_KEYS
) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    merge_exprs = (
        F.expr(f"{merge_func}({name}) AS {name}")
        for name, merge_func in MERGE_FUNCTIONS.items()
    )
    return partial_aggs.groupBy(*group_keys).agg(*merge_exprs)


def build_measure_expr(name: str, condition: str = "true") -> Column:
    """Build a measure's expression over partial aggregates matching ``condition``; 0 if none do."""

    def conditional_sum_sql(column: str) -> str:
        return f"sum(if({condition}, {column}, 0))"

    formulas = {
        "freq": conditional_sum_sql("events"),
        "perc": f"{conditional_sum_sql('ratios')} / greatest({conditional_sum_sql('events')}, 1)",
        "songs": conditional_sum_sql("songs"),
        "singers": conditional_sum_sql("singers"),
        "sum": f"{conditional_sum_sql('seconds')} + {conditional_sum_sql('vast_seconds')}",
    }
    return F.expr(formulas[name])
