"""Streaming window features and churn labels. There is no watermark, so late events are kept."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fadeout.functions.events import completion_ratio, split_seconds, text_or_empty
from fadeout.operators.cohorts import user_status
from fadeout.operators.features import DEFAULT_RULES, ChurnRules, aggregate_per_window
from fadeout.operators.tallies import (
    MERGE_FUNCTIONS,
    USER_WINDOW_KEYS,
    assign_event_windows,
)
from fadeout.periods import DEFAULT_CALENDAR, Calendar
from fadeout.schema import PLAY
from fadeout.sources.keyed_table import KeyedTable
from fadeout.streaming.runner import start_upserts


def open_play_window_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "uid bigint, window_id int, play_freq bigint, play_perc double, "
        "play_songs bigint, play_singers bigint, play_sum double, last_play date"
    )
    return KeyedTable(spark, f"{output}/play_windows", schema, USER_WINDOW_KEYS)


def start_play_windows(
    plays: DataFrame,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the table returned by :func:`open_play_window_table`.

    Distinct counts are exact across micro-batches. A set of songs per user would create a huge
    state row for a shared account, so the state has one row per user, window and song or singer,
    whose first occurrence increments a running total. Each micro-batch looks up only its own keys
    and writes only the totals that changed.
    """
    events_df = assign_event_windows(plays, PLAY, calendar)
    play_metrics = (
        F.lit(1),
        completion_ratio(),
        *split_seconds(),
        F.lit(0),
        F.lit(0),
        "log_date",
    )
    # Prefix singers with a colon so that they cannot collide with numeric song IDs.
    item_keys = F.array(
        F.col("song_id").cast("string"), F.concat(F.lit(":"), text_or_empty("singer"))
    )
    items_df = events_df.select(*USER_WINDOW_KEYS, F.explode(item_keys).alias("item"))
    is_singer = F.col("item").startswith(":").cast("int")
    distinct_metrics = (*[F.lit(0)] * 4, 1 - is_singer, is_singer, F.lit(None))
    first_seen_df = (
        _deduplicate_within_batches(items_df)
        .dropDuplicates()
        .select(*USER_WINDOW_KEYS, *distinct_metrics)
    )
    increments_df = (
        events_df.select(*USER_WINDOW_KEYS, *play_metrics)
        .union(first_seen_df)
        .toDF(*USER_WINDOW_KEYS, *MERGE_FUNCTIONS)
    )

    def upsert_batch(changes_df: DataFrame, load_name: str) -> None:
        open_play_window_table(changes_df.sparkSession, output).upsert(
            changes_df, load_name
        )

    return start_upserts(
        aggregate_per_window(increments_df, PLAY), upsert_batch, output, every
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally, since streaming ``dropDuplicates`` shuffles every row."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def open_label_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "uid bigint, days_from_lastplay bigint, days_from_lastdown bigint, label boolean"
    return KeyedTable(spark, f"{output}/labels", schema, ["uid"])


def start_labels(
    plays: DataFrame,
    downloads: DataFrame,
    output: str,
    rules: ChurnRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the table returned by :func:`open_label_table`.

    Labels are computed from both streams and do not depend on event arrival order.
    """

    def upsert_batch(changes_df: DataFrame, load_name: str) -> None:
        open_label_table(changes_df.sparkSession, output).upsert(changes_df, load_name)

    return start_upserts(
        user_status(plays, downloads, rules), upsert_batch, output, every
    )
