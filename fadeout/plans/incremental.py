"""Update stored tables incrementally as event loads arrive, including data that is weeks late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.operators.activity import (
    DAY_MEASURES,
    USER_DAY_KEYS,
    aggregate_user_days,
    valid_activity,
)
from fadeout.operators.features import DEFAULT_RULES, ChurnRules, labelled_table
from fadeout.schema import LABELLED_COLUMNS, LABELLED_SCHEMA, INTEGER_FEATURES
from fadeout.sources.keyed_table import KeyedTable
from fadeout.storage import checkpoint

MAX_BROADCAST_USERS = 5_000_000


def open_user_day_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of plays, downloads, play seconds and completion ratio sums per user-day."""
    schema = (
        "uid bigint, log_date date, "
        "plays bigint, downloads bigint, play_sum double, ratio_sum double"
    )
    return KeyedTable(
        spark, f"{output}/user_days", schema, USER_DAY_KEYS, partition_by="log_date"
    )


def merge_load(
    table: KeyedTable, plays: DataFrame, downloads: DataFrame, load_id: str
) -> None:
    """Merge a load's events into the user-day table, unless ``load_id`` was already applied.

    Only the date partitions that the load has events for are read.
    """
    if table.has_load(load_id):
        return
    increments_df = checkpoint(aggregate_user_days(valid_activity(plays, downloads)))
    affected_dates = [
        day for (day,) in increments_df.select("log_date").distinct().collect()
    ]
    table.add(
        increments_df,
        load_id,
        DAY_MEASURES,
        among=F.col("log_date").isin(affected_dates),
    )


def open_feature_store(spark: SparkSession, output: str) -> KeyedTable:
    """Open the labelled table, which tracks each user's ``change_type`` since the initial load."""
    schema = f"{LABELLED_SCHEMA}, change_type string, previous_label boolean"
    return KeyedTable(spark, f"{output}/labelled_users", schema, ["uid"])


def initialize_feature_store(
    table: KeyedTable,
    plays: DataFrame,
    downloads: DataFrame,
    rules: ChurnRules = DEFAULT_RULES,
) -> None:
    """Populate the feature store from the events received so far."""
    labelled_df = labelled_table(plays, downloads, rules)
    table.upsert(
        labelled_df.selectExpr(
            "*", "'unchanged' AS change_type", "label AS previous_label"
        ),
        "first",
    )


def refresh_features(
    table: KeyedTable,
    plays: DataFrame,
    downloads: DataFrame,
    is_new: Column,
    load_id: str,
    rules: ChurnRules = DEFAULT_RULES,
    max_broadcast_users: int = MAX_BROADCAST_USERS,
) -> None:
    """Upsert the users added or changed by events matching ``is_new``.

    Distinct counts cannot be updated from new events alone, so affected users are recomputed from
    their full history. If they are few enough to broadcast, other users' events are filtered out
    before any shuffle. Otherwise, a full recompute is cheaper than shuffling raw events to filter.
    """
    if table.has_load(load_id):
        return
    new_events = valid_activity(plays.filter(is_new), downloads.filter(is_new))
    affected_users = checkpoint(
        new_events.filter(rules.calendar.covers()).select("uid").distinct()
    )
    if affected_users.count() <= max_broadcast_users:
        plays = plays.join(F.broadcast(affected_users), "uid", "left_semi")
        downloads = downloads.join(F.broadcast(affected_users), "uid", "left_semi")

    # Every new event changes a count, so change detection skips doubles, whose rounding may vary.
    comparison_struct = f"struct({', '.join(INTEGER_FEATURES)}, label)"
    existing_df = table.read().selectExpr(
        "uid", f"{comparison_struct} AS stored_values", "change_type", "previous_label"
    )
    changed_df = (
        labelled_table(plays, downloads, rules)
        .join(existing_df, "uid", "left")
        .filter(f"NOT {comparison_struct} <=> stored_values")
        .selectExpr(
            *LABELLED_COLUMNS,
            "if(change_type != 'inserted', 'updated', 'inserted') AS change_type",
            "previous_label",
        )
    )
    table.upsert(changed_df, load_id)
