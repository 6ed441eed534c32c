"""Tests for upserts, idempotent loads and recovery from interrupted loads."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fadeout.plans import incremental
from fadeout.queries import features_sql
from fadeout.session import create_local_df
from fadeout.sources.keyed_table import KeyedTable
from fadeout.sources.tables import read_events
from tests.helpers import (
    DEFAULT_LOADED_AT,
    assert_matches_sql,
    assert_same_rows,
    download,
    events,
    make_play,
    unreadable,
)

SCHEMA = "key string, amount bigint"


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table_path, expected = f"{tmp_path}/a [table]", {}
    table = KeyedTable(
        spark, table_path, SCHEMA, ["key"], compact_after=3, nullable_keys=["key"]
    )
    assert table.read().isEmpty()
    loads = [
        {"a": 1, None: 2},
        {"a": 3, "b": 4},
        {"b": None, None: 5},
        {"a": None},
        {"b": 6},
        {},
    ]
    for load_id, load in enumerate(loads):
        rows = [(key, amount, amount is None) for key, amount in load.items()]
        table.upsert(
            create_local_df(spark, rows, f"{SCHEMA}, deleted boolean"),
            f"load-{load_id}",
        )
        expected = {key: amount for key, amount in (expected | load).items() if amount}
        assert_same_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("*/*-full-*"))) == 2


def test_small_loads_are_compacted_without_full_table_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    table.upsert(
        spark.range(100_000).selectExpr("string(id) AS key", "0L AS amount"), "history"
    )
    for load_id in range(1, 9):
        rows = [(str(load_id), None, True), ("0", load_id, False)]
        table.upsert(
            create_local_df(spark, rows, f"{SCHEMA}, deleted boolean"),
            f"load-{load_id}",
        )
    assert table.read().agg(F.count("*"), F.sum("amount")).first() == (100_000 - 8, 8)
    active_dirs = {file.rpartition("/")[0] for file in table.read().inputFiles()}
    assert len(list(tmp_path.glob("*-full-*"))) == 1 and len(active_dirs) <= 3


def test_late_loads_read_only_affected_date_partitions(spark, tmp_path):
    table = incremental.open_user_day_table(spark, str(tmp_path))
    history = [
        make_play(n * 7919, f"04-{1 + n % 20:02d}", heard=n) for n in range(20_000)
    ]
    incremental.merge_load(table, *events(spark, history), "history")
    unaffected_files = [
        file for file in tmp_path.rglob("*.parquet") if "04-01" not in file.parent.name
    ]
    with unreadable(unaffected_files):
        for load_id in range(20):
            incremental.merge_load(
                table, *events(spark, [make_play(0, "04-01")]), f"late-{load_id}"
            )
    assert table.read().agg(F.count("*"), F.max("plays")).first() == (20_000, 21)


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = create_local_df(spark, [("a", 1)], SCHEMA)
    table.add(df, "first", ["amount"])

    # Simulate an interrupted load that wrote its data files but no _SUCCESS marker.
    writer = df.selectExpr("key", "99L AS amount", "false AS deleted").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{tmp_path}/00000001-changes-second")
    assert table.read().collect() == [("a", 1)]

    for load_name in ("second", "second", "first"):
        table.add(df, load_name, ["amount"])
    assert table.read().collect() == [("a", 2)]
    with pytest.raises(ValueError, match="load name"):
        table.upsert(df, "../elsewhere")


def test_user_day_merge_is_idempotent_and_independent_of_batching(
    spark, odd_data, tmp_path
):
    plays, downloads = read_events(spark, odd_data)
    table = incremental.open_user_day_table(spark, str(tmp_path))
    for bucket in (2, 0, 2, 9, 3, 1, 0):
        predicate = f"pmod(hash(song_id, loaded_at), 4) = {bucket}"
        incremental.merge_load(
            table,
            plays.filter(predicate),
            downloads.filter(predicate),
            f"part-{bucket}",
        )
    assert_matches_sql(table.read(), odd_data, features_sql.USER_DAYS)


@pytest.mark.parametrize("max_broadcast_users", [100, 0])
def test_refresh_upserts_only_users_with_late_events(
    spark, tmp_path, max_broadcast_users
):
    late_ts = DEFAULT_LOADED_AT + timedelta(days=3)
    plays, downloads = events(
        spark,
        [
            *(make_play(uid, "04-01") for uid in (1, 2, 3, 4, 6)),
            make_play(1, "04-02", loaded=late_ts),
            make_play(2, "05-03", loaded=late_ts),
            make_play(3, "04-02", length=0, loaded=late_ts),
            make_play(5, "04-02", loaded=late_ts),
        ],
        [download(4, "05-03", loaded=late_ts), download(5, "04-03")],
    )
    is_new = F.col("loaded_at") == late_ts
    table = incremental.open_feature_store(spark, str(tmp_path))
    incremental.initialize_feature_store(
        table, plays.filter(~is_new), downloads.filter(~is_new)
    )
    for load_name in ("late", "late", "late-again"):
        incremental.refresh_features(
            table,
            plays,
            downloads,
            is_new,
            load_name,
            max_broadcast_users=max_broadcast_users,
        )

    count_cols = ("play_freq_1st", "play_songs_1st", "down_freq_1st")
    assert_same_rows(
        table.read().select(
            "uid", *count_cols, "label", "change_type", "previous_label"
        ),
        [
            (1, 2, 1, 0, True, "updated", True),
            (2, 1, 1, 0, False, "updated", True),
            (5, 1, 1, 1, True, "inserted", None),
            *((uid, 1, 1, 0, True, "unchanged", True) for uid in (3, 4, 6)),
        ],
    )
