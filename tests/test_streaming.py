"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

import shutil
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fadeout.ml.models import MODELS, fit_model, fit_on_split
from fadeout.ml.preparation import with_split
from fadeout.plans.ingest import IngestedLogs
from fadeout.queries import features_sql, logs_sql, streams, streams_sql
from fadeout.schema import DOWN, PLAY
from fadeout.sources.feature_csv import parse_valid_csv_rows
from fadeout.sources.tables import read_cohort, read_table, stream_events, stream_table
from fadeout.streaming import alerts, features, ingest, scoring
from tests import plain_archives
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    download,
    events,
    make_play,
    unreadable,
)

EVENT_TABLES = ("play_events", "down_events")


@pytest.fixture
def feed(spark, odd_data, tmp_path) -> Callable:
    """Provide a function that streams the edge-case tables and returns the output directory.

    The input arrives in three parts and the query runs once after each. The second run's commit
    log entry is deleted to simulate a crash between writing a batch and committing it.
    """

    def run_stream(start_query: Callable, *table_names: str) -> str:
        input_dir = tmp_path / "inbox"
        output = tmp_path / "output"
        for part in range(3):
            for name in table_names:
                (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
                file = Path(f"{name}.parquet", f"part-{part}.parquet")
                shutil.copy(odd_data / file, input_dir / file)
            sources = [
                stream_table(spark, str(input_dir), name) for name in table_names
            ]
            start_query(*sources, output=str(output)).awaitTermination()
            if part == 1:
                for commit_file in ("1", ".1.crc"):
                    (output / "progress" / "commits" / commit_file).unlink()
        return str(output)

    return run_stream


def test_play_windows_stay_exact_across_batches(spark, odd_data, feed):
    table = features.open_play_window_table(
        spark, feed(features.start_play_windows, "play_events")
    )
    assert_matches_sql(table.read(), odd_data, features_sql.PLAY_WINDOW_FEATURES)


def test_labels_are_independent_of_arrival_order(spark, odd_data, feed):
    table = features.open_label_table(spark, feed(features.start_labels, *EVENT_TABLES))
    assert_matches_sql(table.read(), odd_data, streams_sql.CURRENT_LABELS)


def test_alerts_are_independent_of_arrival_order(spark, odd_data, feed):
    table = alerts.open_alert_table(spark, feed(alerts.start_alerts, *EVENT_TABLES))
    assert_matches_sql(table.read(), odd_data, streams_sql.CURRENT_ALERTS)


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path):
    def ingest_and_get_alerts(plays, downloads=()):
        for name, df in zip(EVENT_TABLES, events(spark, plays, downloads)):
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet", mode="append")
        output = f"{tmp_path}/output"
        alerts.start_alerts(
            *stream_events(spark, str(tmp_path)), output
        ).awaitTermination()
        return alerts.open_alert_table(spark, output).read().collect()

    alert = (1, day("04-01"), day("04-13"))
    assert ingest_and_get_alerts([make_play(1, "04-01"), make_play(2, "04-12")]) == []
    assert ingest_and_get_alerts([make_play(2, "04-13")]) == [(*alert, None)]
    assert ingest_and_get_alerts([make_play(1, "04-14")]) == [(*alert, day("04-14"))]
    assert ingest_and_get_alerts([], [download(1, "04-02")]) == []


@pytest.mark.parametrize("job", ["windows", "alerts"])
def test_small_late_batches_do_not_read_stored_history(spark, tmp_path, configure, job):
    configure({"spark.sql.shuffle.partitions": 2})
    output = tmp_path / "output"

    def ingest_plays(plays: list, num_files: int) -> int:
        for name, df in zip(EVENT_TABLES, events(spark, plays)):
            writer = df.coalesce(1).write.option(
                "maxRecordsPerFile", len(plays) // num_files
            )
            writer.parquet(f"{tmp_path}/{name}.parquet", mode="append")
        sources = stream_events(spark, str(tmp_path), files_per_batch=1)
        if job == "windows":
            query = features.start_play_windows(sources[0], str(output))
        else:
            query = alerts.start_alerts(*sources, str(output))
        query.awaitTermination()
        return query.lastProgress.batchId

    history = [make_play(n**3, "04-01", heard=n) for n in range(30_000)]
    ingest_plays([*history, make_play(-1, "04-13")], num_files=1)
    with unreadable(
        file for file in output.rglob("*.parquet") if "horizon" not in file.parts
    ):
        assert (
            ingest_plays(
                [make_play(0, "04-02", song=n % 15) for n in range(20)], num_files=20
            )
            == 20
        )

    if job == "windows":
        features_df = features.open_play_window_table(spark, str(output)).read()
        max_exprs = (
            F.max(name) for name in ("play_freq", "play_songs", "play_singers")
        )
        assert features_df.agg(F.count("*"), *max_exprs).first() == (30_001, 21, 15, 1)
    else:
        alerts_df = alerts.open_alert_table(spark, str(output)).read()
        assert alerts_df.agg(F.count("*"), F.min("uid")).first() == (29_999, 1)


def test_line_counts_and_quarantine_record_each_line_exactly_once(
    spark, odd_data, feed
):
    output = feed(ingest.start_line_quality, "play_lines", "down_lines")
    counts_df = ingest.open_line_count_table(spark, output).read()
    assert_matches_sql(counts_df, odd_data, streams_sql.LINE_COUNTS)
    quarantine = spark.read.parquet(f"{output}/quarantine").groupBy(
        "kind", "line", "reason"
    )
    assert_matches_sql(
        quarantine.sum("n_lines").toDF("kind", "line", "reason", "n"),
        odd_data,
        f"SELECT kind, line, reason, count(*) n FROM ({logs_sql.MALFORMED_LINES}) GROUP BY ALL",
    )


def test_each_archive_is_ingested_once(spark, odd_data, feed, tmp_path):
    logs = IngestedLogs(spark, feed(ingest.start_archive_ingest, "log_archives"))
    archives = plain_archives.read_dated_archives(odd_data)
    unpacked_dir = plain_archives.write_lines_and_events(
        archives, tmp_path / "unpacked"
    )
    assert_matches_sql(logs.events(PLAY), unpacked_dir, logs_sql.PARSED_PLAYS)
    assert_matches_sql(logs.events(DOWN), unpacked_dir, logs_sql.PARSED_DOWNLOADS)
    skipped = {(row["url"], row["status"]) for row in archives if row["status"] != "ok"}
    assert {
        (row.url, row.reason) for row in logs.skipped_archives().collect()
    } == skipped


def test_archive_stream_unions_play_and_download_events(spark, small_data, tmp_path):
    archives = plain_archives.read_dated_archives(small_data)
    union_sql = """
        SELECT 'play' AS kind, * RENAME (paid_flag AS flag) FROM play_events
        UNION ALL BY NAME SELECT 'down' AS kind, * RENAME (some_flag AS flag) FROM down_events
    """
    unpacked_dir = plain_archives.write_lines_and_events(archives, tmp_path)
    assert_matches_sql(
        streams.stream_archive_ingest(spark, small_data), unpacked_dir, union_sql
    )


def test_streamed_scores_equal_batch_scores(spark, odd_data, feed, tmp_path):
    model = fit_model(read_cohort(spark, odd_data), MODELS["logistic_l2"])
    model.save(spark, f"{tmp_path}/model")

    def start_query(lines_df, output):
        return scoring.start_scoring(lines_df, f"{tmp_path}/model", output)

    features_df = parse_valid_csv_rows(read_table(spark, odd_data, "feature_csv"))
    assert_same_rows(
        spark.read.parquet(f"{feed(start_query, 'feature_csv')}/scores"),
        model.score(features_df, "file_name", "line_no", "uid"),
    )


def test_scoring_stream_uses_tuned_model_fitted_on_cohort(spark, small_data):
    model = fit_on_split(
        with_split(read_cohort(spark, small_data)), MODELS["logistic_l1"]
    )
    features_df = parse_valid_csv_rows(read_table(spark, small_data, "feature_csv"))
    expected = model.score(features_df, "file_name", "line_no", "uid")
    assert_same_rows(streams.stream_churn_scoring(spark, small_data), expected)
