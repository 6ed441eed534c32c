"""Tests that per-task memory stays bounded when building snapshots from large logs."""

import pytest
from pyspark.sql import DataFrame

from fadeout.plans.backtest import write_snapshots
from fadeout.plans.scoring import score_users_on
from fadeout.queries.features import BACKTEST_ANCHORS
from fadeout.queries.models import SCORING_DAY
from tests.helpers import events, collect_stage_metrics

NUM_PLAY_EVENTS = 600_000


@pytest.fixture
def one_large_file(spark) -> DataFrame:
    return spark.range(NUM_PLAY_EVENTS, numPartitions=1).selectExpr(
        "DATE'2017-04-12' AS log_date",
        *("id % 100 AS uid", "'ar' AS device", "id AS song_id", "0 AS song_type"),
        *(
            "string(id) AS singer",
            "1 AS play_time",
            "1 AS song_length",
            "0 AS paid_flag",
        ),
    )


def get_peak_memory_per_task_mb(stages: list) -> float:
    return (
        max(stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages)
        / 1e6
    )


def test_backtest_does_not_aggregate_entire_file_in_one_task(
    spark, one_large_file, tmp_path
):
    logs = (one_large_file, events(spark, [])[1])
    output = str(tmp_path)
    stages = collect_stage_metrics(
        spark, lambda: write_snapshots(*logs, BACKTEST_ANCHORS, output)
    )
    assert 0 < get_peak_memory_per_task_mb(stages) < 300
    song_total_expr = "sum(play_songs_1st + play_songs_2nd + play_songs_3rd)"
    assert (
        spark.read.parquet(f"{output}/snapshots").selectExpr(song_total_expr).first()[0]
        == 3 * NUM_PLAY_EVENTS
    )


def test_scoring_does_not_aggregate_entire_file_in_one_task(
    spark, one_large_file, tmp_path
):
    logs = (one_large_file, events(spark, [])[1])
    stages = collect_stage_metrics(
        spark, lambda: score_users_on(*logs, SCORING_DAY, str(tmp_path))
    )
    assert 0 < get_peak_memory_per_task_mb(stages) < 300
