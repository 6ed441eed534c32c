"""End-to-end tests of the CLI commands, chained as in typical usage."""

import pytest

from fadeout.cli import main
from fadeout.plans import incremental, retraining
from fadeout.queries import features_sql, streams_sql
from fadeout.sources.feature_csv import read_feature_csv
from fadeout.streaming.features import open_label_table
from tests import plain_archives
from tests.helpers import assert_matches_sql, day


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str) -> str:
        output = f"{tmp_path}/{command.split()[0]}"
        main([*command.split(), "--output", output], spark)
        return output

    return run_command


@pytest.fixture
def logs(odd_data, tmp_path) -> str:
    manifest = plain_archives.write_manifest(odd_data, tmp_path / "urls.txt")
    return f"--manifest {manifest} --archives {odd_data}/log_archives.parquet"


def test_pipeline_runs_from_archives_to_scores(spark, odd_data, logs, run):
    features_path = (
        run(f"features {logs} --keep-ties --label-rule any_activity") + "/features"
    )
    model_path = (
        run(f"train --features {features_path} --learner naive_bayes") + "/model"
    )
    scores_path = (
        run(f"predict --features {features_path} --model {model_path}") + "/scores"
    )
    assert (
        spark.read.parquet(scores_path).count()
        == read_feature_csv(spark, features_path).count()
        > 200
    )

    metrics_path = (
        run(f"models --features {features_path} --models naive_bayes --grids")
        + "/metrics"
    )
    assert spark.read.parquet(metrics_path).count() == 2
    stream_scores_path = (
        run(f"stream-scores --data {odd_data} --model {model_path}") + "/scores"
    )
    assert spark.read.parquet(stream_scores_path).count() > 100


def test_windows_option_overrides_default_calendar(spark, logs, run):
    windows = ",".join(
        f"2017-04-0{start}..2017-04-0{start + 1}" for start in (1, 3, 5, 7)
    )
    output = run(f"window-features {logs} --kind play --windows {windows}")
    rows = spark.read.parquet(f"{output}/play_windows").collect()
    assert rows and all(
        (r.last_play - day("04-01")).days // 2 + 1 == r.window_id for r in rows
    )


def test_merge_refresh_and_stream_outputs_match_sql(spark, odd_data, run):
    output = run(f"merge-load --data {odd_data} --load all")
    user_days = incremental.open_user_day_table(spark, output).read()
    assert_matches_sql(user_days, odd_data, features_sql.USER_DAYS)
    output = run(f"refresh --data {odd_data} --load late --since 2017-05-14T00:00Z")
    refreshed = incremental.open_feature_store(spark, output).read()
    assert_matches_sql(refreshed, odd_data, features_sql.REFRESHED_TABLE)
    output = run(f"stream --data {odd_data} --job labels --files-per-batch 2")
    assert_matches_sql(
        open_label_table(spark, output).read(), odd_data, streams_sql.CURRENT_LABELS
    )
    assert open_label_table(spark, output).has_load("batch-1")


def test_repair_and_retrain_commands(spark, odd_data, run):
    affected_users = spark.read.parquet(
        run(f"repair --data {odd_data}") + "/affected_users"
    )
    assert_matches_sql(affected_users, odd_data, features_sql.REPAIRED_PLAYS)
    output = run(f"retrain --data {odd_data} --anchor 2017-05-01 --learner naive_bayes")
    assert len(retraining.load_serving_model(spark, output).classifier.weights) == 23


def test_invalid_calendar_fails_argument_parsing(run, capsys):
    with pytest.raises(SystemExit):
        run("ingest --manifest urls.txt --windows 2017-04-01..2017-04-02")
    assert "--windows" in capsys.readouterr().err
