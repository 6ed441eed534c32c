"""Streaming queries that process all available input, then return their stored output."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.ml.models import MODELS, fit_on_split
from fadeout.ml.preparation import with_split
from fadeout.plans.ingest import IngestedLogs
from fadeout.session import create_local_df
from fadeout.sources.tables import read_cohort, stream_events, stream_table
from fadeout.storage import create_scratch_dir
from fadeout.streaming import alerts, features, ingest, scoring


def stream_archive_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest typed events from archives as they arrive, without waiting for a manifest."""
    archives = stream_table(spark, sf_dir, "log_archives")
    output = create_scratch_dir(spark, "ingest")
    ingest.start_archive_ingest(archives, output).awaitTermination()
    return IngestedLogs(spark, output).all_events()


def stream_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain line counts per log kind, day and parse outcome to detect faulty clients early."""
    line_streams = [
        stream_table(spark, sf_dir, name) for name in ("play_lines", "down_lines")
    ]
    output = create_scratch_dir(spark, "line-quality")
    ingest.start_line_quality(*line_streams, output).awaitTermination()
    return ingest.open_line_count_table(spark, output).read()


def stream_play_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update play features per user and window as play events arrive."""
    plays = stream_table(spark, sf_dir, "play_events")
    output = create_scratch_dir(spark, "windows")
    features.start_play_windows(plays, output).awaitTermination()
    return features.open_play_window_table(spark, output).read()


def stream_churn_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each user's recency features and churn label from the play and download streams."""
    output = create_scratch_dir(spark, "labels")
    features.start_labels(*stream_events(spark, sf_dir), output).awaitTermination()
    return features.open_label_table(spark, output).read()


def stream_inactivity_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each inactivity gap of 12 days or more, with the user's return date."""
    output = create_scratch_dir(spark, "alerts")
    alerts.start_alerts(*stream_events(spark, sf_dir), output).awaitTermination()
    return alerts.open_alert_table(spark, output).read()


def stream_churn_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score exported CSV lines as they arrive, using the saved, tuned logistic model."""
    model = fit_on_split(with_split(read_cohort(spark, sf_dir)), MODELS["logistic_l1"])
    if model is None:
        return create_local_df(spark, [], scoring.SCORE_SCHEMA)
    lines = stream_table(spark, sf_dir, "feature_csv")
    output = create_scratch_dir(spark, "scoring")
    model.save(spark, f"{output}/model")
    scoring.start_scoring(lines, f"{output}/model", output).awaitTermination()
    return spark.read.schema(scoring.SCORE_SCHEMA).parquet(f"{output}/scores")
