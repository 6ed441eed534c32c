"""Command-line interface for the jobs: ``python -m fadeout COMMAND --help``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fadeout.ml.models import MODELS, fit_model
from fadeout.ml.preparation import with_split
from fadeout.ml.search import GRIDS, tune
from fadeout.operators.features import DEFAULT_RULES, LABEL_RULES, ChurnRules
from fadeout.periods import DEFAULT_CALENDAR, Calendar, Period
from fadeout.plans import (
    backtest,
    collect_logs,
    feature_job,
    incremental,
    model_job,
    scoring,
)
from fadeout.plans.ingest import ingest_logs
from fadeout.plans.repair import repair_plays
from fadeout.plans.retraining import retrain as retrain_on_snapshot
from fadeout.plans.retraining import build_version_table
from fadeout.schema import LOG_KINDS
from fadeout.session import build_session
from fadeout.sources.feature_csv import read_feature_csv, write_feature_csv
from fadeout.sources.manifest import read_manifest
from fadeout.sources.stores import REMOTE, RemoteStore, open_store
from fadeout.sources.tables import read_events, stream_table
from fadeout.storage import write_table
from fadeout.streaming.alerts import start_alerts
from fadeout.streaming.features import start_labels, start_play_windows
from fadeout.streaming.ingest import start_archive_ingest, start_line_quality
from fadeout.streaming.scoring import start_scoring

Arguments = argparse.Namespace


def download(spark: SparkSession, args: Arguments) -> None:
    """Download the archives in the manifest into a table."""
    manifest = read_manifest(spark, args.manifest)
    store = RemoteStore(args.timeout)
    report = collect_logs.download_archives(manifest, store, args.output, args.windows)
    report.groupBy("error").count().show(truncate=False)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the archives in the manifest into typed play and download tables."""
    manifest = read_manifest(spark, args.manifest)
    store = open_store(spark, args.archives)
    ingest_logs(manifest, store, args.output, args.windows, args.spread)


def window_features(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the archives of one log kind per user and window."""
    (kind,) = (kind for kind in LOG_KINDS if kind.name == args.kind)
    features_df = feature_job.build_window_features_from_archives(
        spark,
        args.manifest,
        args.archives,
        args.output,
        kind,
        args.windows,
        args.spread,
    )
    write_table(features_df, f"{args.output}/{kind.name}_windows")


def features(spark: SparkSession, args: Arguments) -> None:
    """Build the labelled, trimmed user table from archives and export it as CSV."""
    feature_job.run_feature_job(
        *(spark, args.manifest, args.archives, args.output, _build_churn_rules(args)),
        inclusive_trim=args.keep_ties,
        rank_error=args.rank_error,
        spread=args.spread,
    )


def features_from_text(spark: SparkSession, args: Arguments) -> None:
    """Build the untrimmed labelled table from date-partitioned text logs and export it as CSV."""
    features_df = feature_job.build_labelled_table_from_text(
        spark, args.plays, args.downloads, args.output, _build_churn_rules(args)
    )
    write_feature_csv(features_df, f"{args.output}/features")


def models(spark: SparkSession, args: Arguments) -> None:
    """Fit and compare models on a CSV export, and tune their hyperparameters."""
    learners = {n: MODELS[n] for n in args.models}
    grids = {n: GRIDS[n] for n in args.grids}
    metrics = model_job.run_model_job(
        spark, args.features, args.output, learners, grids
    )
    metrics.orderBy("split", "model").show()


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Run the feature and model jobs, resuming an earlier run in the same output directory."""
    learners = {name: MODELS[name] for name in args.models}
    metrics = model_job.run_feature_and_model_jobs(
        spark,
        args.manifest,
        args.archives,
        args.output,
        _build_churn_rules(args),
        learners,
    )
    metrics.orderBy("split", "model").show()


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit one model on all rows of a CSV export and save it."""
    features_df = read_feature_csv(spark, args.features, f"{args.output}/unsound_lines")
    model = fit_model(features_df, MODELS[args.learner])
    if model is None:
        raise SystemExit("the export needs both churned and retained users")
    model.save(spark, f"{args.output}/model")


def search(spark: SparkSession, args: Arguments) -> None:
    """Tune one model family on a CSV export and save the refitted best model."""
    features_df = read_feature_csv(spark, args.features, f"{args.output}/unsound_lines")
    tuned = tune(with_split(features_df), GRIDS[args.grid])
    if tuned.model is None:
        raise SystemExit(
            "the export has too few churned or retained users for the folds"
        )
    tuned.model.save(spark, f"{args.output}/model")
    write_table(tuned.report.coalesce(1), f"{args.output}/candidates").show()


def predict(spark: SparkSession, args: Arguments) -> None:
    """Score a CSV export with a saved model."""
    features_df = read_feature_csv(spark, args.features, f"{args.output}/unsound_lines")
    scoring.score_with_saved_model(features_df, args.model, args.output)


def score_day(spark: SparkSession, args: Arguments) -> None:
    """Train on the labelled windows and score the users seen before the given day."""
    plays, downloads = read_events(spark, args.data)
    scoring.score_users_on(
        plays,
        downloads,
        args.day,
        args.output,
        MODELS[args.learner],
        _build_churn_rules(args),
    )


def snapshots(spark: SparkSession, args: Arguments) -> None:
    """Write a snapshot of the labelled table as of each anchor date."""
    plays, downloads = read_events(spark, args.data)
    backtest.write_snapshots(
        plays, downloads, args.anchors, args.output, _build_churn_rules(args)
    )


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Fit a new model version on a snapshot and promote it if it outperforms the serving model."""
    plays, downloads = read_events(spark, args.data)
    version = retrain_on_snapshot(
        plays,
        downloads,
        args.anchor,
        args.output,
        MODELS[args.learner],
        _build_churn_rules(args),
    )
    build_version_table(spark, [version]).show()


def repair(spark: SparkSession, args: Arguments) -> None:
    """Recover plays with a missing song length and rebuild the labelled table with them."""
    report = repair_plays(
        *read_events(spark, args.data), args.output, _build_churn_rules(args)
    )
    write_table(report, f"{args.output}/affected_users")


def merge_load(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of events into the daily user activity table."""
    table = incremental.open_user_day_table(spark, args.output)
    incremental.merge_load(table, *read_events(spark, args.data), args.load)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored labelled table with the events loaded since the given timestamp."""
    plays, downloads = read_events(spark, args.data)
    store = incremental.open_feature_store(spark, args.output)
    is_new = F.col("loaded_at") >= args.since
    incremental.initialize_feature_store(
        store,
        plays.filter(~is_new),
        downloads.filter(~is_new),
        _build_churn_rules(args),
    )
    incremental.refresh_features(
        store, plays, downloads, is_new, args.load, _build_churn_rules(args)
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in a data directory."""
    start_query, table_names = _STREAMS[args.job]
    sources = [
        stream_table(spark, args.data, name, args.files_per_batch)
        for name in table_names
    ]
    start_query(*sources, args.output, every=args.every).awaitTermination()


def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score feature CSV lines with a saved model as they arrive in a data directory."""
    lines = stream_table(spark, args.data, "feature_csv", args.files_per_batch)
    start_scoring(lines, args.model, args.output, every=args.every).awaitTermination()


def _calendar(text: str) -> Calendar:
    date_ranges = (
        map(date.fromisoformat, window.split("..")) for window in text.split(",")
    )
    return Calendar(tuple(Period(*bounds) for bounds in date_ranges))


def _build_churn_rules(args: Arguments) -> ChurnRules:
    return ChurnRules(args.windows, args.missing_recency, args.label_rule)


_STREAMS = {
    "archives": (start_archive_ingest, ["log_archives"]),
    "line-quality": (start_line_quality, ["play_lines", "down_lines"]),
    "play-windows": (start_play_windows, ["play_events"]),
    "labels": (start_labels, ["play_events", "down_events"]),
    "alerts": (start_alerts, ["play_events", "down_events"]),
}

# An option without a default is required.
_OPTIONS = {
    "output": {"help": "folder in which the job keeps its results"},
    "manifest": {"help": "text file with one archive URL per line"},
    "archives": {
        "default": REMOTE,
        "help": f"'{REMOTE}', a mirror folder or a .parquet table",
    },
    "spread": {
        "action": "store_true",
        "default": False,
        "help": "for a few very large archives",
    },
    "timeout": {"type": float, "default": RemoteStore.timeout, "help": "seconds"},
    "plays": {"help": "folder of play logs, as log_date=yyyy-MM-dd/*"},
    "downloads": {"help": "folder of download logs, as log_date=yyyy-MM-dd/*"},
    "data": {"help": "folder of Parquet tables, such as play_events.parquet"},
    "features": {"help": "CSV file, or folder of CSV files, with the labelled table"},
    "model": {"help": "folder of a saved model"},
    "kind": {"choices": [kind.name for kind in LOG_KINDS]},
    "windows": {
        "type": _calendar,
        "default": DEFAULT_CALENDAR,
        "help": "four comma-separated ranges like 2017-03-29..2017-04-08; the last gives the label",
    },
    "missing-recency": {"type": int, "default": DEFAULT_RULES.missing_recency},
    "label-rule": {"choices": LABEL_RULES, "default": DEFAULT_RULES.label_rule},
    "keep-ties": {
        "action": "store_true",
        "default": False,
        "help": "keep users at a threshold",
    },
    "rank-error": {
        "type": float,
        "default": 0.0,
        "help": "share of rows a percentile may be off",
    },
    "models": {"nargs": "+", "choices": MODELS, "default": list(MODELS)},
    "learner": {"choices": MODELS, "default": "logistic_l1"},
    "grids": {
        "nargs": "*",
        "choices": GRIDS,
        "default": list(GRIDS),
        "help": "searches to run",
    },
    "grid": {"choices": GRIDS},
    "day": {
        "type": date.fromisoformat,
        "help": "first day that the scores look ahead to",
    },
    "anchor": {
        "type": date.fromisoformat,
        "help": "first day of the snapshot's label window",
    },
    "anchors": {"nargs": "+", "type": date.fromisoformat},
    "load": {
        "help": "name of this load; a load of the same name is never applied again"
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "an instant like 2017-05-14T00:00Z",
    },
    "job": {"choices": _STREAMS},
    "files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files that a batch takes in",
    },
    "every": {
        "default": None,
        "help": "keep running, with a batch per interval like '5 minutes'",
    },
}

_RULE_OPTIONS = ("windows", "missing-recency", "label-rule")
_COMMANDS = {
    download: ("manifest", "timeout", "windows"),
    ingest: ("manifest", "archives", "spread", "windows"),
    window_features: ("manifest", "archives", "spread", "kind", "windows"),
    features: (
        "manifest",
        "archives",
        "spread",
        "keep-ties",
        "rank-error",
        *_RULE_OPTIONS,
    ),
    features_from_text: ("plays", "downloads", *_RULE_OPTIONS),
    models: ("features", "models", "grids"),
    run_all: ("manifest", "archives", "models", *_RULE_OPTIONS),
    train: ("features", "learner"),
    search: ("features", "grid"),
    predict: ("features", "model"),
    score_day: ("data", "day", "learner", *_RULE_OPTIONS),
    snapshots: ("data", "anchors", *_RULE_OPTIONS),
    retrain: ("data", "anchor", "learner", *_RULE_OPTIONS),
    repair: ("data", *_RULE_OPTIONS),
    merge_load: ("data", "load"),
    refresh: ("data", "load", "since", *_RULE_OPTIONS),
    stream: ("data", "job", "files-per-batch", "every"),
    stream_scores: ("data", "model", "files-per-batch", "every"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fadeout", description="Churn analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in (*options, "output"):
            settings = _OPTIONS[option]
            command.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fadeout").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
