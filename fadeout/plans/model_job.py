"""Train and compare models on the labelled table, standalone or right after the feature job."""

import json
import logging
import math
from collections.abc import Mapping
from functools import partial, reduce
from operator import call
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fadeout.ml.metrics import score_metrics
from fadeout.ml.models import MODELS, Learner, apply_model, fit_model
from fadeout.ml.preparation import Scaler, get_train_rows, with_split
from fadeout.ml.search import GRIDS, Grid, best_candidate, cross_validate
from fadeout.operators.features import DEFAULT_RULES, ChurnRules
from fadeout.plans.feature_job import run_feature_job
from fadeout.session import run_concurrently, create_local_df
from fadeout.sources.feature_csv import read_feature_csv
from fadeout.sources.manifest import read_manifest
from fadeout.sources.stores import UNAVAILABLE
from fadeout.storage import (
    get_completion_time_ms,
    read_metadata,
    create_overwrite_writer,
    write_note,
    write_table,
)

log = logging.getLogger(__name__)

_SCORE_SCHEMA = (
    "uid bigint, split string, label boolean, score double, prediction boolean"
)


def run_model_job(
    spark: SparkSession,
    features_path: str,
    output: str,
    models: Mapping[str, Learner] = MODELS,
    grids: Mapping[str, Grid] = GRIDS,
    reuse_after: float = math.inf,
) -> DataFrame:
    """Fit and evaluate ``models`` on the CSV export at ``features_path``, and search ``grids``.

    Returns the train and test metrics, which are written last, to ``output/metrics``. The best
    hyperparameters go to ``output/searches`` for reference only; they do not affect ``models``.
    """
    labelled_df = with_split(
        read_feature_csv(spark, features_path, f"{output}/unsound_lines")
    )
    scaler = Scaler.standard(labelled_df)
    tasks = [partial(measure_models, labelled_df, scaler, models, output, reuse_after)]
    if grids:
        tasks.append(
            lambda: write_table(
                find_best_params(labelled_df, scaler, grids), f"{output}/searches"
            )
        )
    metrics, *_ = run_concurrently(spark, call, tasks)
    return write_table(metrics, f"{output}/metrics")


def run_feature_and_model_jobs(
    spark: SparkSession,
    manifest_path: str,
    archive_location: str,
    output: str,
    rules: ChurnRules = DEFAULT_RULES,
    models: Mapping[str, Learner] = MODELS,
) -> DataFrame:
    """Run the pipeline from log archives to model metrics, resuming any prior run in ``output``.

    The feature export is reused if Spark marked it as complete, unless some archives were
    unavailable and are worth retrying. Each model's scores and the metrics are reused if complete
    and newer than the export. Raises ``ValueError`` if the prior run used other inputs or settings.
    """
    features_path = f"{output}/features"
    _save_or_validate_run_config(
        spark,
        output,
        _build_run_config(
            read_manifest(spark, manifest_path), archive_location, rules, models
        ),
    )
    if not get_completion_time_ms(spark, features_path) or _has_unavailable_archives(
        spark, output
    ):
        run_feature_job(spark, manifest_path, archive_location, output, rules)
    exported_at = get_completion_time_ms(spark, features_path)
    if get_completion_time_ms(spark, f"{output}/metrics") > exported_at:
        return spark.read.parquet(f"{output}/metrics")
    return run_model_job(
        spark, features_path, output, models, grids={}, reuse_after=exported_at
    )


def measure_models(
    labelled_df: DataFrame,
    scaler: Scaler,
    models: Mapping[str, Learner],
    output: str,
    reuse_after: float = math.inf,
) -> DataFrame:
    """Compute metrics per model and ``split``, saving all users' scores to ``output/scores``.

    A model is not refitted if its scores were committed after ``reuse_after``.
    """
    spark = labelled_df.sparkSession

    def load_or_compute_scores(model_name: str) -> DataFrame:
        path = f"{output}/scores/model={model_name}"
        if get_completion_time_ms(spark, path) <= reuse_after:
            model = fit_model(get_train_rows(labelled_df), models[model_name], scaler)
            create_overwrite_writer(
                apply_model(model, labelled_df, "uid", "split", "label"), path
            ).parquet(path)
        return (
            spark.read.schema(_SCORE_SCHEMA)
            .parquet(path)
            .withColumn("model", F.lit(model_name))
        )

    scored_df = reduce(
        DataFrame.union, run_concurrently(spark, load_or_compute_scores, models)
    )
    return score_metrics(scored_df, ["model", "split"])


def with_auc_rank(metrics: DataFrame) -> DataFrame:
    """Rank the models within each split by descending ``auc_scores``."""
    rank_window = Window.partitionBy("split").orderBy(
        F.desc_nulls_last("auc_scores"), "model"
    )
    return metrics.withColumn("auc_rank", F.row_number().over(rank_window))


def find_best_params(
    labelled_df: DataFrame, scaler: Scaler, grids: Mapping[str, Grid]
) -> DataFrame:
    """Cross-validate on the training set; return each grid's best parameters (JSON) and mean AUC."""
    spark = labelled_df.sparkSession
    train_df = get_train_rows(labelled_df)
    cv_results = run_concurrently(
        spark,
        lambda grid: cross_validate(train_df, scaler, grid.candidates),
        grids.values(),
    )
    best_results = []
    for (name, grid), fold_aucs in zip(grids.items(), cv_results):
        if fold_aucs:
            best = best_candidate(fold_aucs)
            best_results.append(
                (name, json.dumps(grid.settings(best)), fmean(fold_aucs[best]))
            )
            log.info("%s search: %s wins with a mean AUC of %.4f", *best_results[-1])
    return create_local_df(
        spark, best_results, "search string, settings string, mean_auc double"
    )


def _build_run_config(
    manifest: DataFrame,
    archive_location: str,
    rules: ChurnRules,
    models: Mapping[str, Learner],
) -> dict[str, str]:
    checksum = manifest.agg(
        F.count("*"), F.sum(F.xxhash64("url").cast("decimal(38, 0)"))
    ).first()
    return {
        "manifest": ":".join(map(str, checksum)),
        "archives": archive_location,
        "rules": repr(rules),
        "models": repr(sorted(models.items())),
    }


def _save_or_validate_run_config(
    spark: SparkSession, output: str, config: dict[str, str]
) -> None:
    """Save the config of a new run, or validate it against that of the run being resumed."""
    saved_json = read_metadata(spark, f"{output}/settings")
    if saved_json is None and get_completion_time_ms(spark, f"{output}/features"):
        raise ValueError(
            f"{output} holds an export made with unknown settings; use another folder"
        )
    if saved_json is None:
        write_note(spark, f"{output}/settings", json.dumps(config))
    elif changed_keys := [
        key for key, value in json.loads(saved_json).items() if config[key] != value
    ]:
        raise ValueError(
            f"{output} was begun with other {', '.join(changed_keys)}; use another folder"
        )


def _has_unavailable_archives(spark: SparkSession, output: str) -> bool:
    """Return whether archives were unavailable for the export, or a later retry did not finish."""
    report_path = f"{output}/problems"
    if (
        not 0
        < get_completion_time_ms(spark, report_path)
        <= get_completion_time_ms(spark, f"{output}/features")
    ):
        return True
    return (
        not spark.read.parquet(report_path)
        .filter(F.col("reason") == UNAVAILABLE)
        .isEmpty()
    )
