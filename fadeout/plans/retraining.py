"""Retrain on each new snapshot and promote the candidate only if it outperforms the serving model.

Every candidate is saved as a version: ``versions/ANCHOR/model`` and, written last, its ``record``.
The latest record points to the serving version, so an interrupted run never serves a partial model.
"""

import json
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fadeout.ml.metrics import roc_auc
from fadeout.ml.models import MODELS, ChurnModel, Learner, fit_model
from fadeout.ml.preparation import (
    TEST,
    TRAIN,
    get_test_rows,
    get_train_rows,
    with_split,
)
from fadeout.operators.features import DEFAULT_RULES, ChurnRules, labelled_snapshots
from fadeout.session import create_local_df
from fadeout.storage import (
    checkpoint,
    escape_glob,
    glob_paths,
    read_metadata,
    write_note,
)

_HISTORY_SCHEMA = (
    "anchor date, train_users bigint, test_users bigint, "
    "candidate_auc double, incumbent_auc double, promoted boolean, serving_anchor date"
)


class Version(NamedTuple):
    """A candidate's metrics on its snapshot's test set, and the resulting promotion decision."""

    anchor: date
    train_users: int
    test_users: int
    candidate_auc: float
    incumbent_auc: float | None
    promoted: bool
    serving_anchor: date


def retrain(
    plays: DataFrame,
    downloads: DataFrame,
    anchor: date,
    registry_path: str,
    learner: Learner = MODELS["logistic_l1"],
    rules: ChurnRules = DEFAULT_RULES,
) -> Version | None:
    """Fit a candidate on the snapshot at ``anchor`` and evaluate it against the serving model.

    Returns the existing version if the anchor already has one; a new anchor must be the latest.
    Returns ``None`` without creating a version if the train or test set is missing a class.
    """
    spark = plays.sparkSession
    if existing_version := _read_version(spark, registry_path, anchor):
        return existing_version
    latest = _read_latest_version(spark, registry_path)
    if latest and anchor < latest.anchor:
        raise ValueError(
            f"{registry_path} has a version of {latest.anchor}, which is later than {anchor}"
        )

    labelled_df = with_split(
        checkpoint(labelled_snapshots(plays, downloads, [anchor], rules))
    )
    class_counts = labelled_df.groupBy("split", "label").count().collect()
    if len(class_counts) < 4:
        return None
    split_sizes = (
        sum(row["count"] for row in class_counts if row.split == split)
        for split in (TRAIN, TEST)
    )

    def compute_test_auc(model: ChurnModel) -> float:
        scored_df = model.score(get_test_rows(labelled_df), "split", "label")
        return roc_auc(scored_df, ["split"]).first().auc

    candidate = fit_model(get_train_rows(labelled_df), learner)
    candidate.save(spark, f"{registry_path}/versions/{anchor}/model")
    candidate_auc = compute_test_auc(candidate)
    incumbent_auc = (
        compute_test_auc(load_serving_model(spark, registry_path)) if latest else None
    )
    promoted = incumbent_auc is None or candidate_auc > incumbent_auc
    serving_anchor = anchor if promoted else latest.serving_anchor
    version = Version(
        anchor, *split_sizes, candidate_auc, incumbent_auc, promoted, serving_anchor
    )
    record_json = json.dumps(version._asdict(), default=date.isoformat)
    write_note(spark, f"{registry_path}/versions/{anchor}/record", record_json)
    return version


def load_serving_model(spark: SparkSession, registry_path: str) -> ChurnModel:
    """Load the serving model together with the scaler it was saved with."""
    latest = _read_latest_version(spark, registry_path)
    if latest is None:
        raise FileNotFoundError(f"no model is in service in {registry_path}")
    return ChurnModel.load(
        spark, f"{registry_path}/versions/{latest.serving_anchor}/model"
    )


def build_version_table(
    spark: SparkSession, versions: Sequence[Version | None]
) -> DataFrame:
    return create_local_df(spark, filter(None, versions), _HISTORY_SCHEMA)


def _read_latest_version(spark: SparkSession, registry_path: str) -> Version | None:
    success_markers = glob_paths(
        spark, f"{escape_glob(registry_path)}/versions/*/record/_SUCCESS"
    )
    anchors = [date.fromisoformat(marker.split("/")[-3]) for marker in success_markers]
    return _read_version(spark, registry_path, max(anchors)) if anchors else None


def _read_version(
    spark: SparkSession, registry_path: str, anchor: date
) -> Version | None:
    record_json = read_metadata(spark, f"{registry_path}/versions/{anchor}/record")
    if record_json is None:
        return None
    version = Version(**json.loads(record_json))
    return version._replace(
        anchor=anchor, serving_anchor=date.fromisoformat(version.serving_anchor)
    )
