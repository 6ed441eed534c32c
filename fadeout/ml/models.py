"""Churn models: a scaler and a classifier that are fitted, saved and applied together."""

import json
from dataclasses import asdict, dataclass
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.ml.bayes import NaiveBayes
from fadeout.ml.linear import LinearModel, Logistic
from fadeout.ml.preparation import Scaler, get_train_rows
from fadeout.ml.training import TrainingSet
from fadeout.ml.trees import Boosting, Forest, TreeModel
from fadeout.storage import checkpoint, read_metadata, write_note

Learner = Logistic | NaiveBayes | Forest | Boosting
Classifier = LinearModel | TreeModel

DECISION_THRESHOLD = 0.5

# Hyperparameters of the six models reported in the study: a baseline or tuned model per family.
MODELS: dict[str, Learner] = {
    "logistic_l2": Logistic(penalty="l2", c=10),
    "logistic_l1": Logistic(penalty="l1", c=0.01),
    "naive_bayes": NaiveBayes(smoothing=0.5),
    "random_forest": Forest(num_trees=200, max_depth=25, min_leaf=10),
    "boosted_trees": Boosting(num_trees=80, max_depth=5, min_leaf=4),
    "boosted_trees_tuned": Boosting(num_trees=200, max_depth=8, min_leaf=24),
}


@dataclass(frozen=True)
class ChurnModel:
    """Scores any batch or streaming DataFrame that has the 23 raw features."""

    scaler: Scaler
    classifier: Classifier

    def score(self, df: DataFrame, *cols: str) -> DataFrame:
        """Return ``cols`` with the churn probability ``score`` and the ``prediction``."""
        scored_df = self.classifier.with_score(self.scaler.with_inputs(df)).select(
            *cols, "score"
        )
        return scored_df.withColumn("prediction", F.col("score") > DECISION_THRESHOLD)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write any trees first, then the metadata, which marks the save as complete."""
        metadata = {
            "scaler": asdict(self.scaler),
            "family": type(self.classifier).__name__,
            "classifier": self.classifier.save(spark, f"{path}/trees"),
        }
        write_note(spark, f"{path}/description", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        metadata_json = read_metadata(spark, f"{path}/description")
        if metadata_json is None:
            raise FileNotFoundError(f"no complete model is saved in {path}")
        metadata = json.loads(metadata_json)
        (classifier_cls,) = (
            c for c in get_args(Classifier) if c.__name__ == metadata["family"]
        )
        classifier = classifier_cls.load(spark, f"{path}/trees", metadata["classifier"])
        return cls(Scaler(**metadata["scaler"]), classifier)


def build_training_set(train_df: DataFrame, scaler: Scaler) -> TrainingSet:
    return TrainingSet.of(
        checkpoint(scaler.with_inputs(train_df).select("uid", "label", "inputs"))
    )


def fit_model(
    train_df: DataFrame, learner: Learner, scaler: Scaler | None = None
) -> ChurnModel | None:
    """Fit a model on all rows of a labelled DataFrame. Return None if either class is missing.

    Features are standardised by ``scaler``, which by default is fitted on the same rows. Naive
    Bayes always fits its own scaler.
    """
    if isinstance(learner, NaiveBayes):
        fitted = learner.fit(train_df)
        return ChurnModel(*fitted) if fitted else None
    scaler = scaler or Scaler.standard(train_df)
    training_set = build_training_set(train_df, scaler)
    if not training_set.smaller_class:
        return None
    (classifier,) = learner.fit_all(training_set, [learner])
    return ChurnModel(scaler, classifier)


def fit_on_split(df: DataFrame, learner: Learner) -> ChurnModel | None:
    """Fit a model on the train ``split``, with the z-score scaler fitted on all rows of ``df``."""
    scaler = None if isinstance(learner, NaiveBayes) else Scaler.standard(df)
    return fit_model(get_train_rows(df), learner, scaler)


def apply_model(model: ChurnModel | None, df: DataFrame, *cols: str) -> DataFrame:
    """Call :meth:`ChurnModel.score`, or return the same columns with no rows if model is None."""
    if model is None:
        return df.filter("false").selectExpr(
            *cols, "0D AS score", "false AS prediction"
        )
    return model.score(df, *cols)
