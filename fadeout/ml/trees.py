"""Random forests and gradient-boosted trees, built on MLlib."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import add

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.ml.preparation import SEED
from fadeout.ml.training import TrainingSet
from fadeout.session import run_concurrently
from fadeout.storage import checkpoint

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_CACHED_NODES = 200_000


@dataclass(frozen=True)
class TreeModel:
    """MLlib ensembles whose churn probabilities are averaged, weighted by their tree counts."""

    members: Sequence[Model]

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        if "features" not in df.columns:
            df = self._alike_together(df).withColumn(
                "features", array_to_vector("inputs")
            )
        # Forests in a hyperparameter search share members, so compute each member's column once.
        for member in self.members:
            if member.uid not in df.columns:
                output_params = {member.predictionCol: "", member.rawPredictionCol: ""}
                df = member.transform(
                    df, output_params | {member.probabilityCol: member.uid}
                )
        terms = (
            vector_to_array(F.col(m.uid))[1] * w
            for m, w in zip(self.members, self._shares())
        )
        return df.withColumn(name, F.least(reduce(add, terms), F.lit(1.0)))

    def importances(self) -> list[float]:
        """Return each feature's importance as its fraction of the total impurity decrease."""
        terms = (
            m.featureImportances.toArray() * w
            for m, w in zip(self.members, self._shares())
        )
        return reduce(add, terms).tolist()

    def save(self, spark: SparkSession, path: str) -> dict:
        # MLlib overwrites by deleting the existing contents, so each save uses a unique directory.
        name = uuid.uuid4().hex
        PipelineModel(list(self.members)).save(f"{path}/{name}")
        return {"name": name}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "TreeModel":
        return cls(PipelineModel.load(f"{path}/{metadata['name']}").stages)

    def _alike_together(self, df: DataFrame) -> DataFrame:
        """Sort each partition by the most important features, if the trees are large.

        Traversing large trees is memory-bound. Similar users follow the same paths, so scoring
        them consecutively improves CPU cache locality.
        """
        if (
            df.isStreaming
            or sum(m.totalNumNodes for m in self.members) <= _CACHED_NODES
        ):
            return df
        ranked = sorted(enumerate(self.importances()), key=lambda pair: -pair[1])
        return df.sortWithinPartitions(
            *(F.floor(F.col("inputs")[index]) for index, _ in ranked)
        )

    def _shares(self) -> list[float]:
        tree_counts = [member.getNumTrees for member in self.members]
        return [count / sum(tree_counts) for count in tree_counts]


@dataclass(frozen=True)
class TreeEnsembleParams:
    """Hyperparameters shared by forests and boosting. ``min_leaf`` is the minimum rows per leaf.

    Splits are chosen among ``max_bins`` quantiles of each feature. Training uses at most
    ``max_train_rows`` rows, sampled by a seeded hash of the uid; scoring always covers all users.
    Training uses at least ``partitions`` tasks, and more if each would exceed ``partition_rows``
    rows. MLlib samples per partition, so both are model hyperparameters: the same settings and
    rows produce the same trees on any cluster.
    """

    num_trees: int
    max_depth: int
    min_leaf: int
    max_bins: int = 32
    max_train_rows: int = 1_000_000
    partitions: int = 2
    seed: int = SEED
    partition_rows: int = field(default=100_000, kw_only=True)

    def layout(self, num_rows: int) -> tuple[int, int, int]:
        """Return the :meth:`TrainingSet.placed` arguments for ``num_rows`` training rows."""
        required_partitions = math.ceil(
            min(num_rows, self.max_train_rows) / self.partition_rows
        )
        return self.max_train_rows, max(self.partitions, required_partitions), self.seed

    def _parameters(self) -> dict:
        return {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class Forest(TreeEnsembleParams):
    """Gini trees on bootstrap samples, choosing each split among ``features_per_split`` features.

    Deep trees grow with the training data and must fit in one JVM, hence the lower
    ``max_train_rows``. Trees are independent, so a forest is trained in parallel blocks with
    consecutive seeds. Forests that differ only in size share blocks, which are trained only once.
    """

    max_train_rows: int = 100_000
    features_per_split: int = 4
    block_size: int = 25

    @staticmethod
    def fit_all(
        training_set: TrainingSet, learners: Sequence["Forest"]
    ) -> list[TreeModel]:
        models = _fit_in_parallel(
            training_set, [b for forest in learners for b in forest.blocks()]
        )
        return [
            TreeModel([models[block] for block in forest.blocks()])
            for forest in learners
        ]

    @staticmethod
    def score_all(
        training_set: TrainingSet,
        forests: Mapping[str, "Forest"],
        df: DataFrame,
        *cols: str,
    ) -> DataFrame:
        """Return ``cols`` from ``df`` with one score column per forest, named by its key.

        Each block scores the rows as soon as it is trained and is then released, so a whole forest
        is never held in memory or sent to a task. Scores match the models from :meth:`fit_all`.
        """
        blocks = list(
            dict.fromkeys(b for forest in forests.values() for b in forest.blocks())
        )
        keyed_df = checkpoint(
            df.selectExpr(*cols, "inputs", "monotonically_increasing_id() AS id")
        )

        def score_block(model: Model) -> DataFrame:
            return checkpoint(
                TreeModel([model]).with_score(keyed_df).select("id", *cols, "score")
            )

        def average_scores(forest: Forest) -> Column:
            terms = (
                F.max(F.when(F.col("block") == blocks.index(block), F.col("score")))
                * (block.num_trees / forest.num_trees)
                for block in forest.blocks()
            )
            return F.least(reduce(add, terms), F.lit(1.0))

        block_scores = _fit_in_parallel(training_set, blocks, score_block)
        block_dfs = (
            block_scores[b].withColumn("block", F.lit(n)) for n, b in enumerate(blocks)
        )
        score_cols = (
            average_scores(forest).alias(name) for name, forest in forests.items()
        )
        return (
            reduce(DataFrame.union, block_dfs)
            .groupBy("id", *cols)
            .agg(*score_cols)
            .drop("id")
        )

    def blocks(self) -> list["Forest"]:
        return [
            replace(
                self,
                num_trees=min(self.block_size, self.num_trees - n),
                seed=self.seed + n,
            )
            for n in range(0, self.num_trees, self.block_size)
        ]

    def estimator(self) -> Estimator:
        # Without cached node ids, every task of every level would receive all trees grown so far.
        return RandomForestClassifier(
            numTrees=self.num_trees,
            featureSubsetStrategy=str(self.features_per_split),
            impurity="gini",
            cacheNodeIds=True,
            checkpointInterval=3,
            **self._parameters(),
        )


@dataclass(frozen=True)
class Boosting(TreeEnsembleParams):
    """Gradient-boosted trees, fitted sequentially to the gradient of the logistic loss.

    ``row_share`` is the row subsampling rate per tree, and ``feature_share`` is the fraction of
    features considered per split.
    """

    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8

    @staticmethod
    def fit_all(
        training_set: TrainingSet, learners: Sequence["Boosting"]
    ) -> list[TreeModel]:
        models = _fit_in_parallel(training_set, learners)
        return [TreeModel([models[learner]]) for learner in learners]

    def estimator(self) -> Estimator:
        # Until a checkpoint, earlier trees are re-serialised for every level of the next tree.
        return GBTClassifier(
            maxIter=self.num_trees,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            lossType="logistic",
            minInfoGain=0.0,
            checkpointInterval=3,
            **self._parameters(),
        )


def _fit_in_parallel(
    training_set: TrainingSet,
    learners: Sequence[Forest | Boosting],
    postprocess: Callable[[Model], Model | DataFrame] = lambda model: model,
) -> dict[TreeEnsembleParams, Model | DataFrame]:
    """Fit the distinct learners concurrently and map each to ``postprocess(model)``."""
    learners = list(dict.fromkeys(learners))
    layouts = {learner: learner.layout(training_set.size) for learner in learners}
    cols = (
        array_to_vector("inputs").alias("features"),
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    # Checkpoint to truncate the lineage, which is serialised with each of a fit's many stages.
    dfs = {
        key: checkpoint(training_set.placed(*key).select(*cols))
        for key in {*layouts.values()}
    }
    # Each running fit caches its own samples, so limit concurrency to what keeps the cores busy.
    spark = training_set.rows.sparkSession
    max_workers = 1 + spark.sparkContext.defaultParallelism // learners[0].partitions

    def fit(learner: Forest | Boosting) -> Model | DataFrame:
        return postprocess(learner.estimator().fit(dfs[layouts[learner]]))

    return dict(zip(learners, run_concurrently(spark, fit, learners, max_workers)))
