"""Preprocessing of labelled data: train/test splits, capping, log transforms and scaling."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.functions.text import double
from fadeout.functions.transforms import LISTENING_CAP, cap_or_log_sql
from fadeout.operators.ordering import with_position
from fadeout.operators.outliers import Thresholds
from fadeout.operators.profile import unpivot_features
from fadeout.schema import FEATURES, MODEL_FEATURES
from fadeout.storage import read_metadata, write_note

TRAIN, TEST = "train", "test"

# The split seed, the percentage of users in the train set, and the number of validation folds.
SEED = 16
TRAIN_PERCENT = 70
FOLDS = 5


def with_split(
    df: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``split`` from a seeded hash of the uid, so a user has the same split in every table."""
    bucket = (
        f"bigint(conv(substring(md5(concat('{seed:d}:', uid)), 1, 8), 16, 10)) % 100"
    )
    return df.withColumn(
        "split", F.expr(f"if({bucket} < {train_percent}, '{TRAIN}', '{TEST}')")
    )


def get_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"split = '{TRAIN}'")


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"split = '{TEST}'")


def with_folds(df: DataFrame, num_folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a stratified ``fold``: within each label, the folds differ in size by at most one.

    The users of each label are ordered by a hash of their uid and assigned round-robin.
    """
    ranked_df, _ = with_position(df, "label", F.xxhash64("uid", F.lit(seed)), "uid")
    return ranked_df.withColumn("fold", F.expr(f"int(position % {num_folds:d})")).drop(
        "position"
    )


def cap_and_log(df: DataFrame, cap: float = LISTENING_CAP) -> DataFrame:
    """Cap the listening totals and log-transform the most skewed counts."""
    return df.selectExpr(
        *(f"{cap_or_log_sql(name, cap)} AS {name}" for name in df.columns)
    )


@dataclass(frozen=True)
class Scaler:
    """Scales each feature to ``(value - offset) / scale``, after any capping or log transform.

    ``ranges`` holds the fitted offset and scale. A feature that was constant when fitted has no
    entry and maps to 0, as does a missing value. With ``clip``, results are clipped to [0, 1].
    """

    ranges: dict[str, list[float]]
    clip: bool = False
    cap: float = LISTENING_CAP

    @classmethod
    def standard(cls, df: DataFrame, cap: float = LISTENING_CAP) -> "Scaler":
        """Fit a z-score scaler using the population standard deviation."""
        # Detect constant features by min and max, since rounding can leave a stddev just above 0.
        moments = (
            "if(min(value) < max(value), array(avg(value), stddev_pop(value)), NULL)"
        )
        unpivoted_df = unpivot_features(cap_and_log(df.select(*FEATURES), cap))
        stats = sorted(
            unpivoted_df.groupBy("feature_id").agg(F.expr(moments)).collect()
        )
        return cls(
            {FEATURES[index]: pair for index, pair in stats if pair and pair[1]},
            cap=cap,
        )

    def columns(self) -> list[str]:
        """Return aliased SQL expressions for the scaled features, in model order."""
        return [f"{self._scaled(feature)} AS {feature}" for feature in MODEL_FEATURES]

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the scaled features as the array column ``inputs``, keeping the raw columns."""
        scaled = ", ".join(map(self._scaled, MODEL_FEATURES))
        return df.selectExpr("*", f"array({scaled}) AS inputs")

    def _scaled(self, feature: str) -> str:
        if feature not in self.ranges:
            return "0D"
        offset, scale = self.ranges[feature]
        value = f"coalesce({cap_or_log_sql(feature, self.cap)}, {double(offset)})"
        scaled = f"({value} - {double(offset)}) * {double(1 / scale)}"
        return f"least(greatest({scaled}, 0D), 1D)" if self.clip else scaled


@dataclass(frozen=True)
class Preparation:
    """Outlier thresholds and a scaler, fitted on training users only to avoid data leakage."""

    thresholds: Thresholds
    scaler: Scaler

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Preparation":
        thresholds = Thresholds.fit(train_df)
        return cls(thresholds, Scaler.standard(thresholds.trim(train_df)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Trim outliers and scale the 23 features. ``label``, if present, is the last column."""
        other_cols = [name for name in df.columns if name not in (*FEATURES, "label")]
        label_cols = ["label"] if "label" in df.columns else []
        return self.thresholds.trim(df).selectExpr(
            *other_cols, *self.scaler.columns(), *label_cols
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_note(spark, f"{path}/preparation", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        metadata_json = read_metadata(spark, f"{path}/preparation")
        if metadata_json is None:
            raise FileNotFoundError(f"no complete preparation is saved in {path}")
        metadata = json.loads(metadata_json)
        return cls(Thresholds(**metadata["thresholds"]), Scaler(**metadata["scaler"]))
