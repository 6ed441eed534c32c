"""Multinomial naive Bayes, fitted with a single aggregation."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.ml.linear import LinearModel
from fadeout.ml.preparation import Scaler, cap_and_log
from fadeout.operators.profile import unpivot_features
from fadeout.schema import FEATURES, MODEL_FEATURES


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes estimator. Uses min-max scaling, not z-scores, as inputs must be non-negative.

    Class priors are the raw class frequencies, whereas MLlib applies smoothing to them as well.
    """

    smoothing: float

    def fit(self, train_df: DataFrame) -> tuple[Scaler, LinearModel] | None:
        """Fit the scaler and classifier on a labelled table, or return None if a class is missing.

        Scaling is linear, so the scaled sums can be derived from the unscaled sums, minima and
        maxima, which are all computed in one pass.
        """
        stat_rows = (
            unpivot_features(cap_and_log(train_df.select(*FEATURES, "label")), "label")
            .groupBy("label", "feature_id")
            .agg(F.count("value"), F.sum("value"), F.min("value"), F.max("value"))
            .collect()
        )
        if len({row.label for row in stat_rows}) < 2:
            return None
        stats = {
            (label, FEATURES[index]): values for label, index, *values in stat_rows
        }
        class_stats = [
            [stats[label, name] for name in MODEL_FEATURES] for label in (False, True)
        ]
        counts, sums, mins, maxs = np.moveaxis(np.array(class_stats), 2, 0)

        offsets = mins.min(axis=0)
        scales = maxs.max(axis=0) - offsets
        totals = (sums - counts * offsets) / np.where(
            scales > 0, scales, np.inf
        ) + self.smoothing
        retained, churned = np.log(totals / totals.sum(axis=1, keepdims=True))

        scaler_params = zip(MODEL_FEATURES, offsets.tolist(), scales.tolist())
        ranges = {
            name: [offset, scale] for name, offset, scale in scaler_params if scale
        }
        prior_log_odds = math.log(counts[1, 0] / counts[0, 0])
        return Scaler(ranges, clip=True), LinearModel(
            (churned - retained).tolist(), prior_log_odds
        )
