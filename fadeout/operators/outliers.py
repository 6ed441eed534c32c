"""Outlier removal for users with feature values in the top percentile."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.functions.text import double
from fadeout.operators.percentiles import find_percentiles
from fadeout.operators.profile import reindex_by_feature
from fadeout.schema import FEATURES
from fadeout.session import create_local_df
from fadeout.storage import write_table

TRIM_SHARE = 0.99


@dataclass(frozen=True)
class Thresholds:
    """Upper outlier thresholds, one per feature.

    A value passes if it is strictly below its threshold. Users exactly at the threshold, such as
    those who never download, are therefore dropped unless ``inclusive`` is set. A threshold is None
    if there were no values to fit on, in which case no value passes.
    """

    limits: dict[str, float | None]
    inclusive: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        quantile: float = TRIM_SHARE,
        inclusive: bool = False,
        rank_error: float = 0.0,
    ) -> "Thresholds":
        """Fit thresholds at ``quantile``, with a relative rank error of at most ``rank_error``."""
        percentiles = find_percentiles(df, FEATURES, [quantile], rank_error)
        return cls(
            {feature: percentiles[feature][0] for feature in FEATURES}, inclusive
        )

    def write(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the thresholds as a Parquet table of ``feature`` and ``threshold``."""
        thresholds_df = create_local_df(
            spark, self.limits.items(), "feature string, threshold double"
        )
        return write_table(thresholds_df.coalesce(1), path)

    def keeps(self) -> Column:
        """Return a predicate that is true when every feature passes its threshold."""
        return F.expr(" AND ".join(self._passes(feature) for feature in FEATURES))

    def trim(self, df: DataFrame) -> DataFrame:
        return df.filter(self.keeps())

    def mask(self, df: DataFrame) -> DataFrame:
        """Replace outlier values with null without dropping any users."""
        return df.selectExpr(
            *(
                (
                    f"if({self._passes(name)}, {name}, NULL) AS {name}"
                    if name in FEATURES
                    else name
                )
                for name in df.columns
            )
        )

    def impact(self, df: DataFrame) -> DataFrame:
        """Count the users above and at each feature's threshold.

        Also count the removed users who churned and the users removed by that feature alone.
        """
        comparisons_sql = ", ".join(
            f"CASE WHEN {f} > {self._limit(f)} THEN 2 WHEN {f} = {self._limit(f)} THEN 1 END"
            for f in FEATURES
        )
        failure_count_sql = " + ".join(
            f"int(NOT {self._passes(feature)})" for feature in FEATURES
        )
        is_removed = "reach = 2" if self.inclusive else "reach >= 1"
        count_conditions = {
            "above": "reach = 2",
            "tied": "reach = 1",
            "removed_churned": f"{is_removed} AND label",
            "removed_alone": f"{is_removed} AND failures = 1",
        }
        outlier_counts = (
            df.withColumn("failures", F.expr(failure_count_sql))
            .selectExpr(
                "label",
                "failures",
                f"posexplode(array({comparisons_sql})) AS (feature_id, reach)",
            )
            .filter("reach IS NOT NULL")
            .groupBy("feature_id")
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in count_conditions.items()
                )
            )
        )
        thresholds = {feature: [limit] for feature, limit in self.limits.items()}
        return reindex_by_feature(outlier_counts, ["threshold"], thresholds).selectExpr(
            "feature",
            "threshold",
            *(f"coalesce({name}, 0) AS {name}" for name in count_conditions),
        )

    def _limit(self, feature: str) -> str:
        limit = self.limits[feature]
        return "double('-inf')" if limit is None else double(limit)

    def _passes(self, feature: str) -> str:
        return f"({feature} {'<=' if self.inclusive else '<'} {self._limit(feature)})"
