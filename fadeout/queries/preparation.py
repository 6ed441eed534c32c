"""Queries that profile, trim, transform and split a labelled cohort."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fadeout.ml import explain
from fadeout.ml.preparation import (
    Preparation,
    Scaler,
    cap_and_log,
    get_train_rows,
    with_folds,
    with_split,
)
from fadeout.operators import profile
from fadeout.operators.outliers import Thresholds
from fadeout.sources.feature_csv import read_feature_csv, write_feature_csv
from fadeout.sources.tables import read_cohort
from fadeout.storage import create_scratch_dir

log = logging.getLogger(__name__)


def feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics and seven exact percentiles for each feature."""
    return profile.profile_features(read_cohort(spark, sf_dir))


def feature_profile_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the seven ``feature_profile`` percentiles in a single pass."""
    return profile.approximate_percentiles(read_cohort(spark, sf_dir))


def feature_churn_contrast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare feature statistics between churned and retained users."""
    return profile.compare_classes(read_cohort(spark, sf_dir))


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between model inputs to identify redundant features."""
    return explain.input_correlations(read_cohort(spark, sf_dir))


def percentile_outlier_mask(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set values at or above their feature's 99th percentile to null, keeping all users."""
    cohort = read_cohort(spark, sf_dir)
    return Thresholds.fit(cohort).mask(cohort)


def outlier_trim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep users strictly below the 99th percentile in every feature."""
    cohort = read_cohort(spark, sf_dir)
    return Thresholds.fit(cohort).trim(cohort)


def outlier_trim_inclusive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep users at or below the 99th percentile in every feature, so ties are retained."""
    cohort = read_cohort(spark, sf_dir)
    return Thresholds.fit(cohort, inclusive=True).trim(cohort)


def outlier_trim_approx(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the strict trim with approximate percentiles, writing them to ``output/thresholds``."""
    cohort = read_cohort(spark, sf_dir)
    thresholds = Thresholds.fit(cohort, rank_error=profile.RANK_ERROR)
    report_path = f"{output or create_scratch_dir(spark, 'trim')}/thresholds"
    thresholds.write(spark, report_path)
    log.warning(
        "trimming at estimated thresholds, listed in %s: %s",
        report_path,
        thresholds.limits,
    )
    return thresholds.trim(cohort)


def outlier_trim_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the total and churned users removed by each feature's threshold."""
    cohort = read_cohort(spark, sf_dir)
    return Thresholds.fit(cohort).impact(cohort)


def feature_csv_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the trimmed cohort as CSV and read it back as the model job would."""
    export_dir = f"{create_scratch_dir(spark, 'export')}/features"
    write_feature_csv(outlier_trim(spark, sf_dir), export_dir)
    return read_feature_csv(spark, export_dir)


def cap_log_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cap the cohort's play time totals and log-transform eight count features."""
    return cap_and_log(read_cohort(spark, sf_dir))


def feature_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the design matrix: z-scores in model input order and the label as 1 or 0."""
    cohort = read_cohort(spark, sf_dir)
    return cohort.selectExpr(
        "uid", *Scaler.standard(cohort).columns(), "double(label) AS label"
    )


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to train or test using a deterministic 70/30 split."""
    return with_split(read_cohort(spark, sf_dir).select("uid", "label"))


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign training users to five folds, stratified by churn label."""
    return with_folds(get_train_rows(train_test_split(spark, sf_dir)).drop("split"))


def train_only_preparation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit trimming and scaling on the training split only, save them and apply to both splits."""
    cohort = with_split(read_cohort(spark, sf_dir))
    output = create_scratch_dir(spark, "preparation")
    preparation = Preparation.fit(get_train_rows(cohort))
    preparation.save(spark, output)
    return preparation.apply(cohort)
