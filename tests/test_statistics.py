"""Tests for percentiles, outlier trimming, scaling and folds against NumPy and known values."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from fadeout.ml.preparation import (
    Preparation,
    Scaler,
    cap_and_log,
    get_train_rows,
    with_folds,
    with_split,
)
from fadeout.operators.ordering import with_position
from fadeout.operators.outliers import Thresholds
from fadeout.operators.percentiles import find_percentiles
from fadeout.queries import preparation
from fadeout.schema import FEATURES
from fadeout.session import create_local_df
from fadeout.sources.tables import read_cohort
from tests.helpers import assert_same_rows, make_cohort

QUANTILES = [0, 0.01, 0.5, 0.975, 0.99, 1]


def test_percentiles_match_numpy_on_edge_case_distributions(spark):
    rng, size = np.random.default_rng(1), 30_000
    columns = {
        "long_tail": rng.lognormal(0, 8, size),
        "signed": rng.normal(0, 100, size),
        "mostly_one_value": np.where(
            rng.random(size) < 0.98, 60.0, rng.random(size) * 100
        ),
        "crowded": 0.5 + rng.random(size) * 1e-12,
        "nested": 10.0 ** -rng.uniform(0, 40, size),
        "constant": np.full(size, 3.0),
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    exact = find_percentiles(df, list(columns), QUANTILES)
    approx = find_percentiles(df, list(columns), QUANTILES, rank_error=0.001)
    for name, values in columns.items():
        assert all(
            is_within_rank_error(x, values, q) for x, q in zip(approx[name], QUANTILES)
        )
        assert exact[name] == pytest.approx(
            np.quantile(values, QUANTILES), rel=1e-10, abs=0
        ), name


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.none() | st.floats(-1e9, 1e9) | st.sampled_from([0.0, -0.0, 1.0]),
        max_size=40,
    )
)
def test_percentiles_match_numpy_on_arbitrary_values(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "x double")
    non_null = [value for value in values if value is not None]
    expected = (
        np.quantile(non_null, QUANTILES).tolist()
        if non_null
        else [None] * len(QUANTILES)
    )
    assert find_percentiles(df, ["x"], QUANTILES)["x"] == pytest.approx(
        expected, abs=1e-5
    )


def test_trim_drops_rows_at_threshold_unless_inclusive(spark):
    df = make_cohort(spark, [0] * 100, days_from_lastdown=[60] * 5 + [20] * 95)
    strict = Thresholds.fit(df)
    assert (strict.limits["days_from_lastdown"], strict.limits["play_freq_1st"]) == (
        60,
        98.01,
    )
    assert strict.trim(df).count() == strict.mask(df).dropna().count() == 94
    assert Thresholds.fit(df, inclusive=True).trim(df).count() == 99


def test_strict_trim_drops_all_rows_for_constant_feature(spark):
    df = make_cohort(spark, [0] * 10, play_perc_2nd=[0.1] * 10)
    assert Thresholds.fit(df).trim(df).isEmpty()


def is_within_rank_error(estimate: float, values, q: float) -> bool:
    sorted_values, n = np.sort(values), len(values)
    low = max(math.floor((q - 0.001) * n), 1)
    high = min(math.ceil((q + 0.001) * n) + 1, n)
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_approx_percentiles_are_within_rank_error(spark, data):
    cohort_pdf = read_cohort(spark, data).toPandas()
    estimates = preparation.feature_profile_approx(spark, data).collect()
    assert len(estimates) == 7 * len(FEATURES)
    for feature, q, n, estimate in estimates:
        assert n == len(cohort_pdf) and is_within_rank_error(
            estimate, cohort_pdf[feature], q
        )


def test_approx_trim_applies_and_reports_thresholds(spark, data, caplog, tmp_path):
    cohort_pdf = read_cohort(spark, data).toPandas()
    limits = Thresholds.fit(read_cohort(spark, data), rank_error=0.001).limits
    assert all(
        is_within_rank_error(limits[name], cohort_pdf[name], 0.99) for name in FEATURES
    )
    is_inlier = (
        cohort_pdf[list(FEATURES)] < [limits[feature] for feature in FEATURES]
    ).all(axis=1)
    inlier_rows = preparation.outlier_trim_approx(spark, data, str(tmp_path)).collect()
    assert {row.uid for row in inlier_rows} == set(cohort_pdf.uid[is_inlier])
    assert str(limits) in caplog.text
    assert dict(spark.read.parquet(f"{tmp_path}/thresholds").collect()) == limits


def test_capping_log_transform_and_standard_scaling(spark):
    df = make_cohort(
        spark, [0] * 3, play_sum_1st=[0, 475000, 500000], play_perc_1st=[0.1] * 3
    ).orderBy("uid")
    transformed = (
        cap_and_log(df)
        .select("play_sum_1st", "play_freq_1st", "play_songs_1st")
        .collect()
    )
    assert transformed == [(0, -1, 0), (475000, 0, 1), (475000, math.log(2), 2)]
    scaled_pdf = df.selectExpr(*Scaler.standard(df).columns()).toPandas()
    assert scaled_pdf.play_songs_1st.tolist() == pytest.approx([-1.224745, 0, 1.224745])
    assert scaled_pdf.play_perc_1st.tolist() == [0, 0, 0]


def test_preparation_save_load_round_trip(spark, odd_data, tmp_path):
    fitted = Preparation.fit(get_train_rows(with_split(read_cohort(spark, odd_data))))
    with pytest.raises(FileNotFoundError):
        Preparation.load(spark, str(tmp_path))
    fitted.save(spark, str(tmp_path))
    assert Preparation.load(spark, str(tmp_path)) == fitted


def test_with_position_numbers_rows_globally_across_partitions(spark, many_partitions):
    df = spark.range(5000).withColumn("key", F.expr("if(id % 3 = 0, 0, hash(id) % 50)"))
    indexed_df, count = with_position(df, F.desc("key"), "id")
    assert indexed_df.rdd.getNumPartitions() > 1 and count == 5000
    expected = sorted(df.collect(), key=lambda row: (-row.key, row.id))
    assert_same_rows(
        indexed_df, [(*row, position) for position, row in enumerate(expected)]
    )
    assert indexed_df.where("id = 77").first().position == [
        row.id for row in expected
    ].index(77)


def test_folds_are_balanced_and_ignore_row_order(spark, data, many_partitions):
    folds = preparation.stratified_folds(spark, data).collect()
    for label in (True, False):
        sizes = Counter(row.fold for row in folds if row.label == label)
        assert (
            sorted(sizes) == [0, 1, 2, 3, 4]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    shuffled_df = get_train_rows(
        with_split(read_cohort(spark, data).repartition(7, "play_sum_1st"))
    )
    assert_same_rows(with_folds(shuffled_df.select("uid", "label")), folds)


def create_scores_df(spark, pairs):
    rows = [
        (uid, bool(label), score, score > 0.5)
        for uid, (label, score) in enumerate(pairs)
    ]
    df = create_local_df(
        spark, rows, "uid bigint, label boolean, score double, prediction boolean"
    )
    return df.withColumn("model", F.lit("m"))
