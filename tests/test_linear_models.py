"""Logistic regression tests: optimality conditions, parity with MLlib, and downstream jobs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fadeout.ml import linear
from fadeout.ml.explain import rank_features
from fadeout.ml.linear import TERMS, Logistic, minimise_quadratic
from fadeout.ml.models import MODELS, fit_model, build_training_set
from fadeout.ml.preparation import Scaler
from fadeout.plans import retraining
from fadeout.plans.backtest import validate_out_of_time
from fadeout.plans.scoring import score_users_on
from fadeout.queries import features_sql, models, preparation, preparation_sql
from fadeout.schema import FEATURES, MODEL_FEATURES
from fadeout.sources.tables import read_cohort, read_events
from tests.helpers import assert_same_rows, make_cohort, day, pairwise_auc, run_sql

FEATURE_COLUMNS = list(MODEL_FEATURES)


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    result = run_sql(data_dir, sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns).set_index("uid")


def load_design_matrix(data_dir: str) -> pd.DataFrame:
    split_sql = preparation_sql.SPLIT
    matrix_sql = preparation_sql.DESIGN_MATRIX
    return query_to_pandas(
        data_dir, f"SELECT *, {split_sql} AS split FROM ({matrix_sql})"
    )


def load_prepared_snapshot(data_dir: str, anchor: str) -> pd.DataFrame:
    labelled_sql = f"({features_sql.labelled_table_sql(anchor=anchor)})"
    return query_to_pandas(data_dir, preparation_sql.cap_and_log_sql(labelled_sql))


def standardize_features(pdf: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(
        **(pdf[FEATURE_COLUMNS] - train[FEATURE_COLUMNS].mean())
        / train[FEATURE_COLUMNS].std(ddof=0)
    )


def add_intercept(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([pdf[FEATURE_COLUMNS], np.ones(len(pdf))])


def predict_probabilities(pdf: pd.DataFrame, coefficients: np.ndarray) -> pd.Series:
    return pd.Series(1 / (1 + np.exp(-add_intercept(pdf) @ coefficients)), pdf.index)


def descend(train: pd.DataFrame, penalty: str, c: float) -> np.ndarray:
    """Fit independent reference coefficients by accelerated proximal gradient with restarts."""
    x = add_intercept(train)
    y = train.label.to_numpy(float)
    step_size = 4 / (c * np.linalg.norm(x, 2) ** 2)
    shrinkage = np.append(np.full(len(FEATURE_COLUMNS), step_size), 0)
    weights = np.zeros(len(TERMS))
    lookahead = np.zeros(len(TERMS))
    momentum_steps = 0
    for _ in range(20_000):
        prox_input = (
            lookahead - step_size * c * (1 / (1 + np.exp(-x @ lookahead)) - y) @ x
        )
        new_weights = (
            prox_input / (1 + shrinkage)
            if penalty == "l2"
            else prox_input - prox_input.clip(-shrinkage, shrinkage)
        )
        if abs(new_weights - lookahead).max() < 1e-12:
            break
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    return new_weights


@given(st.integers(0, 10_000), st.floats(0.01, 30))
def test_minimise_quadratic_satisfies_optimality_conditions(seed, penalty):
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(30, 1)) + 0.1 * rng.normal(size=(30, 8))
    hessian = inputs.T @ inputs
    linear_term = inputs.T @ rng.normal(size=30) * 3
    l1_penalty = np.append(np.full(7, penalty), 0)
    weights = minimise_quadratic(
        hessian, linear_term, l1_penalty, rng.normal(size=8).round()
    )
    neg_gradient = linear_term - hessian @ weights
    assert np.all(abs(neg_gradient) <= l1_penalty + 1e-6)
    assert neg_gradient[weights != 0] == pytest.approx(
        (l1_penalty * np.sign(weights))[weights != 0], abs=1e-6
    )


@pytest.mark.parametrize("query", [models.logistic_l2, models.logistic_l1])
def test_scores_match_reference_solver(spark, data, query):
    pdf = load_design_matrix(data)
    learner = MODELS[query.__name__]
    expected = predict_probabilities(
        pdf, descend(pdf[pdf.split == "train"], learner.penalty, learner.c)
    )
    scores = query(spark, data).toPandas().set_index("uid").loc[pdf.index]
    assert scores.score.tolist() == pytest.approx(expected.tolist(), abs=1e-6)
    assert scores.prediction.equals(scores.score > 0.5) and scores.split.equals(
        pdf.split
    )


def test_coefficients_match_mllib(spark, odd_data):
    df = read_cohort(spark, odd_data)
    model = fit_model(df, Logistic("l1", c=0.1))
    train_df = build_training_set(df, model.scaler).rows.select(
        array_to_vector("inputs").alias("features"), F.col("label").cast("double")
    )
    params = {"elasticNetParam": 1.0, "standardization": False, "tol": 1e-9}
    mllib_model = LogisticRegression(regParam=1 / (0.1 * df.count()), **params).fit(
        train_df
    )
    assert model.classifier.weights == pytest.approx(
        mllib_model.coefficients.toArray(), abs=1e-3
    )


def test_regularization_path_satisfies_optimality_conditions(spark, data):
    train = load_design_matrix(data).query("split == 'train'")
    l1_path = models.logistic_l1_path(spark, data).toPandas()
    assert (
        len(l1_path) == 144
        and l1_path.sort_values("c").objective.is_monotonic_increasing
    )
    for c, rows in l1_path.groupby("c"):
        weights = rows.set_index("term").weight[list(TERMS)].to_numpy()
        scores = predict_probabilities(train, weights)
        neg_gradient = c * (train.label - scores).to_numpy() @ add_intercept(train)
        signs = np.append(np.sign(weights[:-1]), 0)
        assert np.all(abs(neg_gradient) <= 1 + 1e-3)
        assert neg_gradient[weights != 0] == pytest.approx(
            signs[weights != 0], abs=1e-3
        )
        loss = -np.log(np.where(train.label == 1, scores, 1 - scores)).sum()
        assert rows.objective.iloc[0] == pytest.approx(
            abs(weights[:-1]).sum() + c * loss, rel=1e-9
        )


def test_strong_l1_penalty_yields_intercept_only_model(spark):
    df = make_cohort(spark, [1, 0, 0, 0] * 5)
    model = fit_model(df, MODELS["logistic_l1"])
    assert model.classifier.weights == [0] * len(FEATURES)
    assert [row.score for row in model.score(df).collect()] == pytest.approx(
        [0.25] * 20
    )


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_converges_on_separable_data_with_duplicate_and_constant_features(
    spark, caplog, penalty
):
    df = make_cohort(spark, [0] * 15 + [1] * 5, play_perc_1st=[0.5] * 20)
    model = fit_model(df, Logistic(penalty, c=100))
    assert all(
        row.label == row.prediction for row in model.score(df, "label").collect()
    )
    assert "no convergence" not in caplog.text


@pytest.mark.parametrize("name", MODELS)
def test_fit_returns_none_for_single_class(spark, name):
    assert fit_model(make_cohort(spark, [1, 1, 1]), MODELS[name], Scaler({})) is None


def test_ranks_features_by_signed_weight_then_name(spark, small_data):
    ranked = rank_features([0.5, -2, 1] + [0] * 20)
    assert [name for name, *_ in ranked[:3]] == [
        FEATURE_COLUMNS[2],
        FEATURE_COLUMNS[0],
        "days_from_lastdown",
    ]
    assert ranked[-1] == (FEATURE_COLUMNS[1], -2, 23)

    weights = descend(
        load_design_matrix(small_data).query("split == 'train'"), "l1", 0.01
    )
    ranking = (
        models.coefficient_ranking(spark, small_data)
        .select("feature", "weight")
        .collect()
    )
    assert dict(ranking) == pytest.approx(dict(zip(FEATURE_COLUMNS, weights)), abs=1e-5)


def test_risk_reasons_are_top_positive_contributions_for_at_risk_users(
    spark, small_data
):
    pdf = load_design_matrix(small_data)
    weights = descend(pdf[pdf.split == "train"], "l1", 0.01)
    scores = predict_probabilities(pdf, weights)
    expected = [
        (uid, rank, feature, contribution)
        for uid, contributions in (pdf[FEATURE_COLUMNS] * weights[:-1])[
            scores > 0.5
        ].iterrows()
        for rank, (feature, contribution) in enumerate(
            contributions[contributions > 0].nlargest(3).items(), 1
        )
    ]
    assert len(expected) > 500
    assert_same_rows(
        models.churn_risk_reasons(spark, small_data).drop("score"), expected, 1e-6
    )


def test_grid_search_matches_reference_cross_validation(spark, odd_data):
    pdf = load_design_matrix(odd_data)
    folds = (
        preparation.stratified_folds(spark, odd_data).toPandas().set_index("uid").fold
    )
    train = pdf.loc[folds.index]
    test = pdf[pdf.split == "test"]

    def compute_auc(train_pdf, eval_pdf, params):
        weights = descend(train_pdf, params.penalty, params.c)
        return pairwise_auc(predict_probabilities(eval_pdf, weights), eval_pdf.label)

    report = models.logistic_grid_search(spark, odd_data).collect()
    best = min(report, key=lambda row: (-row.mean_auc, row.c, row.penalty))
    assert len(report) == 12 and [
        row for row in report if row.is_best or row.test_auc
    ] == [best]
    assert best.test_auc == pytest.approx(compute_auc(train, test, best), abs=1e-9)
    for row in report:
        aucs = [
            compute_auc(train[folds != fold], train[folds == fold], row)
            for fold in range(5)
        ]
        assert row[2:5] == pytest.approx(
            (np.mean(aucs), min(aucs), max(aucs)), abs=1e-9
        )


def test_out_of_time_validation_trains_only_on_earlier_snapshot(spark, small_data):
    train = load_prepared_snapshot(small_data, "2017-04-19")
    test = load_prepared_snapshot(small_data, "2017-05-01")
    weights = descend(standardize_features(train, train), "l2", 10)
    result = {
        row.split: row
        for row in models.out_of_time_validation(spark, small_data).collect()
    }
    for split, pdf in (("train", train), ("test", test)):
        scores = predict_probabilities(standardize_features(pdf, train), weights)
        expected = (
            len(pdf),
            pdf.label.sum(),
            scores.mean(),
            pairwise_auc(scores, pdf.label),
        )
        assert result[split][2:] == pytest.approx(expected, abs=1e-5)

    with pytest.raises(ValueError, match="known before"):
        validate_out_of_time(
            *read_events(spark, small_data), day("04-20"), day("05-01")
        )


def test_scores_current_users_with_model_trained_on_labelled_period(spark, small_data):
    labelled = load_prepared_snapshot(small_data, "2017-05-01")
    current = load_prepared_snapshot(small_data, "2017-05-13")
    expected = predict_probabilities(
        standardize_features(current, labelled),
        descend(standardize_features(labelled, labelled), "l1", 0.01),
    )
    scores = models.score_current_users(spark, small_data).toPandas().set_index("uid")
    assert scores.score.to_dict() == pytest.approx(expected.to_dict(), abs=1e-6)
    assert scores.days_from_lastplay.to_dict() == current.days_from_lastplay.to_dict()


def test_rescoring_overwrites_only_its_date_partition(spark, tiny_data, tmp_path):
    plays, downloads = read_events(spark, tiny_data)
    user_counts = {
        score_date: score_users_on(
            plays, downloads, score_date, str(tmp_path), MODELS["naive_bayes"]
        ).count()
        for score_date in (day("05-13"), day("05-01"), day("05-13"))
    }
    stored = spark.read.parquet(f"{tmp_path}/scores")
    assert (
        dict(stored.groupBy("score_date").agg(F.count_distinct("uid")).collect())
        == user_counts
    )
    assert stored.count() == sum(user_counts.values())


@pytest.mark.parametrize(
    ("limit", "value"), [("MAX_PASSES", 2), ("MAX_SIGN_CHANGES", 0)]
)
def test_fit_raises_on_non_convergence(spark, tiny_data, monkeypatch, limit, value):
    monkeypatch.setattr(linear, limit, value)
    with pytest.raises(ArithmeticError, match="no convergence"):
        fit_model(read_cohort(spark, tiny_data), MODELS["logistic_l2"])


def test_ablation_matches_reference_refits(spark, small_data):
    group_patterns = {
        "none": "?",
        "plays": "play",
        "downloads": "down",
        "recency": "days",
    }
    group_patterns |= {"window_1": "1st", "window_2": "2nd", "window_3": "3rd"}
    expected = []
    for dropped_group, pattern in group_patterns.items():
        zeroed_features = {name: 0.0 for name in FEATURE_COLUMNS if pattern in name}
        pdf = load_design_matrix(small_data).assign(**zeroed_features)
        scores = predict_probabilities(
            pdf, descend(pdf[pdf.split == "train"], "l2", 10)
        )
        losses = (
            -np.log(scores.where(pdf.label == 1, 1 - scores)).groupby(pdf.split).mean()
        )
        auc = pairwise_auc(scores[pdf.split == "test"], pdf.label[pdf.split == "test"])
        expected.append(
            (
                dropped_group,
                23 - len(zeroed_features),
                losses["train"],
                losses["test"],
                auc,
            )
        )
    assert_same_rows(models.feature_group_ablation(spark, small_data), expected, 1e-4)


def test_retraining_promotes_candidates_that_outperform_serving_model(
    spark, small_data
):
    expected, serving = [], None
    for anchor in ("04-17", "04-24", "05-01"):
        labelled_sql = f"({features_sql.labelled_table_sql(anchor=f'2017-{anchor}')})"
        prepared_sql = preparation_sql.cap_and_log_sql(labelled_sql)
        pdf = query_to_pandas(
            small_data,
            f"SELECT *, {preparation_sql.SPLIT} AS split FROM ({prepared_sql})",
        )
        train, test = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
        candidate = (
            day(anchor),
            train,
            descend(standardize_features(train, train), "l1", 0.01),
        )
        # Round to preserve ties: a matrix product can give identical rows different rounding errors.
        candidate_auc, serving_auc = (
            model
            and pairwise_auc(
                predict_probabilities(
                    standardize_features(test, model[1]), model[2]
                ).round(12),
                test.label,
            )
            for model in (candidate, serving)
        )
        serving = (
            candidate if serving is None or candidate_auc > serving_auc else serving
        )
        decision = (candidate_auc, serving_auc, serving is candidate, serving[0])
        expected.append((day(anchor), len(train), len(test), *decision))
    assert_same_rows(models.model_retrain_job(spark, small_data), expected)


def test_retraining_recovers_from_interruption_and_is_idempotent(
    spark, small_data, tmp_path, monkeypatch
):
    (plays, downloads), output_dir = read_events(spark, small_data), str(tmp_path)

    def retrain(anchor: str, learner=MODELS["naive_bayes"]):
        return retraining.retrain(plays, downloads, day(anchor), output_dir, learner)

    def raise_interrupted(*_):
        raise InterruptedError

    assert retrain("01-01") is None
    first_run = retrain("04-17")
    serving_model = retraining.load_serving_model(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retraining, "write_note", raise_interrupted)
        retrain("04-24")
    assert retraining.load_serving_model(spark, output_dir) == serving_model

    rejected_run = retrain("04-24", Logistic("l1", 1e-9))
    assert (rejected_run.candidate_auc, *rejected_run[-2:]) == (
        0.5,
        False,
        day("04-17"),
    )
    files_before = set(tmp_path.rglob("*"))
    assert (retrain("04-17"), retrain("04-24")) == (first_run, rejected_run)
    assert set(tmp_path.rglob("*")) == files_before
    assert retraining.load_serving_model(spark, output_dir) == serving_model
    with pytest.raises(ValueError, match="later than"):
        retrain("04-20")
