"""Feature and label tests using a few users with hand-computed expected values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fadeout.operators.cohorts import user_status
from fadeout.operators.features import ChurnRules, labelled_table
from fadeout.periods import DEFAULT_CALENDAR, Calendar, Period
from fadeout.plans.backtest import write_snapshots
from fadeout.plans.repair import repair_plays
from fadeout.queries import engagement, features, features_sql
from fadeout.sources.tables import read_events
from tests.helpers import assert_same_rows, day, download, events, make_play, run_sql

PLAYS = [
    make_play(1, "03-29"),
    make_play(1, "04-08", heard=300),
    make_play(1, "04-09", 11, "B", heard=50),
    make_play(1, "04-30", 12, "", heard=0),
    make_play(1, "04-30", 12, None, heard=0),
    make_play(1, "05-01"),
    make_play(2, "04-20"),
    make_play(2, "05-02", length=0),
    make_play(3, "04-19", heard=200),
    make_play(4, "03-29", heard=20),
    make_play(6, "05-02"),
    make_play(7, "03-28"),
    make_play(7, "04-10", heard=40),
    make_play(7, "05-13"),
]
DOWNLOADS = [
    *[download(3, "04-01", "B")] * 2,
    download(3, "05-12"),
    download(4, "05-05"),
    download(5, "04-10"),
    download(7, "04-25"),
    download(7, "04-26", "a"),
]
EMPTY_PLAY_WINDOW = (0, 0.0, 0, 0, 0.0)
NO_DOWNLOADS = (0, 0, 0, 0, 0, 0, 60)


def test_labelled_table_has_expected_features_and_labels(spark):
    user_1_features = (2, 0.75, 1, 1, 400.0, 1, 0.25, 1, 1, 50.0, 2, 0.0, 1, 1, 0.0)
    assert_same_rows(
        labelled_table(*events(spark, PLAYS, DOWNLOADS)),
        [
            (1, *user_1_features, 1, *NO_DOWNLOADS, False),
            (
                2,
                *EMPTY_PLAY_WINDOW,
                *EMPTY_PLAY_WINDOW,
                1,
                0.5,
                1,
                1,
                100.0,
                11,
                *NO_DOWNLOADS,
                True,
            ),
            (
                3,
                *EMPTY_PLAY_WINDOW,
                1,
                1.0,
                1,
                1,
                200.0,
                *EMPTY_PLAY_WINDOW,
                12,
                2,
                1,
                0,
                0,
                0,
                0,
                30,
                False,
            ),
            (
                4,
                1,
                0.1,
                1,
                1,
                20.0,
                *EMPTY_PLAY_WINDOW,
                *EMPTY_PLAY_WINDOW,
                33,
                *NO_DOWNLOADS,
                True,
            ),
            (
                7,
                *EMPTY_PLAY_WINDOW,
                1,
                0.2,
                1,
                1,
                40.0,
                *EMPTY_PLAY_WINDOW,
                21,
                0,
                0,
                0,
                0,
                2,
                2,
                5,
                True,
            ),
        ],
    )


@pytest.mark.parametrize("build", [labelled_table, user_status])
def test_any_activity_rule_counts_first_download_in_label_window(spark, build):
    rules = ChurnRules(label_rule="any_activity", missing_recency=99)
    df = build(*events(spark, PLAYS, DOWNLOADS), rules)
    assert_same_rows(
        df.select("uid", "days_from_lastdown", "label"),
        [(1, 99, False), (2, 99, True), (3, 30, False), (4, 99, False), (7, 5, True)],
    )


def test_ignores_events_between_calendar_windows(spark):
    bounds = [
        ("03-28", "03-29"),
        ("04-09", "04-09"),
        ("04-20", "04-20"),
        ("05-13", "05-14"),
    ]
    rules = ChurnRules(
        Calendar(tuple(Period(day(first), day(last)) for first, last in bounds))
    )
    df = labelled_table(*events(spark, PLAYS, DOWNLOADS), rules)
    assert_same_rows(
        df.select("uid", "days_from_lastplay", "label"),
        [(1, 34, True), (2, 23, True), (4, 45, True), (7, 46, False)],
    )


def test_rejects_invalid_calendars_and_rules():
    first, second, third, label_window = DEFAULT_CALENDAR.windows
    with pytest.raises(ValueError, match="in order"):
        Calendar((first, Period(first.last, second.last), third, label_window))
    with pytest.raises(ValueError, match="three observation windows"):
        Calendar((first, label_window))
    with pytest.raises(ValueError, match="label_rule"):
        ChurnRules(label_rule="other")


def test_feature_tables_are_registered_as_views(spark):
    labelled_table(*events(spark, PLAYS, DOWNLOADS), views=True)
    labels = spark.sql(
        "SELECT uid, play_label, down_label FROM play_df JOIN down_df USING (uid)"
    )
    assert_same_rows(labels, [(3, True, False), (7, True, True)])


def test_features_are_independent_of_label_window_and_partitioning(spark, odd_data):
    plays, downloads = read_events(spark, odd_data)
    observed = (
        df.where(DEFAULT_CALENDAR.observes()).repartition(5)
        for df in (plays, downloads)
    )
    assert_same_rows(
        labelled_table(*observed).drop("label"),
        labelled_table(plays, downloads).drop("label"),
    )


def test_overwriting_one_snapshot_preserves_others(spark, tmp_path):
    early, late = day("04-17"), day("05-01")
    snapshots = write_snapshots(
        *events(spark, PLAYS, DOWNLOADS), [early, late, late], str(tmp_path)
    )
    early_rows = (
        snapshots.where(F.col("anchor") == early).select("anchor", "uid").collect()
    )

    rewritten = write_snapshots(
        *events(spark, [make_play(9, "04-10")]), [late], str(tmp_path)
    )
    assert rewritten.select("anchor", "uid").collect() == [(late, 9)]
    stored = spark.read.parquet(f"{tmp_path}/snapshots").select("anchor", "uid")
    assert len(early_rows) == 3
    assert_same_rows(stored, [*early_rows, (late, 9)])

    assert write_snapshots(*events(spark, []), [late], str(tmp_path)).isEmpty()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/snapshots").select("anchor", "uid"), early_rows
    )


def test_repair_restores_users_and_quarantines_unrepairable_plays(spark, tmp_path):
    valid = [
        make_play(1, "03-01", length=length) for length in (400, 400, 200, 200, 900)
    ]
    unrepairable = [
        make_play(4, "04-01", song=0, length=0),
        make_play(4, "04-01", song=77, length=-1),
    ]
    repairable = [
        make_play(2, "05-02", length=None),
        *[make_play(3, "04-01", heard=500, length=0)] * 2,
    ]
    others = [make_play(2, "04-01", song=0), make_play(5, "04-01", heard=-1, length=0)]
    report = repair_plays(
        *events(spark, valid + unrepairable + repairable + others), str(tmp_path)
    )
    assert_same_rows(
        report,
        [
            (2, 1, 1, 0.5, True, False),
            (3, 2, 2, 1.0, None, True),
            (4, 2, 0, *[None] * 3),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/song_lengths").collect() == [(10, 200)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unrepaired_plays"),
        events(spark, unrepairable)[0],
    )
    rebuilt = spark.read.parquet(f"{tmp_path}/labelled_users")
    assert_same_rows(
        rebuilt.select("uid", "play_freq_1st", "label"), [(2, 1, False), (3, 2, True)]
    )


def test_drift_matches_reference_population_stability_index(spark, small_data):
    snapshots = run_sql(small_data, features_sql.BACKTEST_SNAPSHOTS)
    pdf = pd.DataFrame(snapshots.fetchall(), columns=snapshots.columns)
    drift = features.feature_drift(spark, small_data).collect()
    assert len(drift) == 23
    for feature, *actual in drift:
        samples = [
            pdf[feature][pdf.anchor == day(anchor)] for anchor in ("04-17", "05-01")
        ]
        edges = np.unique(np.quantile(samples[0], np.arange(1, 10) / 10).round(9))
        counts = np.array(
            [np.bincount(edges.searchsorted(v.round(9)), minlength=10) for v in samples]
        )
        counts = counts[:, counts.any(axis=0)] + 0.5
        baseline, current = counts / counts.sum(axis=1, keepdims=True)
        psi = (current - baseline) @ np.log(current / baseline)
        assert actual == pytest.approx(
            [samples[0].mean(), samples[1].mean(), psi]
        ), feature


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact = {
        r[:2]: r for r in run_sql(data, features_sql.PLAY_WINDOW_FEATURES).fetchall()
    }
    approx = features.play_distinct_approx(spark, data).collect()
    assert len(approx) == len(exact)
    for uid, window, plays, *estimates in approx:
        _, _, expected_plays, _, songs, singers, *_ = exact[uid, window]
        assert plays == expected_plays
        for estimate, expected in zip(estimates, (songs, singers)):
            assert (
                1 <= estimate <= plays and abs(estimate - expected) <= 0.03 * expected
            )


def test_approx_rolling_active_users_are_within_tolerance(spark, data):
    activity = run_sql(
        data, f"SELECT uid, log_date FROM {features_sql.ACTIVITY}"
    ).fetchall()
    approx = engagement.rolling_active_users_approx(spark, data).collect()
    assert {row.log_date for row in approx} == {date for _, date in activity}
    for log_date, n_events, users_1d, users_12d in approx:
        daily_uids = [uid for uid, date in activity if date == log_date]
        trailing_uids = {
            uid for uid, date in activity if 0 <= (log_date - date).days < 12
        }
        assert n_events == len(daily_uids)
        assert users_1d == pytest.approx(len(set(daily_uids)), rel=0.03)
        assert users_12d == pytest.approx(len(trailing_uids), rel=0.03)
