"""Helpers for comparing results and building small test inputs."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fadeout.schema import FEATURES, LABELLED_SCHEMA
from fadeout.session import create_local_df
from fadeout.sources.tables import SCHEMAS

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
DEFAULT_LOADED_AT = datetime(2017, 5, 13, tzinfo=UTC)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(sql)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    types = [
        _SQL_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, expected {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert expected_rows, "the comparison would be empty"
    assert_same_rows(result_df, expected_rows)


def pairwise_auc(scores, labels) -> float:
    """Compute the ROC AUC by brute force over all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def day(month_and_day: str) -> date:
    return date.fromisoformat(f"2017-{month_and_day}")


def make_play(
    uid,
    month_and_day: str,
    song=10,
    singer="A",
    heard=100,
    length=200,
    loaded=DEFAULT_LOADED_AT,
) -> tuple:
    return (
        day(month_and_day),
        uid,
        "ar",
        song,
        0,
        "Song",
        singer,
        heard,
        length,
        0,
        loaded,
    )


def download(uid, month_and_day: str, singer="A", loaded=DEFAULT_LOADED_AT) -> tuple:
    return (day(month_and_day), uid, "ar", 10, "Song", singer, 0, loaded)


def events(spark: SparkSession, plays, downloads=()) -> tuple[DataFrame, DataFrame]:
    return (
        create_local_df(spark, plays, SCHEMAS["play_events"]),
        create_local_df(spark, downloads, SCHEMAS["down_events"]),
    )


def make_cohort(spark: SparkSession, labels, **features) -> DataFrame:
    """Build a labelled DataFrame. Unspecified features default to the zero-based uid."""
    rows = [
        (
            uid,
            *(features[f][uid] if f in features else uid for f in FEATURES),
            bool(label),
        )
        for uid, label in enumerate(labels)
    ]
    return create_local_df(spark, rows, LABELLED_SCHEMA)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite ``files`` with null bytes so that any job reading them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
