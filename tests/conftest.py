import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cache
from pathlib import Path

import pytest

from fadeout import build_session
from fadeout.ml.trees import Boosting, Forest
from fadeout.session import create_local_df
from fadeout.sources.tables import SCHEMAS
from fadeout.storage import checkpoint
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of queries too short to benefit from the JVM's optimising JIT.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span multiple partitions like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def few_trees(monkeypatch):
    """Train 1/50 of the trees at half the depth so hyperparameter searches finish in seconds."""
    for learner_cls in (Forest, Boosting):

        def build_small_estimator(learner, original_estimator=learner_cls.estimator):
            num_trees = max(learner.num_trees // 50, 1)
            max_depth = learner.max_depth // 2
            return original_estimator(
                replace(learner, num_trees=num_trees, max_depth=max_depth)
            )

        monkeypatch.setattr(learner_cls, "estimator", build_small_estimator)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that returns a query's result for a data directory.

    Every test in the module must be parametrized by ``query``. Queries on small tables are mostly
    idle, so the first request for a directory submits all selected queries to a thread pool.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    with ThreadPoolExecutor(6) as pool:

        @cache
        def submit_queries(data_dir: str) -> dict:
            return {
                q: pool.submit(lambda q=q: checkpoint(q(spark, data_dir)))
                for q in queries
            }

        yield lambda query, data_dir: submit_queries(data_dir)[query].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        create_local_df(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data(request) -> str:
    """Return a data directory, parametrized over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
