"""Helpers for creating a Spark session and submitting jobs."""

import sys
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen is slower above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` under ``spark-submit``."""
    settings = DEFAULT_SETTINGS | (settings or {})
    builder = SparkSession.builder.appName("fadeout").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as fitted weights, without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 16
) -> list:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently.

    Iterative fits leave the cluster idle between their many short stages; running independent fits
    concurrently improves utilization. Threads inherit the caller's job group and scheduler pool.
    If any call fails, or the caller is interrupted, the remaining work is cancelled.
    """
    sc = spark.sparkContext
    tag = f"fadeout-{uuid.uuid4().hex}"

    def run_with_tag(item):
        sc.addJobTag(tag)
        return func(item)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), i)
            for i in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            # Cancel repeatedly: a thread that is between jobs would miss a single cancellation.
            while not all([future.cancel() or future.done() for future in futures]):
                sc.cancelJobsWithTag(tag)
                wait(futures, timeout=0.05)
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
