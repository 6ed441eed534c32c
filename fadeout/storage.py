"""Shared storage for intermediate results, so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*|_temporary|spark-staging-.*|\w+=.*)"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fadeout-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitions and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only Spark output.

    This makes a mistyped path fail instead of deleting unrelated files.
    """
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    ):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(status.getPath().getName()):
            raise FileExistsError(
                f"{status.getPath()} is not Spark output and would be lost"
            )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    create_overwrite_writer(df, path).options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/fadeout-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI on the file system that Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def get_dir_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_completion_time_ms(spark: SparkSession, path: str) -> int:
    """Return the modification time of ``path/_SUCCESS`` in epoch milliseconds, or 0 if missing."""
    file_system, success_marker = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    if not file_system.exists(success_marker):
        return 0
    return file_system.getFileStatus(success_marker).getModificationTime()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a single line of metadata, such as fitted parameters in JSON."""
    create_overwrite_writer(
        spark.range(1, numPartitions=1).select(F.lit(text)), path
    ).text(path)


def read_metadata(spark: SparkSession, path: str) -> str | None:
    """Return the text written by :func:`write_note`, or None if the write never completed."""
    return (
        spark.read.text(path).first().value
        if get_completion_time_ms(spark, path)
        else None
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
