"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.schema import DOWN, LABELLED_SCHEMA, PLAY

_LINE_SCHEMA = "log_date date, line string, loaded_at timestamp"

SCHEMAS = {
    "log_manifest": "line_no bigint, url string",
    "log_archives": "url string, content binary",
    "play_lines": _LINE_SCHEMA,
    "down_lines": _LINE_SCHEMA,
    "play_events": f"{PLAY.event_schema}, loaded_at timestamp",
    "down_events": f"{DOWN.event_schema}, loaded_at timestamp",
    "user_features": LABELLED_SCHEMA,
    "feature_csv": "file_name string, line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``data_dir/table_name.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the play and download events."""
    return read_table(spark, data_dir, "play_events"), read_table(
        spark, data_dir, "down_events"
    )


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled user features."""
    return read_table(spark, data_dir, "user_features")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def stream_events(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the play and download events as streams."""
    return (
        stream_table(spark, data_dir, "play_events", files_per_batch),
        stream_table(spark, data_dir, "down_events", files_per_batch),
    )
