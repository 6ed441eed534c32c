"""Read extracted logs stored as plain text and partitioned by date."""

from codecs import BOM_UTF8

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fadeout.sources.stores import arrow_location


def read_text_logs(
    spark: SparkSession, log_dir: str, date_filter: Column | str = "true"
) -> DataFrame:
    """``log_date``, ``line`` and the file's ``url``, from ``folder/log_date=yyyy-MM-dd/*``.

    Lines end at line feeds only, since titles may hold carriage returns. A byte order mark is part
    of its line even at the start of a file, as it is in an archive. ``days`` is a condition on
    ``log_date`` that skips the folders of other days.
    """
    lines_df = spark.read.text(log_dir, lineSep="\n")
    date_sql = "log_date"
    if date_sql not in lines_df.columns:
        if not lines_df.isEmpty():
            raise ValueError(
                f"the logs in {log_dir} are not in folders named log_date=yyyy-MM-dd"
            )
        date_sql = "NULL"
    source_cols = (
        f"try_cast(string({date_sql}) AS date) AS log_date",
        "_metadata.file_path AS url",
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(log_dir)
        .selectExpr(*source_cols)
        .filter(date_filter)
    )
    lines_df = lines_df.selectExpr(
        *source_cols, "value AS line", "_metadata.file_block_start"
    ).filter(date_filter)
    return _restore_byte_order_marks(lines_df, files_df).select(
        "log_date", "line", "url"
    )


def _restore_byte_order_marks(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Restore the BOM that Hadoop's line reader strips from the start of a file."""

    @F.arrow_udf("boolean")
    def starts_with_bom(urls: pa.Array) -> pa.Array:
        bom_flags = []
        for file_system, path in map(arrow_location, urls.to_pylist()):
            with file_system.open_input_stream(path) as stream:
                bom_flags.append(stream.read(len(BOM_UTF8)) == BOM_UTF8)
        return pa.array(bom_flags, pa.bool_())

    # Collecting these paths is safe: the driver already holds the file list to plan the scan.
    bom_urls = [row.url for row in files_df.filter(starts_with_bom("url")).collect()]
    in_bom_split = F.col("url").isin(bom_urls) & (F.col("file_block_start") == 0)
    numbered_df = lines_df.filter(in_bom_split).withColumn(
        "number", F.monotonically_increasing_id()
    )
    is_first_line = F.col("number") == F.min("number").over(Window.partitionBy("url"))
    restored_line = F.concat(
        F.when(is_first_line, BOM_UTF8.decode()).otherwise(""), "line"
    )
    return lines_df.filter(~in_bom_split).union(
        numbered_df.withColumn("line", restored_line).drop("number")
    )
