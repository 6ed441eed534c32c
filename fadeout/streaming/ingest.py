"""Streaming ingestion of archives and log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fadeout.functions.urls import file_date, kind_names
from fadeout.operators.archives import classify_blocks, repartition_blocks
from fadeout.operators.parsing import MALFORMED, union_kinds, classify_lines
from fadeout.plans.ingest import IngestedLogs, to_ingest_schema
from fadeout.sources.keyed_table import KeyedTable
from fadeout.sources.tarballs import unpack_archives
from fadeout.storage import create_overwrite_writer
from fadeout.streaming.runner import start, start_upserts


def start_archive_ingest(
    archives: DataFrame, output: str, every: str | None = None, spread: bool = False
) -> StreamingQuery:
    """Append the events of each dated play or download archive to :class:`IngestedLogs`.

    Invalid lines and unreadable archives are committed with the events, exactly once. The text is
    shuffled only if ``spread`` is set, which lets all cores parse a batch of a few very large archives.
    """
    dated_df = archives.withColumns({"log_date": file_date(), "copies": F.lit(1)})
    blocks_df = unpack_archives(
        dated_df.filter(F.isnotnull("log_date") & (F.size(kind_names()) > 0))
    )
    output_df = to_ingest_schema(
        classify_blocks(repartition_blocks(blocks_df) if spread else blocks_df)
    )
    # A micro-batch usually covers one day, so partitioning by date would only create smaller files.
    writer = output_df.writeStream.format("parquet").partitionBy("dataset")
    sink_path = IngestedLogs(archives.sparkSession, output).folder
    return start(writer.option("path", sink_path), output, every)


def open_line_count_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "kind string, log_date date, outcome string, n_lines bigint"
    keys = ["kind", "log_date", "outcome"]
    return KeyedTable(
        spark, f"{output}/line_counts", schema, keys, nullable_keys=["log_date"]
    )


def start_line_quality(
    play_lines: DataFrame, down_lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the table returned by :func:`open_line_count_table`.

    Malformed lines are written to ``output/quarantine``, with one partition per micro-batch in
    which duplicate lines are aggregated into a single row with a count.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        malformed_line = F.when(
            F.col("outcome").isin(*MALFORMED), F.make_valid_utf8("line")
        )
        return batch_df.groupBy(
            "kind", "log_date", "outcome", malformed_line.alias("line")
        ).agg(F.count("*").alias("n_lines"))

    def write_batch(counts_df: DataFrame, load_name: str) -> None:
        malformed_df = counts_df.filter("line IS NOT NULL").withColumnRenamed(
            "outcome", "reason"
        )
        quarantine_path = f"{output}/quarantine/load={load_name}"
        create_overwrite_writer(malformed_df, quarantine_path).parquet(quarantine_path)
        table = open_line_count_table(counts_df.sparkSession, output)
        totals_df = counts_df.groupBy(*table.keys).agg(
            F.sum("n_lines").alias("n_lines")
        )
        table.add(totals_df, load_name, ["n_lines"])

    classified_df = classify_lines(union_kinds(play_lines, down_lines))
    outcomes_df = classified_df.select("kind", "log_date", "outcome", "line")
    return start_upserts(outcomes_df, write_batch, output, every, aggregate_batch)
