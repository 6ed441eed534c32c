"""Queries over manifests, archives and raw log lines."""

from pyspark.sql import DataFrame, SparkSession

from fadeout.operators import archives, parsing
from fadeout.plans.collect_logs import download_archives, unpack_logs
from fadeout.schema import DOWN, PLAY
from fadeout.sources.manifest import plan_manifest
from fadeout.sources.stores import RemoteStore, TableStore
from fadeout.sources.tables import read_table
from fadeout.storage import create_scratch_dir


def manifest_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each manifest URL's log kinds, date and window without fetching it."""
    return plan_manifest(read_table(spark, sf_dir, "log_manifest"))


def remote_archive_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download the selected archives and report any failures with their reasons."""
    manifest = read_table(spark, sf_dir, "log_manifest")
    return download_archives(
        manifest, RemoteStore(), create_scratch_dir(spark, "downloads")
    )


def archive_fetch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each selected manifest entry as valid, missing, corrupt or lacking a log file."""
    return archives.audit_listings(*_load_manifest_and_store(spark, sf_dir))


def archive_day_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report days with missing, unreadable or duplicate logs; gaps make users look churned."""
    return archives.day_coverage(*_load_manifest_and_store(spark, sf_dir))


def archive_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract UTF-8 lines, with log date and line number, for each selected manifest entry."""
    return unpack_logs(
        *_load_manifest_and_store(spark, sf_dir), create_scratch_dir(spark, "lines")
    )


def play_log_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw play lines into typed events, dropping those with out-of-range values."""
    return parsing.parse_events(read_table(spark, sf_dir, "play_lines"), PLAY)


def down_log_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw download lines into typed events."""
    return parsing.parse_events(read_table(spark, sf_dir, "down_lines"), DOWN)


def malformed_line_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return malformed play and download lines with their rejection reasons."""
    lines = parsing.union_kinds(
        read_table(spark, sf_dir, "play_lines"), read_table(spark, sf_dir, "down_lines")
    )
    return parsing.malformed_lines(parsing.classify_lines(lines))


def _load_manifest_and_store(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, TableStore]:
    store = TableStore(read_table(spark, sf_dir, "log_archives"))
    return read_table(spark, sf_dir, "log_manifest"), store
