"""Read the manifest, a list of archive URLs, and filter it before fetching anything."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.functions.text import strip
from fadeout.functions.urls import file_date, is_of_kind
from fadeout.operators.parsing import with_pushdown_barrier
from fadeout.periods import DEFAULT_CALENDAR, Calendar
from fadeout.schema import LOG_KINDS, LogKind


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read text with one URL per line. ``line_no`` is unique but may have gaps."""
    return spark.read.text(path, lineSep="\n").select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("url"),
    )


def plan_manifest(
    manifest_df: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    kinds: Sequence[LogKind] = LOG_KINDS,
) -> DataFrame:
    """Add log kind flags, the date, the window and a ``selected`` flag to each manifest entry."""
    kind_predicate = " OR ".join(f"is_{kind.name}" for kind in kinds)
    annotated_df = (
        manifest_df.selectExpr("line_no", f"{strip('url')} AS url")
        .withColumns({f"is_{kind.name}": is_of_kind(kind) for kind in LOG_KINDS})
        .withColumn("log_date", file_date())
        .withColumn("window_id", calendar.window_id())
    )
    return with_pushdown_barrier(
        annotated_df, "selected", f"window_id IS NOT NULL AND ({kind_predicate})"
    )


def select_manifest_entries(
    manifest_df: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    kinds: Sequence[LogKind] = LOG_KINDS,
) -> DataFrame:
    """Return ``line_no`` and ``url`` for the selected entries. Duplicate URLs are preserved."""
    return (
        plan_manifest(manifest_df, calendar, kinds)
        .filter("selected")
        .select("line_no", "url")
    )
