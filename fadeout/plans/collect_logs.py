"""Download log archives and extract them into text lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.operators.archives import (
    fetch_archives,
    fetch_listings,
    unpack_fetched,
    unpack_lines,
)
from fadeout.operators.parsing import BAD_UTF8
from fadeout.periods import DEFAULT_CALENDAR, Calendar
from fadeout.plans.reports import logging_reasons
from fadeout.sources.stores import ArchiveStore
from fadeout.sources.tarballs import OK
from fadeout.storage import create_overwrite_writer, write_table

# By default, Parquet would buffer 100 archives before its first page size check.
_LARGE_VALUE_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def download_archives(
    manifest: DataFrame,
    store: ArchiveStore,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Copy the selected archives to ``output/log_archives.parquet``, which can serve as a store.

    The table is partitioned by day. Returns one row per URL that says whether it was fetched, and
    if not, why.
    """
    fetched_df = fetch_archives(manifest, store, calendar).withColumn(
        "archive_bytes", F.octet_length("content").cast("bigint")
    )
    path = f"{output}/log_archives.parquet"
    writer = create_overwrite_writer(fetched_df, path).options(
        partitionOverwriteMode="static", **_LARGE_VALUE_WRITE_OPTIONS
    )
    writer.parquet(path, partitionBy="log_date")
    written_df = manifest.sparkSession.read.schema(fetched_df.schema).parquet(path)
    return written_df.selectExpr(
        *("url", "log_date", "copies AS listings"),
        *("error IS NULL AS fetched", "archive_bytes", "error"),
    )


def unpack_logs(
    manifest: DataFrame,
    store: ArchiveStore,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Extract each selected manifest entry to ``output/lines`` and return the valid UTF-8 lines.

    Unreadable archives and invalid UTF-8 lines are written to the same table, with a ``reason``.
    """
    blocks = unpack_fetched(fetch_listings(manifest, store, calendar))
    reason_expr = f"""
        CASE WHEN status != '{OK}' THEN status WHEN NOT is_valid_utf8(line) THEN '{BAD_UTF8}' END
    """
    lines = unpack_lines(blocks).selectExpr(
        *("line_no", "line_index", "url", "log_date"),
        *("make_valid_utf8(line) AS line", f"{reason_expr} AS reason"),
    )
    with logging_reasons(lines, f"{output}/lines") as observed_df:
        written_df = write_table(observed_df, f"{output}/lines")
    return written_df.filter("reason IS NULL").drop("reason")
