"""Fetch the archives listed in a manifest, unpack them and classify their lines.

URLs are deduplicated before fetching, with the number of listings kept in ``copies``.
Aggregations use that as a weight. Where each listing needs its own rows, they are generated in
the task that fetched the archive. Only hot (frequently listed) archives are shuffled, to
distribute their copies across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.functions.urls import date_stamp, file_date, kind_names
from fadeout.operators.parsing import classify_lines
from fadeout.periods import DEFAULT_CALENDAR, Calendar
from fadeout.schema import LOG_KINDS, LogKind
from fadeout.session import create_local_df
from fadeout.sources.manifest import select_manifest_entries
from fadeout.sources.stores import TOO_LARGE, UNAVAILABLE, ArchiveStore
from fadeout.sources.tarballs import OK, inspect_archives, unpack_archives
from fadeout.storage import checkpoint

MAX_SPLITS = 1024
COPIES_PER_SPLIT = 8


def select_urls(
    manifest_df: DataFrame, calendar: Calendar, kinds: Sequence[LogKind]
) -> DataFrame:
    listings_df = select_manifest_entries(manifest_df, calendar, kinds)
    return listings_df.groupBy("url").agg(F.count("*").alias("copies"))


def fetch_archives(
    manifest_df: DataFrame,
    store: ArchiveStore,
    calendar: Calendar = DEFAULT_CALENDAR,
    kinds: Sequence[LogKind] = LOG_KINDS,
) -> DataFrame:
    """Fetch one row per selected URL, with ``log_date``, ``copies``, ``content`` and ``error``."""
    return _fetch(select_urls(manifest_df, calendar, kinds), store, calendar)


def fetch_listings(
    manifest_df: DataFrame, store: ArchiveStore, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Fetch one row per selected listing, carrying its ``line_no`` through with the URL."""
    listings_df = select_manifest_entries(manifest_df, calendar)
    hot_urls_df = _find_hot_urls(manifest_df, calendar)
    cold_by_url = listings_df.join(hot_urls_df, "url", "anti").groupBy("url")
    cold_df = _fetch(
        cold_by_url.agg(F.collect_list("line_no").alias("line_no")), store, calendar
    )
    cold_df = cold_df.withColumn("line_no", F.explode("line_no"))
    if hot_urls_df.isEmpty():
        return cold_df
    salt = F.pmod(F.xxhash64("line_no"), F.lit(MAX_SPLITS))
    salted_df = listings_df.join(hot_urls_df, "url", "semi").withColumn("share", salt)
    url_salts_df = salted_df.groupBy("url").agg(F.collect_set("share").alias("share"))
    archives_df = _fetch(url_salts_df, store, calendar).withColumn(
        "share", F.explode("share")
    )
    hot_df = archives_df.join(salted_df.hint("shuffle_hash"), ["url", "share"])
    return cold_df.unionByName(hot_df.drop("share"))


def fetch_blocks(
    manifest_df: DataFrame, store: ArchiveStore, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Fetch and unpack the selected archives into blocks, ready to be expanded by ``copies``."""
    cold_urls_df = select_urls(manifest_df, calendar, LOG_KINDS).filter(
        F.col("copies") <= COPIES_PER_SPLIT
    )
    blocks_df = unpack_fetched(_fetch(cold_urls_df, store, calendar))
    if (hot_urls_df := _find_hot_urls(manifest_df, calendar)).isEmpty():
        return blocks_df
    return blocks_df.unionByName(
        split_block_copies(unpack_fetched(_fetch(hot_urls_df, store, calendar)))
    )


def unpack_fetched(archives_df: DataFrame) -> DataFrame:
    """Run :func:`unpack_archives` and flag unavailable and oversized archives in ``status``."""
    error_code = F.substring_index("error", ":", 1)
    status = F.when(error_code.isin(UNAVAILABLE, TOO_LARGE), error_code).otherwise(
        F.col("status")
    )
    return unpack_archives(archives_df).withColumn("status", status).drop("error")


def audit_listings(
    manifest_df: DataFrame, store: ArchiveStore, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the archive status and sizes for each selected listing."""
    archives_df = fetch_archives(manifest_df, store, calendar).select(
        "url",
        "content",
        F.octet_length("content").cast("bigint").alias("archive_bytes"),
    )
    return (
        inspect_archives(archives_df)
        .join(select_manifest_entries(manifest_df, calendar), "url")
        .select("line_no", "url", "status", "archive_bytes", "member_bytes")
    )


def day_coverage(
    manifest_df: DataFrame, store: ArchiveStore, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count listings, distinct URLs and readable archives for every log kind and calendar day."""
    archives_df = fetch_archives(manifest_df, store, calendar).drop("error")
    inspected_df = inspect_archives(archives_df).select(
        F.explode(kind_names()).alias("kind"), "log_date", "copies", "status"
    )
    date_spine_df = create_local_df(
        manifest_df.sparkSession,
        [
            (k.name, day, 0, None)
            for k in LOG_KINDS
            for w in calendar.windows
            for day in w.days
        ],
        "kind string, log_date date, copies bigint, status string",
    )
    return (
        inspected_df.unionByName(date_spine_df)
        .groupBy("kind", "log_date")
        .agg(
            F.sum("copies").alias("listings"),
            F.count("status").alias("urls"),
            F.count_if(F.col("status") == OK).alias("readable"),
        )
        .withColumn("is_gap", F.col("readable") == 0)
    )


def repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Repartition unpacked blocks to parse them on all cores, since gzip is not splittable."""
    num_partitions = blocks_df.sparkSession.sparkContext.defaultParallelism
    return blocks_df.repartition(num_partitions, "url", "first_line")


def split_block_copies(blocks_df: DataFrame) -> DataFrame:
    """Split each block into salted rows across partitions, preserving its total ``copies``."""
    num_splits = f"least(ceil(copies / {COPIES_PER_SPLIT}), {MAX_SPLITS})"
    num_partitions = blocks_df.sparkSession.sparkContext.defaultParallelism
    return (
        blocks_df.selectExpr("*", f"explode(sequence(0, {num_splits} - 1)) AS share")
        .withColumn("copies", F.expr(f"(copies + share) DIV {num_splits}"))
        .repartition(num_partitions, "url", "first_line", "share")
        .drop("share")
    )


def unpack_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode unpacked blocks into one row per line, with its ``line_index``.

    Lines may contain invalid UTF-8. An unreadable archive yields one row with its status and a
    null line.
    """
    passthrough_cols = [
        name for name in blocks_df.columns if name not in ("first_line", "lines")
    ]
    return blocks_df.selectExpr(
        "*", "posexplode_outer(lines) AS (position, raw)"
    ).selectExpr(
        *passthrough_cols, "first_line + position AS line_index", "string(raw) AS line"
    )


def classify_blocks(
    blocks_df: DataFrame, kinds: Sequence[LogKind] = LOG_KINDS
) -> DataFrame:
    """Classify the lines of unpacked blocks, once for each log kind that the URL matches.

    The row for an unreadable archive uses its status as the ``outcome``.
    """
    by_kind_df = blocks_df.withColumn("kind", F.explode(kind_names(kinds)))
    outcome = F.when(F.col("status") == OK, F.col("outcome")).otherwise(F.col("status"))
    return classify_lines(unpack_lines(by_kind_df)).withColumn("outcome", outcome)


def _find_hot_urls(manifest_df: DataFrame, calendar: Calendar) -> DataFrame:
    urls_df = select_urls(manifest_df, calendar, LOG_KINDS)
    return checkpoint(urls_df.filter(F.col("copies") > COPIES_PER_SPLIT))


def _fetch(urls_df: DataFrame, store: ArchiveStore, calendar: Calendar) -> DataFrame:
    # This filter does not change the result. It is pushed down to the scan of a table store,
    # which may hold years of other dates, to keep those rows out of the join.
    start_date = calendar.windows[0].first
    end_date = calendar.windows[-1].last
    in_date_range = date_stamp().between(f"{start_date:%Y%m%d}", f"{end_date:%Y%m%d}")
    return (
        store.fetch(urls_df).filter(in_date_range).withColumn("log_date", file_date())
    )
