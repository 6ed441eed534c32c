"""Build features from raw logs in a single pass, without intermediate typed tables.

Every job here writes ``output/problems``: the number of rejected lines per file and reason, or the
number of manifest entries for an unreadable archive. Extracted text is shuffled only when
``spread`` is set, which parallelizes parsing across all cores for a few very large archives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.operators.archives import (
    classify_blocks,
    fetch_archives,
    repartition_blocks,
    unpack_fetched,
)
from fadeout.operators.features import (
    DEFAULT_RULES,
    ChurnRules,
    build_labelled_from_counts,
    aggregate_per_window,
)
from fadeout.operators.outliers import TRIM_SHARE, Thresholds
from fadeout.operators.parsing import KEPT, union_kinds, classify_lines
from fadeout.operators.percentiles import find_percentiles
from fadeout.operators.profile import PERCENTILES, profile_features
from fadeout.operators.tallies import (
    USER_WINDOW_KEYS,
    aggregate_by_item,
    merge_partial_aggregates,
)
from fadeout.periods import DEFAULT_CALENDAR, Calendar
from fadeout.plans.reports import logging_reasons
from fadeout.schema import DOWN, FEATURES, LOG_KINDS, PLAY, LogKind
from fadeout.sources.feature_csv import write_feature_csv
from fadeout.sources.manifest import read_manifest
from fadeout.sources.stores import open_store
from fadeout.sources.text_logs import read_text_logs
from fadeout.storage import checkpoint, create_overwrite_writer


def run_feature_job(
    spark: SparkSession,
    manifest_path: str,
    archive_location: str,
    output: str,
    rules: ChurnRules = DEFAULT_RULES,
    inclusive_trim: bool = False,
    rank_error: float = 0.0,
    spread: bool = False,
) -> DataFrame:
    """Build the labelled table from a text manifest of archives, profile it and trim outliers.

    ``archive_location`` is passed to :func:`open_store`. The untrimmed table is profiled into
    ``output/profile``; its 99th percentiles are the outlier thresholds, and are exact unless
    ``rank_error`` is set. The trimmed table is returned and exported as CSV to
    ``output/features``. It is written last, so a complete export implies a complete job.
    """
    aggregates = _aggregate_archives(
        spark,
        manifest_path,
        archive_location,
        output,
        LOG_KINDS,
        rules.calendar,
        spread,
    )
    labelled_df = checkpoint(
        build_labelled_from_counts(aggregates[PLAY], aggregates[DOWN], rules)
    )

    percentiles = find_percentiles(
        labelled_df, FEATURES, [*PERCENTILES.values(), TRIM_SHARE], rank_error
    )
    profile = profile_features(
        labelled_df, {feature: percentiles[feature][:-1] for feature in FEATURES}
    )
    create_overwrite_writer(profile.coalesce(1), f"{output}/profile").csv(
        f"{output}/profile", header=True
    )

    upper_bounds = {feature: percentiles[feature][-1] for feature in FEATURES}
    trimmed_df = Thresholds(upper_bounds, inclusive_trim).trim(labelled_df)
    write_feature_csv(trimmed_df, f"{output}/features")
    return trimmed_df


def build_window_features_from_archives(
    spark: SparkSession,
    manifest_path: str,
    archive_location: str,
    output: str,
    kind: LogKind,
    calendar: Calendar = DEFAULT_CALENDAR,
    spread: bool = False,
) -> DataFrame:
    """Aggregate one log kind per user and window. Only archives of that kind are fetched."""
    aggregates = _aggregate_archives(
        spark, manifest_path, archive_location, output, [kind], calendar, spread
    )
    return aggregate_per_window(aggregates[kind], kind)


def build_labelled_table_from_text(
    spark: SparkSession,
    plays_path: str,
    downloads_path: str,
    output: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the untrimmed labelled table from two directories of dated text logs."""
    logs = (
        read_text_logs(spark, path, rules.calendar.covers())
        for path in (plays_path, downloads_path)
    )
    classified_df = classify_lines(union_kinds(*logs)).withColumn("copies", F.lit(1))
    aggregates = _aggregate_lines(classified_df, output, LOG_KINDS, rules.calendar)
    return build_labelled_from_counts(aggregates[PLAY], aggregates[DOWN], rules)


def _aggregate_archives(
    spark: SparkSession,
    manifest_path: str,
    archive_location: str,
    output: str,
    kinds: Sequence[LogKind],
    calendar: Calendar,
    spread: bool,
) -> dict[LogKind, DataFrame]:
    manifest = read_manifest(spark, manifest_path)
    store = open_store(spark, archive_location)
    blocks = unpack_fetched(fetch_archives(manifest, store, calendar, kinds))
    if spread:
        blocks = repartition_blocks(blocks)
    return _aggregate_lines(classify_blocks(blocks, kinds), output, kinds, calendar)


def _aggregate_lines(
    classified_df: DataFrame, output: str, kinds: Sequence[LogKind], calendar: Calendar
) -> dict[LogKind, DataFrame]:
    """Aggregate events per log kind and report rejected lines, scanning the logs only once.

    Rejected lines go through the same aggregation, keyed by file and reason instead of by user,
    so only the small aggregated result has to be checkpointed for reuse.
    """
    is_valid = f"outcome = '{KEPT}'"
    keyed_df = classified_df.withColumn("window_id", calendar.window_id()).selectExpr(
        *("kind", "window_id", "log_date", "copies", "play_time", "song_length"),
        f"if({is_valid}, NULL, url) AS url",
        f"if({is_valid}, NULL, outcome) AS reason",
        f"if({is_valid}, uid, NULL) AS uid",
        f"if({is_valid}, singer, '') AS singer",
        f"if({is_valid} AND kind = '{PLAY.name}', song_id, 0) AS song_id",
    )
    group_keys = ["kind", "url", "reason", *USER_WINDOW_KEYS]
    widest_kind = max(kinds, key=lambda kind: len(kind.measures))
    aggregated_df = checkpoint(
        merge_partial_aggregates(
            aggregate_by_item(keyed_df, widest_kind, group_keys, "copies"), group_keys
        )
    )

    reject_counts = aggregated_df.filter("reason IS NOT NULL").selectExpr(
        "kind", "last_day AS log_date", "url", "reason", "events AS n"
    )
    report_path = f"{output}/problems"
    with logging_reasons(reject_counts, report_path, weight="n") as observed_df:
        create_overwrite_writer(observed_df, report_path).parquet(report_path)
    return {
        kind: aggregated_df.filter(f"reason IS NULL AND kind = '{kind.name}'")
        for kind in kinds
    }
