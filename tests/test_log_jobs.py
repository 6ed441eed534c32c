"""Tests of the raw log jobs against reference SQL over independently extracted archives."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fadeout.periods import DEFAULT_CALENDAR
from fadeout.plans import feature_job
from fadeout.plans.ingest import ingest_logs
from fadeout.queries import features_sql, logs_sql, preparation_sql, streams_sql
from fadeout.schema import DOWN, PLAY
from fadeout.session import create_local_df
from fadeout.sources.feature_csv import HEADER, read_feature_csv
from fadeout.sources.manifest import read_manifest
from fadeout.sources.stores import FolderStore, TableStore
from fadeout.sources.tables import SCHEMAS
from fadeout.sources.text_logs import read_text_logs
from tests import plain_archives
from tests.helpers import assert_matches_sql, assert_same_rows, day, run_sql
from tests.odd_tables import BOM, archive_of


@pytest.fixture(scope="module")
def listed(odd_data):
    return plain_archives.listings(odd_data)


@pytest.fixture(scope="module")
def unpacked(listed, tmp_path_factory):
    return plain_archives.write_lines_and_events(
        listed, tmp_path_factory.mktemp("unpacked")
    )


@pytest.fixture(scope="module")
def manifest(odd_data, tmp_path_factory):
    return plain_archives.write_manifest(
        odd_data, tmp_path_factory.mktemp("list") / "urls.txt"
    )


@pytest.fixture(scope="module")
def mirror(odd_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("mirror")
    for archive in (
        pq.read_table(f"{odd_data}/log_archives.parquet").drop_null().to_pylist()
    ):
        archive_path = root / archive["url"].removeprefix("https://")
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        archive_path.write_bytes(archive["content"])
    return str(root)


@pytest.fixture(scope="module")
def outcomes(listed, unpacked) -> Counter:
    """Count lines and unreadable manifest entries by log kind, date and outcome."""
    counts = Counter(
        {r[:3]: r[3] for r in run_sql(unpacked, streams_sql.LINE_COUNTS).fetchall()}
    )
    for row in listed:
        lines = map(
            plain_archives.decoded, plain_archives.split_raw_lines(row["member"])
        )
        errors = ["bad_utf8" for line in lines if line is None]
        errors += [row["status"]] * (row["status"] != "ok")
        for kind in (kind for kind in ("play", "down") if f"_{kind}" in row["url"]):
            counts.update((kind, row["log_date"], error) for error in errors)
    return counts


def test_feature_job_exports_trimmed_table(
    spark, manifest, mirror, unpacked, outcomes, tmp_path
):
    stale_file = tmp_path / "features" / "part-earlier.csv"
    stale_file.parent.mkdir()
    stale_file.write_text(HEADER)
    trimmed_df = feature_job.run_feature_job(spark, manifest, mirror, str(tmp_path))

    labelled_sql = f"({features_sql.LABELLED_TABLE})"
    assert_matches_sql(
        trimmed_df, unpacked, preparation_sql.trim_outliers_sql(labelled_sql)
    )
    assert_same_rows(
        read_feature_csv(spark, f"{tmp_path}/features"), trimmed_df, tolerance=0
    )
    assert not stale_file.exists()

    profile_df = spark.read.csv(f"{tmp_path}/profile", header=True, inferSchema=True)
    untrimmed_profile_sql = preparation_sql.FEATURE_PROFILE.replace(
        "user_features", labelled_sql
    )
    assert_same_rows(profile_df, run_sql(unpacked, untrimmed_profile_sql).fetchall())

    grouped_errors = spark.read.parquet(f"{tmp_path}/problems").groupBy(
        "kind", "log_date", "reason"
    )
    expected = [(*key, count) for key, count in outcomes.items() if key[2] != "kept"]
    assert_same_rows(grouped_errors.sum("n"), expected)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (PLAY, features_sql.PLAY_WINDOW_FEATURES),
        (DOWN, features_sql.DOWN_WINDOW_FEATURES),
    ],
    ids=["play", "down"],
)
def test_window_features_from_archives(
    spark, odd_data, manifest, unpacked, tmp_path, kind, sql
):
    archives_path = f"{odd_data}/log_archives.parquet"
    df = feature_job.build_window_features_from_archives(
        spark, manifest, archives_path, str(tmp_path), kind
    )
    assert_matches_sql(df, unpacked, sql)


def test_fetches_only_archives_for_requested_kind_and_dates(spark, manifest, tmp_path):
    calendar = DEFAULT_CALENDAR.moved_to(day("04-10"))
    feature_job.build_window_features_from_archives(
        spark, manifest, f"{tmp_path}/empty-mirror", str(tmp_path), DOWN, calendar
    )
    requested = spark.read.parquet(f"{tmp_path}/problems").collect()
    assert requested and all(
        "_down" in r.url and r.log_date <= day("04-21") for r in requested
    )


def test_ingest_accounts_for_every_line_after_rerun(
    spark, manifest, mirror, listed, unpacked, outcomes, tmp_path
):
    for _ in range(2):
        logs = ingest_logs(
            read_manifest(spark, manifest), FolderStore(mirror), str(tmp_path)
        )

    assert_matches_sql(logs.events(PLAY), unpacked, logs_sql.PARSED_PLAYS)
    assert_matches_sql(logs.events(DOWN), unpacked, logs_sql.PARSED_DOWNLOADS)
    assert list(Path(logs.folder).glob("dataset=play/log_date=2017-04-*/*.parquet"))

    outcome_names = (
        "bad_utf8",
        "too_few_fields",
        "bad_integer",
        "out_of_range",
        "kept",
    )
    daily_counts = {
        key[:2]: [outcomes[*key[:2], name] for name in outcome_names]
        for key in outcomes
    }
    assert_same_rows(
        logs.line_counts(),
        [(*k, sum(n), *n) for k, n in daily_counts.items() if sum(n)],
    )

    lines_by_url = {
        row["url"]: plain_archives.split_raw_lines(row["member"]) for row in listed
    }
    assert all(
        r.line == lines_by_url[r.url][r.line_index - 1]
        for r in logs.quarantine().collect()
    )
    skipped = {(row["url"], row["status"]) for row in listed if row["status"] != "ok"}
    assert {
        (row.url, row.reason) for row in logs.skipped_archives().collect()
    } == skipped


def test_rejects_text_logs_without_date_partitions(spark, tmp_path):
    (tmp_path / "day.log").write_text("1\tar\t1\tSong\tA\t0\n")
    with pytest.raises(ValueError, match="log_date=yyyy-MM-dd"):
        read_text_logs(spark, str(tmp_path))


def test_preserves_byte_order_mark_at_start_of_file(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 64})
    files = {
        "marked 1.log": [f"{BOM}same", *["same"] * 40, f"{BOM}later"],
        "plain.log": ["same"],
    }
    partition_dir = tmp_path / "log_date=2017-04-01"
    partition_dir.mkdir()
    for name, lines in files.items():
        (partition_dir / name).write_text("\n".join(lines))
    line_counts = Counter(
        row.line for row in read_text_logs(spark, str(tmp_path)).collect()
    )
    assert line_counts == {f"{BOM}same": 1, "same": 41, f"{BOM}later": 1}


def test_duplicate_archive_is_ingested_once_per_manifest_entry(spark, tmp_path):
    url_counts = {"20170401_down": 50, "20170402_down": 2}
    archives = [(url, archive_of(b"1\tar\t1\tSong\tA\t0\n")) for url in url_counts]
    store = TableStore(create_local_df(spark, archives, SCHEMAS["log_archives"]))
    manifest = create_local_df(
        spark, enumerate(Counter(url_counts).elements()), SCHEMAS["log_manifest"]
    )
    counts = (
        ingest_logs(manifest, store, str(tmp_path))
        .line_counts()
        .select("log_date", "kept")
    )
    assert_same_rows(counts, [(day("04-01"), 50), (day("04-02"), 2)])


def test_labelled_table_from_date_partitioned_text_logs(spark, odd_data, tmp_path):
    for kind in ("play", "down"):
        for row in (
            pq.read_table(f"{odd_data}/{kind}_lines.parquet").drop_null().to_pylist()
        ):
            log_path = tmp_path / kind / f"log_date={row['log_date']}" / "day.log"
            if not log_path.exists():
                log_path.parent.mkdir(parents=True)
                # Synthetic line that is well-formed except for an invalid UTF-8 byte.
                log_path.write_bytes(b"999\tar\t1\t1\t\xff\tA\t1\t1\t1\n")
            with log_path.open("ab") as log_file:
                log_file.write(row["line"].encode() + b"\n")

    df = feature_job.build_labelled_table_from_text(
        spark, f"{tmp_path}/play", f"{tmp_path}/down", f"{tmp_path}/out"
    )
    event_subqueries = f"({logs_sql.PARSED_PLAYS})", f"({logs_sql.PARSED_DOWNLOADS})"
    assert_matches_sql(df, odd_data, features_sql.labelled_table_sql(*event_subqueries))
    reasons = {
        row.reason for row in spark.read.parquet(f"{tmp_path}/out/problems").collect()
    }
    assert reasons == {"bad_utf8", "too_few_fields", "bad_integer", "out_of_range"}
