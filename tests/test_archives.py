"""Tests for fetching, validating and unpacking archives. The corrupt archives are synthetic."""

import gzip
import io
import socket
import tarfile
import urllib.error
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fadeout.operators.archives import split_block_copies, unpack_lines
from fadeout.periods import DEFAULT_CALENDAR
from fadeout.plans.collect_logs import download_archives, unpack_logs
from fadeout.queries import logs
from fadeout.session import create_local_df
from fadeout.sources import tarballs
from fadeout.sources.stores import FolderStore, RemoteStore, TableStore, open_store
from fadeout.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, day
from tests.odd_tables import archive_of, make_tar
from tests.plain_archives import decoded, listings, split_raw_lines


def test_audit_reports_status_and_sizes_per_manifest_entry(spark, data):
    def get_size(content):
        return None if content is None else len(content)

    expected = [
        (
            row["line_no"],
            row["url"],
            row["status"],
            get_size(row["content"]),
            get_size(row["member"]),
        )
        for row in listings(data)
    ]
    assert {row[2] for row in expected} == {"ok", "missing", "damaged", "no_file"}
    assert_same_rows(logs.archive_fetch_audit(spark, data), expected)


def test_coverage_includes_every_log_kind_and_date(spark, data):
    entries, expected = listings(data), []
    for kind in ("play", "down"):
        for date in (d for window in DEFAULT_CALENDAR.windows for d in window.days):
            rows = [
                r for r in entries if r["log_date"] == date and f"_{kind}" in r["url"]
            ]
            readable = {r["url"] for r in rows if r["status"] == "ok"}
            urls = {r["url"] for r in rows}
            expected.append(
                (kind, date, len(rows), len(urls), len(readable), not readable)
            )
    assert_same_rows(logs.archive_day_coverage(spark, data), expected)


def test_lines_match_reference_for_each_manifest_entry(spark, data):
    expected = [
        (row["line_no"], index, row["url"], row["log_date"], text)
        for row in listings(data)
        for index, text in enumerate(map(decoded, split_raw_lines(row["member"])), 1)
        if text is not None
    ]
    assert_same_rows(logs.archive_lines(spark, data), expected)


def test_unpacking_reports_rejected_archives_and_lines(
    spark, odd_data, tmp_path, caplog
):
    store = TableStore(read_table(spark, odd_data, "log_archives"))
    unpack_logs(read_table(spark, odd_data, "log_manifest"), store, str(tmp_path))

    expected = Counter(
        row["status"] for row in listings(odd_data) if row["status"] != "ok"
    )
    lines = (
        line for row in listings(odd_data) for line in split_raw_lines(row["member"])
    )
    expected["bad_utf8"] = sum(decoded(line) is None for line in lines)
    rejected_df = spark.read.parquet(f"{tmp_path}/lines").filter("reason IS NOT NULL")
    assert dict(rejected_df.groupBy("reason").count().collect()) == expected
    assert f"{expected['bad_utf8']} lines (bad_utf8)" in caplog.text


@pytest.mark.parametrize(
    "small_archive_bytes", [0, 1 << 20], ids=["streamed", "in memory"]
)
def test_archive_truncated_at_any_offset_is_damaged(monkeypatch, small_archive_bytes):
    monkeypatch.setattr(tarballs, "SMALL_ARCHIVE_BYTES", small_archive_bytes)
    tar = make_tar(("day.log", b"1\tar\n" * 200), ("more.log", b"x"))
    valid_archive = gzip.compress(tar)
    status, size, member = tarballs.open_log(valid_archive)
    assert (status, size, member.read()) == ("ok", 1000, b"1\tar\n" * 200)

    corrupt_archives = [valid_archive[:end] for end in range(len(valid_archive))]
    corrupt_archives += [gzip.compress(tar[:end]) for end in range(0, 3500, 64)]
    corrupt_archives += [gzip.compress(tar.replace(b"more.log", b"garbled!"))]
    assert {tarballs.open_log(content).status for content in corrupt_archives} == {
        "damaged"
    }


def test_tar_truncated_after_extended_sparse_header_is_damaged():
    member = tarfile.TarInfo("day.log")
    member.type = tarfile.GNUTYPE_SPARSE
    header = bytearray(member.tobuf(tarfile.GNU_FORMAT))
    header[482], header[148:156] = 1, b" " * 8
    header[148:155] = b"%06o\0" % sum(header)
    assert tarballs.open_log(gzip.compress(header)).status == "damaged"


@given(st.binary(max_size=600), st.integers(0, 2000))
def test_open_log_does_not_raise_on_arbitrary_content(noise, position):
    tar = make_tar(("long" * 40, b"line\n" * 50))
    for content in (
        noise,
        gzip.compress(tar[:position] + noise + tar[position + len(noise) :]),
    ):
        status, size, _ = tarballs.open_log(content)
        assert (status == "ok") == (size is not None)


def test_large_member_is_split_into_blocks_without_losing_lines(spark):
    lines = [
        b"",
        *(b"%d" % n * (n % 40) for n in range(60_000)),
        b"x" * (3 << 20),
        b"",
        b"end",
    ]
    archives_df = create_local_df(
        spark, [("u", archive_of(b"\n".join(lines)))], SCHEMAS["log_archives"]
    )
    blocks_df = tarballs.unpack_archives(archives_df)
    assert blocks_df.count() > 4
    unpacked = unpack_lines(blocks_df).select("line_index", "line").collect()
    assert unpacked == [(index, line.decode()) for index, line in enumerate(lines, 1)]


def test_large_copy_counts_are_split_across_rows(spark):
    counts = {"once": 1, "twice": 2, "often": 1003, "flood": 5_000_000}
    rows = [(url, day("04-01"), copies, 1) for url, copies in counts.items()]
    schema = "url string, log_date date, copies bigint, first_line bigint"
    split_df = split_block_copies(create_local_df(spark, rows, schema))
    assert dict(split_df.groupBy("url").sum("copies").collect()) == counts
    assert max(row.copies for row in split_df.collect()) < 5000


def test_folder_store_only_reads_files_under_its_root(spark, tmp_path):
    root = tmp_path / "the mirror"
    (root / "logs.example/daily").mkdir(parents=True)
    (root / "logs.example/daily/a.tar.gz").write_bytes(b"packed")
    (tmp_path / "private").write_bytes(b"private")
    expected = {
        "https://logs.example/daily/a.tar.gz": b"packed",
        "https://logs.example/daily/b.tar.gz": None,
        "https://logs.example/daily": None,
        "https://logs.example/daily/a.tar.gz/below": None,
        "https://logs.example/../../private": None,
        "https://logs.example/" + "long" * 100: None,
    }
    urls_df = create_local_df(spark, [(url,) for url in expected], "url string")
    fetched = FolderStore(str(root)).fetch(urls_df).collect()
    assert {row.url: row.content for row in fetched} == expected
    assert all((row.error is None) == (row.content is not None) for row in fetched)


def test_downloads_skip_failures_and_can_serve_as_a_store(spark, tmp_path):
    for name in ("20170401_play.tar.gz", "20170301_play.tar.gz"):
        (tmp_path / name).write_bytes(archive_of(b"one\ntwo\n"))
    valid_url, missing_url, out_of_range_url = (
        (tmp_path / f"{date}_play.tar.gz").as_uri()
        for date in ("20170401", "20170402", "20170301")
    )
    manifest_df = create_local_df(
        spark,
        enumerate([valid_url, valid_url, missing_url, out_of_range_url]),
        SCHEMAS["log_manifest"],
    )

    report_df = download_archives(
        manifest_df, RemoteStore(schemes=("file",)), f"{tmp_path}/out"
    )
    assert_same_rows(
        report_df["url", "listings", "fetched"],
        [(valid_url, 2, True), (missing_url, 1, False)],
    )
    store = open_store(spark, f"{tmp_path}/out/log_archives.parquet")
    lines_df = unpack_logs(manifest_df, store, f"{tmp_path}/out")
    assert sorted(row.line for row in lines_df.collect()) == [
        "one",
        "one",
        "two",
        "two",
    ]

    # Add a corrupt file to verify partition pruning: unrequested dates must never be read.
    (
        tmp_path / "out/log_archives.parquet/log_date=2017-04-02/part-9.parquet"
    ).write_text("broken")
    store = open_store(spark, f"{tmp_path}/out/log_archives.parquet")
    assert unpack_logs(manifest_df.limit(1), store, f"{tmp_path}/out").count() == 2


def test_remote_query_reports_every_selected_url(spark, tiny_data):
    expected = Counter(row["url"] for row in listings(tiny_data))
    report = logs.remote_archive_fetch(spark, tiny_data).collect()
    assert {row.url: row.listings for row in report} == expected and expected
    assert all(row.fetched or "Error" in row.error for row in report)


@pytest.mark.parametrize("remote", [False, True], ids=["folder", "remote"])
def test_oversized_archive_is_reported(spark, tmp_path, remote):
    (tmp_path / "20170401_play").write_bytes(archive_of(b"line"))
    store = (
        RemoteStore(schemes=("file",), max_bytes=9)
        if remote
        else FolderStore("/", max_bytes=9)
    )
    entries = [(1, f"file://{tmp_path}/20170401_play")]
    manifest_df = create_local_df(spark, entries, SCHEMAS["log_manifest"])
    assert unpack_logs(manifest_df, store, f"{tmp_path}/out").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/out/lines").first().reason == "too_large"


def make_http_error(code: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError("https://logs.example/a", code, "refused", {}, None)


@pytest.mark.parametrize(
    ("answers", "content", "calls"),
    [
        ([b"packed"], b"packed", 1),
        ([make_http_error(503), TimeoutError(), b"packed"], b"packed", 3),
        ([urllib.error.URLError(ConnectionResetError())] * 5, None, 3),
        ([make_http_error(404), b"packed"], None, 1),
        (
            [urllib.error.URLError(socket.gaierror(socket.EAI_AGAIN, "")), b"packed"],
            b"packed",
            2,
        ),
        (
            [urllib.error.URLError(socket.gaierror(socket.EAI_NONAME, "")), b"packed"],
            None,
            1,
        ),
    ],
)
def test_only_transient_failures_are_retried(monkeypatch, answers, content, calls):
    timeouts = []

    def fake_urlopen(url, timeout):
        timeouts.append(timeout)
        if isinstance(answers[len(timeouts) - 1], Exception):
            raise answers[len(timeouts) - 1]
        return io.BytesIO(answers[len(timeouts) - 1])

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    ((_, fetched, error),) = RemoteStore(timeout=7, pause=0).download(
        ["https://logs.example/a"]
    )
    assert (fetched, error is None, timeouts) == (
        content,
        content is not None,
        [7] * calls,
    )


@pytest.mark.parametrize("attempts", [1, 3])
def test_all_urls_are_requested_when_host_recovers(monkeypatch, attempts):
    requested_urls = []

    def fake_urlopen(url, timeout):
        requested_urls.append(url)
        if len(requested_urls) <= 5:
            raise TimeoutError
        return io.BytesIO(url.encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    urls = [f"https://logs.example/{index}" for index in range(1000)]
    fetched = sorted(RemoteStore(attempts=attempts, pause=0).download(urls))
    failures = 5 if attempts == 1 else 0
    assert requested_urls[:1000] == urls
    assert all(f.error.startswith("unavailable") for f in fetched[:failures])
    assert [f.content.decode() for f in fetched[failures:]] == urls[failures:]


def test_spaces_and_non_ascii_characters_in_url_are_percent_encoded_once(monkeypatch):
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )
    (fetched,) = RemoteStore().download(["https://logs.example:8/a b/é%20c?d=e f&g"])
    assert fetched.content == b"https://logs.example:8/a%20b/%C3%A9%20c?d=e%20f&g"


def test_response_shorter_than_content_length_is_a_transient_failure(monkeypatch):
    class TruncatedResponse(io.BytesIO):
        length = 5

    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: TruncatedResponse(b"part")
    )
    (fetched,) = RemoteStore(pause=0).download(["https://logs.example/a"])
    assert fetched.content is None and fetched.error.startswith(
        "unavailable: IncompleteRead"
    )


@pytest.mark.parametrize(
    "url", ["file:///etc/hostname", "20170401_play", "https://[broken"]
)
def test_rejects_disallowed_schemes_and_malformed_urls(url):
    ((_, content, error),) = RemoteStore().download([url])
    assert content is None and error
