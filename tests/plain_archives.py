"""In-memory reference implementation of archive extraction, used to verify Spark results."""

import gzip
import io
import tarfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fadeout.queries import logs_sql
from tests.helpers import run_sql


def open_archive(content: bytes | None) -> tuple[str, bytes | None]:
    if content is None:
        return "missing", None
    try:
        archive = tarfile.open(fileobj=io.BytesIO(gzip.decompress(content)), mode="r:")
        files = [archive.extractfile(m).read() if m.isfile() else None for m in archive]
    except (OSError, EOFError, tarfile.TarError):
        return "damaged", None
    return ("ok", files[0]) if files and files[0] is not None else ("no_file", None)


def split_raw_lines(content: bytes | None) -> list[bytes]:
    return [line.removesuffix(b"\n") for line in io.BytesIO(content or b"")]


def decoded(line: bytes) -> str | None:
    text = line.decode(errors="replace")
    return text if text.encode() == line else None


def listings(data_dir: str) -> list[dict]:
    """Return the selected manifest entries with each archive's content, status and first member."""
    return _open_planned_archives(
        data_dir, f"SELECT * FROM ({logs_sql.MANIFEST_PLAN}) WHERE selected"
    )


def read_dated_archives(data_dir: str) -> list[dict]:
    """Like :func:`listings`, but return each dated archive once, even if not in the manifest."""
    all_urls_sql = "(SELECT 0 AS line_no, url FROM log_archives)"
    plan_sql = logs_sql.MANIFEST_PLAN.replace("log_manifest", all_urls_sql)
    return _open_planned_archives(
        data_dir, f"SELECT * FROM ({plan_sql}) WHERE log_date IS NOT NULL"
    )


def write_lines_and_events(archives: list[dict], output_dir: Path) -> str:
    """Write line and event tables from the extracted archives as input for SQL queries."""
    output_dir.mkdir(exist_ok=True)
    for kind, parse_sql in (
        ("play", logs_sql.PARSED_PLAYS),
        ("down", logs_sql.PARSED_DOWNLOADS),
    ):
        lines = [
            {"log_date": archive["log_date"], "line": text}
            for archive in archives
            if f"_{kind}" in archive["url"]
            for text in map(decoded, split_raw_lines(archive["member"]))
            if text is not None
        ]
        pq.write_table(
            pa.Table.from_pylist(lines), output_dir / f"{kind}_lines.parquet"
        )
        run_sql(
            str(output_dir),
            f"COPY ({parse_sql}) TO '{output_dir}/{kind}_events.parquet'",
        )
    return str(output_dir)


def write_manifest(data_dir: str, output_path: Path) -> str:
    urls = pq.read_table(f"{data_dir}/log_manifest.parquet")["url"].to_pylist()
    output_path.write_bytes("".join(f"{url}\n" for url in urls).encode())
    return str(output_path)


def _open_planned_archives(data_dir: str, plan_sql: str) -> list[dict]:
    result = run_sql(
        data_dir, f"SELECT * FROM ({plan_sql}) LEFT JOIN log_archives USING (url)"
    )
    rows = [dict(zip(result.columns, row)) for row in result.fetchall()]
    return [
        row | dict(zip(("status", "member"), open_archive(row["content"])))
        for row in rows
    ]
