"""Archive stores backed by a table, a directory of files, or remote hosts.

A store's ``fetch`` takes rows with distinct values of ``url`` and adds ``content`` and ``error``.
A URL that cannot be fetched gets null content and an error message instead of failing the job.
"""

import errno
import http.client
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fadeout.functions.urls import date_stamp, file_date
from fadeout.session import register_module_by_value
from fadeout.sources.tables import SCHEMAS
from fadeout.storage import checkpoint, qualify_path

register_module_by_value(__name__)

REMOTE = "remote"
NOT_FOUND = "not found"
# Error messages for transient failures are prefixed with UNAVAILABLE.
UNAVAILABLE = "unavailable"
TOO_LARGE = "too_large"

BATCH_BYTES = 32 << 20
# An archive plus the rest of its batch must fit the 2 GiB limit of an Arrow column or a Spark row.
MAX_ARCHIVE_BYTES = 2000 << 20
MAX_BROADCAST_BYTES = 256 << 20
ROW_OVERHEAD_BYTES = 128
MAX_FILENAME_BYTES = 255
MIN_URLS_PER_TASK = 32

_FETCH_ERRORS = (OSError, ValueError, http.client.HTTPException)


class FetchResult(NamedTuple):
    """The result of fetching the URL or path at index ``position`` in the input list."""

    position: int
    content: bytes | None = None
    error: str | None = None


class ArchiveStore(Protocol):
    def fetch(self, urls_df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class TableStore:
    """Archives stored in a table with a unique ``url`` and its ``content``.

    If the table is partitioned by ``log_date``, as downloads are, other dates are pruned.
    """

    archives: DataFrame

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        urls_df = checkpoint(urls_df)
        archives_df = self.archives
        estimated_bytes, min_date, max_date = urls_df.agg(
            F.sum(F.octet_length("url") + ROW_OVERHEAD_BYTES),
            F.min(file_date()),
            F.max(file_date()),
        ).first()
        if "log_date" in archives_df.columns:
            archives_df = archives_df.filter(
                F.col("log_date").between(min_date, max_date)
            )
        # An outer join would shuffle the archive contents. An inner join avoids that unless the
        # URL list is too large to broadcast, and the anti join never reads the content column.
        lookup_df = (
            F.broadcast(urls_df)
            if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES
            else urls_df
        )
        matched_df = archives_df.select("url", "content").join(lookup_df, "url")
        unmatched_df = urls_df.join(archives_df.select("url"), "url", "left_anti")
        return matched_df.unionByName(
            unmatched_df, allowMissingColumns=True
        ).withColumn("error", F.when(F.isnull("content"), NOT_FOUND))


def mirror_path(url: Column) -> Column:
    """Convert a URL to the ``host/folder/name`` path used by mirroring tools."""
    return F.regexp_replace(url, r"\A[A-Za-z][A-Za-z0-9+.-]*:/+", "")


@dataclass(frozen=True)
class FolderStore:
    """Archives stored as files under ``root``, on any file system that Arrow supports.

    Tasks open the requested files directly, which avoids listing millions of archives.
    """

    root: str
    path_of: Callable[[Column], Column] = mirror_path
    max_bytes: int = MAX_ARCHIVE_BYTES

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        fetch_fn = partial(
            read_files, qualify_path(urls_df.sparkSession, self.root), self.max_bytes
        )
        return _fetch_on_executors(urls_df, self.path_of(F.col("url")), fetch_fn)


@dataclass(frozen=True)
class RemoteStore:
    """Archives downloaded from their hosts by the executors. Every URL is requested.

    ``timeout`` is the socket inactivity timeout in seconds. Only URLs with one of the allowed
    ``schemes`` are opened, so that a manifest cannot access the executors' local files.
    """

    timeout: float = 30.0
    attempts: int = 3
    pause: float = 1.0
    schemes: tuple[str, ...] = ("http", "https")
    max_bytes: int = MAX_ARCHIVE_BYTES

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        return _fetch_on_executors(urls_df, F.col("url"), self.download)

    def download(self, urls: list[str]) -> Iterator[FetchResult]:
        """Download all URLs, then retry transient failures with exponential backoff."""
        pending = list(enumerate(urls))
        for attempt in range(1, self.attempts + 1):
            to_fetch, pending = pending, []
            for position, url in to_fetch:
                content, error = self._read(url)
                if error and error.startswith(UNAVAILABLE) and attempt < self.attempts:
                    pending.append((position, url))
                else:
                    yield FetchResult(position, content, error)
            if pending:
                time.sleep(self.pause * 2 ** (attempt - 1))

    def _read(self, url: str) -> tuple[bytes | None, str | None]:
        if url.partition("://")[0].lower() not in self.schemes:
            return None, "scheme not allowed"
        try:
            with urllib.request.urlopen(
                _quote_url(url), timeout=self.timeout
            ) as response:
                content = bytearray()
                while len(content) <= self.max_bytes and (
                    chunk := response.read(1 << 20)
                ):
                    content += chunk
                if len(content) > self.max_bytes:
                    return None, TOO_LARGE
                # Reading in chunks does not raise when the connection closes early.
                if getattr(response, "length", None):
                    raise http.client.IncompleteRead(b"", response.length)
                return bytes(content), None
        except _FETCH_ERRORS as exc:
            error = f"{type(exc).__name__}: {exc}"
            return None, (
                f"{UNAVAILABLE}: {error}" if _is_transient_error(exc) else error
            )


def open_store(spark: SparkSession, location: str) -> ArchiveStore:
    """Open the store at ``location``: 'remote', a ``.parquet`` table or a mirror directory."""
    if location == REMOTE:
        return RemoteStore()
    if location.rstrip("/").endswith(".parquet"):
        return TableStore(spark.read.schema(SCHEMAS["log_archives"]).parquet(location))
    return FolderStore(location)


def arrow_location(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark ``uri`` to an Arrow file system and path for use inside a task."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_files(root: str, max_bytes: int, paths: list[str]) -> Iterator[FetchResult]:
    """Read files under ``root``. Storage errors propagate so that Spark retries the task."""
    file_system, base_path = arrow_location(root)
    for position, path in enumerate(paths):
        segments = path.encode().split(b"/")
        is_valid_path = (
            b".." not in segments
            and "\0" not in path
            and max(map(len, segments)) <= MAX_FILENAME_BYTES
        )
        file_info = (
            file_system.get_file_info(f"{base_path}/{path}") if is_valid_path else None
        )
        if not (file_info and file_info.is_file):
            yield FetchResult(position, error=NOT_FOUND)
        elif file_info.size > max_bytes:
            yield FetchResult(position, error=TOO_LARGE)
        else:
            with file_system.open_input_file(file_info.path) as stream:
                yield FetchResult(position, stream.read())


def _quote_url(url: str) -> str:
    """Percent-encode spaces and non-ASCII characters in ``url``, preserving existing escapes."""
    parts = urllib.parse.urlsplit(url)
    quote = partial(urllib.parse.quote, safe="%/?:@!$&'()*+,;=[]")
    return parts._replace(path=quote(parts.path), query=quote(parts.query)).geturl()


def _is_transient_error(exc: Exception) -> bool:
    if isinstance(exc, urllib.error.HTTPError):
        return exc.code in (408, 429) or exc.code >= 500
    cause = exc.reason if isinstance(exc, urllib.error.URLError) else exc
    if isinstance(cause, socket.gaierror):
        return cause.errno == socket.EAI_AGAIN
    if getattr(cause, "errno", None) in (errno.ENETUNREACH, errno.EHOSTUNREACH):
        return True
    return isinstance(
        cause, (TimeoutError, ConnectionError, http.client.IncompleteRead)
    )


def _repartition_by_day(urls_df: DataFrame) -> DataFrame:
    """Range-partition by date and URL hash, so date-partitioned writes need no further shuffle."""
    # URLs are tiny compared with the content they fetch, so AQE must not coalesce the partitions.
    spark = urls_df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if (
        max_partitions := int(spark.conf.get("spark.sql.shuffle.partitions"))
    ) > num_partitions:
        num_partitions = max(
            num_partitions, min(max_partitions, urls_df.count() // MIN_URLS_PER_TASK)
        )
    return urls_df.repartitionByRange(num_partitions, date_stamp(), F.xxhash64("url"))


def _fetch_on_executors(
    urls_df: DataFrame,
    address: Column,
    fetch_fn: Callable[[list[str]], Iterator[FetchResult]],
) -> DataFrame:
    def build_result_batch(
        batch: pa.RecordBatch, results: list[FetchResult]
    ) -> pa.RecordBatch:
        positions, contents, errors = zip(*results)
        return (
            batch.drop_columns(["address"])
            .take(list(positions))
            .append_column("content", pa.array(contents, pa.binary()))
            .append_column("error", pa.array(errors, pa.string()))
        )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for num_fetched, result in enumerate(
                fetch_fn(batch["address"].to_pylist()), 1
            ):
                buffer.append(result)
                buffered_bytes += len(result.content or b"")
                if buffered_bytes >= BATCH_BYTES or num_fetched == len(batch):
                    yield build_result_batch(batch, buffer)
                    buffer, buffered_bytes = [], 0

    schema = (
        StructType(list(urls_df.schema)).add("content", "binary").add("error", "string")
    )
    return (
        _repartition_by_day(urls_df)
        .withColumn("address", address)
        .mapInArrow(fetch_batches, schema)
    )
