"""Extract gzipped tar archives on executors, the only log reading step Spark cannot do natively.

Only an archive's first member contains log lines. The entire archive is validated before any
line is emitted, because a truncated file would otherwise look complete.
"""

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StructType

from fadeout.session import register_module_by_value

register_module_by_value(__name__)

OK = "ok"
MISSING = "missing"
DAMAGED = "damaged"
NO_FILE = "no_file"

# A complete tar archive ends with two zero-filled blocks.
END_BLOCK = bytes(tarfile.BLOCKSIZE)

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
SMALL_ARCHIVE_BYTES = 64 << 10

# Besides TarError, tarfile propagates other exceptions caused by corrupt or truncated headers.
_CORRUPT_ARCHIVE_ERRORS = (
    *(tarfile.TarError, OSError, EOFError, zlib.error),
    *(ValueError, OverflowError, LookupError, RecursionError),
)


class LogFile(NamedTuple):
    """An archive's status and, if it is 'ok', the size and byte stream of its first member."""

    status: str
    size: int | None = None
    member: IO[bytes] | None = None


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace ``content`` with the archive's ``status`` and uncompressed ``member_bytes``."""
    schema = (
        _get_schema_without_content(archives)
        .add("status", "string")
        .add("member_bytes", "long")
    )
    return archives.mapInArrow(_inspect_batches, schema)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Replace ``content`` with ``status`` and blocks of undecoded ``lines``.

    Each block is about 1 MiB regardless of the member size, and ``first_line`` is its 1-based
    starting line number. An unreadable archive yields one row with null lines; an empty member
    yields no rows.
    """
    schema = (
        _get_schema_without_content(archives)
        .add("status", "string")
        .add("first_line", "long")
        .add("lines", ArrayType(BinaryType()))
    )
    return archives.mapInArrow(_unpack_batches, schema)


def open_log(content: bytes | None) -> LogFile:
    """Validate an archive and, if it is intact, open its first member."""
    if content is None:
        return LogFile(MISSING)
    try:
        # Stream large archives twice (validate, then read) rather than decompress them into memory.
        if len(content) <= SMALL_ARCHIVE_BYTES:
            stream = io.BytesIO(gzip.decompress(content))
        else:
            stream = gzip.GzipFile(fileobj=io.BytesIO(content))
        archive = tarfile.TarFile(fileobj=stream)
        members = archive.getmembers()
        # tarfile stops silently at a truncated or corrupt header, and never reaches the gzip checksum.
        stream.seek(archive.offset + len(END_BLOCK))
        if stream.read(len(END_BLOCK)) != END_BLOCK:
            return LogFile(DAMAGED)
        stream.seek(0, io.SEEK_END)
    except _CORRUPT_ARCHIVE_ERRORS:
        return LogFile(DAMAGED)
    if not members or not members[0].isreg():
        return LogFile(NO_FILE)
    return LogFile(OK, members[0].size, archive.extractfile(members[0]))


def _iter_text_blocks(member: IO[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield ``(first_line, block)`` for each block of complete lines, without its trailing newline."""
    first_line = 1
    while block := member.read(BLOCK_BYTES) + member.readline():
        yield first_line, block.removesuffix(b"\n")
        first_line += block.count(b"\n")


def _get_schema_without_content(archives: DataFrame) -> StructType:
    return StructType([field for field in archives.schema if field.name != "content"])


def _inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [open_log(content.as_py())[:2] for content in batch["content"]]
        yield (
            batch.drop_columns(["content"])
            .append_column(
                "status", pa.array([status for status, _ in results], pa.string())
            )
            .append_column(
                "member_bytes", pa.array([size for _, size in results], pa.int64())
            )
        )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_index, content in enumerate(batch["content"]):
            status, _, member = open_log(content.as_py())
            for first_line, block in (
                _iter_text_blocks(member) if status == OK else [(None, None)]
            ):
                buffer.append((row_index, status, first_line, block))
                buffered_bytes += len(block or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield _build_block_batch(batch, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _build_block_batch(batch, buffer)


def _build_block_batch(archives: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    row_indices, statuses, first_lines, texts = zip(*blocks)
    return (
        archives.drop_columns(["content"])
        .take(list(row_indices))
        .append_column("status", pa.array(statuses, pa.string()))
        .append_column("first_line", pa.array(first_lines, pa.int64()))
        .append_column("lines", pc.split_pattern(pa.array(texts, pa.binary()), b"\n"))
    )
