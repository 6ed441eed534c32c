"""Row-level expressions for play and download events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fadeout.schema import LogKind

SECONDS_PER_DAY = 86_400


def is_complete(kind: LogKind) -> Column:
    """Check that ``log_date`` and all integer fields are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("log_date", *kind.integers))
    )


def is_valid(kind: LogKind) -> Column:
    """Check that the event is complete and in range. Only valid events are counted downstream."""
    return is_complete(kind) & F.expr(kind.in_range)


def is_late() -> Column:
    """Check if the event was loaded after UTC day ``log_date + 1``, in any session time zone."""
    return F.expr(
        f"unix_seconds(loaded_at) >= (unix_date(log_date) + 2L) * {SECONDS_PER_DAY}"
    )


def completion_ratio() -> Column:
    """Return the fraction of the song covered by a valid play, capped at 1."""
    return F.expr("least(try_divide(play_time, song_length), 1D)")


def seconds_played() -> Column:
    """Cast play time to double, as faulty clients send values whose sum would overflow a bigint."""
    return F.expr("double(play_time)")


def split_seconds() -> tuple[Column, Column]:
    """Split play time into two doubles that sum to it: the low 32 bits and the high bits.

    Summing them separately avoids precision loss, so the total does not depend on row order.
    """
    return F.expr("double(play_time & 4294967295)"), F.expr(
        "double(play_time & ~4294967295)"
    )


def text_or_empty(col_name: str) -> Column:
    """Coalesce a grouping key, such as singer or device, so null and empty group together."""
    return F.expr(f"coalesce({col_name}, '') AS {col_name}")
