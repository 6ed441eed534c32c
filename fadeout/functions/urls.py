"""Column expressions that extract the date and log kind from an archive URL."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fadeout.schema import LOG_KINDS, LogKind


def date_stamp(url_col: str = "url") -> Column:
    """Return the first eight characters of the file name, expected to be a yyyyMMdd date."""
    return F.substring(F.substring_index(url_col, "/", -1), 1, 8)


def file_date(url_col: str = "url") -> Column:
    """Parse the file name's date prefix, returning null if it is not a valid date."""
    prefix = date_stamp(url_col)
    iso_date = F.regexp_replace(prefix, "(....)(..)(..)", "$1-$2-$3")
    return F.when(prefix.rlike("(?!0000)[0-9]{8}"), iso_date.try_cast("date"))


def is_of_kind(kind: LogKind, url_col: str = "url") -> Column:
    """Check whether the log kind's marker occurs anywhere in the URL, including directories."""
    return F.col(url_col).contains(kind.url_marker)


def kind_names(kinds: Sequence[LogKind] = LOG_KINDS, url_col: str = "url") -> Column:
    """Return an array of the log kind names that match the URL: none, one or both."""
    return F.array_compact(
        F.array(*(F.when(is_of_kind(k, url_col), k.name) for k in kinds))
    )
