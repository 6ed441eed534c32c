"""Helpers for cleaning and casting text fields. They take and return SQL expressions."""

# Code points with the Unicode White_Space property, which excludes the byte order mark.
_WHITESPACE_CODE_POINTS = (
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` removes only spaces."""
    return f"btrim({text}, '{WHITESPACE}')"


def to_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding whitespace.

    Invalid input and overflow produce null. A plain cast would accept control characters.
    """
    pattern = r"\A\p{IsWhite_Space}*+([+-]?[0-9]++)\p{IsWhite_Space}*+\z"
    return f"try_cast(nullif(regexp_extract({text}, r'{pattern}', 1), '') AS bigint)"


def double(value: float) -> str:
    """Return a SQL literal that parses as exactly this double, rather than as a decimal."""
    return f"({float(value)!r}D)"
