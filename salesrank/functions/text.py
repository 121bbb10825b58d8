"""Scalar text helpers shared by the log and retail parsers.

All helpers return Spark ``Column`` expressions built from built-in functions, so
they run inside whole-stage generated code and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign then ASCII digits, nothing else (no spaces, no dot).
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# Characters removed by a Java-style trim: every code point up to U+0020.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Parse a whole number that fits in 32 bits; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """Parse a whole number that fits in 64 bits; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def java_trim(c: Column | str) -> Column:
    """Remove code points up to U+0020 at both ends, like ``String.trim``."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def simple_lower(c: Column | str) -> Column:
    """Lower case, one character for each: no special forms as for a dotted I or a final sigma."""
    return F.lower(F.translate(_col(c), "\u0130\u03a3", "i\u03c3"))


def empty_as_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def split_dropping_trailing(c: Column | str, sep: str) -> Column:
    """Split at every ``sep``, dropping trailing empty tokens.

    Leading and inner empty tokens stay. A text that is empty or made only of
    separators gives an empty array.
    """
    stripped = F.rtrim(_col(c), F.lit(sep))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, _regex_literal(sep))
    )


def split_words(c: Column | str) -> Column:
    """Split a line at single spaces with Java ``String.split(" ")`` rules.

    Trailing empty tokens are dropped, leading and inner ones kept; an empty line
    gives one empty token and a line of spaces gives none.
    """
    c = _col(c)
    stripped = F.rtrim(c, F.lit(" "))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def split_lines(c: Column | str) -> Column:
    """Split text into lines at LF, CR or CRLF; a final line end adds no empty line."""
    c = _col(c)
    parts = F.split(c, "\r\n|\r|\n")
    ends_with_break = c.rlike("[\r\n]\\z")
    return F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


def two_digit_rank(c: Column | str) -> Column:
    """Rank as text with at least two digits: 1 -> '01', 120 -> '120'."""
    return F.format_string("%02d", _col(c))


def percent_decode(c: Column | str) -> Column:
    """Decode each ``%XX`` into its byte and read the bytes as UTF-8.

    Other characters, ``+`` and a ``%`` not followed by two hex digits included,
    stay as they are; invalid UTF-8 becomes U+FFFD.
    """
    c = _col(c)
    guarded = F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25")
    guarded = F.regexp_replace(guarded, r"\+", "%2B")
    return F.try_url_decode(guarded)
