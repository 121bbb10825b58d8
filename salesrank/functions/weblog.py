"""Column expressions over access-log lines.

A line looks like::

    IP - - [dd/Mon/yyyy:HH:MM:SS +hhmm] "GET /action?;k=v;k=v;... HTTP/1.1" 302 160 "-" "agent"

Request parameters are ``;name=value;`` pairs in any order. A parameter's value is the
text after the line's first ``;name=`` up to the next ``;``; when the name is absent,
or no ``;`` follows it, the parameter is absent (null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrank.functions.text import split_dropping_trailing

ORDER_TOKEN = ";act=order;"
VIEW_TOKEN = ";act=view;"
CART_TOKEN = ";act=cart;"
SEARCH_TOKEN = ";act=search;"
EMPTY_PLIST_TOKEN = ";plist=;"
RECOMMENDED_TOKEN = ";eturec=1;"

# The bracketed request time, e.g. [03/Mar/2031:00:02:07 +0800].
LOG_TIME_REGEX = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def param(value: Column | str, name: str) -> Column:
    """Value of the first ``;name=`` parameter up to the next ``;``, or null.

    One regular-expression pass finds ``;name=...;``; the prefix and the closing
    ``;`` are then cut from that short match.
    """
    value = _col(value)
    key = f";{name}="
    found = F.regexp_substr(value, F.lit(f"{key}[^;]*;"))
    return found.substr(F.lit(len(key) + 1), F.length(found) - F.lit(len(key) + 1))


def is_order(value: Column | str) -> Column:
    return _col(value).contains(ORDER_TOKEN)


MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"
TIME_TEXT = "_t"


def log_time_text(value: Column | str) -> Column:
    """Text of the first bracketed ``dd/Mon/yyyy:HH:MM:SS +hhmm``, or null."""
    t = F.regexp_extract(_col(value), LOG_TIME_REGEX, 1)
    return F.when(t != "", t)


def with_time_text(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_t``, the bracketed time text, computed once per line.

    Times, days and hours are then derived from ``_t``; a separate projection keeps
    Spark from re-running the search for each derived column.
    """
    return df.withColumn(TIME_TEXT, log_time_text(value))


def _time_fields(text: Column) -> list[Column]:
    month = F.position(F.lower(text.substr(4, 3)), F.lit(MONTHS))
    month_no = F.when((month > 0) & (month % 3 == 1), ((month + 2) / 3).cast("int"))
    return [
        text.substr(8, 4).try_cast("int"),
        month_no,
        text.substr(1, 2).try_cast("int"),
        text.substr(13, 2).try_cast("int"),
        text.substr(16, 2).try_cast("int"),
        text.substr(19, 2).try_cast("int"),
    ]


def _offset_seconds(text: Column) -> Column:
    hours = text.substr(23, 2).try_cast("int")
    minutes = text.substr(25, 2).try_cast("int")
    sign = F.when(text.substr(22, 1) == "-", -1).otherwise(1)
    return F.when((hours <= 18) & (minutes <= 59), sign * (hours * 3600 + minutes * 60))


def instant_from_text(text: Column) -> Column:
    """The written time minus its offset, as an instant (TIMESTAMP); null if not a real time.

    Built from the digits with ``try_make_timestamp`` rather than a date-format parse
    per row.
    """
    wall = F.try_make_timestamp(*_time_fields(text), timezone=F.lit("UTC"))
    return F.timestamp_seconds(F.unix_seconds(wall) - _offset_seconds(text))


def local_time_from_text(text: Column) -> Column:
    """Wall-clock time written in a bracketed log time (offset ignored) as TIMESTAMP_NTZ."""
    valid = _offset_seconds(text).isNotNull()
    return F.when(valid, F.try_make_timestamp_ntz(*_time_fields(text)))


def local_day_from_text(text: Column) -> Column:
    return F.to_date(local_time_from_text(text))


def event_time(value: Column | str) -> Column:
    """The bracketed time with its offset, as an instant (TIMESTAMP); null if none or invalid."""
    return instant_from_text(log_time_text(value))


def local_time(value: Column | str) -> Column:
    return local_time_from_text(log_time_text(value))


def local_day(value: Column | str) -> Column:
    """Calendar date written in the line's bracketed time, in the log's local time."""
    return F.to_date(local_time(value))


def plist_tokens(plist: Column | str) -> Column:
    """Purchase list split at commas with trailing empty tokens dropped."""
    return split_dropping_trailing(plist, ",")


def item_count(tokens: Column | str) -> Column:
    """Number of items in a token list.

    Items start at tokens 1, 4, 7, ... and exist when at least the id and quantity
    tokens are present, so a lone trailing token is no item.
    """
    return F.floor((F.size(_col(tokens)) + 1) / 3).cast("int")


def item_indexes(tokens: Column | str) -> Column:
    """0-based item numbers of a token list, or null when it has none (for ``explode``)."""
    n = item_count(tokens)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1))
