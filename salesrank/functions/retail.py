"""Column expressions over retail transaction CSV lines.

A line holds nine comma-separated fields with no quoting::

    date_time, id, age, area, item_class, item, num, cost, price

``cost`` and ``price`` are line totals in whole currency units. Files may start with a
header, carry a byte-order mark, end lines with CR, pad fields with spaces, and hold
short or over-long rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesrank.functions.text import empty_as_null, java_trim, strict_int, strict_long

FIELDS = ["date_time", "id", "age", "area", "item_class", "item", "num", "cost", "price"]

DATE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DIGITS_REGEX = r"^[0-9]+\z"


def fields(value: Column | str) -> Column:
    """Split a line at every comma, no quoting, keeping empty fields."""
    value = F.col(value) if isinstance(value, str) else value
    return F.split(value, ",")


def field(parts: Column, index: int) -> Column:
    """Field at a 0-based index, null when the line is shorter."""
    return F.get(parts, index)


def raw_field(parts: Column, index: int) -> Column:
    """Field as written, null when missing or empty."""
    return empty_as_null(field(parts, index))


def valid_date_time(text: Column) -> Column:
    t = java_trim(text)
    return t.rlike(DATE_TIME_REGEX) & F.try_to_timestamp(t, F.lit(DATE_TIME_FORMAT)).isNotNull()


def first_failed_check(parts: Column) -> Column:
    """Name of the first validation check a split line fails, or null when valid.

    Checks in order: nine fields, a real ``yyyy-MM-dd HH:mm:ss`` time, an item of
    ASCII digits, a 32-bit whole number of units, and 64-bit whole-number cost and price.
    """
    date_time = field(parts, 0)
    item = java_trim(field(parts, 5))
    num = java_trim(field(parts, 6))
    cost = java_trim(field(parts, 7))
    price = java_trim(field(parts, 8))
    return (
        F.when(F.size(parts) != 9, F.lit("field_count"))
        .when(~F.coalesce(valid_date_time(date_time), F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(item.rlike(DIGITS_REGEX), F.lit(False)), F.lit("bad_item"))
        .when(strict_int(num).isNull(), F.lit("bad_num"))
        .when(strict_long(cost).isNull() | strict_long(price).isNull(), F.lit("bad_amount"))
    )


def typed_columns(parts: Column) -> list[Column]:
    """Typed columns of a valid line: day, id, age, area, item_class, item, num, cost, price."""
    return [
        F.to_date(java_trim(field(parts, 0)).substr(1, 10)).alias("day"),
        raw_field(parts, 1).alias("id"),
        raw_field(parts, 2).alias("age"),
        raw_field(parts, 3).alias("area"),
        raw_field(parts, 4).alias("item_class"),
        java_trim(field(parts, 5)).alias("item"),
        strict_int(java_trim(field(parts, 6))).alias("num"),
        strict_long(java_trim(field(parts, 7))).alias("cost"),
        strict_long(java_trim(field(parts, 8))).alias("price"),
    ]
