"""Pieces of the reference SQL (DuckDB dialect) that restate the jobs' parsing rules.

The reference SQL computes each job's result from the raw tables with regular
expressions and list indexing instead of the jobs' column expressions, so tests that
compare the two catch a parsing mistake on either side.
"""

from __future__ import annotations

LOG_TIME_RE = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
INSTANT_FORMAT = "%d/%b/%Y:%H:%M:%S %z"
LOCAL_FORMAT = "%d/%b/%Y:%H:%M:%S"

DISTINCT_LINES = "SELECT log_file, byte_offset, any_value(value) AS value FROM weblog GROUP BY log_file, byte_offset"


def param(name: str, value: str = "value") -> str:
    """SQL for the first ``;name=`` parameter up to ``;``, NULL when absent."""
    return (
        f"(CASE WHEN regexp_matches({value}, ';{name}=[^;]*;') "
        f"THEN regexp_extract({value}, ';{name}=([^;]*);', 1) END)"
    )


def instant(value: str = "value") -> str:
    """SQL for the bracketed time with its offset (TIMESTAMPTZ), NULL when absent."""
    return f"try_strptime(regexp_extract({value}, '{LOG_TIME_RE}', 1), '{INSTANT_FORMAT}')"


def local_time(value: str = "value") -> str:
    """SQL for the wall-clock time written in the bracket (offset ignored), NULL when absent."""
    text = f"regexp_extract({value}, '{LOG_TIME_RE}', 1)"
    return f"(CASE WHEN {instant(value)} IS NOT NULL THEN try_strptime(substr({text}, 1, 20), '{LOCAL_FORMAT}') END)"


def whole_int(text: str, sql_type: str = "INTEGER") -> str:
    """SQL for a strict whole-number parse, NULL unless sign and digits that fit."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END)"


# All items of distinct order lines: ``items`` (valid or not) and ``valid`` triples.
ORDER_ITEMS = f"""
lines AS ({DISTINCT_LINES}),
o AS (SELECT log_file, byte_offset, value, {param('plist')} AS plist FROM lines WHERE contains(value, ';act=order;')),
toks AS (SELECT log_file, byte_offset, value, string_split(rtrim(plist, ','), ',') AS t FROM o WHERE rtrim(plist, ',') <> ''),
idx AS (SELECT log_file, byte_offset, value, t, unnest(range(0, (len(t) + 1) // 3)) AS i FROM toks),
items AS (SELECT log_file, byte_offset, value, CAST(i + 1 AS INTEGER) AS item_pos, t[3 * i + 1] AS pid,
                 {whole_int('t[3 * i + 2]')} AS qty, {whole_int('t[3 * i + 3]')} AS price FROM idx),
valid AS (SELECT *, CAST(qty AS BIGINT) * price AS revenue FROM items WHERE qty IS NOT NULL AND price IS NOT NULL)
"""

_TRIM = "".join(chr(i) for i in range(1, 33)).replace("'", "''")


def trimmed(text: str) -> str:
    return f"trim({text}, '{_TRIM}')"


# Retail lines with the first failed check (``reason``) and typed columns of valid ones.
RETAIL_CHECKED = f"""
f AS (SELECT src_file, line_no, value, string_split(value, ',') AS p FROM retail_lines),
c AS (SELECT src_file, line_no, value, p, len(p) AS n, {trimmed('p[1]')} AS d, {trimmed('p[6]')} AS titem,
             {trimmed('p[7]')} AS tnum, {trimmed('p[8]')} AS tcost, {trimmed('p[9]')} AS tprice FROM f),
checked AS (SELECT *, CASE
  WHEN n <> 9 THEN 'field_count'
  WHEN NOT (regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            AND try_strptime(d, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_date'
  WHEN NOT regexp_full_match(titem, '[0-9]+') THEN 'bad_item'
  WHEN {whole_int('tnum')} IS NULL THEN 'bad_num'
  WHEN {whole_int('tcost', 'BIGINT')} IS NULL OR {whole_int('tprice', 'BIGINT')} IS NULL THEN 'bad_amount'
  END AS reason FROM c),
rows AS (SELECT src_file, line_no, CAST(substr(d, 1, 10) AS DATE) AS day, NULLIF(p[2], '') AS id,
                NULLIF(p[3], '') AS age, NULLIF(p[4], '') AS area, NULLIF(p[5], '') AS item_class, titem AS item,
                CAST(tnum AS INTEGER) AS num, CAST(tcost AS BIGINT) AS cost, CAST(tprice AS BIGINT) AS price
         FROM checked WHERE reason IS NULL)
"""
