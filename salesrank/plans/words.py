"""Word count over free text, saved as ``word<TAB>count`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions.text import split_lines, split_words
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize, write_key_totals
from salesrank.sources.tables import documents


def count_words(text: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each space-separated token.

    Lines end at LF, CR or CRLF; tokens follow ``String.split(" ")``: case, tabs and
    punctuation stay, trailing empty tokens drop, an empty line is one empty token.
    """
    lines = text.select(F.explode(split_lines(column)).alias("line"))
    words = lines.select(F.explode(split_words("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count words of every document and save ``word<TAB>count`` files, keys ascending per file."""
    out = out or fresh_dir(spark, "word_count")
    counts = materialize(count_words(documents(spark, data_dir).select("text")), f"{out}/result")
    write_key_totals(counts, "word", "count", f"{out}/totals")
    return counts


# Reference SQL (DuckDB dialect): lines by a regular-expression split, tokens by the
# rules of Java's String.split(" ").
WORD_COUNT_SQL = r"""
WITH docs AS (SELECT text, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM documents),
l AS (SELECT unnest(CASE WHEN regexp_matches(text, '[\r\n]$') THEN list_slice(parts, 1, len(parts) - 1) ELSE parts END) AS line
      FROM docs),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, count(*) AS count FROM w GROUP BY word
"""
