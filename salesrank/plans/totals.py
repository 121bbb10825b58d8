"""Jobs over saved ``key<TAB>total`` files left by earlier daily runs.

A line is well formed when it is a key, one tab, and a whole number within 64 bits.
The strict reader fails the whole job on any other line; the ranking and merging
jobs skip such lines and list them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions.text import strict_long
from salesrank.operators import ranking
from salesrank.session import cut_lineage, fresh_dir, read_or_empty
from salesrank.sinks.files import materialize, write_ranked_report
from salesrank.sources.tables import FILE_LINE_KEY, keep, saved_totals

_KEY_TOTAL = r"^([^\t]*)\t([^\t]*)\z"


def parse_key_totals(lines: DataFrame) -> DataFrame:
    """Add ``key``, ``total`` and ``well_formed`` to ``(src_file, line_no, value)`` lines."""
    v = F.col("value")
    shaped = v.rlike(_KEY_TOTAL)
    total = strict_long(F.regexp_extract(v, _KEY_TOTAL, 2))
    return lines.select(
        *FILE_LINE_KEY,
        "value",
        F.when(shaped, F.regexp_extract(v, _KEY_TOTAL, 1)).alias("key"),
        F.when(shaped, total).alias("total"),
        (shaped & total.isNotNull()).alias("well_formed"),
    )


def load_runs(lines: DataFrame, report: str) -> DataFrame:
    """``(key, total)`` of every line of the runs that hold no malformed line.

    A run is the folder of an earlier job's files. All lines are checked before any row
    is returned, so a failed run gives none however little of the result is read. Each
    failed run is written to ``report`` with the file and number of its first malformed
    line. If no run is left, the job fails and names that file.
    """
    parsed = parse_key_totals(lines).withColumn("run", F.regexp_extract("src_file", "^(.*)/", 1))
    first_bad = F.min(F.when(~F.col("well_formed"), F.struct("src_file", "line_no")))
    runs = materialize(parsed.groupBy("run").agg(first_bad.alias("malformed")), report)
    failed = runs.where(F.col("malformed").isNotNull())
    if runs.where(F.col("malformed").isNull()).isEmpty() and (bad := failed.orderBy("run").first()):
        raise ValueError(f"malformed key<TAB>total line in {bad.malformed.src_file} at line {bad.malformed.line_no}")
    return parsed.join(failed.select("run"), "run", "left_anti").select("key", "total")


def scan_key_totals(spark: SparkSession, data_dir: str, run: str | None = None, out: str | None = None) -> DataFrame:
    """Strictly read saved totals run by run, or only those of one ``run``.

    Failed runs are listed in ``out`` with their malformed line; the others still load.
    """
    lines = saved_totals(spark, data_dir)
    if run is not None:
        lines = lines.where(F.regexp_extract("src_file", "^(.*)/", 1) == run)
    return load_runs(lines, out or fresh_dir(spark, "total_runs"))


def rank_saved_totals(spark: SparkSession, data_dir: str, k: int = 20, out: str | None = None) -> DataFrame:
    """Sum totals per key over all files, report the top ``k`` as ``rank,key`` lines.

    Malformed lines are written to ``out/malformed`` with their file and line number.
    """
    out = out or fresh_dir(spark, "rank_saved_totals")
    parsed = parse_key_totals(saved_totals(spark, data_dir))
    parsed.transform(keep(~F.col("well_formed"))).select(*FILE_LINE_KEY, "value").write.parquet(f"{out}/malformed")
    sums = parsed.transform(keep("well_formed")).groupBy("key").agg(F.sum("total").alias("total"))
    ranked = materialize(ranking.top_k_labelled(sums, "total", "key", k), f"{out}/result")
    write_ranked_report(ranked, f"{out}/report", "rank", ["rank", "key"])
    return ranked


def _with_day(parsed: DataFrame) -> DataFrame:
    day = F.regexp_extract("src_file", r"day=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return parsed.withColumn("day", F.try_to_date(F.when(day != "", day), "yyyy-MM-dd"))


def merge_daily_totals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert each day's totals into one cumulative table keyed by product.

    ``table/days`` records the merged days, one partition of per-key sums for each; a day
    that is merged again replaces its own partition, also when it has no well-formed line
    left. ``table/totals`` is the cumulative table, a new version per merge that is built
    from the one before it and the days that changed. Malformed lines are listed in
    ``table/malformed``.
    """
    table = table or fresh_dir(spark, "merged_totals")
    parsed = _with_day(parse_key_totals(saved_totals(spark, data_dir)))
    usable = F.col("well_formed") & F.col("day").isNotNull()
    parsed.transform(keep(~usable)).select(*FILE_LINE_KEY, "value").write.mode("overwrite").parquet(f"{table}/malformed")
    # A day without a well-formed line still comes as one row, with a null key and total.
    daily = parsed.transform(keep(F.col("day").isNotNull())).groupBy(
        "day", F.when(F.col("well_formed"), F.col("key")).alias("key")
    ).agg(F.sum(F.when(F.col("well_formed"), F.col("total"))).alias("total"))
    return merge_days(spark, daily, table)


_TOTALS = "key string, total bigint, days bigint, last_day date, version bigint"


def merge_days(spark: SparkSession, daily: DataFrame, table: str) -> DataFrame:
    """Merge ``(day, key, total)`` rows into the table and return its new state.

    Keys that occur in no changed day keep their row. The others are summed again over
    the recorded days, which gives the right latest day also where a replay removes one.
    """
    days = f"{table}/days"
    before = read_or_empty(spark, days, "key string, total bigint, day date")
    totals = read_or_empty(spark, f"{table}/totals", _TOTALS)
    version = totals.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    replaced = before.join(daily.select("day").distinct(), "day", "left_semi").select("key")
    changed = cut_lineage(replaced.union(daily.select("key")).where(F.col("key").isNotNull()).distinct())
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(days)
    merged = read_or_empty(spark, days, "key string, total bigint, day date").join(changed, "key", "left_semi")
    summed = merged.groupBy("key").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("days"), F.max("day").alias("last_day")
    )
    kept = totals.where(F.col("version") == version).drop("version").join(changed, "key", "left_anti")
    kept.unionByName(summed).write.parquet(f"{table}/totals/version={version + 1}")
    return spark.read.parquet(f"{table}/totals/version={version + 1}")


# Reference SQL (DuckDB dialect, tables as views named after them).
_WELL_FORMED = r"""
parsed AS (SELECT src_file, line_no, value,
                  regexp_full_match(value, '[^\t]*\t[+-]?[0-9]+') AND TRY_CAST(regexp_extract(value, '\t(.*)$', 1) AS BIGINT) IS NOT NULL AS ok,
                  regexp_extract(value, '^([^\t]*)\t', 1) AS key, TRY_CAST(regexp_extract(value, '\t(.*)$', 1) AS BIGINT) AS total
           FROM saved_totals)
"""

RANK_SAVED_TOTALS_SQL = f"""
WITH {_WELL_FORMED},
sums AS (SELECT key, CAST(SUM(total) AS BIGINT) AS total FROM parsed WHERE ok GROUP BY key)
SELECT printf('%02d', rn) AS rank, key, total FROM (
  SELECT key, total, row_number() OVER (ORDER BY total DESC, key) AS rn FROM sums
) WHERE rn <= 20
"""

MERGE_DAILY_TOTALS_SQL = f"""
WITH {_WELL_FORMED},
dated AS (SELECT *, TRY_CAST(regexp_extract(src_file, 'day=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS day FROM parsed)
SELECT key, CAST(SUM(total) AS BIGINT) AS total, count(DISTINCT day) AS days, max(day) AS last_day
FROM dated WHERE ok AND day IS NOT NULL GROUP BY key
"""
