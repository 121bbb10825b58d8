"""Readers for the landed input tables.

Each input arrives as a Parquet table under one data folder:

* ``weblog(log_file, byte_offset, value)`` - access-log lines. Rows equal in
  ``(log_file, byte_offset)`` are copies of one line (a file landed twice).
* ``order_history(log_file, byte_offset, value)`` - order lines kept from earlier weeks.
* ``outlet_log(log_file, byte_offset, value)`` - access-log lines of a second shop.
* ``log_archives(archive_id, archive_name, landed_at, content)`` - ``.tar.gz`` bytes.
* ``retail_lines(src_file, line_no, value)`` - retail CSV lines.
* ``saved_totals(src_file, line_no, value)`` - ``key<TAB>total`` lines of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

LINE_KEY = ["log_file", "byte_offset"]
FILE_LINE_KEY = ["src_file", "line_no"]

WEBLOG_SCHEMA = "log_file string, byte_offset bigint, value string"
RETAIL_SCHEMA = "src_file string, line_no bigint, value string"
TOTALS_SCHEMA = "src_file string, line_no bigint, value string"
ARCHIVE_SCHEMA = "archive_id bigint, archive_name string, landed_at timestamp, content binary"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weblog")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_history")


def outlet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlet_log")


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def saved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_totals")


def log_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_archives")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def unique_lines(df: DataFrame, *cols: Column | str, key: list[str] = LINE_KEY) -> DataFrame:
    """Project the wanted columns, then keep one row per line key.

    Copies of a line are identical rows, so dropping rows equal in every projected
    column keeps exactly one row per key. That is a hash aggregate on the row (no
    sort, unlike keeping the first row per key), after one shuffle by the key, which
    also leaves the rows partitioned for later per-line aggregations. Callers filter
    before calling so the shuffle only moves the rows and columns the job needs.
    """
    projected = df.select(*key, *cols) if cols else df
    return projected.repartition(*key).dropDuplicates()


def keep(condition: Column | str):
    """``df.transform(keep(cond))``: :func:`where_computed` for use in method chains."""
    from pyspark.sql import functions as F

    cond = F.expr(condition) if isinstance(condition, str) else condition
    return lambda df: where_computed(df, cond)


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns the previous projection computed by parsing the line.

    Catalyst moves a filter below a deterministic projection and substitutes the
    projected expressions into it, so each reference to a parsed column would parse
    the line again inside the filter. Carrying the partition id (not deterministic)
    through the projection and into the condition keeps the filter above it, where the
    parsed values already exist.
    """
    from pyspark.sql import functions as F

    guarded = df.withColumn("_partition", F.spark_partition_id())
    return guarded.where((F.col("_partition") >= 0) & condition).drop("_partition")
