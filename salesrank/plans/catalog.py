"""Catalog tables over retail lines: declare, load, copy to Parquet, refresh and query.

Tables are created with an explicit location under the session's shared folder, so
their files live on storage every executor reaches, whatever the warehouse setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesrank.functions import retail as R
from salesrank.session import fresh_dir
from salesrank.sources.tables import retail_lines

# Comma-delimited text as other writers leave it: no quoting (the quote is
# a character that texts do not hold), nothing trimmed, LF line ends. Every file begins with a header line; without one, a reader would take a
# byte-order mark in the first value for the file's own.
TEXT_OPTIONS = {
    "header": "true", "sep": ",", "quote": "\u0001", "lineSep": "\n", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

TEXT_COLUMNS = ", ".join(f"{name} STRING" for name in R.FIELDS)


def nine_text_fields(lines: DataFrame) -> DataFrame:
    """The nine fields of each line as written: missing or empty fields null, extras dropped."""
    parts = R.fields("value")
    return lines.select(*[R.raw_field(parts, i).alias(name) for i, name in enumerate(R.FIELDS)])


def create_retail_table(spark: SparkSession, database: str, name: str, location: str) -> str:
    """Declare a table of nine text columns over comma-delimited files if absent; returns its qualified name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}"
    options = ", ".join(f"'{key}' = '{value}'" for key, value in TEXT_OPTIONS.items())
    options = options.replace("\n", "\\n").replace("\u0001", "\\u0001")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({TEXT_COLUMNS}) USING csv OPTIONS ({options}) LOCATION '{location}'")
    return qualified


def load_table_overwrite(lines: DataFrame, qualified: str) -> None:
    """Replace the table's contents with the given lines' fields."""
    nine_text_fields(lines).write.insertInto(qualified, overwrite=True)


def load_retail_table(spark: SparkSession, data_dir: str, database: str = "retail", name: str | None = None, location: str | None = None) -> DataFrame:
    """Declare the retail table (if absent) and overwrite it with every retail line."""
    location = location or fresh_dir(spark, "retail_table")
    name = name or "transactions_" + location.rsplit("-", 1)[-1]
    qualified = create_retail_table(spark, database, name, location)
    load_table_overwrite(retail_lines(spark, data_dir), qualified)
    return spark.table(qualified)


def insert_parquet_projection(spark: SparkSession, source: DataFrame, qualified: str, location: str, cols: tuple[str, ...] = ("id", "item")) -> None:
    """Create a Parquet table of ``cols`` if absent and append those columns of ``source``."""
    schema = ", ".join(f"{c} STRING" for c in cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({schema}) USING parquet LOCATION '{location}'")
    source.select(*cols).write.insertInto(qualified, overwrite=False)


def parquet_item_copy(spark: SparkSession, data_dir: str, database: str = "retail", name: str | None = None, location: str | None = None) -> DataFrame:
    """Append ``(id, item)`` of every retail line to a columnar table (created if absent)."""
    location = location or fresh_dir(spark, "item_copy")
    name = name or "item_copy_" + location.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}"
    insert_parquet_projection(spark, nine_text_fields(retail_lines(spark, data_dir)), qualified, location)
    return spark.table(qualified)


ITEM_COUNT_SQL = "SELECT item, COUNT(*) AS count FROM {table} GROUP BY item"


def query_catalog(spark: SparkSession, database: str, table: str, sql: str = ITEM_COUNT_SQL) -> DataFrame:
    """Refresh a table's file listing and run SQL on it, with ``{table}`` standing for its name.

    Files that another writer has added to the table's folder are then part of it. The
    session's own database stays as it is.
    """
    qualified = f"{database}.{table}"
    spark.catalog.refreshTable(qualified)
    return spark.sql(sql.format(table=qualified))


def query_retail_catalog(spark: SparkSession, data_dir: str, database: str = "retail", name: str | None = None) -> DataFrame:
    """Count rows per item in the retail table ``name``, loading it first if there is none."""
    if name is None or not spark.catalog.tableExists(f"{database}.{name}"):
        location = fresh_dir(spark, "retail_catalog")
        name = name or "catalog_" + location.rsplit("-", 1)[-1]
        load_retail_table(spark, data_dir, database, name, location)
    return query_catalog(spark, database, name)


# Reference SQL (DuckDB dialect, tables as views named after them).
LOAD_RETAIL_TABLE_SQL = "SELECT " + ", ".join(
    f"NULLIF(string_split(value, ',')[{i + 1}], '') AS {name}" for i, name in enumerate(R.FIELDS)
) + " FROM retail_lines"

PARQUET_ITEM_COPY_SQL = """
SELECT NULLIF(string_split(value, ',')[2], '') AS id, NULLIF(string_split(value, ',')[6], '') AS item FROM retail_lines
"""

QUERY_RETAIL_CATALOG_SQL = """
SELECT NULLIF(string_split(value, ',')[6], '') AS item, count(*) AS count FROM retail_lines GROUP BY 1
"""
