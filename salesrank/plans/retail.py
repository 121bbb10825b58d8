"""Retail transaction jobs over comma-separated lines.

Two families of jobs read the same lines:

* counting jobs take field 6 (the item) as written, header and repeated lines
  included, like the SQL and dataflow scripts they replace;
* validated jobs keep lines with nine fields, a real ``yyyy-MM-dd HH:mm:ss`` time, an
  item of digits and whole-number units, cost and price, and work on typed columns.

Every job is a scan, a projection and one aggregation with partial aggregation
before its shuffle; top-k results are cut per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions import retail as R
from salesrank.functions.text import java_trim, strict_int
from salesrank.operators import ranking
from salesrank.plans.sql_fragments import RETAIL_CHECKED, trimmed, whole_int
from salesrank.session import fresh_dir
from salesrank.sinks.files import export_single_tsv, materialize, write_key_totals, write_tsv_with_schema
from salesrank.sources.tables import FILE_LINE_KEY, keep, retail_lines

# ---------------------------------------------------------------- parsing


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``_f``: the comma-split fields of each line."""
    return lines.withColumn("_f", R.fields("value"))


def item_as_written(lines: DataFrame) -> DataFrame:
    """``item`` = field 6 untrimmed; null for short lines or an empty field."""
    return lines.select(R.raw_field(R.fields("value"), 5).alias("item"), R.raw_field(R.fields("value"), 0).alias("date_time"))


def with_check(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed validation check, null for valid lines."""
    return split_lines(lines).withColumn("reason", R.first_failed_check(F.col("_f")))


def typed(lines: DataFrame) -> DataFrame:
    """Typed columns of valid lines, keyed by ``(src_file, line_no)``."""
    checked = with_check(lines).transform(keep(F.col("reason").isNull()))
    return checked.select(*FILE_LINE_KEY, *R.typed_columns(F.col("_f")))


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(retail_lines(spark, data_dir))


# ---------------------------------------------------------------- counting jobs


def count_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per untrimmed item, null item as one group."""
    return item_as_written(retail_lines(spark, data_dir)).groupBy("item").agg(F.count(F.lit(1)).alias("count"))


def top_items_by_count(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` items with most lines, ties by item ascending with null last."""
    return ranking.top_k(count_by_item(spark, data_dir), "count", ["item"], k).select("count", "item")


def top_items_row_number(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` items numbered 1..k (ties get different numbers), count projected away."""
    top = ranking.top_k(count_by_item(spark, data_dir), "count", ["item"], k)
    return ranking.number_rows(top, "count", ["item"]).select("rank", "item")


def top_items_ranked(spark: SparkSession, data_dir: str, k: int = 20, out: str | None = None) -> DataFrame:
    """Count lines with a first field per item, keep ``k``, rank with shared ranks.

    Stores the rows tab-separated with a schema side file so they reload typed.
    """
    out = out or fresh_dir(spark, "top_items_ranked")
    rows = item_as_written(retail_lines(spark, data_dir))
    counts = rows.groupBy("item").agg(F.count("date_time").alias("count"))
    top = ranking.top_k(counts, "count", ["item"], k)
    ranked = ranking.rank_with_gaps(top, "count").select("rank", "item")
    result = materialize(ranked, f"{out}/result")
    write_tsv_with_schema(result, f"{out}/stored")
    return result


def export_top_items_tsv(spark: SparkSession, data_dir: str, k: int = 20, out: str | None = None) -> DataFrame:
    """Top ``k`` item counts exported as one headerless ``count<TAB>item`` file."""
    out = out or fresh_dir(spark, "top_items_tsv")
    result = materialize(top_items_by_count(spark, data_dir, k), f"{out}/result")
    export_single_tsv(result, f"{out}/export", ["count", "item"], [F.col("count").desc(), F.col("item").asc_nulls_last()])
    return result


def project_item_field(spark: SparkSession, data_dir: str, index: int = 5) -> DataFrame:
    """The field at ``index`` (0-based) of each line, unchanged; null for short lines."""
    lines = retail_lines(spark, data_dir)
    return lines.select(*FILE_LINE_KEY, R.field(R.fields("value"), index).alias("item"))


def quantity_by_item(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Units per item over lines whose trimmed item and units are 32-bit whole numbers.

    Written as ``item<TAB>quantity`` files, keys ascending within each file.
    """
    out = out or fresh_dir(spark, "quantity_by_item")
    parts = R.fields("value")
    lines = retail_lines(spark, data_dir).select(
        java_trim(R.field(parts, 5)).alias("item"), strict_int(java_trim(R.field(parts, 6))).alias("num")
    )
    valid = lines.transform(keep(strict_int("item").isNotNull() & F.col("num").isNotNull()))
    totals = materialize(valid.groupBy("item").agg(F.sum(F.col("num").cast("bigint")).alias("quantity")), f"{out}/result")
    write_key_totals(totals, "item", "quantity", f"{out}/totals")
    return totals


# ---------------------------------------------------------------- validated jobs


def audit_retail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing validation with the first check they fail."""
    return with_check(retail_lines(spark, data_dir)).transform(keep(F.col("reason").isNotNull())).select(*FILE_LINE_KEY, "reason")


def retail_to_typed_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write valid lines as a typed Parquet table and invalid ones to a quarantine table."""
    out = out or fresh_dir(spark, "retail_typed")
    checked = materialize(with_check(retail_lines(spark, data_dir)), f"{out}/_checked")
    checked.transform(keep(F.col("reason").isNotNull())).select(*FILE_LINE_KEY, "value", "reason").write.parquet(f"{out}/quarantine")
    good = checked.transform(keep(F.col("reason").isNull())).select(*FILE_LINE_KEY, *R.typed_columns(F.col("_f")))
    return materialize(good, f"{out}/typed")


def daily_units_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and lines per day and item."""
    return valid_rows(spark, data_dir).groupBy("day", "item").agg(
        F.sum(F.col("num").cast("bigint")).alias("units"), F.count(F.lit(1)).alias("lines")
    )


def item_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost, margin and margin rate per item."""
    agg = valid_rows(spark, data_dir).groupBy("item").agg(F.sum("price").alias("sales"), F.sum("cost").alias("cost"))
    return agg.select(
        "item", "sales", "cost", (F.col("sales") - F.col("cost")).alias("margin"),
        F.when(F.col("sales") != 0, (F.col("sales") - F.col("cost")) / F.col("sales")).alias("margin_rate"),
    )


def top_items_by_area(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` items with most units in each area (null area is its own area)."""
    units = valid_rows(spark, data_dir).groupBy("area", "item").agg(F.sum(F.col("num").cast("bigint")).alias("units"))
    top = ranking.top_k_per_group(units, ["area"], "units", ["item"], k)
    return top.select("area", F.col("rank").cast("int"), "item", "units")


def age_area_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and sales for every (age, area) combination, subtotals and total."""
    cube = valid_rows(spark, data_dir).cube("age", "area").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("num").cast("bigint")).alias("units"),
        F.sum("price").alias("sales"),
        F.grouping("age").alias("_ga"),
        F.grouping("area").alias("_gr"),
    )
    return cube.select(
        (F.col("_ga") == 0).alias("by_age"), (F.col("_gr") == 0).alias("by_area"), "age", "area", "lines", "units", "sales"
    )


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per customer and day: distinct items, lines, units and spend."""
    rows = valid_rows(spark, data_dir).where(F.col("id").isNotNull())
    return rows.groupBy("id", "day").agg(
        F.count_distinct("item").alias("items"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("num").cast("bigint")).alias("units"),
        F.sum("price").alias("spend"),
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency (days before the latest day in the data), frequency and spend per customer."""
    rows = valid_rows(spark, data_dir)
    latest = rows.agg(F.max("day")).scalar()
    per_id = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("day").alias("_last"), F.count_distinct("day").alias("frequency"), F.sum("price").alias("monetary")
    )
    return per_id.select("id", F.date_diff(latest, F.col("_last")).cast("int").alias("recency_days"), "frequency", "monetary")


def returns_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines, units and value per item (lines with negative units)."""
    rows = valid_rows(spark, data_dir).transform(keep(F.col("num") < 0))
    return rows.groupBy("item").agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-F.sum(F.col("num").cast("bigint"))).alias("returned_units"),
        (-F.sum("price")).alias("returned_value"),
    )


def item_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, sales and distinct customers per item class."""
    return valid_rows(spark, data_dir).groupBy("item_class").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("num").cast("bigint")).alias("units"),
        F.sum("price").alias("sales"),
        F.count_distinct("id").alias("customers"),
    )



# Reference SQL (DuckDB dialect, tables as views named after them).
COUNT_BY_ITEM_SQL = """
SELECT NULLIF(string_split(value, ',')[6], '') AS item, count(*) AS count FROM retail_lines GROUP BY 1
"""

TOP_ITEMS_BY_COUNT_SQL = f"""
SELECT count, item FROM ({COUNT_BY_ITEM_SQL}) ORDER BY count DESC, item ASC NULLS LAST LIMIT 20
"""

EXPORT_TOP_ITEMS_TSV_SQL = TOP_ITEMS_BY_COUNT_SQL

TOP_ITEMS_ROW_NUMBER_SQL = f"""
SELECT rank, item FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, item ASC NULLS LAST) AS BIGINT) AS rank, item
  FROM ({COUNT_BY_ITEM_SQL})
) WHERE rank <= 20
"""

TOP_ITEMS_RANKED_SQL = """
WITH f AS (SELECT NULLIF(string_split(value, ',')[6], '') AS item, NULLIF(string_split(value, ',')[1], '') AS d FROM retail_lines),
c AS (SELECT item, count(d) AS n FROM f GROUP BY item),
top AS (SELECT item, n FROM c ORDER BY n DESC, item ASC NULLS LAST LIMIT 20)
SELECT CAST(rank() OVER (ORDER BY n DESC) AS BIGINT) AS rank, item FROM top
"""

PROJECT_ITEM_FIELD_SQL = "SELECT src_file, line_no, string_split(value, ',')[6] AS item FROM retail_lines"

QUANTITY_BY_ITEM_SQL = f"""
WITH f AS (SELECT string_split(value, ',') AS p FROM retail_lines),
t AS (SELECT {trimmed('p[6]')} AS item, {trimmed('p[7]')} AS num FROM f WHERE len(p) >= 7)
SELECT item, CAST(SUM({whole_int('num')}) AS BIGINT) AS quantity FROM t
WHERE {whole_int('item')} IS NOT NULL AND {whole_int('num')} IS NOT NULL GROUP BY item
"""

AUDIT_RETAIL_ROWS_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT src_file, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

RETAIL_TO_TYPED_TABLE_SQL = f"WITH {RETAIL_CHECKED} SELECT * FROM rows"

DAILY_UNITS_BY_ITEM_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT day, item, CAST(SUM(num) AS BIGINT) AS units, count(*) AS lines FROM rows GROUP BY day, item
"""

ITEM_MARGIN_SQL = f"""
WITH {RETAIL_CHECKED},
a AS (SELECT item, CAST(SUM(price) AS BIGINT) AS sales, CAST(SUM(cost) AS BIGINT) AS cost FROM rows GROUP BY item)
SELECT item, sales, cost, sales - cost AS margin, CASE WHEN sales <> 0 THEN (sales - cost) / sales END AS margin_rate FROM a
"""

TOP_ITEMS_BY_AREA_SQL = f"""
WITH {RETAIL_CHECKED},
u AS (SELECT area, item, CAST(SUM(num) AS BIGINT) AS units FROM rows GROUP BY area, item),
r AS (SELECT area, CAST(row_number() OVER (PARTITION BY area ORDER BY units DESC, item) AS INTEGER) AS rank, item, units FROM u)
SELECT * FROM r WHERE rank <= 5
"""

AGE_AREA_CUBE_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT grouping(age) = 0 AS by_age, grouping(area) = 0 AS by_area, age, area, count(*) AS lines,
       CAST(SUM(num) AS BIGINT) AS units, CAST(SUM(price) AS BIGINT) AS sales
FROM rows GROUP BY CUBE (age, area)
"""

BASKET_SUMMARY_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT id, day, count(DISTINCT item) AS items, count(*) AS lines, CAST(SUM(num) AS BIGINT) AS units,
       CAST(SUM(price) AS BIGINT) AS spend
FROM rows WHERE id IS NOT NULL GROUP BY id, day
"""

CUSTOMER_RFM_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT id, CAST((SELECT max(day) FROM rows) - max(day) AS INTEGER) AS recency_days, count(DISTINCT day) AS frequency,
       CAST(SUM(price) AS BIGINT) AS monetary
FROM rows WHERE id IS NOT NULL GROUP BY id
"""

RETURNS_BY_ITEM_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT item, count(*) AS return_lines, CAST(-SUM(num) AS BIGINT) AS returned_units, CAST(-SUM(price) AS BIGINT) AS returned_value
FROM rows WHERE num < 0 GROUP BY item
"""

ITEM_CLASS_SALES_SQL = f"""
WITH {RETAIL_CHECKED}
SELECT item_class, count(*) AS lines, CAST(SUM(num) AS BIGINT) AS units, CAST(SUM(price) AS BIGINT) AS sales,
       count(DISTINCT id) AS customers
FROM rows GROUP BY item_class
"""
