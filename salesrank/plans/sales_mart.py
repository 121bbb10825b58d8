"""One daily sales table of both channels: web orders and store transactions."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators import orders
from salesrank.plans.retail import valid_rows, with_check
from salesrank.plans.sql_fragments import ORDER_ITEMS, RETAIL_CHECKED, local_time
from salesrank.session import fresh_dir
from salesrank.sources.tables import FILE_LINE_KEY, LINE_KEY, keep, retail_lines, weblog


def web_sales(log: DataFrame) -> DataFrame:
    """Valid items of dated order lines: ``channel, day, product, units, amount``."""
    day = W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day")
    items = orders.valid_order_items(W.with_time_text(log), day).transform(keep(F.col("day").isNotNull()))
    return items.select(F.lit("web").alias("channel"), "day", F.col("pid").alias("product"), F.col("qty").cast("bigint").alias("units"), F.col("revenue").alias("amount"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both channels that are left out in whole or in part: ``channel, file, line, item_pos, reason``."""
    log = weblog(spark, data_dir)
    web = orders.audit_malformed_orders(log).select(*LINE_KEY, "item_pos", "reason")
    day = W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day")
    undated = orders.order_lists(W.with_time_text(log), day).transform(keep(F.col("day").isNull()))
    web = web.unionByName(undated.select(*LINE_KEY, F.lit(None).cast("int").alias("item_pos"), F.lit("bad_date").alias("reason")))
    store = with_check(retail_lines(spark, data_dir)).transform(keep(F.col("reason").isNotNull()))
    return web.select(F.lit("web").alias("channel"), F.col("log_file").alias("file"), F.col("byte_offset").alias("line"), "item_pos", "reason").unionByName(
        store.select(F.lit("store").alias("channel"), F.col("src_file").alias("file"), F.col("line_no").alias("line"), F.lit(None).cast("int").alias("item_pos"), "reason")
    )


def daily_sales_mart(spark: SparkSession, data_dir: str, out: str | None = None, days: list[date] | None = None) -> DataFrame:
    """Units and amount per channel, day and product, as a table partitioned by day.

    With ``days``, only these days are loaded. A day that the table in ``out`` already has
    is replaced; its other days stay. Left out lines are written beside it, with their
    reason, for each load. Returns the whole table.
    """
    out = out or fresh_dir(spark, "sales_mart")
    store = valid_rows(spark, data_dir).select(
        F.lit("store").alias("channel"), "day", F.col("item").alias("product"), F.col("num").cast("bigint").alias("units"), F.col("price").alias("amount")
    )
    sales = web_sales(weblog(spark, data_dir)).unionByName(store)
    if days is not None:
        sales = sales.transform(keep(F.col("day").isin(days)))
    totals = sales.groupBy("channel", "day", "product").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    # One shuffle by day and channel keeps a day's files few.
    totals.repartition("day", "channel").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out}/sales")
    rejected_lines(spark, data_dir).write.parquet(f"{out}/rejected-{uuid.uuid4().hex[:12]}")
    return spark.read.schema(totals.schema).parquet(f"{out}/sales").select(*totals.columns)


DAILY_SALES_MART_SQL = f"""
WITH {ORDER_ITEMS}, {RETAIL_CHECKED}
SELECT 'web', CAST({local_time()} AS DATE) AS day, pid, CAST(sum(qty) AS BIGINT), CAST(sum(revenue) AS BIGINT)
FROM valid WHERE {local_time()} IS NOT NULL GROUP BY day, pid
UNION ALL
SELECT 'store', day, item, CAST(sum(num) AS BIGINT), CAST(sum(price) AS BIGINT) FROM rows GROUP BY day, item
"""
