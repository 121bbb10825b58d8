"""How the demand for products follows their prices, from the orders of the log and of earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators import orders
from salesrank.plans.sql_fragments import ORDER_ITEMS, local_time
from salesrank.sources.tables import keep, order_history, weblog


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the prices it sold at and how many units more a day a price higher by one brings.

    ``response`` is the slope of the least-squares line through the units sold on each day
    at each price; it is null for a product with one price. Days without a sale have no
    price in the log, so they don't count: a product that stops selling when it gets dearer
    looks less sensitive than it is. Tasks sum up the items of a product before they are
    shuffled, so a bestseller is no burden.
    """
    log = W.with_time_text(order_history(spark, data_dir).unionByName(weblog(spark, data_dir)))
    items = orders.valid_order_items(log, W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day"))
    items = items.transform(keep(F.col("day").isNotNull()))
    sold = items.groupBy("pid", "day", "price").agg(F.sum(F.col("qty").cast("bigint")).alias("units"))
    lowest, highest = F.min("price"), F.max("price")
    return sold.groupBy("pid").agg(
        lowest.alias("lowest_price"), highest.alias("highest_price"), F.sum("units").alias("units"),
        F.when(lowest < highest, F.regr_slope("units", "price")).alias("response"),
    )


_LONG_LOG = ORDER_ITEMS.replace("FROM weblog", "FROM (SELECT * FROM order_history UNION ALL SELECT * FROM weblog)")

PRICE_RESPONSE_SQL = f"""
WITH {_LONG_LOG},
sold AS (SELECT pid, CAST({local_time()} AS DATE) AS day, price, CAST(sum(qty) AS DOUBLE) AS y, CAST(price AS DOUBLE) AS x
         FROM valid WHERE {local_time()} IS NOT NULL GROUP BY ALL),
means AS (SELECT pid, avg(x) AS mx, avg(y) AS my FROM sold GROUP BY pid)
SELECT pid, min(price), max(price), CAST(sum(y) AS BIGINT),
       CASE WHEN min(price) < max(price) THEN sum((x - mx) * (y - my)) / sum((x - mx) * (x - mx)) END
FROM sold JOIN means USING (pid) GROUP BY pid
"""
