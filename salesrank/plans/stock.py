"""Missing stock: products that are viewed as before but no longer ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators import orders
from salesrank.plans.sql_fragments import ORDER_ITEMS, local_time, param
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import LINE_KEY, keep, outlet_log, unique_lines


def stockout_signals(
    spark: SparkSession, data_dir: str, least_orders: int = 10, least_expected: float = 10.0, least_views: float = 0.5
) -> DataFrame:
    """Stops: runs of days without orders of a product that sold before and is still viewed.

    A stop counts after ``least_orders`` orders, if its views would have brought
    ``least_expected`` orders at the product's earlier rate, and if it was viewed at least
    ``least_views`` times as often per day as before. Lines are first summed per product and
    day, so popular products stay small.
    """
    log = W.with_time_text(outlet_log(spark, data_dir))
    day = W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day")
    ends = log.select(day).agg(F.min("day").alias("opened"), F.max("day").alias("closed"))
    views = unique_lines(log.where(F.col("value").contains(W.VIEW_TOKEN)), W.param("value", "pid").alias("pid"), day)
    sold = orders.valid_order_items(log, day).transform(keep(F.col("qty") > 0)).select(*LINE_KEY, "pid", "day").distinct()
    count = lambda events, name: events.transform(keep(F.col("pid").isNotNull() & F.col("day").isNotNull())).groupBy("pid", "day").agg(
        F.count(F.lit(1)).alias(name)
    )
    nothing = F.lit(0).cast("bigint")
    both = count(views, "views").withColumn("orders", nothing).unionByName(count(sold, "orders").withColumn("views", nothing))
    daily = materialize(both.groupBy("pid", "day").agg(F.sum("views").alias("views"), F.sum("orders").alias("orders")), fresh_dir(spark, "product-days"))

    # A day with orders opens a run that lasts to the day before the next one.
    until = Window.partitionBy("pid").orderBy("day")
    runs = daily.withColumn("run", F.count_if(F.col("orders") > 0).over(until)).groupBy("pid", "run").agg(
        F.min("day").alias("sold_on"), F.sum("orders").alias("orders"), F.sum("views").alias("all_views"),
        F.sum(F.when(F.col("orders") == 0, F.col("views")).otherwise(0)).alias("views"),
    )
    in_turn = Window.partitionBy("pid").orderBy("run")
    stopped_on = F.date_add("sold_on", 1)
    stops = (
        runs.withColumn("resumed_on", F.lead("sold_on").over(in_turn))
        .withColumn("earlier_orders", F.sum("orders").over(in_turn))
        .withColumn("earlier_views", F.sum("all_views").over(in_turn) - F.col("views"))
        .where(F.col("earlier_orders") >= least_orders)
        .join(F.broadcast(ends))
        .withColumn("stopped_on", stopped_on)
        .withColumn("days", F.date_diff(F.coalesce("resumed_on", F.date_add("closed", 1)), "stopped_on"))
        .withColumn("expected_orders", F.try_divide(F.col("views") * F.col("earlier_orders"), F.col("earlier_views")))
    )
    usual = F.col("earlier_views") / F.date_diff("stopped_on", "opened")
    lasting = (F.col("days") > 0) & (F.col("expected_orders") >= least_expected)
    return stops.where(lasting).where(F.col("views") / F.col("days") >= least_views * usual).select(
        "pid", "stopped_on", "resumed_on", "views", "expected_orders"
    )


STOCKOUT_SIGNALS_SQL = f"""
WITH {ORDER_ITEMS.replace("FROM weblog", "FROM outlet_log")},
dated AS (SELECT *, CAST({local_time()} AS DATE) AS day FROM lines WHERE {local_time()} IS NOT NULL),
ends AS (SELECT min(day) AS opened, max(day) AS closed FROM dated),
views AS (SELECT {param('pid')} AS pid, day FROM dated WHERE contains(value, ';act=view;') AND {param('pid')} IS NOT NULL),
sold AS (SELECT DISTINCT valid.log_file, valid.byte_offset, pid, day FROM valid JOIN dated USING (log_file, byte_offset) WHERE qty > 0),
d AS (SELECT DISTINCT pid, day FROM sold),
g AS (SELECT pid, day + 1 AS stopped_on, lead(day) OVER (PARTITION BY pid ORDER BY day) AS resumed_on FROM d),
stops AS (SELECT g.*, opened, COALESCE(resumed_on, closed + 1) - stopped_on AS days FROM g, ends WHERE COALESCE(resumed_on, closed + 1) > stopped_on),
bought AS (SELECT stops.pid, stopped_on, count(*) AS earlier FROM stops JOIN sold ON sold.pid = stops.pid AND day < stopped_on GROUP BY ALL),
viewed AS (SELECT stops.pid, stopped_on, count(*) FILTER (day < stopped_on) AS before,
             count(*) FILTER (day >= stopped_on AND day < stopped_on + CAST(days AS INTEGER)) AS during FROM stops JOIN views ON views.pid = stops.pid GROUP BY ALL)
SELECT pid, stopped_on, resumed_on, during, during * earlier / before FROM stops JOIN bought USING (pid, stopped_on) JOIN viewed USING (pid, stopped_on)
WHERE earlier >= 10 AND before > 0 AND during * earlier / before >= 10 AND during / days >= 0.5 * before / (stopped_on - opened)
"""
