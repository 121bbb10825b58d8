"""Who comes back: visitors week by week, and customers who order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators import orders
from salesrank.plans.sql_fragments import ORDER_ITEMS, local_time, param
from salesrank.sources.tables import keep, order_history, outlet_log, weblog


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen in a week, the share who come back in each later week.

    Each visitor is reduced to the weeks with a visit before the shuffle, so lines that
    repeat and busy visitors cost nothing more.
    """
    day = W.local_day_from_text(F.col(W.TIME_TEXT))
    log = W.with_time_text(outlet_log(spark, data_dir)).select(W.param("value", "erUid").alias("visitor"), day.alias("day"))
    visits = log.transform(keep((F.col("visitor") != "") & F.col("day").isNotNull()))
    weeks = visits.groupBy("visitor").agg(F.sort_array(F.collect_set(F.date_sub("day", F.weekday("day")))).alias("weeks"))
    active = weeks.select(F.col("weeks")[0].alias("cohort_week"), F.explode("weeks").alias("week"))
    seen = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("returned"))
    later = F.floor(F.date_diff(F.max("week").over(Window.partitionBy()), "cohort_week") / 7).cast("int")
    # From here on there are a few rows per pair of weeks.
    cohorts = seen.withColumn("later", later).where(F.col("week") == F.col("cohort_week"))
    grid = cohorts.where("later > 0").select(
        "cohort_week", F.explode(F.sequence(F.lit(1), "later")).alias("weeks_later"), F.col("returned").alias("visitors")
    )
    came = seen.select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "returned")
    returned = F.coalesce("returned", F.lit(0).cast("bigint"))
    return grid.join(came, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "visitors", returned.alias("returned"), (returned / F.col("visitors")).alias("share")
    )


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days customers take to order again, counting those who haven't yet (Kaplan-Meier).

    One row per number of days after which someone ordered again: customers who had waited
    so long, those who ordered then, and the estimated share who still wait afterwards.
    """
    log = W.with_time_text(order_history(spark, data_dir).unionByName(weblog(spark, data_dir)))
    day = W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day")
    items = orders.valid_order_items(log, day, W.param("value", "uid").alias("uid"))
    bought = items.transform(keep((F.col("uid") != "") & F.col("day").isNotNull()))
    days = bought.groupBy("uid").agg(F.sort_array(F.collect_set("day")).alias("days"))
    firsts = days.groupBy(F.get("days", F.lit(0)).alias("first"), F.get("days", F.lit(1)).alias("next")).agg(
        F.count(F.lit(1)).alias("customers"), F.max(F.element_at("days", -1)).alias("latest")
    )
    # Few rows are left: one per pair of days.
    latest = F.max("latest").over(Window.partitionBy())
    waits = firsts.withColumn("days", F.date_diff(F.coalesce("next", latest), "first"))
    again = F.coalesce(F.sum(F.when(F.col("next").isNotNull(), F.col("customers"))), F.lit(0))
    waits = waits.groupBy("days").agg(F.sum("customers").alias("ended"), again.alias("reordered"))
    at_risk = F.sum("ended").over(Window.orderBy(F.col("days").desc()))
    waits = waits.withColumn("at_risk", at_risk).where("reordered > 0")
    waiting = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return waits.select("days", "at_risk", "reordered", waiting.alias("waiting"))


_LONG_LOG = ORDER_ITEMS.replace("FROM weblog", "FROM (SELECT * FROM order_history UNION ALL SELECT * FROM weblog)")

VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT {param('erUid')} AS visitor, CAST(date_trunc('week', {local_time()}) AS DATE) AS week FROM outlet_log
           WHERE {param('erUid')} <> '' AND {local_time()} IS NOT NULL),
c AS (SELECT visitor, min(week) AS cohort_week FROM v GROUP BY visitor),
n AS (SELECT cohort_week, count(*) AS visitors FROM c GROUP BY cohort_week),
g AS (SELECT cohort_week, visitors, unnest(range(1, CAST(((SELECT max(week) FROM v) - cohort_week) / 7 AS INTEGER) + 1)) AS later FROM n),
r AS (SELECT cohort_week, (week - cohort_week) // 7 AS later, count(*) AS returned FROM v JOIN c USING (visitor) GROUP BY ALL)
SELECT cohort_week, CAST(later AS INTEGER), visitors, COALESCE(returned, 0), COALESCE(returned, 0) / visitors
FROM g LEFT JOIN r USING (cohort_week, later)
"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH {_LONG_LOG},
d AS (SELECT DISTINCT {param('uid')} AS uid, CAST({local_time()} AS DATE) AS day FROM valid WHERE {param('uid')} <> '' AND {local_time()} IS NOT NULL),
f AS (SELECT uid, min(day) AS first FROM d GROUP BY uid),
s AS (SELECT f.uid, first, min(day) AS next FROM f LEFT JOIN d ON d.uid = f.uid AND day > first GROUP BY ALL),
w AS (SELECT COALESCE(next, (SELECT max(day) FROM d)) - first AS days, next IS NOT NULL AS again FROM s),
e AS (SELECT t.days, count(*) AS at_risk, count(*) FILTER (w.days = t.days AND again) AS reordered
      FROM (SELECT DISTINCT days FROM w WHERE again) t JOIN w ON w.days >= t.days GROUP BY t.days)
SELECT CAST(days AS INTEGER), at_risk, reordered, product(1 - reordered / at_risk) OVER (ORDER BY days) FROM e
"""
