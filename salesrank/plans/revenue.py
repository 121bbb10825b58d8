"""Revenue jobs over the web log: the flagship top-20 report and its variants.

Every job reads the ``weblog`` table of a data folder, keeps one row per
``(log_file, byte_offset)`` and values order lines by their purchase lists (see
:mod:`salesrank.operators.orders`). Jobs that write files put them in a new folder
under the session's shared folder unless a destination is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators import orders, ranking
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize, write_key_totals, write_ranked_report
from salesrank.plans.sql_fragments import ORDER_ITEMS, instant, local_time, param
from salesrank.sources.tables import LINE_KEY, keep, weblog


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 20, out: str | None = None) -> DataFrame:
    """Flagship: top ``k`` products by order revenue, as ``(rank, pid, revenue)``.

    Plan: scan -> filter ``;act=order;`` -> project ``plist`` -> de-duplicate lines ->
    explode items -> partial sum per product -> shuffle -> final sum -> per-partition
    top-k -> one merge. Writes ``rank,pid`` lines to ``out/report``.
    """
    out = out or fresh_dir(spark, "top_products_by_revenue")
    totals = orders.revenue_by_product(orders.order_items(weblog(spark, data_dir)))
    ranked = materialize(ranking.top_k_labelled(totals, "revenue", "pid", k), f"{out}/result")
    write_ranked_report(ranked, f"{out}/report", "rank", ["rank", "pid"])
    return ranked


def product_revenue_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """First stage of the flagship: revenue per product, saved as ``pid<TAB>revenue`` files."""
    out = out or fresh_dir(spark, "product_revenue_totals")
    totals = materialize(orders.revenue_by_product(orders.order_items(weblog(spark, data_dir))), f"{out}/result")
    write_key_totals(totals, "pid", "revenue", f"{out}/totals")
    return totals


def sort_totals_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product total numbered by revenue descending, ties by pid."""
    totals = orders.revenue_by_product(orders.order_items(weblog(spark, data_dir)))
    return ranking.number_all(totals, "revenue", ["pid"], "position").select("position", "pid", "revenue")


def revenue_keep_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product; products seen only in bad items appear with 0."""
    return orders.revenue_keep_zero(orders.order_items(weblog(spark, data_dir)))


def revenue_first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue valuing each sale at the product's first valid price in input order."""
    return orders.first_price_revenue(orders.order_items(weblog(spark, data_dir)))


def product_quantity_total(spark: SparkSession, data_dir: str, pid: str = "5374056931", unit_price: int = 100) -> DataFrame:
    """Units sold of one product and their value at ``unit_price``; zeros if never sold.

    The default product is the log's most viewed one.
    """
    return orders.product_quantity_total(orders.order_items(weblog(spark, data_dir)), pid, unit_price)


def count_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order lines not carrying an empty purchase list."""
    return orders.count_order_events(weblog(spark, data_dir))


def audit_malformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a missing or ragged list or unparsable items, one row per fault."""
    return orders.audit_malformed_orders(weblog(spark, data_dir))


def extract_orders_dataset(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Shrink the log to ``(log_file, byte_offset, plist)`` of orders with a non-empty list.

    The Parquet dataset is written once and serves repeated revenue queries.
    """
    out = out or fresh_dir(spark, "orders_dataset")
    lists = orders.order_lists(weblog(spark, data_dir)).transform(keep(F.col("plist") != ""))
    return materialize(lists.select(*LINE_KEY, "plist"), out)


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product and the number of distinct order lines selling it."""
    items = orders.valid_order_items(weblog(spark, data_dir))
    per_line = items.groupBy("pid", *LINE_KEY).agg(F.sum(F.col("qty").cast("bigint")).alias("units"))
    return per_line.groupBy("pid").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("order_lines")
    )


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a valid item and their revenue per local clock hour."""
    log = weblog(spark, data_dir)
    lists = orders.order_lists(W.with_time_text(log), W.local_time_from_text(F.col(W.TIME_TEXT)).alias("local_time")).transform(keep(F.col("local_time").isNotNull()))
    lines = orders.line_revenue(lists).where(F.col("items") > 0)
    # Built from its parts: truncation would go through the session's time zone.
    at, zero = F.col("local_time"), F.lit(0)
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), zero, zero)
    return lines.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )


def daily_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue on each local day of the log."""
    log = weblog(spark, data_dir)
    items = orders.valid_order_items(W.with_time_text(log), W.local_day_from_text(F.col(W.TIME_TEXT)).alias("day")).transform(keep(F.col("day").isNotNull()))
    per_day = items.groupBy("day", "pid").agg(F.sum("revenue").alias("revenue"))
    return ranking.top_k_per_group(per_day, ["day"], "revenue", ["pid"], k).select(
        "day", F.col("rank").cast("int"), "pid", "revenue"
    )


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many order lines hold 0, 1, 2, ... valid items."""
    lines = orders.line_revenue(orders.order_lists(weblog(spark, data_dir)))
    return lines.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))


def top_buyers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` logged-in customers with most order revenue, with their order lines."""
    lists = orders.order_lists(weblog(spark, data_dir), W.param("value", "uid").alias("uid")).transform(keep(F.col("uid") != ""))
    per_uid = orders.line_revenue(lists).groupBy("uid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    top = ranking.number_rows(ranking.top_k(per_uid, "revenue", ["uid"], k), "revenue", ["uid"])
    return top.select(F.col("rank").cast("int"), "uid", "orders", "revenue")


def revenue_by_login_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and revenue of logged-in and anonymous buyers."""
    uid = W.param("value", "uid")
    lists = orders.order_lists(weblog(spark, data_dir), F.coalesce(uid != "", F.lit(False)).alias("logged_in"))
    return orders.line_revenue(lists).groupBy("logged_in").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )


def price_history_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: price range, distinct prices, first and last price by event time."""
    items = orders.valid_order_items(W.with_time_text(weblog(spark, data_dir)), W.instant_from_text(F.col(W.TIME_TEXT)).alias("event_time"))
    items = items.transform(keep(F.col("event_time").isNotNull()))
    order_key = F.struct("event_time", "log_file", "byte_offset", "item_pos")
    return items.groupBy("pid").agg(
        F.min("price").cast("bigint").alias("min_price"),
        F.max("price").cast("bigint").alias("max_price"),
        F.count_distinct("price").alias("prices"),
        F.min_by("price", order_key).cast("bigint").alias("first_price"),
        F.max_by("price", order_key).cast("bigint").alias("last_price"),
    )


def co_purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of different products in the same order line, with line counts.

    Each line's distinct products are sorted once; pairs are generated inside the line
    (bounded by its list length), never across lines, and summed with partial
    aggregation so popular pairs combine before the shuffle.
    """
    items = orders.valid_order_items(weblog(spark, data_dir))
    baskets = items.groupBy(*LINE_KEY).agg(F.array_sort(F.collect_set("pid")).alias("pids"))
    first = baskets.select("pids", F.posexplode("pids").alias("i", "pid_a"))
    pairs = first.select("pid_a", F.explode(F.slice("pids", F.col("i") + 2, F.lit(1 << 30))).alias("pid_b"))
    return pairs.groupBy("pid_a", "pid_b").agg(F.count(F.lit(1)).alias("orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value (rank error 1/accuracy)."""
    qs = [0.5, 0.9, 0.99]
    lines = orders.line_revenue(orders.order_lists(weblog(spark, data_dir))).where(F.col("items") > 0)
    values = lines.agg(F.percentile_approx("revenue", qs, accuracy).alias("values"))
    zipped = values.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("values").alias("value"))).alias("z"))
    return zipped.select(F.col("z.quantile").alias("quantile"), F.col("z.value").cast("bigint").alias("value"))


def units_extractor(lines: DataFrame) -> DataFrame:
    """Example extractor: ``(pid, qty)`` of every valid order item of the lines."""
    return orders.valid_order_items(lines).select(F.col("pid").alias("key"), F.col("qty").alias("amount"))


def revenue_extractor(lines: DataFrame) -> DataFrame:
    """The flagship's extractor: ``(pid, qty * price)`` of every valid order item."""
    return orders.valid_order_items(lines).select(F.col("pid").alias("key"), F.col("revenue").alias("amount"))


def rank_lines_with(lines: DataFrame, extractor: Callable[[DataFrame], DataFrame], k: int = 20) -> DataFrame:
    """Feed a caller's line-to-``(key, amount)`` extractor into 64-bit sum, top-k and labels."""
    pairs = lines.transform(extractor)
    totals = pairs.groupBy("key").agg(F.sum(F.col("amount").cast("bigint")).alias("total"))
    return ranking.top_k_labelled(totals, "total", "key", k)


def rank_with_extractor(spark: SparkSession, data_dir: str, extractor: Callable[[DataFrame], DataFrame] = units_extractor, k: int = 20) -> DataFrame:
    """Top ``k`` keys by the summed amounts a caller's extractor finds in the log."""
    return rank_lines_with(weblog(spark, data_dir), extractor, k)




# Reference SQL (DuckDB dialect, tables as views named after them) restating each job
# from the raw lines with regular expressions, list indexing and window functions.
PRODUCT_REVENUE_SQL = f"""
WITH {ORDER_ITEMS}
SELECT pid, CAST(SUM(revenue) AS BIGINT) AS revenue FROM valid GROUP BY pid
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT printf('%02d', rn) AS rank, pid, revenue FROM (
  SELECT pid, revenue, row_number() OVER (ORDER BY revenue DESC, pid) AS rn FROM ({PRODUCT_REVENUE_SQL})
) WHERE rn <= 20
"""

SORT_TOTALS_DESC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, pid) AS BIGINT) AS position, pid, revenue
FROM ({PRODUCT_REVENUE_SQL})
"""

REVENUE_KEEP_ZERO_SQL = f"""
WITH {ORDER_ITEMS}
SELECT pid, CAST(COALESCE(SUM(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN CAST(qty AS BIGINT) * price END), 0) AS BIGINT)
       AS revenue
FROM items GROUP BY pid
"""

REVENUE_FIRST_PRICE_SQL = f"""
WITH {ORDER_ITEMS},
priced AS (SELECT pid, qty, first_value(price IGNORE NULLS) OVER (
             PARTITION BY pid ORDER BY log_file, byte_offset, item_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
           ) AS fp FROM items)
SELECT pid, CAST(SUM(CAST(qty AS BIGINT) * fp) AS BIGINT) AS revenue FROM priced
WHERE qty IS NOT NULL AND fp IS NOT NULL GROUP BY pid
"""

PRODUCT_QUANTITY_TOTAL_SQL = f"""
WITH {ORDER_ITEMS}
SELECT CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS quantity, CAST(COALESCE(SUM(qty), 0) * 100 AS BIGINT) AS amount
FROM valid WHERE pid = '5374056931'
"""

COUNT_ORDER_EVENTS_SQL = """
SELECT count(*) AS orders FROM (
  SELECT log_file, byte_offset, any_value(value) AS value FROM weblog GROUP BY log_file, byte_offset
) WHERE contains(value, ';act=order;') AND NOT contains(value, ';plist=;')
"""

AUDIT_MALFORMED_ORDERS_SQL = f"""
WITH {ORDER_ITEMS},
all_toks AS (SELECT log_file, byte_offset,
                    CASE WHEN rtrim(plist, ',') = '' THEN 0 ELSE len(string_split(rtrim(plist, ','), ',')) END AS n
             FROM o WHERE plist IS NOT NULL)
SELECT log_file, byte_offset, 'missing_plist' AS reason, CAST(NULL AS INTEGER) AS item_pos FROM o WHERE plist IS NULL
UNION ALL
SELECT log_file, byte_offset, 'ragged_list', CAST(NULL AS INTEGER) FROM all_toks WHERE n % 3 <> 0
UNION ALL
SELECT log_file, byte_offset, 'bad_item', item_pos FROM items WHERE qty IS NULL OR price IS NULL
"""

EXTRACT_ORDERS_DATASET_SQL = f"""
WITH {ORDER_ITEMS}
SELECT log_file, byte_offset, plist FROM o WHERE plist <> ''
"""

UNITS_BY_PRODUCT_SQL = f"""
WITH {ORDER_ITEMS}
SELECT pid, CAST(SUM(qty) AS BIGINT) AS units, count(DISTINCT (log_file, byte_offset)) AS order_lines FROM valid GROUP BY pid
"""

HOURLY_REVENUE_SQL = f"""
WITH {ORDER_ITEMS},
per_line AS (SELECT log_file, byte_offset, any_value(value) AS value, SUM(revenue) AS revenue FROM valid GROUP BY log_file, byte_offset)
SELECT date_trunc('hour', {local_time()}) AS hour, count(*) AS orders, CAST(SUM(revenue) AS BIGINT) AS revenue
FROM per_line WHERE {local_time()} IS NOT NULL GROUP BY 1
"""

DAILY_TOP_PRODUCTS_SQL = f"""
WITH {ORDER_ITEMS},
per_day AS (SELECT CAST({local_time()} AS DATE) AS day, pid, SUM(revenue) AS revenue FROM valid
            WHERE {local_time()} IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC, pid) AS INTEGER) AS rank, pid,
                  CAST(revenue AS BIGINT) AS revenue FROM per_day)
SELECT * FROM ranked WHERE rank <= 10
"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""
WITH {ORDER_ITEMS},
counts AS (SELECT log_file, byte_offset, count(*) AS n FROM valid GROUP BY log_file, byte_offset)
SELECT CAST(COALESCE(n, 0) AS BIGINT) AS items, count(*) AS orders
FROM o LEFT JOIN counts USING (log_file, byte_offset) GROUP BY 1
"""

_PER_LINE = f"""
WITH {ORDER_ITEMS},
line_rev AS (SELECT log_file, byte_offset, SUM(revenue) AS revenue FROM valid GROUP BY log_file, byte_offset),
per_line AS (SELECT o.log_file, o.byte_offset, {param('uid', 'o.value')} AS uid, COALESCE(line_rev.revenue, 0) AS revenue
             FROM o LEFT JOIN line_rev USING (log_file, byte_offset))
"""

TOP_BUYERS_SQL = f"""
{_PER_LINE},
per_uid AS (SELECT uid, count(*) AS orders, SUM(revenue) AS revenue FROM per_line WHERE uid <> '' GROUP BY uid)
SELECT CAST(rn AS INTEGER) AS rank, uid, orders, CAST(revenue AS BIGINT) AS revenue FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, uid) AS rn FROM per_uid
) WHERE rn <= 20
"""

REVENUE_BY_LOGIN_STATE_SQL = f"""
{_PER_LINE}
SELECT COALESCE(uid <> '', false) AS logged_in, count(*) AS orders, CAST(SUM(revenue) AS BIGINT) AS revenue
FROM per_line GROUP BY 1
"""

PRICE_HISTORY_BY_PRODUCT_SQL = f"""
WITH {ORDER_ITEMS},
timed AS (SELECT *, {instant()} AS ts FROM valid)
SELECT pid, CAST(min(price) AS BIGINT) AS min_price, CAST(max(price) AS BIGINT) AS max_price,
       count(DISTINCT price) AS prices,
       CAST(first(price ORDER BY ts, log_file, byte_offset, item_pos) AS BIGINT) AS first_price,
       CAST(first(price ORDER BY ts DESC, log_file DESC, byte_offset DESC, item_pos DESC) AS BIGINT) AS last_price
FROM timed WHERE ts IS NOT NULL GROUP BY pid
"""

CO_PURCHASED_PAIRS_SQL = f"""
WITH {ORDER_ITEMS},
basket AS (SELECT DISTINCT log_file, byte_offset, pid FROM valid)
SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS orders
FROM basket a JOIN basket b ON a.log_file = b.log_file AND a.byte_offset = b.byte_offset AND a.pid < b.pid
GROUP BY 1, 2
"""
