"""Order events of the web log: purchase lists, their items and revenue.

An order line contains ``;act=order;`` exactly (case-sensitive). Its purchase list is
the ``plist`` parameter: ``pid,qty,price`` repeated. The list is split at commas with
trailing empty tokens dropped and read in threes from the start. A triple is valid
when quantity and price are whole numbers within 32 bits; a bad triple is skipped and
the rest of the list still counts. Product ids stay text (leading zeros matter).

Plans filter to order lines and project the few columns they need before the one
de-duplicating shuffle on ``(log_file, byte_offset)``, so only order lines move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.functions.text import strict_int
from salesrank.sources.tables import LINE_KEY, keep, unique_lines


def order_lines(log: DataFrame) -> DataFrame:
    """Lines that contain ``;act=order;`` exactly."""
    return log.where(W.is_order("value"))


def order_lists(log: DataFrame, *extra: Column | str) -> DataFrame:
    """One row per distinct order line with its purchase list (null when missing)."""
    return item_lists(log, W.ORDER_TOKEN, *extra)


def item_lists(log: DataFrame, token: str, *extra: Column | str) -> DataFrame:
    """One row per distinct line containing ``token`` with its ``plist`` (null when missing)."""
    return unique_lines(log.where(F.col("value").contains(token)), W.param("value", "plist").alias("plist"), *extra)


def explode_items(lists: DataFrame, outer: bool = False) -> DataFrame:
    """One row per item of each purchase list, valid or not.

    Adds ``item_pos`` (1-based), ``pid``, ``qty_text``, ``price_text``, ``qty`` and
    ``price`` (strict 32-bit parses, null when invalid), ``valid`` and ``revenue``
    (64-bit ``qty * price``, null unless valid). The token array is built once per line
    and indexed, so the plan stays a single generate inside generated code.
    """
    keep = [c for c in lists.columns if c != "plist"]
    tokens = lists.select(*keep, W.plist_tokens("plist").alias("_tokens"))
    gen = F.explode_outer if outer else F.explode
    exploded = tokens.select(*keep, "_tokens", gen(W.item_indexes("_tokens")).alias("_i"))
    qty = strict_int(F.get(F.col("_tokens"), F.col("_i") * 3 + 1))
    price = strict_int(F.get(F.col("_tokens"), F.col("_i") * 3 + 2))
    items = exploded.select(
        *keep,
        (F.col("_i") + 1).alias("item_pos"),
        F.get(F.col("_tokens"), F.col("_i") * 3).alias("pid"),
        F.get(F.col("_tokens"), F.col("_i") * 3 + 1).alias("qty_text"),
        F.get(F.col("_tokens"), F.col("_i") * 3 + 2).alias("price_text"),
        qty.alias("qty"),
        price.alias("price"),
    )
    valid = F.coalesce(F.col("qty").isNotNull() & F.col("price").isNotNull(), F.lit(False))
    return items.withColumn("valid", valid).withColumn(
        "revenue", F.when(valid, F.col("qty").cast("bigint") * F.col("price").cast("bigint"))
    )


def valid_pids(plist: Column | str) -> Column:
    """Product ids of a purchase list's valid triples, as one array per row; empty without a list."""
    tokens = W.plist_tokens(plist)
    indexes = F.coalesce(W.item_indexes(tokens), F.array().cast("array<int>"))
    number = lambda i: strict_int(F.get(tokens, i)).isNotNull()
    valid = F.filter(indexes, lambda i: number(i * 3 + 1) & number(i * 3 + 2))
    return F.transform(valid, lambda i: F.get(tokens, i * 3))


def order_items(log: DataFrame, *extra: Column | str) -> DataFrame:
    """All items of distinct order lines (see :func:`explode_items`)."""
    return explode_items(order_lists(log, *extra))


def valid_order_items(log: DataFrame, *extra: Column | str) -> DataFrame:
    """Valid triples of distinct order lines."""
    return order_items(log, *extra).transform(keep("valid"))


def revenue_by_product(items: DataFrame) -> DataFrame:
    """64-bit revenue per product over valid items; partial sums before the shuffle."""
    return items.transform(keep("valid")).groupBy("pid").agg(F.sum("revenue").alias("revenue"))


def revenue_keep_zero(items: DataFrame) -> DataFrame:
    """Revenue per product over all items; a product seen only in bad items gets 0."""
    return items.groupBy("pid").agg(F.coalesce(F.sum("revenue"), F.lit(0).cast("bigint")).alias("revenue"))


def line_revenue(lists: DataFrame) -> DataFrame:
    """Per distinct order line: number of valid items and their 64-bit revenue (0 if none).

    Lines without a list or without items are kept. The grouping key is the line key
    the lists are already partitioned by, so this adds no shuffle.
    """
    keys = [c for c in lists.columns if c != "plist"]
    items = explode_items(lists, outer=True)
    return items.groupBy(*keys).agg(
        F.count_if(F.col("valid")).cast("bigint").alias("items"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("bigint")).alias("revenue"),
    )


def count_order_events(log: DataFrame) -> DataFrame:
    """Number of distinct order lines that do not carry an empty purchase list."""
    kept = unique_lines(order_lines(log).where(~F.col("value").contains(W.EMPTY_PLIST_TOKEN)).select(*LINE_KEY))
    return kept.agg(F.count(F.lit(1)).alias("orders"))


def product_quantity_total(items: DataFrame, pid: str, unit_price: int) -> DataFrame:
    """Units of one product over valid items and their value at ``unit_price``; one row."""
    quantity = F.coalesce(F.sum(F.col("qty").cast("bigint")), F.lit(0).cast("bigint"))
    totals = items.where(F.col("valid") & (F.col("pid") == F.lit(pid))).agg(quantity.alias("quantity"))
    return totals.select("quantity", (F.col("quantity") * F.lit(int(unit_price)).cast("bigint")).alias("amount"))


def audit_malformed_orders(log: DataFrame) -> DataFrame:
    """One row per fault of an order line: missing or ragged list, or a bad item.

    ``missing_plist`` and ``ragged_list`` come once per line with a null ``item_pos``;
    ``bad_item`` once per item whose quantity or price is missing or not a whole number.
    """
    lists = order_lists(log)
    tokens = W.plist_tokens("plist")
    line_faults = lists.select(
        *LINE_KEY,
        F.when(F.col("plist").isNull(), F.lit("missing_plist"))
        .when(F.size(tokens) % 3 != 0, F.lit("ragged_list"))
        .alias("reason"),
        F.lit(None).cast("int").alias("item_pos"),
    ).transform(keep(F.col("reason").isNotNull()))
    bad_items = (
        explode_items(lists.transform(keep(F.col("plist").isNotNull())))
        .where(~F.col("valid"))
        .select(*LINE_KEY, F.lit("bad_item").alias("reason"), F.col("item_pos").cast("int"))
    )
    return line_faults.unionByName(bad_items)


def first_price_revenue(items: DataFrame) -> DataFrame:
    """Revenue valuing each sale at the first valid price seen for its product.

    Input order is ``log_file``, ``byte_offset``, ``item_pos``. Items need a valid
    quantity; those before the product's first valid price are dropped. An item with a
    price of its own can't come before the first one, so such items are summed in one
    aggregate, combined on each task. Only the rare items without a price are compared
    with the place of the first price.
    """
    position = F.struct("log_file", "byte_offset", "item_pos")
    units = F.sum(F.col("qty").cast("bigint"))
    priced = items.transform(keep(F.col("price").isNotNull())).groupBy("pid").agg(
        F.min(F.struct(position.alias("pos"), "price")).alias("first"), units.alias("units")
    )
    unpriced = items.transform(keep(F.col("price").isNull() & F.col("qty").isNotNull())).select("pid", position.alias("pos"), "qty")
    late = (
        unpriced.join(priced.select("pid", "first.pos").withColumnRenamed("pos", "first_pos"), "pid")
        .where(F.col("pos") >= F.col("first_pos"))
        .groupBy("pid")
        .agg(units.alias("late_units"))
    )
    sold = F.coalesce(F.col("units") + F.col("late_units"), "units", "late_units")
    return (
        priced.join(late, "pid", "left")
        .select("pid", (sold * F.col("first.price").cast("bigint")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
