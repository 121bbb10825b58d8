"""Market-basket mining over order lines with Spark MLlib's parallel FP-growth.

A basket is the set of distinct product ids among the valid triples of one order
line. FP-growth counts itemsets in parallel over product-conditioned partitions, so
no step gathers all baskets or all pairs of one product on a single task.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.operators import orders
from salesrank.session import cut_lineage
from salesrank.sources.tables import LINE_KEY, weblog


def baskets(log: DataFrame) -> DataFrame:
    """One row per order line with a valid triple: ``items``, its distinct product ids."""
    items = orders.valid_order_items(log)
    return items.groupBy(*LINE_KEY).agg(F.array_sort(F.collect_set("pid")).alias("items")).select("items")


def min_support_count(n: int, share: float = 0.005, floor: int = 2) -> int:
    return max(floor, math.ceil(share * n))


def _model(basket_df: DataFrame, min_count: int, n: int, min_confidence: float):
    # FP-growth keeps sets with ceil(minSupport * n) baskets; aim half a basket low so
    # floating point never rounds the cut up past min_count.
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / max(n, 1), minConfidence=min_confidence)
    return fp.fit(basket_df)


def frequent_itemsets(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Product sets contained in at least ``max(2, ceil(share * n))`` baskets."""
    b = cut_lineage(baskets(weblog(spark, data_dir)))
    n = b.count()
    if n < 2:  # no set can be in two baskets, and the miner needs some
        return spark.createDataFrame([], "items array<string>, size int, support bigint")
    sets = _model(b, min_support_count(n, share), n, 1.0).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").cast("bigint").alias("support")
    )


def association_rules(spark: SparkSession, data_dir: str, share: float = 0.005, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent over frequent sets, with support, confidence and lift."""
    b = cut_lineage(baskets(weblog(spark, data_dir)))
    n = b.count()
    if n < 2:
        return spark.createDataFrame(
            [], "antecedent array<string>, consequent string, support bigint, confidence double, lift double"
        )
    model = _model(b, min_support_count(n, share), n, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
