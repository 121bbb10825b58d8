"""Connected components of a large graph of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every neighbour larger than a node to the smallest of the node and its neighbours."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return near.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    tied = edges.join(least, "b")
    return tied.where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b")).union(
        least.select(F.col("least").alias("a"), "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``(a, b)`` pairs with ``a < b``: ``node, component``.

    A component is named by its smallest node, which has no row of its own. Stars are
    drawn together in turns until nothing changes; the number of turns grows with the
    logarithm of the longest chain. Each turn writes its pairs to the shared folder, and
    no turn holds all neighbours of a node in one place.
    """
    spark, before = edges.sparkSession, None
    while True:
        edges = materialize(edges.distinct(), fresh_dir(spark, "component-turn"))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
        edges = _small_star(_large_star(edges).distinct())
