"""Sorting, top-k and rank labels.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
followed by one small merge (``TakeOrderedAndProject``); numbering happens after the
cut on at most ``k`` rows. Per-group top-k filters ``row_number() <= k``, which Spark
turns into a partial per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrank.functions.text import two_digit_rank
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize


def _desc_then_key(total: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(total).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, total: str, keys: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest ``total``, ties by ``keys`` ascending (nulls last)."""
    return df.orderBy(*_desc_then_key(total, keys)).limit(k)


def number_rows(df: DataFrame, total: str, keys: Sequence[str], name: str = "rank") -> DataFrame:
    """Number rows 1..n by ``total`` descending, ties by ``keys``; tied rows differ.

    An unpartitioned window: use it after :func:`top_k`, on at most ``k`` rows.
    """
    w = Window.orderBy(*_desc_then_key(total, keys))
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def rank_with_gaps(df: DataFrame, total: str, name: str = "rank") -> DataFrame:
    """Tied totals share a rank and leave a gap (1, 2, 2, 4); for at most ``k`` rows."""
    w = Window.orderBy(F.col(total).desc())
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def top_k_labelled(df: DataFrame, total: str, key: str, k: int = 20) -> DataFrame:
    """Top ``k`` rows with a two-digit text rank: ``(rank, key, total)``."""
    ranked = number_rows(top_k(df, total, [key], k), total, [key], "_n")
    return ranked.select(two_digit_rank("_n").alias("rank"), key, total)


def number_all(df: DataFrame, total: str, keys: Sequence[str], name: str = "position") -> DataFrame:
    """Number every row by ``total`` descending, ties by ``keys``, without one-task sorting."""
    return number_in_order(df, _desc_then_key(total, keys), name)


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row from 1 in the given order, without one-task sorting.

    The global sort range-partitions rows into contiguous sorted runs, which are written
    once with their partition and place in it. Offsets come from the written rows, so
    numbers never depend on a sort being repeated in the same way. The offsets table has
    one row per partition, so its size is bounded by the partition count, not by the data.
    """
    ordered = df.orderBy(*order).select(
        *df.columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    placed = materialize(ordered, fresh_dir(df.sparkSession, "numbered"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ).alias("_off"),
    )
    return placed.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + local + 1).cast("bigint").alias(name), *df.columns
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], total: str, keys: Sequence[str], k: int, name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``total`` in each group, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*_desc_then_key(total, keys))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
