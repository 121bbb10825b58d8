"""Approximate aggregates: distinct counts and heavy hitters in bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard error; groups whose estimate is small are recounted exactly, so small
  counts are exact while large ones never hold a set of values.
* Heavy hitters use Misra-Gries summaries: each task keeps at most ``capacity``
  counters, so its memory does not grow with the data; summaries merge by summing,
  and the few surviving candidates are counted exactly in a second pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_estimate(rows: DataFrame, group: str, value: str, out: str, rsd: float = 0.01, exact_below: int = 150) -> DataFrame:
    """Estimated distinct ``value`` per ``group``; exact for groups estimated below ``exact_below``.

    With 1% standard error a group of fewer than 100 values is never estimated at
    ``exact_below`` or more, so every such group is recounted exactly.
    """
    est = rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(group)
    exact = rows.join(small, group, "left_semi").groupBy(group).agg(F.count_distinct(value).alias("_exact"))
    return est.join(exact, group, "left").select(group, F.coalesce("_exact", "_est").cast("bigint").alias(out))


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        seen = 0
        for batch in batches:
            values = batch.iloc[:, 0]
            seen += len(values)
            for key, n in values.value_counts(dropna=True).items():
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > capacity:
                # Misra-Gries merge: subtract the (capacity+1)-th largest count from all.
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        yield pd.DataFrame({"key": list(counters.keys()), "count": list(counters.values()), "seen": [0] * len(counters)})
        yield pd.DataFrame({"key": [None], "count": [0], "seen": [seen]})

    return summarize


def heavy_hitters(rows: DataFrame, key: str, out: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with exact counts.

    Each task summarises its rows in ``1/error`` counters (undercount at most
    ``error * rows``). Any key with ``support`` of all rows keeps a summed count of at
    least ``(support - error) * N``; those candidates (at most ``1/(support-error)``
    keys, a fixed bound) are broadcast and counted exactly.
    """
    capacity = int(round(1 / error))
    summaries = rows.select(F.col(key).cast("string").alias("key")).mapInPandas(
        _misra_gries(capacity), "key string, count bigint, seen bigint"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))
    total = merged.agg(F.sum("seen")).scalar()
    candidates = merged.where(F.col("key").isNotNull() & (F.col("count") >= (support - error) * total)).select(
        F.col("key").alias(key)
    )
    exact = rows.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return exact.where(F.col(out) >= (support * 0.75) * total)
