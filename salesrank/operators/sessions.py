"""Visitor sessions split by a gap of inactivity, safe for very busy visitors.

Lines of one visitor that fall in the same time bucket no longer than the gap can
never be split by it, so the first step is a plain aggregation per (visitor, bucket)
with partial aggregation before the shuffle. A crawler making a large share of all
lines therefore reaches the next step as at most one row per bucket it was active in.
The second step orders those bucket summaries per visitor, starts a session where a
bucket begins more than the gap after the previous bucket's last line, and sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 30 * 60


def bucket_of(ts: str, gap_seconds: int):
    """Time bucket no longer than the gap: lines in one bucket never split a session."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(gap_seconds * 1_000_000)).cast("bigint")


def _bucket_summaries(
    events: DataFrame, visitor: str, ts: str, gap_seconds: int, aggs: Sequence[Column], bucket: str | None = None
) -> DataFrame:
    bucket_column = F.col(bucket) if bucket else bucket_of(ts, gap_seconds).alias("_bucket")
    per_bucket = events.groupBy(visitor, bucket_column).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("lines"),
        *aggs,
    )
    w = Window.partitionBy(visitor).orderBy("_first")
    gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(w))
    starts = per_bucket.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    return starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def sessions(events: DataFrame, visitor: str, ts: str, gap_seconds: int = DEFAULT_GAP_SECONDS, sums: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: visitor, session_start, session_end, lines, and each sum column.

    ``events`` holds one row per line with the visitor, an event time and 0/1 columns
    named in ``sums`` (for example views or orders).
    """
    numbered = _bucket_summaries(events, visitor, ts, gap_seconds, [F.sum(c).cast("bigint").alias(c) for c in sums])
    return numbered.groupBy(visitor, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("lines").cast("bigint").alias("lines"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
    ).drop("_session")


def bucket_sessions(
    events: DataFrame, visitor: str, ts: str, gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket: str | None = None, aggs: Sequence[Column] = (),
) -> DataFrame:
    """``(visitor, _bucket, session_start)``: the session each active bucket belongs to.

    Joining lines on ``(visitor, _bucket)`` ties every line to its session with an
    equi-join that spreads a busy visitor over its buckets. ``bucket`` names a column of
    ``events`` with time buckets of the caller's own, no longer than the gap, to use
    instead; ``aggs`` are further aggregates of a bucket's lines to return with it.
    """
    numbered = _bucket_summaries(events, visitor, ts, gap_seconds, aggs, bucket)
    w = Window.partitionBy(visitor).orderBy("_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.max(F.when(F.col("_new") == 1, F.col("_first"))).over(w)
    return numbered.withColumn("session_start", start).drop("_first", "_last", "lines", "_new", "_session")
