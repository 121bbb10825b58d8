"""Scans in file order (byte offset) that stay parallel inside one huge file.

A window partitioned by file puts a whole log file on one task. Instead each file is
cut into fixed byte ranges (chunks). Rows are ordered inside a chunk by a window over
``(file, chunk)``; what a chunk needs from earlier chunks (the latest time seen, the
last line) comes from a per-chunk summary table, one row per chunk, scanned by a
window over the chunk numbers of each file and joined back on ``(file, chunk)``.
The large side is already partitioned by ``(file, chunk)`` for its window, so only
the summary table moves for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 64 MiB of log text per chunk: a few hundred thousand lines per window partition.
DEFAULT_CHUNK_BYTES = 1 << 26


def with_chunk(df: DataFrame, offset: str = "byte_offset", chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(offset) / F.lit(chunk_bytes)).cast("bigint"))


def drop_copies_in_order(df: DataFrame, file: str = "log_file", offset: str = "byte_offset") -> DataFrame:
    """Keep one row per ``(file, offset)`` using the chunk window (no extra shuffle).

    Copies share file and offset, so they sit next to each other in chunk order.
    """
    w = Window.partitionBy(file, "_chunk").orderBy(offset)
    return df.withColumn("_prev_off", F.lag(offset).over(w)).where(
        F.col("_prev_off").isNull() | (F.col("_prev_off") != F.col(offset))
    ).drop("_prev_off")


def max_before(df: DataFrame, value: str, out: str, file: str = "log_file", offset: str = "byte_offset") -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows of the same file at smaller offsets.

    ``df`` must carry ``_chunk`` (see :func:`with_chunk`).
    """
    w = Window.partitionBy(file, "_chunk").orderBy(offset).rowsBetween(Window.unboundedPreceding, -1)
    in_chunk = df.withColumn("_in_chunk", F.max(value).over(w))
    per_chunk = df.groupBy(file, "_chunk").agg(F.max(value).alias("_chunk_max"))
    w_chunks = Window.partitionBy(file).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_chunk.select(file, "_chunk", F.max("_chunk_max").over(w_chunks).alias("_earlier"))
    return in_chunk.join(earlier, [file, "_chunk"], "left").select(
        *df.columns, F.greatest(F.col("_in_chunk"), F.col("_earlier")).alias(out)
    )


def previous_value(df: DataFrame, value: str, out: str, file: str = "log_file", offset: str = "byte_offset") -> DataFrame:
    """Add ``out`` = ``value`` of the row just before in the same file, null for the first.

    The first row of a chunk takes the last row of the nearest earlier non-empty chunk.
    ``df`` must carry ``_chunk`` and hold one row per offset.
    """
    w = Window.partitionBy(file, "_chunk").orderBy(offset)
    in_chunk = df.withColumn("_lag", F.lag(value).over(w)).withColumn("_first", F.lag(offset).over(w).isNull())
    last = df.groupBy(file, "_chunk").agg(F.max_by(value, offset).alias("_last"))
    w_chunks = Window.partitionBy(file).orderBy("_chunk")
    carried = last.select(file, "_chunk", F.lag("_last").over(w_chunks).alias("_carried"))
    return in_chunk.join(carried, [file, "_chunk"], "left").select(
        *df.columns, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_lag")).alias(out)
    )
