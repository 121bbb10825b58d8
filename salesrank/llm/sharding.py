"""Shards of near equal size that keep equal texts together.

Texts are put in the order of a hash. Neighbouring texts in that order form an atomic
group, up to ``GROUPS`` of them, so equal texts are never parted and the list of group
sizes stays small however many documents there are. The smallest shard capacity with
which the ordered groups fit into the shards is found by binary search; a greedy pass
checks each candidate. The shards are then cut at that capacity. Everything is a
DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents

GROUPS = 1 << 16
ROW_BYTES = 8
# Rows of one group are numbered in this many parts, so one frequent text is not one task's work.
PARTS = 64

# sizes: the groups' sizes in order; total: their sum; n: the number of shards.
_CAPACITY_SQL = """
aggregate(
  sequence(1, 63),
  named_struct('low', greatest(array_max(sizes), cast(ceil(total / n) as bigint)),
               'high', array_max(sizes) + cast(ceil(total / n) as bigint)),
  (range, step) -> if(range.low >= range.high, range,
    if(aggregate(sizes, named_struct('load', 0L, 'used', 1L),
         (s, x) -> if(s.load + x <= (range.low + range.high) div 2,
                      named_struct('load', s.load + x, 'used', s.used),
                      named_struct('load', x, 'used', s.used + 1L)),
         s -> s.used) <= n,
       named_struct('low', range.low, 'high', (range.low + range.high) div 2),
       named_struct('low', (range.low + range.high) div 2 + 1L, 'high', range.high))),
  range -> range.low)
"""

# rest[j]: how many of the last groups fit into j + 1 shards of the capacity.
_REST_SQL = """
aggregate(reverse(sizes), named_struct('load', 0L, 'count', 0L, 'rest', cast(array() as array<bigint>)),
  (s, x) -> if(s.load + x <= capacity,
               named_struct('load', s.load + x, 'count', s.count + 1L, 'rest', s.rest),
               named_struct('load', x, 'count', s.count + 1L, 'rest', array_append(s.rest, s.count))),
  s -> array_append(s.rest, s.count))
"""

# A shard ends where the next group would exceed the capacity, or where it is as near as
# it gets to its even part of what is left, if the rest then still fits.
_CUTS_SQL = """
aggregate(sizes,
  named_struct('load', 0L, 'left', total, 'at', 0L, 'cuts', cast(array() as array<bigint>)),
  (s, x) -> if(s.load > 0 and size(s.cuts) < n - 1 and (
                 s.load + x > capacity
                 or (s.load + x / 2 > s.left / (n - size(s.cuts))
                     and size(sizes) - s.at <= coalesce(get(rest, cast(n - size(s.cuts) - 2 as int)), size(sizes)))),
               named_struct('load', x, 'left', s.left - s.load, 'at', s.at + 1L, 'cuts', array_append(s.cuts, s.at)),
               named_struct('load', s.load + x, 'left', s.left, 'at', s.at + 1L, 'cuts', s.cuts)),
  s -> s.cuts)
"""


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First group of each shard but the first, for groups ``(grp, bytes)`` in order.

    ``groups`` has at most ``GROUPS`` rows. No groups give no starts.
    """
    ordered = groups.agg(F.sort_array(F.collect_list(F.struct("grp", "bytes"))).alias("g"))
    plan = (
        ordered.where(F.size("g") > 0)
        .select(F.col("g.grp").alias("ids"), F.col("g.bytes").alias("sizes"), F.lit(shards).cast("bigint").alias("n"))
        .withColumn("total", F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))
        .withColumn("capacity", F.expr(_CAPACITY_SQL))
        .withColumn("rest", F.expr(_REST_SQL))
        .withColumn("cuts", F.expr(_CUTS_SQL))
        .select(F.expr("transform(cuts, c -> get(ids, cast(c as int)))").alias("starts"))
        .first()
    )
    return list(plan["starts"]) if plan else []


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents ``(doc_id, text, ...)`` into ``shards`` shards of near equal bytes.

    Returns per row: ``doc_id``; ``size``, the text's UTF-8 bytes plus 8; ``text_crc32``;
    ``law`` (``bytes``); ``shard`` from 0; ``slot``, the row's gapless position in its
    shard; ``grown_shard``, null, since this law does not foresee a further shard. A null
    text has no bytes and stands with the empty ones. A text too frequent for one even
    shard gets a shard of its own, and the others stay even. Rows that repeat an id get
    slots of their own. With few documents some shards may be empty; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    order = F.shiftrightunsigned(F.xxhash64(text), 64 - GROUPS.bit_length() + 1)
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            order.alias("grp"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
        ),
        fresh_dir(spark, "shard-rows"),
    )
    cells = rows.groupBy("grp", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    starts = shard_starts(cells.groupBy("grp").agg(F.sum("bytes").alias("bytes")), shards)
    shard = sum((F.col("grp") >= start).cast("int") for start in starts) if starts else F.lit(0)
    earlier = Window.partitionBy("shard").orderBy("grp", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("shard", shard).select(
        "grp", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("grp", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("nth", F.row_number().over(within) - 1)
        .join(offsets, ["grp", "part"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("before") + F.col("nth")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder in 24 shards."""
    return shard_by_bytes(documents(spark, data_dir))
