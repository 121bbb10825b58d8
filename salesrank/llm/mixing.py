"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Every document is first taken as many whole
times as the target certainly allows. What is left is filled by a sample of fixed size in
which documents have unequal probabilities: the odds of a document to be included are
proportional to its length, so that whole long texts are preferred to many scraps. Pareto
order sampling draws it: with a uniform number ``u`` per document, documents rank by the
odds of ``u`` over their inclusion odds, and are taken in this order. A factor common to
all inclusion odds of a source doesn't change the order. It follows from the size of the
sample and never has to be found.

The order is followed up to the first document that doesn't fit into the words still
missing. From there on, documents that do fit are taken further down, until none is left
that would. ``u`` comes from a hash, so reruns agree.

Words are first summed per source and interval of the order, so no source is ever sorted as
a whole: only a row's own interval (about one of ``INTERVALS``) has to be ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
INTERVALS = 4096
# Documents of similar length that are looked at in one round of filling a source up.
FILLERS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words wanted of each source, from ``(source, source_size)``; one row per source.

    Sources in code point order, null last, get the weights in turn and share the total
    size by them. No target exceeds ``most`` times its source's size; what exceeds it is
    shared again by weight. That ends where every target is the smaller of its limit and
    ``weight * level``, with one level for all sources: it is found by going through the
    sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "nth")
    everything = Window.partitionBy()
    turn = F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1
    level = (F.col("total") - F.col("limits_before")) / F.col("weights_left")
    return (
        sizes.withColumn("nth", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("limits_before", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
        .withColumn("weights_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.min(F.when(level <= F.col("full_at"), F.struct("full_at", "nth", level.alias("level")))).over(everything)["level"])
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def _fillers(drawn: DataFrame, gaps: DataFrame) -> DataFrame:
    """Documents to add, further down the order, that fit into ``gap`` words: ``source, row, size``.

    A round looks at the first ``FILLERS`` documents of each power of two in length.
    """
    alike = Window.partitionBy("of", F.floor(F.log2("size"))).orderBy("rank", "row")
    waiting = (
        drawn.where(~F.col("fits"))
        .join(gaps, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")))
        .withColumn("nth", F.row_number().over(alike))
        .where(F.col("nth") <= FILLERS)
    )
    in_order = waiting.groupBy("of").agg(F.first("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("rank", "row", "size"))).alias("next"))
    nothing = F.array().cast("array<struct<row: bigint, size: bigint>>")
    taken = F.aggregate(
        "next",
        F.struct(F.col("gap").alias("gap"), nothing.alias("rows")),
        lambda state, doc: F.when(doc.size <= state.gap, F.struct(
            (state.gap - doc.size).alias("gap"), F.array_append(state.rows, F.struct(doc.row.alias("row"), doc.size.alias("size"))).alias("rows")
        )).otherwise(state),
        lambda state: state.rows,
    )
    return in_order.select(F.col("of").alias("source"), F.inline(taken))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17
) -> DataFrame:
    """How often each document ``(doc_id, text, source, ...)`` enters the mix.

    Returns per row: ``doc_id``; ``size``, its words parted by white space; its source's
    ``source_size`` and ``target``; ``taken``, the words taken of it; ``copies``. The words
    taken of a source never exceed its target, and what they lack is shorter than any
    document that could still be added. Null texts have no words, documents without a
    source form one source, and rows without an id or with a repeated one are drawn each
    for itself. Texts may be of any length, and other columns are ignored. A source without
    words gives nothing. An empty table gives no rows.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    # Rows equal in these columns are interchangeable; they are told apart by number.
    equal = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").count()
    sized = equal.select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("nth"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size", "nth"), 11) + 0.5) / float(1 << 53)
    sized = materialize(
        sized.withColumns({"u": uniform, "row": F.monotonically_increasing_id()}), fresh_dir(spark, "mix-sizes")
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("usual"))
    usual = totals.select(F.col("source").alias("in"), "usual")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(totals.drop("usual"), weights, most).join(usual, F.col("source").eqNullSafe(F.col("in"))).select(
        F.col("source").alias("of"), "source_size", "target", "usual", F.floor(expected).alias("whole"),
    )

    # Odds of u over odds of inclusion, the latter in units of those of a usual document.
    rank = F.coalesce(F.try_divide(F.col("u") / (1 - F.col("u")) * F.col("usual"), "size"), F.lit(float("inf")))
    ranked = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", rank)
        .drop("of", "usual", "u", "nth")
        .withColumn("interval", F.floor((1 - 1 / (1 + F.col("rank"))) * INTERVALS))
    )
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy(F.col("source").alias("of"), F.col("interval").alias("at"))
        .agg(F.sum("size").alias("words"))
        .select("of", "at", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    own = Window.partitionBy("source", "interval").orderBy("rank", "row")
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    drawn = (
        ranked.withColumn("reached", F.sum("size").over(own))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("interval") == F.col("at")))
        .withColumn("wanted", wanted)
        .withColumn("fits", F.col("before") + F.col("reached") <= F.col("wanted"))
        .drop("of", "at", "before", "reached", "interval")
    )
    drawn = materialize(drawn, fresh_dir(spark, "mix-order"))
    filled = F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))
    gaps = drawn.groupBy(F.col("source").alias("of")).agg((F.first("wanted") - filled).alias("gap"))
    while True:
        gaps = materialize(gaps, fresh_dir(spark, "mix-gaps"))
        added = materialize(_fillers(drawn, gaps), fresh_dir(spark, "mix-fillers"))
        if added.isEmpty():
            break
        drawn = drawn.join(added.select("row", F.lit(True).alias("added")), "row", "left")
        drawn = drawn.withColumn("fits", F.col("fits") | F.coalesce("added", F.lit(False))).drop("added")
        words = added.groupBy("source").agg(F.sum("size").alias("words"))
        gaps = gaps.join(words, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "of", (F.col("gap") - F.coalesce("words", F.lit(0))).alias("gap")
        )
    copies = (F.col("whole") + (F.col("fits") & (F.col("wanted") > 0)).cast("long")).cast("int")
    return drawn.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents of a data folder, with its standard weights."""
    return mix_sources(documents(spark, data_dir))
