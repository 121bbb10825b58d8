"""A manifest that proves each document of a corpus: a tree of digests with one root.

Every document is a leaf, the digest of its fields. Within a source, leaves in order of
their ids are joined in runs of three, each run giving the digest of its members, until
one digest is left: the source's. The sources' digests are joined in the same way to the
root. A document is proved by the siblings on its way to the root: with them, anyone who
knows the root can tell whether a document has changed, without the other documents.

Three levels are built at a time: a row holds a block of up to 27 neighbouring nodes, from
which the digests above them follow without moving any data.

The proofs are found by pointer jumping. Each node starts with the siblings on its way out
of its block and a pointer to the node above. Joining the nodes to themselves doubles the
distance of all pointers and puts the segments of siblings together, so a tree of ``h``
blocks' height takes about ``log2(h)`` joins. After each join only levels at multiples of
the new distance are still pointed at; the others are left out. Leaves outnumber all other
nodes, so they don't jump: their blocks are joined once, to the finished paths above them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrank.operators.ranking import number_in_order
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize

FAN, TIERS = 3, 3
BLOCK = FAN**TIERS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: binary, after: binary>>"


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, _hex), "")


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document's fields, each written with its length; ``text`` names the text column."""
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(_hex(step.before), below, _hex(step.after)), 256))


def _runs_digests(digests: Column) -> Column:
    """The digests of neighbouring digests in runs of three."""
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(FAN))
    return F.transform(starts, lambda start: F.unhex(F.sha2(_joined(F.slice(digests, start, F.lit(FAN))), 256)))


def _siblings(digests: Column) -> Column:
    """For each digest, the others of its run: those before and those after it."""
    side = lambda start, length: F.unhex(_joined(F.slice(digests, start, length)))
    return F.transform(digests, lambda _, i: F.struct(
        side(i - i % FAN + 1, i % FAN).alias("before"), side(i + 2, FAN - 1 - i % FAN).alias("after")
    ))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each height, from the leaves up, and the top digest of each tree.

    A block has the digests of its members as ``tier0`` and what is passed on as ``about``.
    Each further tier has the digests of the runs below; above the top of the tree it is null.
    """
    spark = leaves.sparkSession
    nothing = F.lit(None).cast(leaves.schema["about"].dataType)
    level, blocks = leaves, []
    tops = [leaves.where("size = 1").select("tree", "digest")]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        members = F.sort_array(F.collect_list(F.struct("place", "digest", "about"))).alias("_members")
        joined = level.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("up")).agg(members)
        joined = joined.select(
            "tree", "size", "up", F.ceil(F.col("size") / BLOCK).alias("up_size"), "_members.about", F.col("_members.digest").alias("tier0")
        )
        for tier in range(TIERS):
            joined = joined.withColumn(f"tier{tier + 1}", F.when(F.col("size") > FAN**tier, _runs_digests(F.col(f"tier{tier}"))))
        blocks.append(materialize(joined, fresh_dir(spark, "digest-blocks")))
        digest = F.coalesce(*[F.col(f"tier{tier}")[0] for tier in range(TIERS, 0, -1)]).alias("digest")
        level = blocks[-1].select("tree", F.col("up").alias("place"), F.col("up_size").alias("size"), digest, nothing.alias("about"))
        tops.append(level.where("size = 1").select("tree", "digest"))
        largest = -(-largest // BLOCK)
    return blocks, materialize(reduce(DataFrame.union, tops), fresh_dir(spark, "tree-tops"))


def _nodes(blocks: DataFrame, level: int, *above: Column) -> DataFrame:
    """Every member of the blocks with a pointer to the node above its block and its path there.

    ``above`` is the path from that node on, where the blocks have it.
    """
    steps = {f"steps{tier}": F.when(F.col("size") > FAN**tier, _siblings(F.col(f"tier{tier}"))) for tier in range(TIERS)}
    members = blocks.withColumns(steps).select("*", F.posexplode("tier0").alias("nth", "digest"))
    path = F.array(*[F.col(f"steps{tier}")[F.floor(F.col("nth") / FAN**tier).cast("int")] for tier in range(TIERS)])
    return members.select(
        "tree", F.lit(level).alias("level"), (F.col("up") * BLOCK + F.col("nth")).alias("place"), "digest",
        F.col("about")[F.col("nth")].alias("about"), "up", "up_size",
        F.concat(F.filter(path, F.isnotnull), *above).alias("path"),
    )


def _jump(nodes: DataFrame, targets: DataFrame, distance: int) -> DataFrame:
    """Point each node to where its ancestor points, and add the ancestor's path to its own."""
    kept = [F.col(c) for c in nodes.columns if c not in ("up", "up_size", "path")]
    ancestors = targets.select(
        F.col("tree").alias("of"), F.col("level").alias("at_level"), F.col("place").alias("at"),
        F.col("up").alias("next"), F.col("up_size").alias("next_size"), F.col("path").alias("rest"),
    )
    # A node that has reached the top looks for a place that doesn't exist, each its own.
    place = F.when(F.col("up_size") > 1, F.col("up")).otherwise(-1 - F.col("place"))
    found = nodes.withColumns({"seek_level": F.col("level") + distance, "seek": place}).join(
        ancestors, (F.col("tree") == F.col("of")) & (F.col("seek_level") == F.col("at_level")) & (F.col("seek") == F.col("at")), "left"
    )
    return found.select(
        *kept, F.coalesce("next", "up").alias("up"), F.coalesce("next_size", "up_size").alias("up_size"),
        F.concat("path", F.coalesce("rest", F.array().cast(_PATH))).alias("path"),
    )


def _paths_up(blocks: list[DataFrame]) -> DataFrame:
    """``tree, place, path``: the members of the first blocks with their paths to the top."""
    found = _nodes(blocks[0], 0).drop("about", "digest")
    inner = [_nodes(b, level).drop("about", "digest") for level, b in enumerate(blocks) if level]
    distance = 1
    while distance < len(blocks):
        nodes = materialize(reduce(DataFrame.union, inner), fresh_dir(found.sparkSession, "digest-paths"))
        found = _jump(found, nodes.where(F.col("level") == distance), distance)
        on_the_way = F.col("level") % (2 * distance) == distance
        inner = [_jump(nodes.where(~on_the_way), nodes.where(on_the_way), distance)]
        distance *= 2
    return found.select("tree", "place", "path")


def tree_paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paths from all leaves of many trees to their tops.

    ``leaves`` has ``tree``; ``place`` from 0 and ``size``, the number of leaves, in its
    tree; ``digest``; ``about``, which is passed on. Returns ``(tree, digest, about, path)``
    per leaf and ``(tree, digest)`` per tree.
    """
    blocks, tops = _levels(leaves)
    lone = leaves.where("size = 1").select("tree", "digest", "about", F.array().cast(_PATH).alias("path"))
    if not blocks:
        return lone, tops
    if len(blocks) == 1:
        found = _nodes(blocks[0], 0)
    else:
        above = _paths_up(blocks[1:]).select(F.col("tree").alias("of"), F.col("place").alias("at"), F.col("path").alias("rest"))
        placed = blocks[0].join(above, (F.col("tree") == F.col("of")) & (F.col("up") == F.col("at")), "left")
        found = _nodes(placed, 0, F.coalesce("rest", F.array().cast(_PATH)))
    return found.select(*lone.columns).union(lone), tops


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """Prove the documents ``(doc_id, source, lang, n_chars, text, ...)`` of a corpus.

    Returns one row per input row: ``doc_id``; ``leaf``, ``subroot`` and ``root``, the
    digests of the document, its source and the corpus; ``path``, the siblings from the
    leaf to the root; ``proof_sha256``, the digest of all siblings. ``received`` names a
    column with the text as it arrived elsewhere: ``folded_root`` is the root that it leads
    to, and ``verified`` tells whether that is the corpus's.

    Null fields are a value of their own, so a null text differs from an empty one.
    Documents without a source form one source, which comes first. Rows that repeat an id
    are leaves of their own, in order of their digests. Other columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    arrived = leaf_digest() if received == "text" else leaf_digest(received)
    leaves = docs.select("doc_id", "source", F.unhex(leaf_digest()).alias("digest"), F.unhex(arrived).alias("arrived"))
    # Sorting reads its input twice, first for a sample: that would read and digest all texts again.
    leaves = materialize(leaves, fresh_dir(spark, "document-digests"))
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "digest", "arrived")]
    numbered = materialize(number_in_order(leaves, order, "nth"), fresh_dir(spark, "leaves"))
    sources = numbered.groupBy("source").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = materialize(number_in_order(sources, [F.col("first")], "tree"), fresh_dir(spark, "sources"))
    placed = numbered.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    paths, subroots = tree_paths(
        placed.select("tree", (F.col("nth") - F.col("first")).alias("place"), "size", "digest", F.struct("doc_id", "arrived").alias("about"))
    )
    tops, roots = tree_paths(
        subroots.select(
            F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(sources.count()).cast("long").alias("size"),
            "digest", F.col("tree").alias("about"),
        )
    )
    above = tops.join(roots.select("tree", F.col("digest").alias("root")), "tree")
    above = materialize(
        above.select(F.col("about").alias("of"), F.col("digest").alias("subroot"), "root", F.col("path").alias("rest")),
        fresh_dir(spark, "source-paths"),
    )
    proved = paths.join(above, F.col("tree") == F.col("of")).select(
        F.col("about.doc_id").alias("doc_id"), _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        _hex(F.col("root")).alias("root"), F.concat("path", "rest").alias("path"), _hex(F.col("about.arrived")).alias("arrived"),
    )
    siblings = F.array_join(F.transform("path", lambda step: F.concat(_hex(step.before), _hex(step.after))), "")
    return proved.withColumns(
        {"proof_sha256": F.sha2(siblings, 256), "folded_root": folded(F.col("arrived"), F.col("path"))}
    ).withColumn("verified", F.col("folded_root") == F.col("root")).drop("arrived")
