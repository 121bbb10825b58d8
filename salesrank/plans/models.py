"""Learned models over the web log and retail lines, trained with Spark MLlib.

* ``product_recommendations`` - implicit-feedback ALS on visitor/product weights from
  views, carts and orders; ten unseen products per visitor.
* ``order_propensity_model`` - logistic regression predicting whether a session orders,
  from what the visitor did in the session before its first order.
* ``customer_segments`` - k-means over recency, frequency, spend and basket mix.
* ``similar_products`` - MinHash signatures of each product's viewers, computed as
  aggregates, and LSH banding to find products viewed by largely the same visitors.

Ids are numbered with a distributed global sort, never collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators import orders, ranking, sessions
from salesrank.plans.retail import valid_rows
from salesrank.session import cut_lineage
from salesrank.sources.tables import LINE_KEY, keep, unique_lines, weblog

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Interaction weights: an order says more than a cart, a cart more than a view.
VIEW_WEIGHT, CART_WEIGHT, ORDER_WEIGHT = 1.0, 3.0, 5.0

# Products scored in one pass over all visitors, and those of them that are left out together.
ITEM_BLOCK = 1 << 18
ITEM_GROUP = 64

# Visitors that one task finds products for, about, and those it looks at together.
TASK_USERS = 1 << 15
USER_BATCH = 1 << 11

# Signatures of a bucket that one block holds, about.
BUCKET_BLOCK = 1024


def _numbered(values: DataFrame, column: str, out: str) -> DataFrame:
    """Dense integer ids 0..n-1 for the distinct values of a column."""
    distinct = values.select(column).distinct().withColumn("_one", F.lit(1))
    return ranking.number_all(distinct, "_one", [column], out).select(column, (F.col(out) - 1).cast("int").alias(out))


def interactions(log: DataFrame) -> DataFrame:
    """``(visitor, pid, weight)`` summed over views, cart items and order items."""
    visitor = W.param("value", "erUid").alias("visitor")
    views = unique_lines(log.where(F.col("value").contains(W.VIEW_TOKEN)), visitor, W.param("value", "pid").alias("pid"))
    views = views.select("visitor", "pid", F.lit(VIEW_WEIGHT).alias("weight"))
    carts = orders.explode_items(orders.item_lists(log, W.CART_TOKEN, visitor)).transform(keep("valid"))
    bought = orders.explode_items(orders.item_lists(log, W.ORDER_TOKEN, visitor)).transform(keep("valid"))
    events = views.unionByName(carts.select("visitor", "pid", F.lit(CART_WEIGHT).alias("weight"))).unionByName(
        bought.select("visitor", "pid", F.lit(ORDER_WEIGHT).alias("weight"))
    )
    events = events.transform(keep((F.col("visitor") != "") & (F.col("pid") != "")))
    return events.groupBy("visitor", "pid").agg(F.sum("weight").alias("weight"))


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the largest score for each user, without those the user has seen.

    ``users`` and ``items`` are factors ``(id, features)``, a score is the product of two,
    and ``seen`` has ``(user, item)``. Items are taken in blocks of ``ITEM_BLOCK``, those
    with the longest factors first. Each block passes all users once, and a user's best so
    far go along. Within a block, groups of items that can't reach a user's best are left
    out, so a user's work hardly grows with the catalogue. Neither a user's pairs nor the
    whole catalogue are ever in one place. Returns ``user, item, score``.
    """
    spark = users.sparkSession
    state = "id int, features array<float>, items array<int>, scores array<float>"
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    placed = ranking.number_all(items.select("id", "features", length.alias("length")), "length", ["id"], "place")
    seen = cut_lineage(seen.join(placed.select(F.col("id").alias("item"), "place"), "item").select("user", "place"))
    nothing = [F.array_repeat(F.lit(-1), k).alias("items"), F.array_repeat(F.lit(float("-inf")).cast("float"), k).alias("scores")]
    found = users.select("id", "features", *nothing)
    tasks = max(spark.sparkContext.defaultParallelism, -(-users.count() // TASK_USERS))
    for start in range(1, placed.count() + 1, ITEM_BLOCK):
        inside = F.col("place").between(start, start + ITEM_BLOCK - 1)
        rows = placed.where(inside).select("place", "id", "features").toArrow().sort_by("place")
        block = spark.sparkContext.broadcast(_grouped(rows.column("id").to_numpy(), np.stack(rows.column("features").to_numpy())))
        known = seen.where(inside).groupBy("user").agg(F.collect_list((F.col("place") - start).cast("int")).alias("seen"))
        paired = found.join(known, F.col("id") == F.col("user"), "left").drop("user")
        found = cut_lineage(paired.repartition(tasks, "id").mapInArrow(_better_items(block, k), state))
    best = found.select(F.col("id").alias("user"), F.inline(F.arrays_zip("items", "scores")).alias("item", "score"))
    return best.where("item >= 0")


def _grouped(ids: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Items, given by falling length, in groups of ``ITEM_GROUP`` with similar factors.

    Returns the ids and factors in their new order, each item's new place, and the centre
    and radius of each group. A user's score for an item is at most that of the centre
    plus the radius times the user's length.
    """
    def halved(items: np.ndarray) -> list[np.ndarray]:
        if len(items) <= ITEM_GROUP:
            return [items]
        middle = -(-len(items) // ITEM_GROUP) // 2 * ITEM_GROUP
        widest = factors[items].var(axis=0).argmax()
        items = items[np.argpartition(factors[items, widest], middle)]
        return halved(items[:middle]) + halved(items[middle:])

    # Long factors apart from short ones, or a few of them would widen every group.
    ends = [0, *(ITEM_GROUP << i for i in range(len(ids).bit_length())), len(ids)]
    shells = [np.arange(a, min(b, len(ids))) for a, b in zip(ends, ends[1:]) if a < len(ids)]
    groups = [group for shell in shells for group in halved(shell)]
    centres = np.stack([factors[group].mean(axis=0) for group in groups])
    reach = [np.linalg.norm(factors[group] - centre, axis=1).max() for group, centre in zip(groups, centres)]
    rounding = [1e-5 * np.linalg.norm(factors[group], axis=1).max() for group in groups]
    order = np.concatenate(groups)
    starts = np.cumsum([0, *map(len, groups)])
    return ids[order], factors[order], np.argsort(order), starts, centres, np.float32(np.add(reach, rounding))


def _packed(scores: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Numbers that sort by score, and among equal scores by falling item id."""
    bits = (np.float32(scores) + np.float32(0)).view(np.int32).astype(np.int64)
    return ((bits ^ (bits >> 63 & 0x7FFFFFFF)) << 32) + (0x7FFFFFFF - items.astype(np.int64))


def _unpacked(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = packed >> 32
    scores = (bits ^ (bits >> 63 & 0x7FFFFFFF)).astype(np.int32).view(np.float32)
    return scores, (0x7FFFFFFF - (packed & 0xFFFFFFFF)).astype(np.int32)


def _better_items(block, k: int):
    """Merge the best items of a block into the best so far."""

    def better(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors, places, starts, centres, radii = block.value
        for batch in (whole.slice(at, USER_BATCH) for whole in batches for at in range(0, whole.num_rows, USER_BATCH)):
            table = lambda name: batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)
            users, best = table("features"), _packed(table("scores"), table("items"))
            best.sort(axis=1)
            worst = _unpacked(best[:, 0])[0]
            seen = batch.column("seen")
            seen_by = np.repeat(np.arange(batch.num_rows), seen.value_lengths().fill_null(0).to_numpy())
            seen_at = places[seen.flatten().to_numpy()]
            order = seen_at.argsort()
            seen_by, seen_at = seen_by[order], seen_at[order]
            seen_starts = np.searchsorted(seen_at, starts)
            bounds = centres @ users.T + radii[:, None] * np.linalg.norm(users, axis=1)
            for i, bound in enumerate(bounds):
                rows = np.flatnonzero(bound >= worst)
                if not len(rows):
                    continue
                scores = users[rows] @ factors[starts[i] : starts[i + 1]].T
                known = slice(seen_starts[i], seen_starts[i + 1])
                at = np.searchsorted(rows, seen_by[known]).clip(max=len(rows) - 1)
                here = rows[at] == seen_by[known]
                scores[at[here], seen_at[known][here] - starts[i]] = -np.inf
                up = scores.max(axis=1) >= worst[rows]
                rows, found = rows[up], _packed(scores[up], ids[starts[i] : starts[i + 1]])
                best[rows] = np.partition(np.hstack([best[rows], found]), -k, axis=1)[:, -k:]
                worst[rows] = _unpacked(best[rows, 0])[0]
            scores, items = _unpacked(best)
            columns = [pa.array(list(items), pa.list_(pa.int32())), pa.array(list(scores), pa.list_(pa.float32()))]
            yield pa.record_batch([batch.column("id"), batch.column("features"), *columns], names=["id", "features", "items", "scores"])

    return better


def product_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10, rank: int = 16, max_iter: int = 10
) -> DataFrame:
    """The ``k`` products per visitor that suit best and that they have not viewed, carted or ordered.

    Alternating least squares learns factors of visitors and products. The result is that of
    scoring every unseen product of the catalogue.
    """
    pairs = cut_lineage(interactions(weblog(spark, data_dir)))
    users = _numbered(pairs, "visitor", "user")
    items = _numbered(pairs, "pid", "item")
    ratings = cut_lineage(pairs.join(users, "visitor").join(items, "pid").select("user", "item", "weight"))
    als = ALS(
        userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=max_iter,
        regParam=0.05, alpha=10.0, seed=42, coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    best = best_unseen(model.userFactors, model.itemFactors, ratings.select("user", "item"), k)
    top = ranking.top_k_per_group(best, ["user"], "score", ["item"], k)
    return top.join(users, "user").join(items, "item").select("visitor", F.col("rank").cast("int"), "pid", "score")


COUNTS = ["views", "searches", "carts", "recommended_views"]
PROPENSITY_FEATURES = [*COUNTS, "logged_in", "minutes", "start_hour", "earlier_sessions", "earlier_carts", "earlier_orders"]


def session_features(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: what happened before its first order, earlier sessions, and whether it ordered.

    Lines are first summed per visitor, bucket of ``gap_minutes`` and second of the
    session, then per bucket: a busy visitor's log is spread over buckets, and only the
    bucket of a first order is looked at again. ``active`` tells whether the session had
    any line before its first order.
    """
    gap = gap_minutes * 60
    flag = lambda token: F.col("value").contains(token).cast("int")
    lines = unique_lines(
        W.with_time_text(log), W.param("value", "erUid").alias("visitor"), W.instant_from_text(F.col(W.TIME_TEXT)).alias("ts"),
        flag(W.VIEW_TOKEN).alias("views"), flag(W.SEARCH_TOKEN).alias("searches"), flag(W.CART_TOKEN).alias("carts"),
        flag(W.RECOMMENDED_TOKEN).alias("recommended_views"), flag(W.ORDER_TOKEN).alias("orders"),
        (F.coalesce(W.param("value", "uid"), F.lit("")) != "").cast("int").alias("logged_in"),
    ).transform(keep(F.col("visitor").isNotNull() & F.col("ts").isNotNull()))
    lines = cut_lineage(lines.drop(*LINE_KEY).withColumn("_bucket", sessions.bucket_of("ts", gap)))
    buckets = sessions.bucket_sessions(lines, "visitor", "ts", gap)
    first_orders = lines.where("orders > 0").groupBy("visitor", "_bucket").agg(F.min("ts").alias("ordered_at"))
    session = ["visitor", "session_start"]
    ordered = first_orders.join(buckets, ["visitor", "_bucket"]).groupBy(*session).agg(F.min("ordered_at").alias("ordered_at"))
    # Per bucket: which moment ends the part that may be learned from.
    ends = buckets.join(ordered, session, "left").select("visitor", "_bucket", "session_start", "ordered_at")
    sums = [F.sum(c).alias(c) for c in COUNTS]
    before = (
        lines.join(ends, ["visitor", "_bucket"])
        .where(F.col("ordered_at").isNull() | (F.col("ts") < F.col("ordered_at")))
        .groupBy(*session)
        .agg(*sums, F.max("logged_in").alias("logged_in"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    totals = lines.join(ends, ["visitor", "_bucket"]).groupBy(*session).agg(F.sum("carts").alias("_carts"), F.sum("orders").alias("_orders"))
    earlier = Window.partitionBy("visitor").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    past = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    history = totals.select(
        *session, (F.col("_orders") > 0).cast("double").alias("label"), past(F.lit(1)).alias("earlier_sessions"),
        past(F.col("_carts")).alias("earlier_carts"), past(F.col("_orders")).alias("earlier_orders"),
    )
    joined = history.join(before, session, "left").withColumn("active", F.col("first").isNotNull())
    minutes = (F.unix_seconds("last") - F.unix_seconds("first")) / 60
    hour = F.pmod(F.floor(F.unix_seconds("session_start") / 3600), F.lit(24))
    joined = joined.withColumn("minutes", minutes).withColumn("start_hour", hour)
    return joined.select(
        *session, "label", "active", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PROPENSITY_FEATURES]
    )


def order_propensity_model(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Predict which sessions end in an order from what was known before it.

    Returns every session: ``visitor, session_start, split, label, active``, the features,
    ``probability`` and ``prediction``. A session that opens with its order gives nothing
    to predict from: it is neither learned from nor scored. The split goes by a hash of
    the session, so it does not depend on how the rows are spread.
    """
    data = cut_lineage(session_features(weblog(spark, data_dir)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "visitor", "session_start"), F.lit(1000)) / 1000
    marked = data.withColumn("split", F.when(draw < test_share, "test").otherwise("train"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    scored = pipeline.fit(marked.where("active AND split = 'train'")).transform(marked)
    known = lambda column: F.when(F.col("active"), column)
    return scored.select(
        "visitor", "session_start", "split", "label", "active", *PROPENSITY_FEATURES,
        known(vector_to_array("probability")[1]).alias("probability"), known(F.col("prediction")).alias("prediction"),
    )


def customer_features(rows: DataFrame) -> DataFrame:
    """Per customer: recency, frequency, spend and basket mix over valid retail lines."""
    latest = rows.agg(F.max("day")).scalar()
    baskets = rows.where(F.col("id").isNotNull()).groupBy("id", "day").agg(
        F.sum("price").alias("spend"), F.count_distinct("item").alias("items"), F.sum("num").alias("units")
    )
    per_basket = baskets.groupBy("id").agg(
        F.avg("spend").alias("avg_basket_spend"), F.avg("items").alias("avg_basket_items")
    )
    per_id = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.date_diff(latest, F.max("day")).cast("double").alias("recency_days"),
        F.count_distinct("day").cast("double").alias("frequency"),
        F.sum("price").cast("double").alias("monetary"),
        (F.count_if(F.col("num") < 0) / F.count(F.lit(1))).alias("return_share"),
        F.count_distinct("item_class").cast("double").alias("classes"),
    )
    return per_id.join(per_basket, "id").withColumn("log_monetary", F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))))


SEGMENT_FEATURES = ["recency_days", "frequency", "log_monetary", "avg_basket_spend", "avg_basket_items", "return_share", "classes"]


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Each retail customer with a segment from k-means on standardised features."""
    feats = cut_lineage(customer_features(valid_rows(spark, data_dir)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("id", F.col("segment").cast("int"), *SEGMENT_FEATURES, "monetary")


def minhash_signatures(members: DataFrame, key: str, member: str, hashes: int) -> DataFrame:
    """MinHash signature of each key's member set, as ``hashes`` min-aggregates.

    Partial aggregation keeps one running minimum per hash per task, so a key with a
    huge member set never gathers its members in one place.
    """
    mins = [F.min(F.xxhash64(F.col(member), F.lit(i))).alias(f"h{i}") for i in range(hashes)]
    return members.groupBy(key).agg(F.count(F.lit(1)).alias("members"), *mins)


def hash_digits(signature: str, hashes: int) -> list:
    """The last four bits of each hash of a signature, sixteen hashes to a number."""
    digit = lambda i: F.shiftleft(F.get(signature, F.lit(i)).bitwiseAND(15), 4 * (i % 16))
    return [reduce(Column.bitwiseOR, map(digit, range(at, min(at + 16, hashes)))) for at in range(0, hashes, 16)]


def differing_digits(a: Column, b: Column) -> Column:
    """In how many of their sixteen four-bit digits two numbers differ."""
    bits = a.bitwiseXOR(b)
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
    return F.bit_count(bits.bitwiseAND(0x1111111111111111))


def similar_products(spark: SparkSession, data_dir: str, bands: int = 32, rows_per_band: int = 2, threshold: float = 0.5) -> DataFrame:
    """Pairs of products whose viewer sets have an estimated Jaccard similarity of ``threshold`` or more.

    Signatures have ``bands * rows_per_band`` MinHashes; products become candidates when
    all hashes of some band agree, which a pair at 0.5 misses once in 10,000 times. Products
    seen by the very same visitors have the same signature: they are compared once, as a
    set, and only paired up in the result. A band's bucket is split into blocks that meet
    each other, so no task holds a large bucket. The join itself compares four bits of each
    hash: it leaves out most pairs below the threshold and none above, so few pairs are
    written for the full comparison.
    """
    hashes = bands * rows_per_band
    views = unique_lines(
        weblog(spark, data_dir).where(F.col("value").contains(W.VIEW_TOKEN)),
        W.param("value", "pid").alias("pid"),
        W.param("value", "erUid").alias("visitor"),
    ).transform(keep((F.col("pid") != "") & (F.col("visitor") != "")))
    signed = minhash_signatures(views.select("pid", "visitor").distinct(), "pid", "visitor", hashes)
    signature = F.array(*[f"h{i}" for i in range(hashes)])
    signed = cut_lineage(signed.select("pid", signature.alias("signature"), F.xxhash64(signature).alias("sig")))
    distinct = cut_lineage(signed.groupBy("sig").agg(F.first("signature").alias("signature")))

    band = lambda i: F.xxhash64(F.lit(i), F.slice("signature", i * rows_per_band + 1, rows_per_band))
    digits = F.array(*hash_digits("signature", hashes)).alias("digits")
    rows = distinct.select("sig", digits, F.explode(F.array(*[band(i) for i in range(bands)])).alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BUCKET_BLOCK).alias("blocks"), F.count(F.lit(1)).alias("size"))
    rows = rows.join(sizes.where("size > 1"), "bucket")
    block = F.pmod(F.xxhash64("sig"), "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = rows.select("bucket", F.col("sig").alias("a"), F.col("digits").alias("da"), block.alias("i"), every.alias("j"))
    right = rows.select("bucket", F.col("sig").alias("b"), F.col("digits").alias("db"), block.alias("j"), every.alias("i"))
    differing = reduce(Column.__add__, [differing_digits(F.col("da")[k], F.col("db")[k]) for k in range(-(-hashes // 16))])
    likely = (F.col("a") < F.col("b")) & (differing <= hashes * (1 - threshold))
    candidates = left.join(right, ["bucket", "i", "j"]).where(likely).select("a", "b").distinct()
    one = distinct.select(F.col("sig").alias("a"), F.col("signature").alias("sa"))
    other = distinct.select(F.col("sig").alias("b"), F.col("signature").alias("sb"))
    equal = F.size(F.filter(F.arrays_zip("sa", "sb"), lambda x: x["sa"] == x["sb"]))
    alike = candidates.join(one, "a").join(other, "b").select("a", "b", (equal / hashes).alias("jaccard_estimate"))
    same = distinct.select(F.col("sig").alias("a"), F.col("sig").alias("b"), F.lit(1.0).alias("jaccard_estimate"))
    alike = alike.where(F.col("jaccard_estimate") >= threshold).unionByName(same)

    named = alike.join(signed.select(F.col("sig").alias("a"), F.col("pid").alias("x")), "a")
    named = named.join(signed.select(F.col("sig").alias("b"), F.col("pid").alias("y")), "b")
    in_order = named.where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
    return in_order.select(F.least("x", "y").alias("pid_a"), F.greatest("x", "y").alias("pid_b"), "jaccard_estimate")
