"""Near-duplicates: documents whose bags of five-word shingles overlap by 0.8 or more.

1. Every text gets a BagMinHash signature. A shingle that occurs ``w`` times covers the
   weights from 0 to ``w``. The weight axis is cut into intervals that double in length,
   and each shingle and interval has a Poisson process of its own, whose points fall on
   random components of the signature. A component keeps the earliest point below the
   shingle's weight. Two texts agree in a component with a probability equal to the
   weighted Jaccard similarity of their bags. Points come in order of time, so a text's
   processes stop as soon as they are later than all of its components.
2. Signatures are cut into bands; texts that share a band fall into one bucket.
3. Within a bucket a maximum spanning tree over the estimated similarities is enough to
   find most classes: a bucket gives a pair per text, however many are alike. Buckets
   beyond ``BUCKET_TEXTS`` are compared in blocks, two at a time, on many tasks.
4. The overlap of each pair is verified on the whole texts. Connected documents form a class.
5. A pair that fails may hide another link between the same two classes. So the texts that
   pairs connect, verified or not, form a cluster, and each cluster of several classes is
   searched exactly: a list of the texts of each shingle gives a text's overlap with all
   others at once. The largest class of a cluster only answers; the other texts seek. A
   task returns one link for each two classes that it joins, so rows grow with texts and
   not with pairs. Clusters beyond ``CELL_BYTES`` are searched in blocks.

Texts with the same words stand as one from the start, so copies cost nothing more.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.llm.arrays import SpanHasher, Words, blocks, numbers, scramble, windows
from salesrank.operators.components import connected_components
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
COMPONENTS = BANDS * BAND_ROWS
# Estimates below this are four standard errors away from the threshold.
LEAST_ESTIMATE = 0.65
BUCKET_TEXTS = 4096
# Shingles of the texts, at home or seeking, that one task compares at a time.
CELL_BYTES = 16 << 20

_ROW_BITS = 11


def shingle_bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text with their number of occurrences: ``(text, shingle, count)``.

    A text of fewer than five words has one shingle of all its words.
    """
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = windows(words.hashes, SHINGLE_WORDS)
    inside = text[: len(whole)] == text[SHINGLE_WORDS - 1 :]
    owner, shingle = [text[: len(whole)][inside]], [whole[inside]]
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)).tolist():
        owner.append(np.array([i]))
        shingle.append(windows(words.hashes[words.bounds[i] : words.bounds[i + 1]], int(sizes[i])))
    keys = np.concatenate(owner).astype(np.uint64) << np.uint64(64 - _ROW_BITS)
    keys = np.sort(keys | np.concatenate(shingle) >> np.uint64(_ROW_BITS))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    counts = np.diff(np.r_[first, len(keys)])
    found = keys[first]
    return (found >> np.uint64(64 - _ROW_BITS)).astype(np.int64), found << np.uint64(_ROW_BITS), counts


def bag_signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures, one row of earliest times per text; infinite without shingles."""
    times = np.full(texts * COMPONENTS, np.inf)
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    which = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.maximum(low, 1.0)
    seeds = scramble(shingle[which] + numbers(21, 64)[level])
    text, weight = text[which], weight[which].astype(float)
    now, drawn, step = np.zeros(len(which)), 0, 1
    while len(text):
        # A few more points of each process that is not yet later than its text's signature.
        draws = scramble(seeds[:, None] + numbers(22, drawn + step)[drawn:])
        waits = -np.log(((draws >> np.uint64(11)) + 0.5) / float(1 << 53)) / (COMPONENTS * length[:, None])
        at = now[:, None] + np.cumsum(waits, axis=1)
        picks = scramble(draws)
        component = (picks >> np.uint64(32)).astype(np.int64) * COMPONENTS >> 32
        height = np.ceil(low[:, None] + length[:, None] * ((picks & np.uint64(0xFFFFFFFF)) + 1.0) / float(1 << 32))
        below = height <= weight[:, None]
        np.minimum.at(times, (text[:, None] * COMPONENTS + component)[below], at[below])
        latest = times.reshape(texts, COMPONENTS).max(axis=1)
        now = at[:, -1]
        open_ = now < latest[text]
        text, weight, low, length, seeds, now = (x[open_] for x in (text, weight, low, length, seeds, now))
        drawn += step
        step = min(2 * step, 64)
    return times.reshape(texts, COMPONENTS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: a key of its words, its band values and one byte per signature component."""
    import xxhash

    hasher = SpanHasher()
    for part, texts in blocks(batches):
        words = Words(texts, hasher)
        times = bag_signatures(*shingle_bags(words), len(texts))
        points = scramble(times.view(np.uint64))
        bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
        for i, factor in enumerate(numbers(23, BAND_ROWS) | np.uint64(1)):
            bands += points[:, i::BAND_ROWS] * factor
        bands = scramble(bands + numbers(24, BANDS)).view(np.int64)
        codes = (points >> np.uint64(56)).astype(np.uint8)
        keys, any_words = [], np.diff(words.bounds) > 0
        for i, text in enumerate(texts):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]].tobytes()
            keys.append(xxhash.xxh3_128_digest(b"w" + own if any_words[i] else b"t" + text))
        yield pa.record_batch(
            [
                part.column("doc_id"),
                pa.array(keys, pa.binary()),
                pa.array([b if ok else [] for b, ok in zip(bands.tolist(), any_words)], pa.list_(pa.int64())),
                pa.array([c.tobytes() for c in codes], pa.binary()),
            ],
            names=["doc_id", "words_key", "bands", "code"],
        )


def spanning_pairs(codes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a maximum spanning forest over the share of equal code bytes."""
    count, pairs = len(codes), []
    best, parent = np.full(count, -1.0), np.zeros(count, dtype=np.int64)
    waiting = np.ones(count, dtype=bool)
    for _ in range(count):
        node = int(np.where(waiting, best, -2).argmax())
        waiting[node] = False
        if best[node] >= LEAST_ESTIMATE:
            pairs.append((int(parent[node]), node))
        alike = (codes == codes[node]).mean(axis=1)
        closer = waiting & (alike > best)
        best[closer], parent[closer] = alike[closer], node
    return pairs


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each bucket's spanning forest, from rows ``(cell, doc_id, code)`` sorted by cell."""

    def pairs(cells: np.ndarray, ids: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        sizes = np.diff(np.r_[starts, len(cells)])
        two = starts[sizes == 2]
        two = two[(codes[two] == codes[two + 1]).mean(axis=1) >= LEAST_ESTIMATE]
        left, right = [ids[two]], [ids[two + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found = np.array(spanning_pairs(codes[start : start + size]), dtype=np.int64).reshape(-1, 2) + start
            left.append(ids[found[:, 0]])
            right.append(ids[found[:, 1]])
        a, b = np.concatenate(left), np.concatenate(right)
        return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = (
            np.asarray(batch.column("cell")),
            np.asarray(batch.column("doc_id")),
            np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, COMPONENTS),
        )
        held = new if held is None else tuple(np.concatenate(x) for x in zip(held, new))
        last = int(np.searchsorted(held[0], held[0][-1]))
        if last:
            yield pairs(*(x[:last] for x in held))
            held = tuple(x[last:] for x in held)
    if held is not None:
        yield pairs(*held)


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pairs worth verifying among ``(doc_id, bands, code)`` with one row per document."""
    rows = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    blocks_each = F.ceil(F.col("texts") / (BUCKET_TEXTS // 2)).cast("int")
    parts = F.when(F.col("texts") <= BUCKET_TEXTS, F.lit(1)).otherwise(blocks_each)
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    cell = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    members = (
        rows.join(shared_buckets, "bucket")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("doc_id", cell.alias("cell"))
    )
    return (
        members.join(signatures.select("doc_id", "code"), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .select("cell", "doc_id", "code")
        .mapInArrow(_bucket_pairs, "a long, b long")
        .distinct()
    )


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its shingles as sorted 32-bit numbers, a repeated shingle once per occurrence."""
    hasher = SpanHasher()
    for part, texts in blocks(batches):
        text, shingle, count = shingle_bags(Words(texts, hasher))
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        code = scramble(np.repeat(shingle, count) + nth.astype(np.uint64)) >> np.uint64(32)
        keys = np.sort(np.repeat(text, count).astype(np.uint64) << np.uint64(32) | code)
        cuts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
        low = keys.astype(np.uint32)
        bags = [low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.record_batch([part.column("doc_id"), pa.array(bags, pa.binary())], names=["doc_id", "bag"])


def _verify(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("bag_a"), batch.column("bag_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (one, other))
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= least * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


def text_bags(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The bags of the documents in pairs: ``doc_id, bag``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The ids grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(needed.hint("merge"), "doc_id", "left_semi")
    bags = materialize(texts.mapInArrow(_bags, "doc_id long, bag binary"), fresh_dir(docs.sparkSession, "bags"))
    return bags.dropDuplicates(["doc_id"])


def verified_pairs(bags: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs ``(a, b)`` whose documents' bags overlap by ``similarity`` or more."""
    return (
        pairs.join(bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")), "a")
        .join(bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")), "b")
        .select("a", "b", "bag_a", "bag_b")
        .mapInArrow(_verify(similarity), "a long, b long")
    )


def joining_links(
    ids: np.ndarray, classes: np.ndarray, home: np.ndarray, seeks: np.ndarray, bags: list[np.ndarray], least: float
) -> list[tuple[int, int]]:
    """Links of seeking texts to texts at home, one for each two classes that they join."""
    places = np.flatnonzero(home)
    sizes = np.array([len(bags[i]) for i in places])
    shingles = np.concatenate([bags[i] for i in places] or [np.empty(0, np.uint32)])
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], np.repeat(np.arange(len(places)), sizes)[order]
    classes, links = classes.copy(), []
    for seeker in np.flatnonzero(seeks).tolist():
        own = classes[seeker]
        if (classes[places] == own).all():
            continue
        first = np.searchsorted(shingles, bags[seeker])
        counts = np.searchsorted(shingles, bags[seeker], side="right") - first
        holders = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[holders], minlength=len(places))
        alike = places[common >= least * (len(bags[seeker]) + sizes - common)]
        joined, nearest = np.unique(classes[alike], return_index=True)
        new = joined != own
        links.extend((int(ids[seeker]), int(ids[alike[i]])) for i in nearest[new])
        classes[np.isin(classes, joined[new])] = own
    return links


def _seek(least: float):
    """Links between classes from rows sorted by cluster and cell."""

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(rows: pa.Table) -> pa.RecordBatch:
            bags = [np.frombuffer(b, np.uint32) for b in rows.column("bag").to_pylist()]
            fields = [rows.column(c).to_numpy() for c in ("doc_id", "class_id", "home", "seeks")]
            links = np.array(joining_links(*fields, bags, least), dtype=np.int64).reshape(-1, 2)
            return pa.record_batch([links.min(axis=1), links.max(axis=1)], names=["a", "b"])

        current, held = None, []
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)) for c in ("cluster", "cell")])
            changes = (np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()
            for start, end in zip([0, *changes], [*changes, batch.num_rows] if batch.num_rows else []):
                if keys[:, start].tolist() != current and held:
                    yield search(pa.Table.from_batches(held))
                    held = []
                current = keys[:, start].tolist()
                held.append(batch.slice(start, end - start))
        if held:
            yield search(pa.Table.from_batches(held))

    return seek


def _named(texts: DataFrame, components: DataFrame, name: str) -> DataFrame:
    """Add the component of each document, by default itself."""
    found = texts.join(components, F.col("doc_id") == F.col("node"), "left")
    return found.withColumn(name, F.coalesce("component", "doc_id")).drop("node", "component")


def links_between_classes(bags: DataFrame, pairs: DataFrame, classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links that join different classes of texts which ``pairs`` connect, verified or not."""
    spark = bags.sparkSession
    sized = bags.select("doc_id", F.octet_length("bag").cast("long").alias("bytes"))
    texts = _named(_named(sized, connected_components(pairs), "cluster"), classes, "class_id")
    texts = materialize(texts, fresh_dir(spark, "text-clusters"))
    by_class = texts.groupBy("cluster", "class_id").agg(F.sum("bytes").alias("bytes"))
    parts = lambda size: F.ceil(size / CELL_BYTES).cast("int")
    clusters = by_class.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("classes"), F.max_by("class_id", F.struct("bytes", "class_id")).alias("largest"),
        parts(F.sum("bytes")).alias("parts"), parts(F.sum("bytes") - F.max("bytes")).alias("seek_parts"),
    )
    clusters = materialize(clusters.where("classes > 1").drop("classes"), fresh_dir(spark, "mixed-clusters"))
    # Cell (i, j) holds part i of all texts at home and part j of those outside the largest class.
    own = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    own_seek = F.pmod(F.xxhash64("doc_id", F.lit(1)), "seek_parts").cast("int")
    across = F.transform(F.sequence(F.lit(0), F.col("seek_parts") - 1), lambda j: F.col("own") * F.col("seek_parts") + j)
    down = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i * F.col("seek_parts") + F.col("own_seek"))
    outside = F.col("class_id") != F.col("largest")
    members = (
        texts.drop("bytes").join(clusters, "cluster").join(bags, "doc_id")
        .withColumns({"own": own, "own_seek": own_seek})
        .withColumn("cell", F.explode(F.when(outside, F.array_union(across, down)).otherwise(across)))
        .withColumn("home", F.floor(F.col("cell") / F.col("seek_parts")) == F.col("own"))
        .withColumn("seeks", outside & (F.col("cell") % F.col("seek_parts") == F.col("own_seek")))
    )
    return (
        members.select("cluster", "cell", "doc_id", "class_id", "home", "seeks", "bag")
        .repartition("cluster", "cell")
        .sortWithinPartitions("cluster", "cell")
        .mapInArrow(_seek(similarity), "a long, b long")
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicates among documents ``(doc_id, text, ...)``.

    Returns one row per input row: ``doc_id``; ``class_id``, the smallest id of its
    class; ``kept``, true for that document. Words are lower-cased runs of letters,
    digits and non-ASCII characters. Texts without words, null and empty ones among
    them, are alike only where they are equal. Rows that repeat an id count as one
    document, of which one row's text is compared. A row without an id gets the class of
    texts with its words, or none. An empty table gives no rows.
    """
    spark = docs.sparkSession
    signed = docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, words_key binary, bands array<long>, code binary")
    signatures = materialize(signed, fresh_dir(spark, "signatures"))
    firsts = signatures.groupBy("words_key").agg(F.min("doc_id").alias("first_id"))
    single = signatures.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    single = single.dropDuplicates(["doc_id"])
    pairs = materialize(candidate_pairs(single), fresh_dir(spark, "candidate-pairs"))
    bags = text_bags(docs, pairs)
    components = connected_components(verified_pairs(bags, pairs, similarity))
    links = materialize(links_between_classes(bags, pairs, components, similarity), fresh_dir(spark, "class-links"))
    if not links.isEmpty():
        stars = components.select(F.col("component").alias("a"), F.col("node").alias("b"))
        components = connected_components(stars.union(links))
    classes = firsts.join(components, F.col("first_id") == F.col("node"), "left").select(
        "words_key", F.coalesce("component", "first_id").alias("class_id")
    )
    # Once written, the classes leave the last join free to split the copies of a frequent text.
    classes = materialize(classes, fresh_dir(spark, "text-classes"))
    return (
        signatures.select("doc_id", "words_key")
        .join(classes, "words_key")
        .select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(False)).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents of a data folder."""
    return near_duplicates(documents(spark, data_dir))
