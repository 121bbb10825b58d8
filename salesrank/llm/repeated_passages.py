"""Removal of long passages that occur more than once in a corpus.

A byte is removed if a string of ``LENGTH`` bytes covers it that also starts anywhere
else, in the same document or another. Suffix sorting finds those strings: equal ones
end up side by side. A corpus does not fit into one suffix array, so its suffixes are
dealt out such that equal strings of ``LENGTH`` bytes meet:

1. The smallest hash of any ``CONTEXT`` bytes inside a string depends on the string
   alone. It is the string's key. Neighbouring starts mostly share it, so a document is
   a row of runs, one every 170 bytes or so.
2. Runs whose key occurs once have no partner and go, unless they can repeat themselves. Equal runs become one fragment
   with a number of copies; its text is cut from one of the documents.
3. The fragments of a key are put into one text, whose suffixes are sorted in two stages
   and compared with their neighbours.
4. What was found is carried back to every copy and merged per document.

A key with very many different fragments (a passage in many surroundings) is not left to
one task: digests of the strings themselves take the place of its key.
"""

from __future__ import annotations

import hashlib
import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.llm.arrays import SpanHasher, blocks
from salesrank.llm.suffixes import repeated_starts
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 400
CONTEXT = 64
# Longer runs are cut, so that a fragment stays small.
RUN_STARTS = 4096
SORT_BYTES = 2 << 20
KEY_FRAGMENTS = 2048

_RUNS = "doc_id long, text_hash long, key long, fragment binary, start long, starts int, again boolean"
_REPEATED = "key long, fragment binary, spans array<int>"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, from minima within blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def string_runs(data: np.ndarray, cuts: np.ndarray, hasher: SpanHasher) -> Iterator[tuple[int, int, int, bool]]:
    """Runs of neighbouring starts whose strings of ``LENGTH`` bytes have one key.

    Yields ``(key, start, starts, again)``. No run crosses a position in ``cuts``.
    ``again`` tells whether the smallest hash occurs twice in the run, as it must where a
    run repeats a string of its own. ``data`` is within the hasher's segment.
    """
    sums = hasher.sums(data)
    values = ((sums[CONTEXT:] - sums[:-CONTEXT]) * hasher.inverses[: len(data) - CONTEXT + 1]).view(np.int64)
    keys = window_minima(values, LENGTH - CONTEXT + 1)
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    edges = np.unique(np.r_[0, changes, cuts[(cuts > 0) & (cuts < len(keys))], len(keys)]).tolist()
    for start, end in zip(edges[:-1], edges[1:]):
        key = keys[start]
        again = np.count_nonzero(values[start : end + LENGTH - CONTEXT] == key) > 1
        for at in range(start, end, RUN_STARTS):
            yield int(key), at, min(RUN_STARTS, end - at), again


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    hasher = SpanHasher()
    step = hasher.segment - LENGTH
    for part, texts in blocks(batches):
        # Texts are hashed together; strings that cross from one into the next are left out.
        data = b"".join(texts)
        view = memoryview(data)
        ends = np.cumsum([len(t) for t in texts])
        borders = np.r_[ends, ends - LENGTH + 1]
        begins, ends = [0, *ends[:-1].tolist()], ends.tolist()
        rows = []
        for at in range(0, len(data) - LENGTH + 1, step):
            piece = np.frombuffer(view[at : at + step + LENGTH - 1], np.uint8)
            for key, start, starts, again in string_runs(piece, borders - at, hasher):
                first = at + start
                owner = bisect_right(begins, first) - 1
                if first + LENGTH <= ends[owner]:
                    digest = xxhash.xxh3_128_digest(view[first : first + starts + LENGTH - 1])
                    rows.append((owner, key, digest, first - begins[owner], starts, again))
        if rows:
            owner, *columns = zip(*rows)
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.bool_())
            own = pa.array(owner, pa.int64())
            yield pa.record_batch(
                [part.column("doc_id").take(own), part.column("text_hash").take(own), *map(pa.array, columns, kinds)],
                names=["doc_id", "text_hash", "key", "fragment", "start", "starts", "again"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the fragments listed beside each text out of it."""
    for part, texts in blocks(batches):
        rows = [
            (f["key"], f["fragment"], f["copies"], f["starts"], text[f["start"] : f["start"] + f["starts"] + LENGTH - 1])
            for text, listed in zip(texts, part.column("fragments").to_pylist())
            for f in listed
        ]
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.binary())
        yield pa.record_batch(
            [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
            names=["key", "fragment", "copies", "starts", "content"],
        )


def _spans(marks: np.ndarray) -> list[int]:
    """Starts and ends of the marked stretches, in turn."""
    return np.flatnonzero(np.diff(np.r_[0, marks.astype(np.int8), 0])).tolist()


def _sort_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of fragments, from rows sorted by key."""

    def repeated(rows: list[dict]) -> pa.RecordBatch:
        text = b"".join(r["content"] for r in rows)
        wanted = np.zeros(len(text), dtype=bool)
        begins = np.cumsum([0, *(len(r["content"]) for r in rows)]).tolist()
        for at, row in zip(begins, rows):
            wanted[at : at + row["starts"]] = True
        found = repeated_starts(text, wanted, LENGTH)
        spans = [
            [0, r["starts"]] if r["copies"] > 1 else _spans(found[at : at + r["starts"]]) for at, r in zip(begins, rows)
        ]
        kept = [(r["key"], r["fragment"], s) for r, s in zip(rows, spans) if s]
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int32()))
        return pa.record_batch(
            [pa.array(c, k) for c, k in zip(zip(*kept) if kept else [()] * 3, kinds)], names=["key", "fragment", "spans"]
        )

    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > SORT_BYTES and row["key"] != held[-1]["key"]:
                yield repeated(held)
                held, size = [], 0
            held.append(row)
            size += len(row["content"])
    if held:
        yield repeated(held)


def _string_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each string that starts in a fragment."""
    import xxhash

    for batch in batches:
        for row in batch.to_pylist():
            view = memoryview(row["content"])
            digests = [xxhash.xxh3_128_digest(view[i : i + LENGTH]) for i in range(row["starts"])]
            count = len(digests)
            yield pa.record_batch(
                [
                    pa.array([row["key"]] * count, pa.int64()), pa.array([row["fragment"]] * count, pa.binary()),
                    pa.array([row["copies"]] * count, pa.int64()), pa.array(range(count), pa.int32()),
                    pa.array(digests, pa.binary()),
                ],
                names=["key", "fragment", "copies", "at", "digest"],
            )


def repeated_fragments(fragments: DataFrame) -> DataFrame:
    """Repeated starts among fragments ``(key, fragment, copies, starts, content, crowd)``.

    Returns ``key, fragment, spans``; the spans are starts and ends of repeated starts in
    turn. ``crowd`` is the number of fragments that share a key.
    """
    columns = ["key", "fragment", "copies", "starts", "content"]
    few = fragments.where(F.col("crowd") <= KEY_FRAGMENTS).select(*columns)
    few = few.repartition("key").sortWithinPartitions("key").mapInArrow(_sort_fragments, _REPEATED)
    strings = (
        fragments.where(F.col("crowd") > KEY_FRAGMENTS)
        .select(*columns)
        .mapInArrow(_string_digests, "key long, fragment binary, copies long, at int, digest binary")
    )
    twice = strings.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
    many = (
        strings.join(twice, "digest", "left_semi")
        .groupBy("key", "fragment")
        .agg(F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("spans"))
    )
    return few.union(many)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches):
        rows = []
        for text, found in zip(texts, part.column("found").to_pylist()):
            removed = np.zeros(len(text) + 1, dtype=np.int32)
            for run in found or ():
                spans = np.array(run["spans"], dtype=np.int64).reshape(-1, 2) + run["start"]
                np.add.at(removed, spans[:, 0], 1)
                np.add.at(removed, spans[:, 1] + LENGTH - 1, -1)
            spans = _spans(np.cumsum(removed[:-1]) > 0)
            edges = [0, *spans, len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(kept), len(spans) // 2, hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (*[pa.int64()] * 3, pa.string(), pa.binary()))]
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.record_batch([part.column("doc_id"), *columns], names=["doc_id", *names])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of documents ``(doc_id, text, ...)``.

    Returns per row: ``doc_id``; ``n_bytes`` of the text; ``n_removed`` bytes in
    ``n_spans`` stretches; ``kept``, the remaining bytes (which may begin or end within a
    character), and their ``kept_sha256``. All copies of a passage go, the first one too.
    Texts shorter than 400 bytes stay whole, null is an empty text, and each row that
    repeats an id stands for itself. An empty table gives no rows.
    """
    spark = docs.sparkSession
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    runs = materialize(named.mapInArrow(_runs, _RUNS), fresh_dir(spark, "passage-runs"))
    seen = runs.groupBy("key").agg(F.count(F.lit(1)).alias("runs"), F.max("again").alias("again"))
    keys = seen.where("runs > 1 or again").select("key")
    paired = materialize(runs.join(keys, "key", "left_semi"), fresh_dir(spark, "passage-pairs"))

    first = F.min(F.struct("doc_id", "text_hash", "start", "starts")).alias("first")
    fragments = paired.groupBy("key", "fragment").agg(F.count(F.lit(1)).alias("copies"), first)
    crowds = fragments.groupBy("key").agg(F.count(F.lit(1)).alias("crowd"))
    wanted = fragments.select("key", "fragment", "copies", "first.*")
    listed = wanted.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("key", "fragment", "copies", "start", "starts")).alias("fragments")
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    once = named.alias("d").join(listed.alias("f"), same).select("d.text", "f.fragments")
    cut = once.mapInArrow(_cut, "key long, fragment binary, copies long, starts int, content binary")
    repeated = materialize(repeated_fragments(cut.join(crowds, "key")), fresh_dir(spark, "passage-fragments"))

    found = (
        paired.select("doc_id", "text_hash", "key", "fragment", "start")
        .join(repeated, ["key", "fragment"])
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "spans")).alias("found"))
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    return (
        named.alias("d")
        .join(found.alias("f"), same, "left")
        .select("d.doc_id", "d.text", "f.found")
        .mapInArrow(_strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of all documents of a data folder."""
    return remove_repeated_passages(documents(spark, data_dir)).drop("kept")
