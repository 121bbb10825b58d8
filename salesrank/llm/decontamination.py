"""Benchmark decontamination: find passages of test items in training documents.

The word windows of all benchmark items become a set of hashes that every task holds.
Each task scans the windows of its documents against that set and verifies every hit
word by word, so a hash collision marks nothing. Documents are neither shuffled nor
sampled. The set is broadcast only in blocks of a fixed size: a benchmark larger than
one block takes one pass per block, and the marks of earlier passes are carried along.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.llm.arrays import SpanHasher, Words, blocks, shared, windows
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 10
# A word as a regular expression, for counting words without comparing them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TEXT_BYTES = 8 << 20


class ItemWindows:
    """The windows of a block of benchmark items, by width and hash."""

    def __init__(self, items: list[tuple[str, bytes]], width: int = WINDOW_WORDS):
        self.owners: dict[bytes, set[str]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        hasher = SpanHasher()
        for item_id, text in items:
            words = Words([text], hasher)
            count = len(words.hashes)
            own = min(width, count)
            if own:
                hashes.setdefault(own, []).append(windows(words.hashes, own))
                for first in range(count - own + 1):
                    self.owners.setdefault(words.text(first, own), set()).add(item_id)
        self.known = {w: np.unique(np.concatenate(h)) for w, h in hashes.items()}
        self.maybe = {w: self._bitmap(h) for w, h in self.known.items()}

    @staticmethod
    def _bitmap(hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(1 << 20, dtype=bool)
        out[(hashes >> np.uint64(44)).astype(np.int64)] = True
        return out

    def find(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """Verified windows: first word, width and the items that hold it."""
        for width, known in self.known.items():
            seen = windows(words.hashes, width)
            at = np.flatnonzero(self.maybe[width][(seen >> np.uint64(44)).astype(np.int64)])
            for first in at[np.isin(seen[at], known)].tolist():
                items = self.owners.get(words.text(first, width))
                text = np.searchsorted(words.bounds, first, side="right") - 1
                if items and first + width <= words.bounds[text + 1]:
                    yield first, width, items


def _scan(index):
    """Marks the words inside windows of ``index``, beside the marks made before."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, items = SpanHasher(), index()
        for part, texts in blocks(batches):
            words = Words(texts, hasher)
            change = np.zeros(len(words.hashes) + 1, dtype=np.int32)
            found: list[set[str]] = [set(x or ()) for x in part.column("items").to_pylist()]
            for first, width, owners in items.find(words):
                change[first] += 1
                change[first + width] -= 1
                found[np.searchsorted(words.bounds, first, side="right") - 1] |= owners
            hit = np.cumsum(change[:-1]) > 0
            marks, hits = [], []
            for i, before in enumerate(part.column("marks").to_pylist()):
                own = hit[words.bounds[i] : words.bounds[i + 1]]
                if before:
                    own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                hits.append(int(own.sum()))
                marks.append(np.packbits(own).tobytes() if hits[-1] else None)
            yield pa.record_batch(
                [
                    part.column("row"),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                ],
                names=["row", "n_words", "n_hit", "marks", "items"],
            )

    return scan


def benchmark_blocks(benchmark: DataFrame, limit: int = BLOCK_TEXT_BYTES) -> Iterator[list[tuple[str, bytes]]]:
    """Items ``(item_id, text)`` in blocks of up to ``limit`` text bytes; one item is never parted."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        text = (row["text"] or "").encode()
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((row["id"] or "", text))
        size += len(text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], block_bytes: int = BLOCK_TEXT_BYTES) -> DataFrame:
    """Words of ``docs.text`` that lie in a window of a benchmark item.

    A window is ten neighbouring words of an item, or all words of a shorter item. Words
    are runs of letters, digits and non-ASCII characters with A-Z lower-cased. Returns
    one row per document: ``row``, a struct of the columns named in ``keep``;
    ``n_words``; ``n_hit``, words inside any window; ``items``, the sorted ids of items
    with a window there. A null text has no words, a null item id counts as an empty
    one. Without benchmark items nothing is hit. Repeated rows are searched each, texts may
    be of any length, and an empty table of documents gives no rows.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.struct(*keep).alias("row"), "text", F.lit(None).cast("binary").alias("marks"),
        F.lit(None).cast("array<string>").alias("items"),
    )

    def scanned(source: DataFrame, block: list[tuple[str, bytes]]) -> DataFrame:
        kind = source.schema["row"].dataType.simpleString()
        index = shared(spark, ItemWindows(block))
        return source.mapInArrow(_scan(index), f"row {kind}, n_words long, n_hit long, marks binary, items array<string>")

    pending = None
    for block in benchmark_blocks(benchmark, block_bytes):
        if pending is not None:  # a further block follows: its pass needs the texts again
            whole = found.select(F.struct("row", "text").alias("row"), "text", "marks", "items")
            marked = materialize(scanned(whole, pending), fresh_dir(spark, "benchmark-pass"))
            found = marked.select("row.row", "row.text", "marks", "items")
        pending = block
    return scanned(found, pending).select("row", "n_words", "n_hit", "items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a data folder.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; the digest is
    that of the sorted item ids joined by commas.
    """
    found = find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
