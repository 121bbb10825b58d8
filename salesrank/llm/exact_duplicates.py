"""Exact duplicates: documents whose texts are equal but for white space.

Texts are partitioned by length and content hash. Each task inserts whole byte strings
into a compressed radix (Patricia) trie whose terminal nodes hold the owner of a text:
the copy that stays. Tries are filled twice. On the side of the scan, each task merges
the copies it sees, so a text that makes up a third of all rows is shuffled once per
task and not once per row. After the shuffle the final trie is built subtree by subtree:
rows arrive sorted by their first bytes, Spark's sort spills what does not fit, and a
subtree leaves memory as soon as rows with other first bytes follow.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.llm.arrays import blocks
from salesrank.sources.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SUBTREE_BYTES = 16
MERGE_BYTES = 24 << 20

_PARTIAL = "text binary, chars long, doc_id long, copies long"
_OWNERS = "text_sha256 string, keep_id long, group_size long"


def _shared_prefix(a: bytes, b: bytes, start: int) -> int:
    """How many bytes of ``a`` equal those of ``b`` from ``start``, by halving."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Owners:
    """A compressed radix trie from texts to ``[-chars, doc_id, copies]``.

    A node is ``[label, owner or None, children by first byte]``. The owner of a text
    has the most characters before white space was removed, then the smallest id; a
    null id comes last.
    """

    def __init__(self):
        self.root: list = [b"", None, {}]
        self.held = 0

    def add(self, text: bytes, chars: int, doc_id: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[2].get(text[at])
            if child is None:
                child = node[2][text[at]] = [text[at:], None, {}]
                self.held += len(text) - at + 200
                at = len(text)
            elif text.startswith(child[0], at):
                at += len(child[0])
            else:
                same = _shared_prefix(child[0], text, at)
                upper = [child[0][:same], None, {child[0][same]: child}]
                node[2][text[at]] = upper
                child[0] = child[0][same:]
                child, at = upper, at + same
            node = child
        owner = (-chars, doc_id is None, doc_id)
        if node[1] is None:
            node[1] = [owner, copies]
        else:
            node[1] = [min(node[1][0], owner, key=lambda o: (o[0], o[1], o[2] or 0)), node[1][1] + copies]

    def __iter__(self):
        """Each text with its owner's characters, id and number of copies."""
        waiting = [(b"", self.root)]
        while waiting:
            prefix, (label, entry, children) = waiting.pop()
            text = prefix + label
            if entry:
                yield text, -entry[0][0], entry[0][2], entry[1]
            waiting.extend((text, child) for child in children.values())


def _partial_rows(owners: Owners) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in owners:
        rows.append(row)
        size += len(row[0])
        if size > 4 << 20:
            yield _partial_batch(rows)
            rows, size = [], 0
    if rows:
        yield _partial_batch(rows)


def _partial_batch(rows: list[tuple]) -> pa.RecordBatch:
    text, chars, ids, copies = zip(*rows)
    columns = [pa.array(text, pa.binary()), *(pa.array(c, pa.int64()) for c in (chars, ids, copies))]
    return pa.record_batch(columns, names=["text", "chars", "doc_id", "copies"])


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies a task sees; the trie is written out whenever it grows large."""
    owners = Owners()
    for part, texts in blocks(batches):
        for text, doc_id in zip(texts, part.column("doc_id").to_pylist()):
            owners.add(text.translate(None, WHITE_SPACE), len(text.decode()), doc_id, 1)
        if owners.held > MERGE_BYTES:
            yield from _partial_rows(owners)
            owners = Owners()
    yield from _partial_rows(owners)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final owners, from rows sorted by their first bytes: one subtree at a time."""

    def finished(owners: Owners) -> pa.RecordBatch:
        rows = [(hashlib.sha256(text).hexdigest(), doc_id, copies) for text, _, doc_id, copies in owners]
        columns = zip(*rows) if rows else ([], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64())
        return pa.record_batch(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["text_sha256", "keep_id", "group_size"]
        )

    subtree, owners = None, Owners()
    for part, texts in blocks(batches):
        fields = [part.column(c).to_pylist() for c in ("chars", "doc_id", "copies")]
        for text, chars, doc_id, copies in zip(texts, *fields):
            if text[:SUBTREE_BYTES] != subtree:
                # Small neighbouring subtrees share a trie; a large one is let go at its end.
                if owners.held > 1 << 20:
                    yield finished(owners)
                    owners = Owners()
                subtree = text[:SUBTREE_BYTES]
            owners.add(text, chars, doc_id, copies)
    yield finished(owners)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches):
        digests = [hashlib.sha256(t.translate(None, WHITE_SPACE)).hexdigest() for t in texts]
        yield pa.record_batch([part.column("doc_id"), pa.array(digests, pa.string())], names=["doc_id", "text_sha256"])


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per different text: ``text_sha256, keep_id, group_size``."""
    merged = docs.select("doc_id", "text").mapInArrow(_merge_copies, _PARTIAL)
    return (
        merged.repartition(F.length("text"), F.xxhash64("text"))
        .sortWithinPartitions(F.substring("text", 1, SUBTREE_BYTES))
        .mapInArrow(_own, _OWNERS)
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Mark the copies among documents ``(doc_id, text, ...)``.

    Returns one row per input row: ``doc_id``; ``keep_id``, the document of the group
    that stays; ``group_size``; ``kept``; ``text_sha256`` of the text without white
    space. Of equal texts the longest original (in characters) stays, then the smallest
    id. A null text equals an empty one. Rows that repeat an id are counted each, and
    share its decision. A null id stays only if its group has no other, as ``kept``.
    Other columns are ignored; an empty table gives no rows.
    """
    keyed = docs.select("doc_id", "text").mapInArrow(_digests, "doc_id long, text_sha256 string")
    return keyed.join(text_owners(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents of a data folder."""
    return exact_duplicates(documents(spark, data_dir))
