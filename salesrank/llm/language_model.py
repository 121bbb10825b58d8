"""Scores of documents under a word-pair language model with stupid backoff.

The model is a table of word-pair counts over all documents. A word ``b`` after ``a``
scores ``count(a b) / count(a)``, with the pair counted in other documents only, so that
no text vouches for itself. A pair seen nowhere else backs off to the word alone,
``0.4 * count(b) / words``.

Everything is a join: documents are exploded into pairs, pairs meet their counts, and
scores are summed per document. Every word and every pair has a count of its own. The
``NUMBERED`` most frequent words have short numbers and are broadcast with their counts;
any other word goes by its 64-bit hash, and the counts of such words are found by
a shuffle, so their table grows with the corpus and no task holds it. Documents' pairs are
shuffled once, by pair, and counted where they meet. Pairs of two very frequent words occur
in most documents; there are at most ``FREQUENT`` squared of them, so their counts are
broadcast too and no task gathers a third of the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.llm.arrays import SpanHasher, Words, blocks, shared
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BACKOFF = 0.4
START, FIRST_WORD = 0, 1
NUMBERED = (1 << 16) - FIRST_WORD
FREQUENT = 512


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, n)`` by hash; ``START`` counts the texts that have words."""
    hasher = SpanHasher()
    for _, texts in blocks(batches):
        words = Words(texts, hasher)
        found, counts = np.unique(words.hashes.view(np.int64), return_counts=True)
        starts = np.count_nonzero(np.diff(words.bounds))
        yield pa.record_batch([pa.array(np.r_[START, found]), pa.array(np.r_[starts, counts])], names=["word", "n"])


def _neighbours(words: Words, known: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, first, second)`` of each word and the one before it: their numbers, or hashes where they have none."""
    hashes = words.hashes.view(np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    second = np.where(known[at] == hashes, numbers[at], hashes)
    first = np.r_[START, second[:-1]][: len(second)]
    sizes = np.diff(words.bounds)
    first[words.bounds[:-1][sizes > 0]] = START
    return np.repeat(np.arange(len(sizes)), sizes), first, second


def _numbered_pairs(numbers_of, frequent: bool, per_document: bool = True):
    """Explode documents into ``(doc_id, pair, n)``; a pair is two 16-bit word numbers.

    These are the pairs of two very frequent words if ``frequent``, else all others. If not
    ``per_document``, ``(pair, n)`` is summed over all documents that are read together.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (known, numbers) = SpanHasher(), numbers_of()
        for part, texts in blocks(batches):
            text, first, second = _neighbours(Words(texts, hasher), known, numbers)
            wanted = ((first | second) >> 16 == 0) & ((np.maximum(first, second) < FREQUENT) == frequent)
            keys = np.sort(((text if per_document else 0) << 32 | first << 16 | second)[wanted])
            if not len(keys):
                continue
            cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            found = keys[cuts]
            columns = {"pair": pa.array(found & 0xFFFFFFFF), "n": pa.array(np.diff(np.r_[cuts, len(keys)]))}
            if per_document:
                columns = {"doc_id": part.column("doc_id").take(pa.array(found >> 32)), **columns}
            yield pa.RecordBatch.from_pydict(columns)

    return explode


def _other_pairs(numbers_of):
    """Explode documents into ``(doc_id, first, second, n)`` for pairs with a word that has no number."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (known, numbers) = SpanHasher(), numbers_of()
        for part, texts in blocks(batches):
            rows = np.stack(_neighbours(Words(texts, hasher), known, numbers))
            rows = rows[:, (rows[1] | rows[2]) >> 16 != 0]
            if not rows.shape[1]:
                continue
            rows = rows[:, np.lexsort(rows[::-1])]
            cuts = np.flatnonzero(np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)])
            text, first, second = rows[:, cuts]
            counts = np.diff(np.r_[cuts, rows.shape[1]])
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(text)), pa.array(first), pa.array(second), pa.array(counts)],
                names=["doc_id", "first", "second", "n"],
            )

    return explode


def score_documents(docs: DataFrame) -> DataFrame:
    """Score each document ``(doc_id, text, ...)`` against all others.

    Returns ``doc_id``; ``n_words``; ``log_score``, the sum of the words' natural
    logarithms; ``mean_score`` per word, null without words. A text is scored whole.
    Texts without words, null ones among them, have sum 0. Rows that repeat an id are
    one document with all their words. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    counted = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("seen"))
    counted = materialize(counted, fresh_dir(spark, "word-counts"))
    is_start = F.col("word") == START
    sums = [F.coalesce(F.sum(F.when(which, F.col("seen"))), F.lit(0)) for which in (is_start, ~is_start)]
    starts, total = counted.agg(*sums).first()
    top = counted.where(~is_start).orderBy(F.desc("seen"), "word").limit(NUMBERED).collect()
    hashes = np.array([r["word"] for r in top] or [0], dtype=np.int64)
    order = np.argsort(hashes)
    numbers_of = shared(spark, (hashes[order], order + FIRST_WORD))
    numbered = [(START, starts)] + [(i + FIRST_WORD, r["seen"]) for i, r in enumerate(top)]
    words = spark.createDataFrame(numbered, "word long, seen long")

    columns = "doc_id long, pair long, n long"
    frequent, known = (texts.mapInArrow(_numbered_pairs(numbers_of, frequent=x), columns) for x in (True, False))
    summed = texts.mapInArrow(_numbered_pairs(numbers_of, frequent=True, per_document=False), "pair long, n long")
    frequent = frequent.join(F.broadcast(summed.groupBy("pair").agg(F.sum("n").alias("total"))), "pair")
    # With a word that isn't very frequent, a pair is too rare to crowd one task.
    known = known.withColumn("total", F.sum("n").over(Window.partitionBy("pair"))).unionByName(frequent)
    first, second = F.shiftright("pair", 16), F.col("pair").bitwiseAND(0xFFFF)
    known = known.select("doc_id", first.alias("first"), second.alias("second"), "n", "total")
    others = texts.mapInArrow(_other_pairs(numbers_of), "doc_id long, first long, second long, n long")
    others = others.withColumn("total", F.sum("n").over(Window.partitionBy("first", "second")))

    # A pair seen elsewhere needs the count of its first word only, any other that of its second.
    elsewhere = F.col("total") - F.col("n")
    word = F.when(elsewhere > 0, F.col("first")).otherwise(F.col("second"))
    known, others = (x.select("doc_id", "n", elsewhere.alias("elsewhere"), word.alias("word")) for x in (known, others))
    has_number = F.shiftright("word", 16) == 0
    met = known.unionByName(others.where(has_number)).join(F.broadcast(words), "word")
    met = met.unionByName(others.where(~has_number).join(counted, "word"))
    score = F.when(F.col("elsewhere") > 0, F.col("elsewhere") / F.col("seen")).otherwise(BACKOFF * F.col("seen") / total)
    scored = met.groupBy("doc_id").agg(F.sum("n").alias("n_words"), F.sum(F.col("n") * F.log(score)).alias("log_score"))
    return (
        docs.select(F.col("doc_id").alias("id"))
        .join(scored, F.col("id").eqNullSafe(F.col("doc_id")), "left")
        .select(
            F.col("id").alias("doc_id"),
            F.coalesce("n_words", F.lit(0)).alias("n_words"),
            F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
            (F.col("log_score") / F.col("n_words")).alias("mean_score"),
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents of a data folder."""
    return score_documents(documents(spark, data_dir))
