"""Groups of spelling variants: words of a corpus that one edit turns into another.

1. All words are counted; those that occur often enough are the vocabulary.
2. The vocabulary is written into Bloom filters, one for each word length. They are
   blocked: a word sets a few bits of a single 64-bit block, one of ``PATTERNS`` choices of
   bits. Together they take up to
   ``MOST_BLOCKS`` blocks, however large the vocabulary is, and are broadcast.
3. Each task generates the words one edit away from its own and asks the filters. An
   insertion is a deletion seen from the longer word, and a replacement is tried towards
   the larger letter only, so every two words meet once.
4. Only edits that a filter knows are shuffled, to an exact join with the vocabulary. It
   removes false positives, so a crowded filter costs time but never changes the result.
5. A word's form is its commonest near word, if that is common enough. Forms are followed
   to their end by joining the words to themselves, doubling the distance each time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrank.llm.arrays import numbers, scramble, shared
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Basic Latin letters and U+00C0 to U+00FF; every letter is one byte of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A form occurs at least so many times as often as its variant.
FORM_RATIO = 2

MOST_BLOCKS = 1 << 21
BITS_A_WORD, BITS_SET = 16, 5
PATTERNS = 1 << 14
PROBE_WORDS = 256


def word_counts(docs: DataFrame, column: str = "text") -> DataFrame:
    """The vocabulary of texts: ``word, n``, lower-cased from A to Z only."""
    capitals = "".join(map(chr, range(65, 91)))
    words = F.regexp_extract_all(column, F.lit(f"([{LETTERS}]{{{LEAST_LENGTH},}})"))
    # lower() is much faster than translate(), but would change the letters from À on too.
    ascii_only = F.octet_length("word") == F.length("word")
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", capitals, capitals.lower()))
    counts = docs.select(F.explode(words).alias("word")).groupBy(lowered.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


class Hasher:
    """Hashes of words of one length and of all their edits, from sums over their letters.

    Their bits in a filter are looked up in a table, as edits outnumber words by far.
    """

    def __init__(self, most: int):
        self.codes = numbers(41, 256)
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(most, numbers(42, 1)[0] | np.uint64(1))])
        places = numbers(43, PATTERNS)[:, None] >> np.arange(0, 6 * BITS_SET, 6, dtype=np.uint64) & np.uint64(63)
        self.patterns = np.bitwise_or.reduce(np.uint64(1) << places, axis=1)

    def terms(self, letters: np.ndarray) -> np.ndarray:
        return self.codes[letters] * self.powers[: letters.shape[1]]

    def deletions(self, letters: np.ndarray) -> np.ndarray:
        """Sums of each word without its letter ``i``."""
        later = self.codes[letters[:, 1:]] * self.powers[: letters.shape[1] - 1]
        before = np.cumsum(self.terms(letters), axis=1) - self.terms(letters)
        after = np.zeros_like(before)
        after[:, :-1] = np.cumsum(later[:, ::-1], axis=1)[:, ::-1]
        return before + after

    def block_and_bits(self, sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        mixed = scramble(sums)
        bits = self.patterns[(mixed & np.uint64(PATTERNS - 1)).astype(np.int64)]
        return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The places and letters of the words of each length, a few hundred at a time."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for start in range(0, len(places), PROBE_WORDS):
            own = places[start : start + PROBE_WORDS]
            joined = "".join(words[i] for i in own).encode("latin-1")
            yield length, own, np.frombuffer(joined, np.uint8).reshape(-1, length)


def _mark(blocks: dict[int, int]):
    """The filter block and bits of each word."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(max(blocks, default=0))
        for batch in batches:
            for length, _, letters in _by_length(batch.column("word").to_pylist()):
                block, bits = hasher.block_and_bits(hasher.terms(letters).sum(axis=1), blocks[length])
                lengths = np.full(len(block), length)
                yield pa.record_batch([lengths, block, bits.view(np.int64)], names=["length", "block", "bits"])

    return mark


def bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of 64-bit blocks per word length."""
    counts = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(BITS_A_WORD / 64, MOST_BLOCKS / max(1, sum(counts.values())))
    blocks = {length: int(count * share) + 1 for length, count in counts.items()}
    marks = words.select("word").mapInArrow(_mark(blocks), "length long, block long, bits long")
    found = marks.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, block, bits = (found.column(c).to_numpy() for c in ("length", "block", "bits"))
    filters = {}
    for length, size in blocks.items():
        own = lengths == length
        filters[length] = np.zeros(size, np.uint64)
        filters[length][block[own]] = bits[own].view(np.uint64)
    return filters


def _probe(sent):
    """Edits of words that the filters know: ``word, n, edit``."""

    def known(hasher: Hasher, bloom: np.ndarray | None, sums: np.ndarray) -> np.ndarray:
        if bloom is None:
            return np.zeros(sums.shape, dtype=bool)
        block, bits = hasher.block_and_bits(sums, len(bloom))
        return bloom[block] & bits == bits

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = sent()
        hasher = Hasher(max(filters, default=0))
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for length, own, letters in _by_length(words):
                places, edits = [], []
                # Deleting any letter of a run of equal ones gives the same word.
                new = np.ones(letters.shape, dtype=bool)
                new[:, 1:] = letters[:, 1:] != letters[:, :-1]
                for row, at in np.argwhere(known(hasher, filters.get(length - 1), hasher.deletions(letters)) & new).tolist():
                    word = words[own[row]]
                    places.append(own[row])
                    edits.append(word[:at] + word[at + 1 :])
                terms = hasher.terms(letters)
                others = terms.sum(axis=1)[:, None] - terms
                for letter in alphabet:
                    sums = others + hasher.codes[letter] * hasher.powers[:length]
                    for row, at in np.argwhere(known(hasher, filters[length], sums) & (letters < letter)).tolist():
                        word = words[own[row]]
                        places.append(own[row])
                        edits.append(word[:at] + chr(letter) + word[at + 1 :])
                if places:
                    yield pa.record_batch(
                        [pa.array([words[i] for i in places]), counts[places], pa.array(edits)], names=["word", "n", "edit"]
                    )

    return probe


def near_words(words: DataFrame) -> DataFrame:
    """Words of ``(word, n)`` that one insertion, deletion or replacement makes equal.

    One row per word and near word: ``word, near, near_n``.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = sorted(ord(r["letter"]) for r in letters if r["letter"])
    sent = shared(words.sparkSession, (bloom_filters(words), alphabet))
    edits = words.select("word", "n").mapInArrow(_probe(sent), "word string, n long, edit string")
    vocabulary = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = edits.join(vocabulary, F.col("edit") == F.col("near")).select("word", "n", "near", "near_n")
    link = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
    return pairs.select(F.inline(F.array(link("word", "near", "near_n"), link("near", "word", "n"))))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the last form: ``word, root``."""
    spark = forms.sparkSession
    forms = materialize(forms, fresh_dir(spark, "spelling-forms"))
    while True:
        further = forms.select(F.col("word").alias("via"), F.col("form").alias("next"))
        found = forms.select("word", "form").join(further, F.col("form") == F.col("via"), "left").select(
            "word", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")
        )
        forms = materialize(found, fresh_dir(spark, "spelling-forms"))
        if forms.where("moved").isEmpty():
            return forms.select("word", F.col("form").alias("root"))


def spelling_variants(docs: DataFrame, column: str = "text") -> DataFrame:
    """Group the words of texts by spelling.

    Words are runs of Latin letters of at least ``LEAST_LENGTH`` letters that occur at
    least ``LEAST_COUNT`` times. Returns one row per word: ``word``; ``n``, its
    occurrences; ``n_near``, the number of words one edit away; ``form``, the commonest
    of these (of equal ones the first in code point order) if it occurs at least twice as
    often, else null; ``form_n``; ``root``, the last form when forms are followed.

    Null and empty texts have no words, rows count each even where they are repeated, and
    other columns are ignored. Texts may be of any length. An empty table gives no rows.
    """
    spark = docs.sparkSession
    words = materialize(word_counts(docs, column), fresh_dir(spark, "vocabulary"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, fresh_dir(spark, "near-words"))
    roots = _roots(found.where(F.col("form").isNotNull()).select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
