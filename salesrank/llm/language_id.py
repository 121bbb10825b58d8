"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over hashed byte
n-grams predicts whether a text's language has it set. A text gets the language whose
codeword fits the predictions with the smallest loss, each bit weighted by how reliable
its classifier was in training, so a few wrong bits are corrected. Where two codewords
fit almost equally well, the text is flagged as ambiguous.

The classifiers only tell the learned languages apart. A text in another language is told
by its n-grams: those that it has many of are rare in all learned languages.

The classifiers are fitted on the driver to a bounded sample of labelled documents,
``SAMPLE_PER_LANGUAGE`` of each language. Prediction reads every document whole.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.llm.arrays import blocks, shared
from salesrank.sources.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_PER_LANGUAGE = 400
PICKING_GROUPS = 64
FEATURES = 4096
# Brings features to a size at which the classifiers learn fast.
FEATURE_SCALE = np.float32(30)
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6
# Mean log frequency of a text's n-grams in a language, against n-grams that are all equally
# frequent. Texts in a learned language lie above 0 but for scraps, others below -1.
KNOWN_FROM = -1.0

# Letters lower-cased, bytes of non-ASCII characters as they are, all else a space.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)
)
_SEGMENT = 1 << 20


def ngram_features(texts: list[bytes]) -> np.ndarray:
    """Hashed byte trigrams per text: scaled square roots of their shares, one row per text."""
    data = np.frombuffer((b"  " + b"  ".join(texts) + b"  ").translate(_LETTERS), np.uint8)
    ends = np.cumsum([len(t) + 2 for t in texts])
    counts = np.zeros(len(texts) * FEATURES)
    for at in range(0, len(data) - 2, _SEGMENT):
        part = data[at : at + _SEGMENT + 2].astype(np.uint32)
        code = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
        spaces = (part[:-2] == 32) & (part[1:-1] == 32)
        text = np.minimum(np.searchsorted(ends, np.arange(at, at + len(code)), side="right"), len(texts) - 1)
        counts += np.bincount((text * FEATURES + code)[~spaces], minlength=len(counts))
    counts = counts.reshape(len(texts), FEATURES)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(shares, out=shares).astype(np.float32) * FEATURE_SCALE


def has_letter(text: bytes) -> bool:
    return bool(text) and (text.upper() != text.lower() or any(c.isalpha() for c in text.decode(errors="replace")))


def codewords(count: int) -> np.ndarray:
    """Codewords of -1 and 1, one row per language, no two columns alike or opposite.

    Up to five languages get every split of the languages in two (the exhaustive code);
    more get a fixed random code of 16 bits per doubling of their number, redrawn until
    all rows differ in at least a quarter of the bits.
    """
    if count <= 5:
        splits = [s for s in itertools.product((1, -1), repeat=count) if s[0] == 1 and -1 in s]
        return np.array(splits or [[1] * count], dtype=np.float32).T
    bits, draw = 16 * int(np.ceil(np.log2(count))), np.random.default_rng(count)
    while True:
        code = draw.choice(np.array([-1, 1], np.float32), size=(count, bits))
        apart = (bits - code @ code.T) / 2 + bits * np.eye(count)
        if apart.min() >= bits / 4 and (np.abs(code.sum(axis=0)) < count).all():
            return code


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    usual: np.ndarray

    def familiarity(self, features: np.ndarray) -> np.ndarray:
        """How usual each text's n-grams are in the language that they suit best."""
        return (np.square(features / FEATURE_SCALE) @ self.usual.T).max(axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """A share per language and text, from the weighted loss against each codeword."""
        margins = features @ self.weights + self.bias
        loss = np.logaddexp(0, -margins) * self.trust @ (self.code.T > 0) + np.logaddexp(0, margins) * self.trust @ (self.code.T < 0)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return fit / fit.sum(axis=1, keepdims=True)


def fit_languages(features: np.ndarray, labels: list[str], steps: int = 150) -> LanguageModel:
    """Fit one logistic classifier per bit by accelerated gradient descent."""
    languages = sorted(set(labels))
    code = codewords(len(languages))
    index = {name: i for i, name in enumerate(languages)}
    rows = np.array([index[x] for x in labels], dtype=np.int64)
    share = (1 / np.bincount(rows))[rows][:, None].astype(np.float32) / len(languages)
    wanted = code[rows]
    x = features
    w = np.zeros((features.shape[1], code.shape[1]), np.float32)
    b = np.zeros(code.shape[1], np.float32)
    ahead, ahead_b, rate = w, b, np.float32(4 / FEATURE_SCALE**2)
    for step in range(steps):
        pull = -wanted / (1 + np.exp(np.clip(wanted * (x @ ahead + ahead_b), -50, 50))) * share
        new, new_b = ahead - rate * (x.T @ pull + np.float32(1e-4) * ahead), ahead_b - rate * pull.sum(axis=0)
        speed = np.float32(step / (step + 3))
        ahead, ahead_b, w, b = new + speed * (new - w), new_b + speed * (new_b - b), new, new_b
    right = (((x @ w + b) * wanted > 0) * share).sum(axis=0)
    shares = np.square(x / FEATURE_SCALE)
    usual = np.stack([shares[rows == i].mean(axis=0) for i in range(len(languages))])
    # An n-gram that a language's sample lacks counts as a hundredth of an even share.
    usual = np.log(0.99 * usual * FEATURES + 0.01).astype(np.float32)
    return LanguageModel(languages, code, w, b, np.clip(2 * right - 1, 0.01, 1).astype(np.float32), usual)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches):
        found = ngram_features(texts).astype(np.float16)
        yield pa.record_batch([part.column("lang"), pa.array([f.tobytes() for f in found], pa.binary())], names=["lang", "features"])


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from documents ``(doc_id, text, lang)``; none with a label and text give no model.

    At most ``per_language`` documents of each language are read, those first by a hash
    of their id. They are picked from the first of each of ``PICKING_GROUPS`` groups, so
    that a frequent language never meets in one task.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    first = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order)) <= per_language
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    grouped = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PICKING_GROUPS)).alias("group"))
    chosen = grouped.withColumn("first", first("lang", "group")).where("first").withColumn("first", first("lang")).where("first")
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = sample.select("lang", "text").mapInArrow(_sample_features, "lang string, features binary").collect()
    if not rows:
        return None
    features = np.frombuffer(b"".join(r["features"] for r in rows), np.float16).reshape(len(rows), FEATURES)
    return fit_languages(features.astype(np.float32), [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The language of each text of ``docs``.

    Returns ``row``, a struct of the columns named in ``keep``; ``lang_pred``; ``score``
    from 0 to 1; ``ambiguous``, where the best language has a score below 0.6; ``known``,
    false where the text seems to be in none of the learned languages. A text that is null
    or has no letter is ``und`` with score 0 and not known, as is every text without a
    model. Of languages with equal scores the first in code point order is taken. Repeated
    rows are read each, texts may be of any length, and an empty table gives no rows.
    """
    learned_model = shared(docs.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = learned_model()
        for part, texts in blocks(batches):
            names, scores, known = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            if learned:
                features = ngram_features(texts)
                shares = learned.scores(features)
                readable = [has_letter(t) for t in texts]
                names = [learned.languages[i] if ok else UNKNOWN for i, ok in zip(shares.argmax(axis=1), readable)]
                scores = np.where(readable, shares.max(axis=1), 0.0).astype(float)
                known = np.array(readable, dtype=bool) & (learned.familiarity(features) >= KNOWN_FROM)
            unsure = (scores < AMBIGUOUS_BELOW) & np.array([n != UNKNOWN for n in names], dtype=bool)
            yield pa.record_batch(
                [part.column("row"), pa.array(names, pa.string()), pa.array(scores), pa.array(unsure), pa.array(known)],
                names=["row", "lang_pred", "score", "ambiguous", "known"],
            )

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(predict, f"row {kind}, lang_pred string, score double, ambiguous boolean, known boolean")


def held_out() -> Column:
    """One document in four, by a checksum of its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of a data folder, learned from three quarters of its labels.

    Returns ``doc_id, held_out, lang_pred, score, ambiguous``.
    """
    docs = documents(spark, data_dir)
    model = train_language_model(docs.where(~held_out()))
    found = predict_languages(docs.withColumn("held_out", F.coalesce(held_out(), F.lit(False))), model, ["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "ambiguous")
