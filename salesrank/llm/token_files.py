"""Token ids of a corpus in binary files with compact document boundaries.

Documents are range-partitioned and sorted by id, encoded, and written as files of one
concatenated id array each. Where a document ends, and which id it has, are increasing
numbers; both are kept as Elias-Fano sequences, which need little more than the
theoretical minimum and still return any single entry through a select structure.

A file holds, all little-endian: the mark ``TOKF``; the bytes per token id (2 or 4); the
number of documents without an id; the first document id; the lengths of two Elias-Fano
sections; those sections (document ids from the first on, then document ends); the token
ids. Files of lost or repeated tasks have names of their own and are not in the list of
files that the writing job returns, so readers never see them.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrank.llm.arrays import blocks
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_ID = 1
FILE_IDS = 8 << 20
REMEMBERED = 700_000
# Bytes of a word; longer ones are encoded each time, so a task's memory has a fixed bound.
REMEMBERED_BYTES = 96
_HEAD = "<4sBQqQQ"
_SECTION = "<QQB"


class EliasFano:
    """An immutable sequence of non-decreasing numbers from 0 on.

    Each number's low bits are stored as they are. The high bits are a row of ones, with
    a zero for every step up: number ``i`` has as many zeros before its one as its high
    part says. The position of every 512th one is noted, so an entry is found by
    counting within a short stretch.
    """

    EVERY = 512

    def __init__(self, count: int, last: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.last, self.low_bits, self.low, self.high = count, last, low_bits, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        self.marks = np.searchsorted(ones, np.arange(1, count + 1, self.EVERY))
        self.before = np.r_[0, ones][self.marks]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        count, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // count).bit_length() - 1) if count else 0
        bits = np.unpackbits(values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little")[:, :low_bits]
        steps = (values >> np.uint64(low_bits)).astype(np.int64)
        high = np.zeros(count + (last >> low_bits) + 1, dtype=np.uint8)
        high[steps + np.arange(count)] = 1
        return cls(count, last, low_bits, np.packbits(bits, bitorder="little"), np.packbits(high, bitorder="little"))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, seen = int(self.marks[i // self.EVERY]), int(self.before[i // self.EVERY])
        while seen + int(self.high[at]).bit_count() <= i:
            seen += int(self.high[at]).bit_count()
            at += 1
        inside = np.flatnonzero(np.unpackbits(self.high[at : at + 1], bitorder="little"))[i - seen]
        first = i * self.low_bits
        stored = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        low = stored >> first % 8 & (1 << self.low_bits) - 1
        return (at * 8 + int(inside) - i << self.low_bits) | low

    def values(self) -> np.ndarray:
        steps = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.zeros((self.count, 64), dtype=np.uint8)
        stored = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits]
        bits[:, : self.low_bits] = stored.reshape(self.count, self.low_bits)
        low = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).reshape(self.count)
        return (steps.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        return struct.pack(_SECTION, self.count, self.last, self.low_bits) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, last, low_bits = struct.unpack_from(_SECTION, data)
        rest = np.frombuffer(data, np.uint8, offset=struct.calcsize(_SECTION))
        low = (count * low_bits + 7) // 8
        return cls(count, last, low_bits, rest[:low], rest[low:])


def pack_file(doc_ids: list[int | None], lengths: list[int], ids: bytes, width: int) -> bytes:
    """A file of documents in ascending order of id, those without an id first."""
    missing = sum(i is None for i in doc_ids)
    first = doc_ids[missing] if missing < len(doc_ids) else 0
    numbers = EliasFano.of(np.array([i - first for i in doc_ids[missing:]], dtype=np.uint64)).to_bytes()
    ends = EliasFano.of(np.cumsum(lengths, dtype=np.uint64)).to_bytes()
    return struct.pack(_HEAD, b"TOKF", width, missing, first, len(numbers), len(ends)) + numbers + ends + ids


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes):
        mark, width, self.missing, self.first, numbers, ends = struct.unpack_from(_HEAD, data)
        if mark != b"TOKF":
            raise ValueError("not a token file")
        at = struct.calcsize(_HEAD)
        self.numbers = EliasFano.from_bytes(data[at : at + numbers])
        self.ends = EliasFano.from_bytes(data[at + numbers : at + numbers + ends])
        self.ids = np.frombuffer(data, np.dtype(f"<u{width}"), offset=at + numbers + ends)

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.missing + [self.first + v for v in self.numbers.values().tolist()]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named as Spark names it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class WordEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its words one after the other, so each word
    is encoded once and remembered. If it also lowers case and parts letters from
    punctuation, texts are lowered and marks at the end of a word set apart beforehand,
    which leaves fewer words. New words of letters only go to the tokenizer many at a time
    and are told apart by the tokens that end a word.
    """

    JOINED = 64
    MARK = re.compile(rb"(?<=[A-Za-z])([.,;:!?])(?=\s)")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        before, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = bool(before) and before.normalize_str("AZ") == "az"
        self.parts = bool(splitter) and len(splitter.pre_tokenize_str("a.,")) == 2
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if suffix and piece.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _words(self, text: bytes) -> list[bytes]:
        lowered = text.lower()
        if any(token in lowered for token in self.added):  # added tokens are matched as written
            return text.split()
        plain = lowered if self.lowers else text
        return (self.MARK.sub(rb" \1", plain) if self.parts else plain).split()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}") for e in found]

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words."""
        texts = {w: w.decode() for w in words}
        letters = [w for w, text in texts.items() if text.isalpha()]
        groups = [letters[i : i + self.JOINED] for i in range(0, len(letters), self.JOINED)]
        for group, ids in zip(groups, self._encode([" ".join(map(texts.get, g)) for g in groups])):
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * self.width).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.known.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
        alone = [w for w in texts if w not in self.known]
        self.known.update(zip(alone, [ids.tobytes() for ids in self._encode([texts[w] for w in alone])]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [self._words(t) for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set().union(*words)
        self._learn(new)
        encoded = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for word in [w for w in new if len(w) > REMEMBERED_BYTES]:
            del self.known[word]
        return encoded


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Write documents ``(doc_id, text, ...)`` to files in ``folder``, in ascending order of id.

    ``tokenizer`` is the path of a ``tokenizers`` file whose tokenizer drops white space.
    Every document is followed by ``end_id``. Returns the list of files in order: their
    ``path``, the tokens before them as ``start``, and ``documents`` and ``tokens``. The
    list has one row per file of some ``file_ids`` ids.
    """
    with open(tokenizer, encoding="utf-8") as handle:
        kept = docs.sparkSession.sparkContext.broadcast({"definition": handle.read()})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps a broadcast value between tasks, so later ones know the words of earlier ones.
        worker, context = kept.value, TaskContext.get()
        if "encoder" not in worker:
            worker["encoder"] = WordEncoder(worker["definition"])
        encoder = worker["encoder"]
        end = int(end_id).to_bytes(encoder.width, "little")
        store, path = _open(folder)
        doc_ids, lengths, parts, count = [], [], [], 0

        def finish() -> pa.RecordBatch:
            nonlocal count
            name = f"{context.partitionId():06d}-{context.taskAttemptId()}-{count:05d}.tokens"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(pack_file(doc_ids, lengths, b"".join(parts), encoder.width))
            row = {"part": context.partitionId(), "nth": count, "path": name, "documents": len(lengths), "tokens": sum(lengths)}
            for held in (doc_ids, lengths, parts):
                held.clear()
            count += 1
            return pa.RecordBatch.from_pylist([row])

        store.create_dir(path)
        held = 0
        for part, texts in blocks(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                doc_ids.append(doc_id)
                parts.extend((ids, end))
                lengths.append(len(ids) // encoder.width + 1)
                held += lengths[-1]
                if held >= file_ids:
                    yield finish()
                    held = 0
        if lengths:
            yield finish()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = materialize(
        ordered.mapInArrow(write, "part long, nth long, path string, documents long, tokens long"), f"{folder}-list"
    )
    earlier = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return written.select(
        F.concat(F.lit(f"{folder}/"), "path").alias("path"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"), "documents", "tokens",
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files listed as ``(path, start)`` back: one row per document.

    Returns ``doc_id``; ``start``, the tokens of all documents before it; ``n_tokens``;
    ``ids_crc32``, the checksum of its ids as unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                store, name = _open(path)
                with store.open_input_stream(name) as source:
                    held = TokenFile(source.read())
                ends = held.ends.values().astype(np.int64)
                starts = np.r_[0, ends[:-1]]
                sums = [zlib.crc32(held.ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(held.doc_ids(), pa.int64()), *(pa.array(c, pa.int64()) for c in (starts + start, ends - starts, sums))]
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(F.col("path"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write documents to token files in the shared folder and return what the files hold.

    A null text is an empty one: only its end token. Rows that repeat an id are written
    each, in the order of their texts; rows without an id come first. An empty table
    gives no files and no rows.
    """
    folder = fresh_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer, folder))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of all documents of a data folder; ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return tokenize_to_files(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
