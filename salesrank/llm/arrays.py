"""Documents as byte arrays: helpers for functions that run on Arrow batches.

Texts are handled as UTF-8 bytes. A null text counts as an empty one. Work is done in
blocks of a few megabytes, so a task's memory does not depend on its input's size.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Functions of this module run in Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1024

# Lower-cases A-Z; every ASCII character other than a digit or letter becomes a zero
# byte, which separates words. Bytes of non-ASCII characters are part of words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0 for b in range(256)
)


def shared(spark: SparkSession, value):
    """Broadcast ``value`` with its code; in a task, call the result to get it."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(sent.value)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES):
    """Cut batches into slices of at most ``limit`` text bytes and ``BLOCK_ROWS`` rows, but one row at least.

    Yields ``(slice, texts)`` with the texts as a list of bytes.
    """
    for batch in batches:
        column = batch.column(text)
        if not pa.types.is_binary(column.type) and not pa.types.is_large_binary(column.type):
            large = pa.types.is_large_string(column.type)
            column = column.cast(pa.large_binary() if large else pa.binary())
        sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
        start, ends = 0, np.cumsum(sizes)
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + BLOCK_ROWS, int(np.searchsorted(ends, base + limit, side="right"))))
            part = column.slice(start, stop - start)
            yield batch.slice(start, stop - start), [t or b"" for t in part.to_pylist()]
            start = stop


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(seed: int, count: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit numbers."""
    step = np.uint64(0x9E3779B97F4A7C15)
    return scramble((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 32)) * step)


class SpanHasher:
    """64-bit hashes of many byte ranges of an array in a few passes.

    The hash of ``b[s:e]`` is the sum of ``code(b[i]) * R**(i - s)`` modulo 2**64,
    taken from running sums; ``R`` is odd and so has an inverse.
    """

    def __init__(self, segment: int = 1 << 18):
        self.segment = segment
        root = int(numbers(11, 1)[0]) | 5
        inverse = pow(root, -1, 1 << 64)
        self.codes = numbers(12, 256)
        self.powers = self._powers(root)
        self.inverses = self._powers(inverse)

    def _powers(self, root: int) -> np.ndarray:
        out = np.full(self.segment + 1, root, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums for ``data`` (at most ``segment`` bytes), one longer than it."""
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((sums[ends] - sums[starts]) * self.inverses[starts])


def hash_words(data: bytes, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of ``data``, in which zero bytes part words.

    The data is read in segments cut between words; a word longer than a segment is
    hashed by itself.
    """
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    at = 0
    while at < len(data):
        end = min(at + hasher.segment, len(data))
        if end < len(data) and data[end]:
            cut = data.rfind(b"\0", at, end)
            if cut < 0:
                end = data.find(b"\0", end)
                end = len(data) if end < 0 else end
                digest = hashlib.blake2b(memoryview(data)[at:end], digest_size=8).digest()
                starts.append(np.array([at]))
                hashes.append(np.frombuffer(digest, np.uint64))
                at = end
                continue
            end = cut + 1
        part = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(part) + 2, dtype=np.int8)
        inside[1:-1] = part != 0
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        starts.append(first + at)
        hashes.append(hasher.spans(hasher.sums(part), first, last))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


class Words:
    """The words of a list of texts: lower-cased runs of letters, digits and non-ASCII characters.

    ``data`` holds the texts with words parted by zero bytes; ``starts`` and ``hashes``
    have an entry per word; text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: list[bytes], hasher: SpanHasher):
        self.data = b"\0".join(texts).translate(WORD_BYTES)
        self.starts, self.hashes = hash_words(self.data, hasher)
        offsets = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
        self.bounds = np.searchsorted(self.starts, offsets)

    def text(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, joined by spaces."""
        end = self.starts[first + count] if first + count < len(self.starts) else len(self.data)
        return b" ".join(w for w in self.data[self.starts[first] : end].split(b"\0") if w)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` neighbouring words, in their order."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(numbers(13, width) | np.uint64(1)):
        out += hashes[i : i + count] * factor
    return scramble(out)
