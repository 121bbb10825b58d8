"""Gzipped tar archives of log files, read on executors.

Archives arrive as rows of ``(archive_id, archive_name, landed_at, content)``. Spark
distributes the rows; inside each task, Python's ``tarfile`` streams through one archive
at a time. An archive is readable when its gzip stream ends properly, length and checksum
included. That shows only at its end, so a task reads an archive through before it emits
the lines in bounded batches: decompressing twice costs less than storing all lines until
it is known which of them count. Lines split at LF, CR or CRLF; a last line without an end
still counts.

Archives whose upload broke off can't be read to their end, but what arrived of them can
be unpacked up to the break (:func:`read_broken_archives`).
"""

from __future__ import annotations

import codecs
import gzip
import io
import re
import sys
import tarfile
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "archive_id bigint, archive_name string, member string, line_no bigint, value string, members bigint, lines bigint"
LINE_COLUMNS = ["archive_id", "archive_name", "member", "line_no", "value"]
LINE_SCHEMA = "archive_id bigint, archive_name string, member string, line_no bigint, value string"

BATCH_ROWS = 50_000
READ_BYTES = 1 << 20
UNREADABLE = -1
_READ_ERRORS = (tarfile.TarError, EOFError, OSError, zlib.error, ValueError)


def _records(handle, delimiter: str | None, whole: Callable[[], bool] = lambda: True) -> Iterator[list[str]]:
    """Records of one member, a list for each 1 MiB that is read; by default its lines.

    A last record without an end counts if the member is ``whole`` once it has been read.
    """
    breaks = re.compile("\r\n|\r|\n" if delimiter is None else re.escape(delimiter))
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    carry = ""
    while chunk := handle.read(READ_BYTES):
        carry += decoder.decode(chunk)
        # A CR at a piece's end may be half of a CRLF: it waits for the next piece.
        hold = delimiter is None and carry.endswith("\r")
        parts = breaks.split(carry[:-1] if hold else carry)
        carry = parts.pop() + ("\r" if hold else "")
        yield parts
    parts = breaks.split(carry + decoder.decode(b"", final=True))
    yield parts if parts[-1] and whole() else parts[:-1]


def _members(content: bytes, delimiter: str | None) -> Iterator[tuple[str, Iterator[list[str]]]]:
    """Name and records of each regular member; fails at latest after the last one if the archive is damaged."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        with tarfile.open(fileobj=stream, mode="r|") as archive:
            for member in archive:
                if member.isfile():
                    yield member.name, _records(archive.extractfile(member), delimiter)
        while stream.read(READ_BYTES):  # up to the checksum behind the last member
            pass


def archive_state(content: bytes, delimiter: str | None = None) -> tuple[int, int]:
    """Number of members and of their records; ``UNREADABLE`` members if the archive can't be read to its end."""
    members = records = 0
    try:
        for _, found in _members(content, delimiter):
            members += 1
            records += sum(map(len, found))
    except _READ_ERRORS:
        return UNREADABLE, 0
    return members, records


class BrokenOff(Exception):
    """The compressed data ends before its stream does."""


def unpacked(content: bytes) -> Iterator[bytes]:
    """The decompressed bytes of gzip data in pieces, up to the last one that still arrived.

    Raises ``BrokenOff`` after them if the data ends early, and ``zlib.error`` where it is damaged.
    """
    rest = memoryview(content)
    while rest:
        stream = zlib.decompressobj(wbits=31)
        for start in range(0, len(rest), READ_BYTES):
            piece = rest[start : start + READ_BYTES]
            while not stream.eof and (data := stream.decompress(piece, READ_BYTES)):
                yield data
                piece = stream.unconsumed_tail
            if stream.eof:
                break
        if not stream.eof:
            raise BrokenOff
        # Further streams may follow, after zeros that fill up a block.
        rest = rest[start + len(rest[start : start + READ_BYTES]) - len(stream.unused_data) :]
        while rest and not rest[0]:
            rest = rest[1:]


class _Arrived:
    """What arrived of a broken-off archive, as a file that is read from start to end."""

    def __init__(self, content: bytes):
        self._pieces = unpacked(content)
        self._held = memoryview(b"")
        self._position = 0

    def tell(self) -> int:
        return self._position

    def read(self, size: int) -> bytes:
        found = []
        while size > 0 and (self._held or self._next_piece()):
            found.append(self._held[:size])
            self._held = self._held[size:]
            size -= len(found[-1])
            self._position += len(found[-1])
        return b"".join(found)

    def seek(self, position: int) -> None:
        while self._position < position and self.read(min(position - self._position, READ_BYTES)):
            pass

    def _next_piece(self) -> bool:
        try:
            self._held = memoryview(next(self._pieces, b""))
        except BrokenOff:
            pass
        return bool(self._held)


class _ArrivedMember:
    """The data of one member, as far as it arrived."""

    def __init__(self, stream: _Arrived, size: int):
        self._stream = stream
        self._missing = size

    def read(self, size: int) -> bytes:
        data = self._stream.read(min(size, self._missing))
        self._missing -= len(data)
        return data

    def whole(self) -> bool:
        return self._missing == 0


def is_broken_off(content: bytes) -> bool:
    """Whether gzip data is sound as far as it goes, but ends before its stream does."""
    try:
        for _ in unpacked(content):
            pass
    except BrokenOff:
        return True
    except zlib.error:
        pass
    return False


def _starts_as_tar(content: bytes) -> bool:
    """Whether the first block, if it arrived whole, is a tar header or the end mark of an empty archive."""
    block = _Arrived(content).read(tarfile.BLOCKSIZE)
    if len(block) < tarfile.BLOCKSIZE or not any(block):
        return True
    try:
        return bool(tarfile.TarInfo.frombuf(block, "utf-8", "surrogateescape"))
    except tarfile.HeaderError:
        return False


def recovered_rows(content: bytes) -> Iterator[tuple]:
    """``(member, number, value, None, None)`` for each line that a broken-off archive still holds.

    The last row is ``(None, None, None, members, lines)``.
    Other archives, and broken-off data that is no tar file, give no row at all. A line
    counts if its end arrived, or its whole member.
    """
    if not is_broken_off(content) or not _starts_as_tar(content):
        return
    members = records = 0
    stream = _Arrived(content)
    try:
        with tarfile.open(fileobj=stream, mode="r:") as archive:
            for member in archive:
                if member.isfile():
                    members += 1
                    data = _ArrivedMember(stream, member.size)
                    for number, value in enumerate(chain.from_iterable(_records(data, None, data.whole)), start=1):
                        records += 1
                        yield member.name, number, value, None, None
    except tarfile.TarError:
        pass  # the break
    yield None, None, None, members, records


def _reader(rows_of: Callable[[bytes], Iterator[tuple]]):
    names = [field.split()[0] for field in ROW_SCHEMA.split(", ")]
    kinds = [pa.string() if field.endswith("string") else pa.int64() for field in ROW_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id, name, content in zip(*(batch.column(i) for i in range(3))):
                rows = ((archive_id.as_py(), name.as_py(), *row) for row in rows_of(content.as_py()))
                while held := list(islice(rows, BATCH_ROWS)):
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)

    return read


def _line_reader(delimiter: str | None):
    """The records of readable archives, a batch for each 1 MiB that is read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id, name, content in zip(*(batch.column(i) for i in range(3))):
                data = content.as_py()
                if archive_state(data, delimiter)[0] == UNREADABLE:
                    continue
                for member, found in _members(data, delimiter):
                    number = 1
                    for values in found:
                        same = [pa.repeat(x, len(values)) for x in (archive_id, name, pa.scalar(member))]
                        numbers = pa.array(np.arange(number, number + len(values)))
                        yield pa.record_batch([*same, numbers, pa.array(values, pa.string())], names=LINE_COLUMNS)
                        number += len(values)

    return read


def _spread(archives: DataFrame) -> DataFrame:
    # One archive is one unit of work: spread archives over tasks by id so a few large
    # archives do not share a task.
    n = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.select("archive_id", "archive_name", "content").repartition(n, "archive_id")


def read_archives(archives: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Lines of all readable archives: ``archive_id, archive_name, member, line_no, value``.

    With a ``delimiter``, members are split there instead of at line ends.
    """
    return _spread(archives).mapInArrow(_line_reader(delimiter), LINE_SCHEMA)


def archive_states(archives: DataFrame) -> DataFrame:
    """Per archive ``archive_id, archive_name, readable, members, lines``, with zeros when unreadable."""
    ends = _spread(archives).mapInArrow(_reader(lambda content: iter([(None, None, None, *archive_state(content))])), ROW_SCHEMA)
    return ends.select(
        "archive_id", "archive_name", (F.col("members") != UNREADABLE).alias("readable"),
        F.greatest("members", F.lit(0)).alias("members"), "lines",
    )


def read_broken_archives(archives: DataFrame, dest: str) -> tuple[DataFrame, DataFrame]:
    """Lines that broken-off archives still hold, and one row per such archive.

    Both are written under ``dest`` in one pass. Lines are as of :func:`read_archives`;
    archives are ``archive_id, archive_name, lines``, those without a line included.
    """
    part = F.when(F.col("members").isNull(), "lines").otherwise("archives")
    rows = _spread(archives).mapInArrow(_reader(recovered_rows), ROW_SCHEMA).withColumn("part", part)
    rows.write.partitionBy("part").parquet(dest)
    written = archives.sparkSession.read.schema(f"{ROW_SCHEMA}, part string").parquet(dest)
    lines = written.where("part = 'lines'").select(*LINE_COLUMNS)
    return lines, written.where("part = 'archives'").select("archive_id", "archive_name", "lines")


def content_digest(archives: DataFrame) -> DataFrame:
    """``archive_id, archive_name, landed_at`` with a SHA-256 digest and length of the content."""
    return archives.select(
        "archive_id", "archive_name", "landed_at", F.sha2("content", 256).alias("digest"), F.length("content").alias("size")
    )
