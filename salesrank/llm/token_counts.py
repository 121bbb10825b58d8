"""Token counts of documents for a byte-pair vocabulary with word pieces.

The vocabulary is a sentencepiece model of the BPE kind. Texts are cut into pre-tokens
at spaces, which no piece crosses. Pre-tokens not met before are encoded together as one
ragged array: in every round each sequence merges its lowest-ranked pair, all sequences
at the same time, until none has a pair left, and the surviving symbols are counted.
Counts are remembered while a task runs, so a frequent word is encoded once.

Text without spaces makes long pre-tokens. They are cut between characters that no piece
holds side by side, as no merge can reach across. What stays long is merged pair by pair
from a priority queue, in a time that grows little faster than its length.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.llm.arrays import blocks, shared
from salesrank.sources.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
LIMIT_TOKENS = 4096
REMEMBERED = 400_000
# Longer pre-tokens are cut up and not remembered, so a task's memory has a fixed bound.
LONG = 64
_PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NO_RANK = np.int32(2**31 - 1)


class PieceRanks:
    """Merge ranks of a vocabulary, as arrays that tasks search.

    ``pieces`` are the vocabulary's ordinary pieces in order of rank, best first.
    Symbols are numbered: first the pieces by rank, then characters that occur inside
    pieces but are none themselves.
    """

    def __init__(self, pieces: list[str]):
        number = {piece: i for i, piece in enumerate(pieces)}
        for piece in pieces:
            for character in piece:
                number.setdefault(character, len(number))
        self.width = np.int64(len(number) + 1)
        self.lookup: dict[int, int] = {}
        self.known = len(pieces)
        pairs = {}
        for rank, piece in enumerate(pieces):
            for cut in range(1, len(piece)):
                left, right = number.get(piece[:cut]), number.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * int(self.width) + right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)
        # Where merges with a piece all rank after it, its pairs can be merged at once
        # throughout a sequence: no merge can come in between.
        self.at_once = np.ones(len(pieces), dtype=bool)
        for side in (self.pairs // self.width, self.pairs % self.width):
            earlier = side[(side < len(pieces)) & (self.ranks < side)]
            self.at_once[earlier] = False
        characters = {c: i for c, i in number.items() if len(c) == 1}
        self.points = np.array(sorted(map(ord, characters)), dtype=np.int64)
        self.symbols = np.array([characters[chr(p)] for p in self.points.tolist()], dtype=np.int64)
        neighbours = {ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(neighbours), dtype=np.int64)

    @classmethod
    def from_model(cls, path: str) -> PieceRanks:
        """Read a sentencepiece model file; control and byte pieces take no part in merges."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
        return cls([model.id_to_piece(i) for i in sorted(ids, key=lambda i: (-model.get_score(i), i))])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == wanted), self.ranks[at], _NO_RANK)

    def count(self, sequences: list[str]) -> np.ndarray:
        """Tokens of each non-empty sequence; a character outside the vocabulary is one per byte."""
        owners, parts, tokens = [], [], np.zeros(len(sequences), dtype=np.int64)
        for i, sequence in enumerate(sequences):
            for part in [sequence] if len(sequence) <= LONG else self.cut(sequence):
                if len(part) > LONG:
                    tokens[i] += self.count_long(part)
                else:
                    owners.append(i)
                    parts.append(part)
        np.add.at(tokens, np.array(owners, dtype=np.int64), self.count_together(parts))
        return tokens

    def cut(self, sequence: str) -> list[str]:
        """Parts that no merge joins."""
        points = np.frombuffer(sequence.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        beside = points[:-1] << 32 | points[1:]
        at = np.searchsorted(self.neighbours, beside)
        apart = np.append(self.neighbours, -1)[at] != beside
        cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(sequence)]
        return [sequence[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def count_long(self, sequence: str) -> int:
        """Tokens of one long sequence: always merge the best pair, the first of equal ones."""
        if not self.lookup:
            self.lookup = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        found, extra = (x.tolist() for x in self.characters(sequence))
        width, lookup, count = int(self.width), self.lookup, len(found)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        pair = lambda a, b: lookup.get(found[a] * width + found[b]) if found[a] >= 0 and found[b] >= 0 else None
        queue = [(rank, i, found[i], found[i + 1]) for i in range(count - 1) if (rank := pair(i, i + 1)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, left, one, other = heapq.heappop(queue)
            right = after[left]
            if found[left] != one or right >= count or found[right] != other:
                continue
            found[left], extra[left], found[right], extra[right] = rank, 0, None, -1
            after[left] = after[right]
            if after[left] < count:
                before[after[left]] = left
                if (rank := pair(left, after[left])) is not None:
                    heapq.heappush(queue, (rank, left, found[left], found[after[left]]))
            if before[left] >= 0 and (rank := pair(before[left], left)) is not None:
                heapq.heappush(queue, (rank, before[left], found[before[left]], found[left]))
        return sum(extra) + count

    def characters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each character, and the tokens that it takes beyond one if it stays alone."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        symbols = np.where(self.points[at] == points, self.symbols[at], -1)
        extra = np.where(
            (symbols >= 0) & (symbols < self.known), 0, (points > 0x7F) * 1 + (points > 0x7FF) + (points > 0xFFFF)
        )
        return symbols, extra

    def count_together(self, sequences: list[str]) -> np.ndarray:
        """Tokens of each sequence, all merged at the same time."""
        lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        symbols, extra = self.characters("".join(sequences))
        ids = np.repeat(np.arange(len(sequences)), lengths)
        tokens = np.zeros(len(sequences), dtype=np.int64)

        ranks = np.full(len(symbols), _NO_RANK, dtype=np.int32)
        inner = np.flatnonzero(ids[1:] == ids[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            lowest = np.minimum.reduceat(ranks, starts)
            ended = lowest == _NO_RANK
            if ended.any():
                sums = np.add.reduceat(extra, starts) + sizes
                tokens[ids[starts[ended]]] = sums[ended]
                rest = np.repeat(~ended, sizes)
                symbols, extra, ids, ranks = symbols[rest], extra[rest], ids[rest], ranks[rest]
                sizes, lowest = sizes[~ended], lowest[~ended]
                if not len(symbols):
                    break
            merge = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of pairs that overlap, every second one merges, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(merge) != 1])
            place = np.arange(len(merge)) - np.repeat(run, np.diff(np.r_[run, len(merge)]))
            first = np.r_[True, np.diff(ids[merge]) != 0]
            merge = merge[first | (self.at_once[ranks[merge]] & (place % 2 == 0))]
            symbols[merge] = ranks[merge]
            extra[merge] = 0
            keep = np.ones(len(symbols), dtype=bool)
            keep[merge + 1] = False
            merged = merge - np.arange(len(merge))
            symbols, extra, ids, ranks = symbols[keep], extra[keep], ids[keep], ranks[keep]
            changed = np.unique(np.r_[merged, merged[merged > 0] - 1])
            ranks[changed] = _NO_RANK
            changed = changed[changed + 1 < len(ids)]
            changed = changed[ids[changed] == ids[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return tokens


def count_tokens(docs: DataFrame, model_path: str, limit: int = LIMIT_TOKENS) -> DataFrame:
    """Tokens of each document ``(doc_id, text, ...)``, as the model's own library counts them.

    Returns ``doc_id``; ``n_bytes``, the text's UTF-8 bytes; ``n_tokens``, without begin
    and end tokens; ``over_limit``, whether they exceed ``limit``. A null or empty text
    has none. Each row stands for itself, so repeated rows give repeated results. Texts
    may be of any length, with or without spaces. An empty table gives no rows.
    """
    vocabulary = shared(docs.sparkSession, PieceRanks.from_model(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known = vocabulary(), {}
        for part, texts in blocks(batches):
            words = [_PRE_TOKEN.findall(SPACE + t.decode().replace(" ", SPACE)) if t else [] for t in texts]
            new = list(set().union(*words).difference(known))
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, list(set().union(*words))
            if new:
                known.update(zip(new, ranks.count(new).tolist()))
            sizes = pa.array([len(t) for t in texts], pa.int64())
            tokens = pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())
            for word in [w for w in new if len(w) > LONG]:
                del known[word]
            yield pa.record_batch([part.column("doc_id"), sizes, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents of a data folder; ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
