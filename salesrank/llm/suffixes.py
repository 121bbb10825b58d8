"""Two-stage suffix sorting of byte strings on arrays."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rising(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one is not."""
    out = np.zeros(len(data), dtype=bool)
    if len(data) > 1:
        change = np.flatnonzero(data[1:] != data[:-1])
        up = data[change + 1] > data[change]
        run = np.diff(np.r_[-1, change])
        out[: change[-1] + 1 if len(change) else 0] = np.repeat(up, run)
    return out


def sort_suffixes(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that ``wanted`` marks, ordered by their first ``depth`` bytes.

    Suffixes smaller than their successors are sorted directly. Each of the others is its
    first byte before a smaller suffix, so the others fall into place when the buckets of
    first bytes are scanned from the smallest up: a scanned suffix puts the one before it
    at the end of what its bucket holds so far. Only wanted suffixes and those they
    depend on take part.
    """
    data = np.frombuffer(text, np.uint8)
    up = rising(data)
    # A suffix that is not rising depends on the next one, up to the next rising one.
    place = np.arange(len(data))
    stop = np.minimum.accumulate(np.where(up, place, len(data) - 1)[::-1])[::-1]
    span = np.zeros(len(data) + 1, dtype=np.int32)
    chosen = np.flatnonzero(wanted)
    np.add.at(span, chosen, 1)
    np.add.at(span, stop[chosen] + 1, -1)
    used = np.cumsum(span[:-1]) > 0

    direct = np.flatnonzero(up & used)
    direct = direct[np.argsort(data[direct], kind="stable")]
    edges = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(data) and used[-1]:
        waiting[data[-1]].append(np.array([len(data) - 1]))
    ordered = []
    for byte in range(256):
        falling, at = waiting[byte], 0
        while at < len(falling):  # suffixes that begin with this byte twice follow within the bucket
            before = falling[at] - 1
            before = before[before >= 0]
            before = before[(data[before] == byte) & ~up[before] & used[before]]
            if len(before):
                falling.append(before)
            at += 1
        own = direct[edges[byte] : edges[byte + 1]].tolist()
        own.sort(key=lambda i: text[i : i + depth])
        bucket = np.concatenate([*falling, np.array(own, dtype=np.int64)]).astype(np.int64)
        if not len(bucket):
            continue
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & ~up[before] & used[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]][: len(first)])
        for a, b in zip(cuts.tolist(), np.r_[cuts[1:], len(first)].tolist()):
            waiting[first[a]].append(before[a:b])
    found = np.concatenate(ordered) if ordered else np.empty(0, dtype=np.int64)
    return found[wanted[found]]


def repeated_starts(text: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """Marks wanted starts whose first ``length`` bytes also begin at another wanted start."""
    order = sort_suffixes(text, wanted, length).tolist()
    out = np.zeros(len(text), dtype=bool)
    before, previous = None, None
    for at in order:
        own = text[at : at + length]
        if own == previous:
            out[at] = out[before] = True
        before, previous = at, own
    return out
