import random
import zlib
from collections import defaultdict

import pytest

from salesrank.llm.sharding import shard_by_bytes, shard_starts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """By trying every capacity from the largest group up."""
    capacity = max(sizes)
    while True:
        used, load = 1, 0
        for size in sizes:
            used, load = (used, load + size) if load + size <= capacity else (used + 1, size)
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("count, shards, largest", [(40, 5, 9), (7, 10, 30), (60, 7, 400), (1, 3, 5)])
def test_cuts_reach_the_smallest_capacity(spark, count, shards, largest):
    draw = random.Random(count)
    sizes = [draw.randint(1, 9) for _ in range(count - 1)] + [largest]
    draw.shuffle(sizes)
    starts = shard_starts(spark.createDataFrame([(3 * i, s) for i, s in enumerate(sizes)], "grp long, bytes long"), shards)
    cuts = [0, *(s // 3 for s in starts), count]
    loads = [sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
    assert len(loads) <= shards and min(loads) > 0
    assert max(loads) == smallest_capacity(sizes, shards)


def test_shards_hold_equal_texts_together(docs, rows, no_docs):
    got = shard_by_bytes(docs, 4).collect()
    assert len(got) == len(rows)
    slots, shards = defaultdict(list), defaultdict(set)
    texts = {i: t or "" for i, t, *_ in rows}
    for r in got:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 8, zlib.crc32(text), "bytes")
        slots[r["shard"]].append(r["slot"])
        shards[text].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values()) and set(slots) <= set(range(4))
    assert shard_by_bytes(no_docs).count() == 0
