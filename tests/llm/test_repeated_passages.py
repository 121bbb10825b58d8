import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from salesrank.llm import repeated_passages
from salesrank.llm.suffixes import repeated_starts, sort_suffixes

LENGTH = repeated_passages.LENGTH


def brute(texts: list[bytes]) -> list[tuple]:
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for text in texts:
        removed = np.zeros(len(text) + 2, dtype=int)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                removed[i + 1] += 1
                removed[i + LENGTH + 1] -= 1
        gone = np.cumsum(removed)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone[1:]].tobytes()
        spans = int((gone[1:] & ~gone[:-1]).sum())
        out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("key_fragments", [repeated_passages.KEY_FRAGMENTS, 1])
def test_removes_what_a_full_search_removes(docs, rows, no_docs, monkeypatch, key_fragments):
    monkeypatch.setattr(repeated_passages, "KEY_FRAGMENTS", key_fragments)
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got) == brute(
        [(t or "").encode() for _, t, *_ in rows]
    )
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_suffixes_are_sorted():
    draw = random.Random(2)
    for _ in range(1500):
        text = bytes(draw.choices(b"abz"[: draw.randint(1, 3)], k=draw.randint(1, 50)))
        wanted, depth = np.array([draw.random() < 0.6 for _ in text]), draw.choice([1, 3, 80])
        order = sort_suffixes(text, wanted, depth).tolist()
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        assert [text[i : i + depth] for i in order] == sorted(text[i : i + depth] for i in order)
    assert repeated_starts(b"abcabd", np.ones(6, dtype=bool), 2).tolist() == [True, False, False, True, False, False]
