import hashlib
import random
from collections import defaultdict

from salesrank.llm.exact_duplicates import Owners, exact_duplicates

WHITE = str.maketrans("", "", " \t\n\x0b\x0c\r")


def test_matches_grouping_by_text(docs, rows, no_docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(WHITE)].append((-len(text or ""), doc_id is None, doc_id))
    expected = sorted(
        (doc_id, owner[2], len(members), doc_id == owner[2], hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for owner in [min(members)]
        for _, _, doc_id in members
        if doc_id is not None
    )
    got = [tuple(r) for r in exact_duplicates(docs).collect()]
    assert sorted(r for r in got if r[0] is not None) == expected
    assert len(got) == len(rows)
    assert exact_duplicates(no_docs).count() == 0


def test_trie_keeps_prefixes_apart():
    draw, owners, known = random.Random(3), Owners(), {}
    for i in range(3000):
        text = bytes(draw.choices(b"ab", k=draw.randint(0, 9)))
        owners.add(text, len(text), i, 1)
        known.setdefault(text, []).append(i)
    assert {t: (i, n) for t, _, i, n in owners} == {t: (min(i), len(i)) for t, i in known.items()}
