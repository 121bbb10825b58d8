import re
from collections import defaultdict

import pytest
from llm.corpora import invented

from salesrank.llm.mixing import mix_sources


def brute_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share by weight; cut what exceeds a limit and share it again, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        free = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in free:
            target[s] += share * weight[s]
            left += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
    return target


def test_targets_and_words_taken(spark):
    lengths = [(i, 5 + i * 7 % 40, ["s1", "s2", "S", None, "é"][min(i % 9, 4)]) for i in range(900)]
    table = spark.createDataFrame([(i, invented(i, n), s) for i, n, s in lengths], "doc_id long, text string, source string")
    got = mix_sources(table).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    source = {i: s for i, _, s in lengths}
    for r in got:
        assert r["size"] == lengths[r["doc_id"]][1]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == r["copies"] * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]] = r["target"]
    assert targets == pytest.approx(brute_targets(sizes))
    shortest = {s: min((r["size"] for r in got if source[r["doc_id"]] == s and r["copies"] <= targets[s] // sizes[s]), default=1) for s in targets}
    assert all(0 <= targets[s] - taken[s] + 1e-6 < shortest[s] + 1e-6 for s in targets)
    assert sorted(map(tuple, mix_sources(table.repartition(7)).collect())) == sorted(map(tuple, got))


def test_odd_rows(docs, rows, no_docs):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in rows]
    assert sorted(r["size"] for r in got) == sorted(words)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert mix_sources(no_docs).count() == 0


def test_long_documents_and_rows_without_an_id(spark):
    # Made-up sources in which a document near the cut is longer than what is missing.
    rows = [(i, "w " * (900 if i % 25 == 0 else 3 + i % 5), f"s{i % 2}") for i in range(300)]
    rows += [(None, "w " * 20, "none") for _ in range(100)] + [(7, "w " * 21, "same") for _ in range(100)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    groups = defaultdict(list)
    for r in got:
        groups[r["target"], r["source_size"]].append(r)
    assert len(got) == len(rows) and len(groups) == 4
    for (target, size), docs in groups.items():
        missing = target - sum(r["taken"] for r in docs)
        assert -1e-6 <= missing < min((r["size"] for r in docs if r["copies"] <= target // size), default=1) + 1e-6


def test_longer_documents_are_preferred(spark):
    rows = [(i, "w " * (10 if i % 2 else 30), "small" if i < 600 else "large") for i in range(2000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 2)).collect()
    large = [r for r in got if r["doc_id"] >= 600 and r["target"] < r["source_size"]]
    share = {n: sum(r["copies"] for r in large if r["size"] == n) / 700 for n in (10, 30)}
    odds = {n: p / (1 - p) for n, p in share.items()}
    assert 2 < odds[30] / odds[10] < 4.5
