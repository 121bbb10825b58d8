import hashlib

import pytest
from llm.corpora import SCHEMA
from pyspark.sql import functions as F

from salesrank.llm import merkle_manifest
from salesrank.llm.merkle_manifest import manifest


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def plain_leaf(values) -> str:
    encoded = [b"-" if v is None else b"%d:%s" % (len(str(v).encode()), str(v).encode()) for v in values]
    return sha(b"".join(encoded))


def plain_tree(digests: list[str]) -> tuple[str, list[str]]:
    """The top of a tree and the siblings of each leaf, joined."""
    siblings, places = [""] * len(digests), list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(places):
            run = digests[place // 3 * 3 : place // 3 * 3 + 3]
            siblings[leaf] += "".join(run[: place % 3] + run[place % 3 + 1 :])
            places[leaf] = place // 3
        digests = [sha("".join(digests[i : i + 3])) for i in range(0, len(digests), 3)]
    return digests[0], siblings


def plain_manifest(rows) -> list[tuple]:
    """``doc_id, leaf, subroot, root, proof_sha256`` of rows ``(doc_id, source, lang, n_chars, text)``."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), row[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(sources[s])]) for s in names]
    root, above = plain_tree([top for top, _ in trees])
    return [
        (doc_id, leaf, top, root, sha(own + rest))
        for s, (top, paths), rest in zip(names, trees, above)
        for (_, _, leaf, doc_id), own in zip(sorted(sources[s]), paths)
    ]


def test_odd_rows(docs, rows, no_docs):
    got = manifest(docs).collect()
    expected = plain_manifest([(i, source, lang, n, text) for i, text, lang, source, n in rows])
    assert sorted((tuple(r[c] for c in ("doc_id", "leaf", "subroot", "root", "proof_sha256")) for r in got), key=repr) == sorted(expected, key=repr)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    assert manifest(no_docs).count() == 0


@pytest.mark.parametrize("count", [1, 3, 28, 250])
def test_trees_of_many_heights(spark, count):
    rows = [(i, f"text {i}", None, "all" if i < count else f"s{i}", i) for i in range(count + count // 9)]
    got = manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = plain_manifest([(i, source, lang, n, text) for i, text, lang, source, n in rows])
    assert sorted(tuple(r)[:4] for r in got) == sorted(e[:4] for e in expected)
    assert {r["doc_id"]: r["proof_sha256"] for r in got} == {e[0]: e[4] for e in expected}


def test_paths_through_many_blocks(spark, monkeypatch):
    # Blocks of a single run, so that a few leaves make a high tree.
    monkeypatch.setattr(merkle_manifest, "TIERS", 1)
    monkeypatch.setattr(merkle_manifest, "BLOCK", merkle_manifest.FAN)
    test_trees_of_many_heights(spark, 250)


def test_changed_texts_are_found(spark):
    # Made-up deliveries: some texts arrive changed, null or not at all.
    rows = [(i, None if i == 7 else f"text {i}\n", "xx", "ab"[i % 2], 7) for i in range(40)]
    arrived = F.when(F.col("doc_id") % 5 == 0, F.lit("other")).when(F.col("doc_id") != 11, F.col("text"))
    got = manifest(spark.createDataFrame(rows, SCHEMA).withColumn("arrived", arrived), "arrived").collect()
    assert {r["doc_id"] for r in got if not r["verified"]} == {*range(0, 40, 5), 11}


def test_writes_as_often_for_high_trees_as_for_low_ones(spark, monkeypatch):
    written = []
    write = merkle_manifest.materialize
    monkeypatch.setattr(merkle_manifest, "materialize", lambda df, path: written.append(path) or write(df, path))
    for count in (28, 720):
        manifest(spark.createDataFrame([(i, f"text {i}", "xx", "all", i) for i in range(count)], SCHEMA)).count()
        written.append(None)
    low = written.index(None)
    assert len(written) == 2 * (low + 1)
