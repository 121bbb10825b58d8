from collections import Counter

import numpy as np
import pytest
from llm.corpora import invented, plain_words

from salesrank.llm import near_duplicates as near
from salesrank.llm.arrays import numbers
from salesrank.operators.components import connected_components


def bag(text) -> Counter:
    words = plain_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter({text or "": 1})


def brute_classes(texts: dict[int, str]) -> dict[int, int]:
    """Compare all pairs; the smallest id names a class."""
    bags, label = {i: bag(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            common = sum((bags[a] & bags[b]).values())
            if a < b and common >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - common):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return label


def test_odd_rows(docs, rows, no_docs):
    got = near.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    expected = brute_classes({i: t for i, t, *_ in rows if i is not None})
    assert {r["doc_id"]: r["class_id"] for r in got if r["doc_id"] is not None} == expected
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["class_id"]) for r in got)
    assert near.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("bucket,cell", [(near.BUCKET_TEXTS, near.CELL_BYTES), (8, 3000)])
def test_families_of_edited_copies(spark, monkeypatch, bucket, cell):
    monkeypatch.setattr(near, "BUCKET_TEXTS", bucket)
    monkeypatch.setattr(near, "CELL_BYTES", cell)
    texts, draw = {}, np.random.default_rng(5)
    for i in range(120):
        words = invented(i % 3, 150).split()
        for at in draw.choice(150, size=i // 12, replace=False):
            words[at] = f"edit{i}"
        texts[i] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near.near_duplicates(table).collect()} == brute_classes(texts)


def test_families_linked_at_the_threshold(spark):
    # Made-up texts: two families of five close copies each, with links between them near 0.8.
    draw, texts = np.random.default_rng(8), {}
    for pair in range(60):
        base, at = invented(1000 + pair, 300).split(), draw.permutation(300)
        for i in range(10):
            words = base.copy()
            for place in [*(at[:5] if i >= 5 else []), at[5 + i]]:
                words[place] = f"edit{pair}x{i // 5 if place in at[:5] else i}"
            texts[pair * 10 + i] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near.near_duplicates(table).collect()}
    expected = {}
    for pair in range(60):
        expected |= brute_classes({i: texts[i] for i in range(pair * 10, pair * 10 + 10)})
    assert got == expected


def test_signatures_estimate_weighted_similarity():
    draw, errors = np.random.default_rng(1), []
    for trial in range(40):
        shingles, a = numbers(trial, 80), draw.integers(0, 9, 80)
        b = np.where(draw.random(80) < 0.6, a, draw.integers(0, 9, 80))
        text, weight = np.repeat([0, 1], 80), np.r_[a, b]
        used = weight > 0
        times = near.bag_signatures(text[used], np.r_[shingles, shingles][used], weight[used], 2)
        errors.append((times[0] == times[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60) if i != 30] + [(5, 20)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 if i <= 30 else 31 for i in range(1, 61) if i != 31}


def test_rows_grow_with_texts_not_pairs(spark):
    # Made-up texts: one large group in which every text is like every other, though most not by 0.8.
    draw, texts, words = np.random.default_rng(4), {}, invented(77, 400).split()
    for i in range(400):
        own = words.copy()
        for place in draw.choice(400, size=int(draw.integers(4, 12)), replace=False):
            own[place] = f"edit{i}"
        texts[i] = " ".join(own)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    signed = table.mapInArrow(near._sign, "doc_id long, words_key binary, bands array<long>, code binary")
    pairs = near.candidate_pairs(signed).cache()
    bags = near.text_bags(table, pairs)
    nothing = connected_components(pairs.limit(0))
    links = near.links_between_classes(bags, pairs, nothing).collect()
    assert pairs.count() < 24 * 400 and len(links) < 400
    got = {r["doc_id"]: r["class_id"] for r in near.near_duplicates(table).collect()}
    assert got == brute_classes(texts)
