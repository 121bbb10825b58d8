import numpy as np
import pytest

from salesrank.llm import near_vectors as near

SCHEMA = "vec_id long, embedding array<float>, label int, node string, key string, cell string"


def brute_links(rows, cosine=0.93) -> list[tuple]:
    """Compare all pairs: ``vec_id, n_links, component_id, kept``."""
    units = []
    for _, vector, label in rows:
        sound = vector and label is not None and None not in vector and np.isfinite(vector).all() and np.any(vector)
        units.append(np.float32(vector).astype(float) / np.linalg.norm(np.float32(vector).astype(float)) if sound else None)
    links, classes = np.zeros(len(rows), int), np.arange(len(rows))
    for i in range(len(rows)):
        for j in range(i):
            alike = units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
            if alike and rows[i][2] == rows[j][2] and units[i] @ units[j] >= cosine:
                links[[i, j]] += 1
                classes[classes == classes[i]] = classes[j]
    ids = {c: min((rows[i][0] for i in np.flatnonzero(classes == c) if rows[i][0] is not None), default=None) for c in classes}
    return sorted(((r[0], n, ids[c], r[0] is not None and r[0] == ids[c]) for r, n, c in zip(rows, links.tolist(), classes)), key=repr)


def joined(spark, rows) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, near.near_vectors(table).collect()), key=repr)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    one = [0.5, 0.25, 1.0]
    vectors = [None, [], [0.0, 0.0, 0.0], [1.0, None, 2.0], [nan, 1.0, 1.0], [inf, 1.0, 1.0], one, one, [2 * x for x in one], one[:2], [1e-30, 0.0, 0.0], [1e30, 1e28, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    rows += [(20, one, None), (21, one, 2), (6, one, 1), (None, one, 1), (None, [0.0, 1.0, 0.0], 3), (-4, [-0.0, 1.0, 0.0], 3)]
    assert joined(spark, rows) == brute_links(rows)
    assert near.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("cell,part", [(2048, 8192), (20, 8192), (20, 7), (10_000, 15)])
def test_clusters_over_many_cells_and_parts(spark, monkeypatch, cell, part):
    monkeypatch.setattr(near, "CELL_VECTORS", cell)
    monkeypatch.setattr(near, "PART_VECTORS", part)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 6))
    # One label and one cluster hold a large part of all vectors.
    which = np.minimum(draw.integers(0, 20, 500), 11)
    vectors = np.float32(centres[which] + draw.normal(scale=0.25, size=(500, 6)))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), 1 if i % 3 else i % 2) for i, v in enumerate(vectors)]
    assert joined(spark, rows) == brute_links(rows)


def test_links_returned_grow_with_vectors_not_pairs():
    units = np.tile([[0.6, 0.8]], (600, 1))
    part = near.Part(0.93)
    part.settle(np.arange(300), np.ones(300, np.int64), units[:300])
    found = [*part.compare(np.arange(300, 600), np.ones(300, np.int64), units[300:]), *part.close()]
    assert sum(b.num_rows for b in found) < 4 * 600
    assert sum(b.column("links").to_numpy().sum() for b in found) == 600 * 599 - 300 * 299
