"""Model jobs: held-out accuracy and structural properties, checked by plain Python."""

import re
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from conftest import log_line
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from salesrank.plans import models


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def _views(d):
    df = pd.read_parquet(Path(d) / "weblog.parquet").drop_duplicates(["log_file", "byte_offset"])
    out = defaultdict(set)
    for value in df["value"]:
        if ";act=view;" in value:
            pid = re.search(";pid=([^;]*);", value)
            visitor = re.search(";erUid=([^;]*);", value)
            if pid and visitor and pid.group(1) and visitor.group(1):
                out[pid.group(1)].add(visitor.group(1))
    return out


def test_recommendations_are_unseen_and_ranked(spark, sf):
    recs = models.product_recommendations(spark, sf).toPandas()
    seen = {(r.visitor, r.pid) for r in models.interactions(spark.read.parquet(f"{sf}/weblog.parquet")).collect()}
    assert not any((v, p) in seen for v, p in zip(recs.visitor, recs.pid))
    for _, group in recs.groupby("visitor"):
        assert list(group.sort_values("rank")["rank"]) == list(range(1, len(group) + 1))
        assert len(group) == 10
        assert group.sort_values("rank")["score"].is_monotonic_decreasing


@pytest.mark.parametrize("block", [models.ITEM_BLOCK, 7])
def test_best_unseen_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(models, "ITEM_BLOCK", block)
    draw = np.random.default_rng(2)
    users, items = (draw.integers(-3, 4, (n, 4)).astype(float) for n in (40, 60))
    # One visitor has seen everything, one nothing, one all but three products.
    seen = {(0, i) for i in range(60)} | {(1, i) for i in range(57)} | {(int(u), int(i)) for u, i in draw.integers(3, 40, (300, 2))}
    expected = set()
    for u in range(40):
        left = sorted((-float(users[u] @ items[i]), i) for i in range(60) if (u, i) not in seen)
        expected |= {(u, i, -score) for score, i in left[:10]}
    table = lambda rows: spark.createDataFrame(list(enumerate(rows.tolist())), "id int, features array<float>")
    known = spark.createDataFrame(sorted(seen), "user int, item int")
    assert set(map(tuple, models.best_unseen(table(users), table(items), known, 10).collect())) == expected


def test_little_of_a_large_catalogue_is_scored_for_a_visitor(monkeypatch):
    class Counted(np.ndarray):
        scored = 0

        def __getitem__(self, key):
            rows = super().__getitem__(key)
            Counted.scored += len(rows)
            return rows

    monkeypatch.setattr(models, "USER_BATCH", 1)
    draw = np.random.default_rng(3)
    users, items = (draw.normal(size=(n, 8)).astype(np.float32) for n in (50, 20_000))
    items *= (1 / np.arange(1, 20_001, dtype=np.float32) ** 0.5)[:, None]
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    ids, factors, *groups = models._grouped(np.arange(20_000, dtype=np.int32), items)
    block = SimpleNamespace(value=(ids, factors.view(Counted), *groups))
    seen = [draw.choice(300, 100, replace=False) for _ in users]
    batch = pa.record_batch({
        "id": pa.array(range(50), pa.int32()), "features": pa.array(list(users), pa.list_(pa.float32())),
        "items": pa.array([[-1] * 10] * 50, pa.list_(pa.int32())),
        "scores": pa.array([[-np.inf] * 10] * 50, pa.list_(pa.float32())), "seen": pa.array(seen, pa.list_(pa.int32())),
    })
    found = [items for part in models._better_items(block, 10)([batch]) for items in part.column("items").to_pylist()]
    for user, known, best in zip(users, seen, found):
        scores = items @ user
        scores[known] = -np.inf
        assert set(best) == set(np.argsort(-scores)[:10])
    assert 0 < Counted.scored < 0.1 * 50 * 20_000


def test_propensity_beats_chance_on_held_out_sessions_with_activity(spark, data_root):
    scored = models.order_propensity_model(spark, str(data_root / "sf0.1")).cache()
    test = scored.where("active AND split = 'test'").withColumnRenamed("probability", "p")
    assert test.where("label = 1").count() >= 30
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(test)
    assert auc > 0.7
    assert scored.count() == scored.select("visitor", "session_start").distinct().count()
    # Nothing came before an opening order, so there is nothing to score.
    opening = scored.where("NOT active")
    assert opening.where("probability IS NOT NULL OR label = 0").count() == 0 and opening.count() > 0


def test_segments_cover_each_customer_once(spark, sf):
    seg = models.customer_segments(spark, sf).toPandas()
    assert seg["id"].is_unique
    assert sorted(seg["segment"].unique()) == list(range(5))


def test_similar_products_match_true_overlap(spark, sf):
    views = _views(sf)
    found = {(r.pid_a, r.pid_b): r.jaccard_estimate for r in models.similar_products(spark, sf).collect()}
    for (a, b), est in found.items():
        true = len(views[a] & views[b]) / len(views[a] | views[b])
        assert abs(true - est) <= 0.3
    eligible = list(views)
    for i, a in enumerate(sorted(eligible)):
        for b in sorted(eligible)[i + 1 :]:
            true = len(views[a] & views[b]) / len(views[a] | views[b])
            if true >= 0.9:
                assert (a, b) in found


@pytest.mark.parametrize("block", [4, 1024])
def test_every_pair_from_the_threshold_up_is_found(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(models, "BUCKET_BLOCK", block)
    folder = str(data_root / "sf0.1")
    views = [(pid, visitor) for pid, visitors in _views(folder).items() for visitor in visitors]
    views = spark.createDataFrame(pd.DataFrame(views, columns=["pid", "visitor"]))
    signed = models.minhash_signatures(views, "pid", "visitor", 64).drop("members").toPandas().set_index("pid").sort_index()
    hashes, pids = signed.to_numpy(), list(signed.index)
    expected = set()
    for i, pid in enumerate(pids):
        alike = (hashes[i + 1 :] == hashes[i]).mean(axis=1) >= 0.5
        expected |= {(pid, pids[i + 1 + j]) for j in alike.nonzero()[0]}
    assert {(r.pid_a, r.pid_b) for r in models.similar_products(spark, folder).collect()} == expected


def test_products_with_one_shared_viewer_are_found(spark, scratch):
    # Made-up views: five products seen by one visitor only, and one seen by others.
    seen = [(f"P{i}", "v1") for i in range(5)] + [("Q", "v2"), ("Q", "v3")]
    rows = [("f", i, log_line(f";act=view;pid={pid};", visitor=visitor)) for i, (pid, visitor) in enumerate(seen)]
    spark.createDataFrame(rows, "log_file string, byte_offset bigint, value string").write.parquet(f"{scratch}/weblog.parquet")
    found = {(r.pid_a, r.pid_b, r.jaccard_estimate) for r in models.similar_products(spark, scratch).collect()}
    assert found == {(f"P{i}", f"P{j}", 1.0) for i in range(5) for j in range(i + 1, 5)}


def test_few_pairs_below_the_threshold_are_compared_in_full(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-(1 << 63), 1 << 63, size=(2, 200, 40))
    equal = np.arange(200) % 41
    b[np.arange(40) < equal[:, None]] = a[np.arange(40) < equal[:, None]]
    pairs = spark.createDataFrame([(x.tolist(), y.tolist()) for x, y in zip(a, b)], "a array<long>, b array<long>")
    differing = [models.differing_digits(x, y) for x, y in zip(models.hash_digits("a", 40), models.hash_digits("b", 40))]
    found = np.array([sum(r) for r in pairs.select(*differing).collect()])
    assert len(differing) == 3
    assert all(found <= 40 - equal)
    assert (40 - equal - found).mean() < 2
