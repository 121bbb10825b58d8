import math
from collections import Counter
from pathlib import Path

import pytest
from llm.corpora import plain_words

from salesrank.llm import language_model
from salesrank.session import local_path, shared_dir


def check_by_counting(docs, rows):
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, []).append(plain_words(text))
    words = Counter(w for t in texts.values() for x in t for w in x)
    total, starts = sum(words.values()), sum(1 for t in texts.values() for x in t if x)
    pairs = {i: [Counter(zip([None, *x], x)) for x in t] for i, t in texts.items()}
    counts = Counter()
    for own in pairs.values():
        for x in own:
            counts.update(x)
    got = language_model.score_documents(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        score = 0.0
        for own in pairs[r["doc_id"]]:
            for (a, b), n in own.items():
                others = counts[a, b] - n
                score += n * math.log(others / (words[a] if a else starts) if others else 0.4 * words[b] / total)
        assert r["log_score"] == pytest.approx(score)
        assert r["n_words"] == sum(map(len, texts[r["doc_id"]]))
        assert r["mean_score"] == (pytest.approx(score / r["n_words"]) if r["n_words"] else None)


@pytest.mark.parametrize("limits", [{}, {"FREQUENT": 3}, {"NUMBERED": 40}])
def test_matches_scores_by_counting(docs, rows, no_docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(language_model, name, value)
    check_by_counting(docs, rows)
    assert language_model.score_documents(no_docs).count() == 0


def test_every_word_counts_for_itself(spark):
    # Made-up words, more than can have short numbers; each stands in two texts, in half of them after the same word.
    texts = [[f"w{i}" for i in range(at, at + 500)] for at in range(0, 70_000, 500)]
    texts += [[f"w{i ^ (i >> 1 & 1)}" for i in range(at, at + 500)] for at in range(0, 70_000, 500)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    check_by_counting(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_pairs_are_counted_where_they_meet(spark, docs):
    folder = Path(local_path(shared_dir(spark)), "salesrank")
    before = set(folder.glob("*"))
    scores = language_model.score_documents(docs)
    assert [path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before] == ["word-counts"]
    # One shuffle for the documents' pairs, one for the sums of very frequent pairs.
    assert scores._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(pair#") == 2
