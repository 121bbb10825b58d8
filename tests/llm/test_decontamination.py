import hashlib

import pytest
from conftest import write_table
from llm.corpora import invented, plain_words

from salesrank.llm.decontamination import contaminated_documents, find_contamination

ITEMS = [("1", invented(2, 120).upper()), ("2", "Two, WORDS"), ("3", None), (None, "again and AGAIN line"), ("4", "-"), ("5", invented(9, 30))]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_search_by_words(spark, docs, rows, no_docs, block_bytes):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    windows = {}
    for item, text in ITEMS:
        words = plain_words(text)
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(item or "")
    expected = []
    for doc_id, text, *_ in rows:
        words, items = plain_words(text), set()
        hit = [False] * len(words)
        for width in {len(w) for w in windows}:
            for i in range(len(words) - width + 1):
                if found := windows.get(tuple(words[i : i + width])):
                    items |= found
                    hit[i : i + width] = [True] * width
        expected.append((str(doc_id), len(words), sum(hit), sorted(items)))
    got = find_contamination(docs, benchmark, ["doc_id", "row"], block_bytes).collect()
    assert sorted((str(r["row"]["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(expected)
    assert find_contamination(no_docs, benchmark, ["doc_id"]).count() == 0
    assert find_contamination(docs, benchmark.limit(0), ["doc_id"]).where("n_hit > 0").count() == 0


def test_items_of_each_document(spark, scratch):
    ten = "one two three four five six seven eight nine ten"
    texts = [(1, f"So {ten.upper()}. yes!"), (2, "Yes"), (3, None), (4, ten[4:])]
    write_table(spark, texts, "doc_id long, text string", scratch, "documents")
    write_table(spark, [(10, ten), (9, "YES"), (8, "")], "item_id long, text string", scratch, "benchmark")
    sha = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert sorted(map(tuple, contaminated_documents(spark, scratch).collect())) == [
        (1, 12, 11, 2, sha("10,9"), True), (2, 1, 1, 1, sha("9"), True), (3, 0, 0, 0, sha(""), False), (4, 9, 0, 0, sha(""), False),
    ]
