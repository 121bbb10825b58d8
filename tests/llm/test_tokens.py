import os
import random
import tempfile
import zlib

import numpy as np
import pytest

from salesrank.llm import token_files
from salesrank.llm.token_counts import PieceRanks, count_tokens

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
MARKED = ["<|endoftext|>x. <|ENDOFTEXT|>", "it's I'LL ΑΣ. a.,b ).", "a\xa0b\x1cc d", "é ́e", "<s> </s> <0x0A>", "ａ１"]


def random_texts(count: int) -> list[str]:
    draw = random.Random(7)
    letters = "aabeeinrstt  \n.,'_-AZ09éß中😀́"
    return MARKED + ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(count)]


def test_counts_are_those_of_the_library(spark, docs, rows, no_docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = count_tokens(docs, PIECES, limit=500).collect()
    expected = [(len((t or "").encode()), len(library.encode(t or ""))) for _, t, *_ in rows]
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in got) == sorted(expected)
    assert all(r["over_limit"] == (r["n_tokens"] > 500) for r in got)
    assert count_tokens(no_docs, PIECES).count() == 0

    texts = list(enumerate(random_texts(2000)))
    got = count_tokens(spark.createDataFrame(texts, "doc_id long, text string"), PIECES).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: len(library.encode(t)) for i, t in texts}


def test_long_texts_without_spaces():
    import time

    import sentencepiece

    library, draw = sentencepiece.SentencePieceProcessor(model_file=PIECES), random.Random(3)
    ranks, start = PieceRanks.from_model(PIECES), time.monotonic()
    texts = ["".join(draw.choices("etaoinshrdlucmfwyp", k=1_000_000)), "".join(draw.choices("中文字符的一是不了人é😀", k=50_000)), "ab" * 5000, "a" * 3001]
    assert ranks.count(["▁" + t for t in texts]).tolist() == [len(library.encode(t)) for t in texts]
    assert time.monotonic() - start < 60


def test_long_words_are_not_remembered():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    encoder, long = token_files.WordEncoder(tokenizer.to_str()), "abcdefgh" * 500
    for _ in range(2):
        got = np.frombuffer(encoder.encode([f"one {long} two".encode()])[0], "<u2").tolist()
        assert got == tokenizer.encode(f"one {long} two", add_special_tokens=False).ids
    assert set(encoder.known) == {b"one", b"two"}


def test_merges_follow_rank_order():
    # "bc" ranks before "ab", so "abc" becomes "a" and "bc"; "aaaaa" merges from the left.
    ranks = PieceRanks(["bc", "ab", "aa", "a", "b", "c"])
    assert ranks.count(["abc", "ab", "aaaaa", "é", "abcab"]).tolist() == [2, 1, 3, 2, 3]


@pytest.mark.parametrize("count, last", [(0, 0), (1, 0), (1, 10**15), (5, 3), (3000, 7), (3000, 2**62)])
def test_elias_fano_round_trip(count, last):
    values = np.sort(np.random.default_rng(count).integers(0, last + 1, count)).astype(np.uint64)
    held = token_files.EliasFano.from_bytes(token_files.EliasFano.of(values).to_bytes())
    assert held.values().tolist() == values.tolist()
    assert [held[i] for i in range(0, count, 11)] == values[::11].tolist()
    with pytest.raises(IndexError):
        held[count]


def test_words_encode_as_whole_texts_do():
    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(WORDS), random_texts(5000)
    encoder = token_files.WordEncoder(tokenizer.to_str())
    got = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode([t.encode() for t in texts])]
    assert got == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_files_hold_all_documents_in_order(docs, rows, no_docs, scratch, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    files = token_files.write_token_files(docs, WORDS, f"{scratch}/tokens", file_ids=1000)
    assert files.count() > 3
    got = token_files.read_token_files(files).orderBy("start").collect()
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    assert token_files.tokenize_to_files(no_docs, WORDS).count() == 0


def test_tasks_of_a_worker_share_the_known_words(spark, scratch, monkeypatch):
    class Marked(token_files.WordEncoder):
        def __init__(self, definition):
            super().__init__(definition)
            os.close(tempfile.mkstemp(prefix="encoder-", dir=scratch)[0])

    monkeypatch.setattr(token_files, "WordEncoder", Marked)
    settings = {"spark.sql.shuffle.partitions": "48", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        texts = random_texts(474)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        files = token_files.write_token_files(docs, WORDS, f"{scratch}/tokens").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(f["documents"] for f in files) == len(texts) and len(files) > 40
    assert 0 < sum(name.startswith("encoder-") for name in os.listdir(scratch)) <= 24


def test_single_documents_can_be_read():
    data = token_files.pack_file([None, -3, 4], [2, 1, 3], np.arange(6, dtype="<u2").tobytes(), 2)
    held = token_files.TokenFile(data)
    assert (len(held), held.doc_ids()) == (3, [None, -3, 4])
    assert [held[i].tolist() for i in range(3)] == [[0, 1], [2], [3, 4, 5]]
