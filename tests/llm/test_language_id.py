import random
import zlib

import numpy as np
from llm.corpora import SCHEMA
from conftest import write_table

from salesrank.llm.language_id import codewords, document_languages, has_letter, predict_languages, train_language_model

# Invented languages that differ in their letters' frequencies.
SYLLABLES = {"aa": "ka mo ri ta lu", "bb": "sch eng ost ung ver", "cc": "ção nh lh em os", "dd": "ый ов ка но ст"}


def text_in(language: str, seed: int) -> str:
    draw, parts = random.Random(f"{language}{seed}"), SYLLABLES[language].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(40)).capitalize() + "."


def test_learns_from_labels_and_predicts_unseen_texts(spark, docs, rows, no_docs):
    known = [(i, text_in(lang, i), lang, "s", 1) for i in range(30) for lang in SYLLABLES]
    model = train_language_model(spark.createDataFrame(known, SCHEMA), per_language=20)
    unseen = [(i, text_in(lang, i), lang, "s", 1) for i in range(100, 130) for lang in SYLLABLES]
    got = predict_languages(spark.createDataFrame(unseen, SCHEMA), model, ["lang"]).collect()
    assert sum(r["row"]["lang"] == r["lang_pred"] for r in got) >= 0.95 * len(got)

    odd = predict_languages(docs, model, docs.columns).collect()
    assert len(odd) == len(rows)
    for r in odd:
        letters = any(c.isalpha() for c in r["row"]["text"] or "")
        assert (r["lang_pred"] != "und") == letters and 0 <= r["score"] <= 1
    assert predict_languages(no_docs, model, ["doc_id"]).count() == 0


def test_no_labels_give_no_language(spark, docs, no_docs):
    assert train_language_model(no_docs) is None
    assert {r["lang_pred"] for r in predict_languages(docs, None, ["doc_id"]).collect()} == {"und"}


def test_codewords_are_apart():
    for count in (1, 2, 4, 5, 6, 20):
        code = codewords(count)
        assert code.shape[0] == count
        assert len({tuple(row) for row in code.tolist()}) == count
    assert np.abs(codewords(4).sum(axis=0)).max() < 4


def test_letters():
    assert [has_letter(t.encode()) for t in ("", "12 .", "中", "é", "a", "́")] == [False, False, True, True, True, False]


def test_texts_in_no_learned_language_are_told(spark):
    known = [(i, text_in(lang, i), lang, "s", 1) for i in range(30) for lang in ("aa", "bb")]
    model = train_language_model(spark.createDataFrame(known, SCHEMA))
    texts = [(i, text_in(lang, 50 + i), lang, "s", 1) for i in range(20) for lang in SYLLABLES]
    got = predict_languages(spark.createDataFrame(texts, SCHEMA), model, ["lang"]).collect()
    assert all(r["known"] == (r["row"]["lang"] in ("aa", "bb")) for r in got)


def test_held_out_documents_are_never_learned_from(spark, scratch):
    # Labels of held-out documents are wrong on purpose: learning from them would show.
    rows = []
    for i in range(400):
        held, lang = zlib.crc32(str(i).encode()) % 4 == 2, ("aa", "bb")[i % 2]
        rows.append((i, text_in(lang, i), "zz" if held else lang, "s", 1))
    folder = write_table(spark, rows, SCHEMA, scratch, "documents")
    got = {r["doc_id"]: r for r in document_languages(spark, folder).collect()}
    assert len(got) == 400 and sum(r["held_out"] for r in got.values()) > 50
    assert all(r["held_out"] == (rows[i][2] == "zz") and r["lang_pred"] == ("aa", "bb")[i % 2] for i, r in got.items())
