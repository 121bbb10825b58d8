import re
from collections import Counter

import pytest
from llm.corpora import invented

from salesrank.llm import spelling_variants as spelling


def brute_variants(texts) -> list[tuple]:
    """Form every edit of every word and look it up."""
    counts = Counter()
    for text in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = {letter for w in words for letter in w}
    forms, near = {}, {}
    for w, n in words.items():
        cut = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + x + b[k:] for a, b in cut for x in ("", *letters) for k in (0, 1) if b or not k} - {w}
        found = sorted((x for x in edits if x in words), key=lambda x: (-words[x], x))
        near[w] = len(found)
        forms[w] = found[0] if found and words[found[0]] >= 2 * n else None
    rows = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, near[w], words.get(forms[w])))
    return sorted(rows)


def grouped(spark, texts) -> list[tuple]:
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    return sorted(map(tuple, spelling.spelling_variants(table).collect()), key=lambda r: r[0])


# A single block or pattern of bits makes filters answer yes to far more: the result must stay exact.
@pytest.mark.parametrize("blocks, patterns", [(spelling.MOST_BLOCKS, spelling.PATTERNS), (1, spelling.PATTERNS), (spelling.MOST_BLOCKS, 1)])
def test_equals_looking_up_every_edit(spark, monkeypatch, blocks, patterns):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", blocks)
    monkeypatch.setattr(spelling, "PATTERNS", patterns)
    # Made-up words with chains of misspellings, equal letters in a row and equal counts.
    chain = {"colouring": 40, "colourin": 18, "colouri": 8, "colour": 3, "coloring": 40, "Coloring": 5, "COLORNG": 3}
    others = {"aaaaa": 7, "aaaaaa": 3, "aaaab": 3, "abaaa": 14, "größe": 9, "grösse": 4, "grÖße": 3, "ÿÀéîz": 3, "ÿÀéîzz": 6, "four": 50, "rareword": 2}
    texts = [" ".join([w] * n) for w, n in (chain | others).items()] + [None, "", " \n", "1234567", "word5five" * 3, "ÉCOLE Île-DE-FRANCE École " * 3, "colouring," * 5]
    texts += [invented(9, 4000, "abc"), invented(9, 4000, "abc")]
    assert grouped(spark, texts) == brute_variants(texts)


def test_odd_rows(docs, rows, no_docs):
    got = sorted(map(tuple, spelling.spelling_variants(docs).collect()), key=lambda r: r[0])
    assert got == brute_variants([text for _, text, *_ in rows])
    assert spelling.spelling_variants(no_docs).count() == 0
