"""Small corpora that the tests build themselves. All texts are made up."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(words))


def plain_words(text) -> list[str]:
    """Words as the operators define them, found with a regular expression."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def corpus_rows() -> list[tuple]:
    base, passage = invented(1, 300), invented(2, 120)
    changed = base.split()
    changed[150] = "changed"
    texts = [
        base, base, " ".join(changed), base.replace(" ", "\n\t "), None, "", "   \n", "!?.", "one two", "Two words?",
        passage + " " + invented(3, 50), invented(4, 50) + " " + passage, "line again and again\n" * 60,
        "x" * 70_000, "é ß 中文字符 😀 " * 40, invented(5, 30_000), "a\x00b \x1f c", "tie", "tie", "TIE.",
    ]
    sources = ["b", "a", None, "b", "ä", "a", "c"]
    rows = [(i, t, "xx" if i % 3 else None, sources[i % len(sources)], i) for i, t in enumerate(texts)]
    return rows + [rows[1], rows[8], (None, "without an id", None, None, None), (-5, invented(6, 80), "yy", "c", 0)]
