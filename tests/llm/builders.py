"""Small corpora for tests. All texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {
    "en": "the river runs under old stone bridges while people walk home along quiet streets and talk about weather".split(),
    "de": "der fluss zieht unter alten brücken durch die stadt und müde menschen gehen spät über die straße nach hause".split(),
}


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join(rng.choice(VOCABULARY[lang]) for _ in range(n))


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts with copies, near copies, shared passages, and nulls, empty, long, one-word and white-space texts."""
    rng = random.Random(seed)
    passage, base = sentence(rng, 30), sentence(rng, 80)
    texts: list[str | None] = [None, "", " \n\t", "word", "Two words", "one two three four", "x" * 3000, "ü" * 40 + " 漢字" * 30]
    texts += [base, base, base.upper(), base + " end", base.replace("river", "stream", 1), sentence(rng, 20_000)]
    while len(texts) < n:
        lang = rng.choice(["en", "de"])
        text = sentence(rng, rng.randint(1, 120), lang)
        texts.append(text + "\n" + passage if rng.random() < 0.3 else text)
    langs = ["de" if {"der", "die", "und", "nach", "über"} & set((text or "").split()) else "en" for text in texts]
    return [(k * 3 + 1, t, None if k % 11 == 0 else langs[k], None if k % 7 == 0 else f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]


def documents(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(corpus() if rows is None else rows, DOCUMENTS)
