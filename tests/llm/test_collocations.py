"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from isobar.llm import collocations

DOCS = "doc_id long, text string, lang string, n string, phrase long, word string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, reported):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= 30 and len(key[1]) > 1}
    longer = Counter()
    for (lang, p), n in frequent.items():
        for inner in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
            longer[lang, inner] = max(longer[lang, inner], n)
    ranked = defaultdict(list)
    for (lang, p), a in frequent.items():
        if 100 * longer[lang, p] < 80 * a:
            score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in ranked.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:reported], 1)
    }


def documents(spark, texts):
    rows = [(n, text, lang, "x", n, None) for n, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.mark.parametrize("reported", [2000, 7])
def test_phrases_and_scores_match_a_plain_count(spark, reported):
    rng = random.Random(5)
    stock = ["New", "york", "CITY", "of", "the", "Ärzte", "a\u00a0b", "\u0000", *(f"w{n}" for n in range(300))]
    ends = [" ", " ", "  ", "\t", " ", ", ", ".", "\n", "; "]
    texts = []
    for n in range(150):
        words = [rng.choice(["new york city", "state of the art", "of the", *rng.choices(stock, k=4)]) for _ in range(120)]
        texts.append(("".join(w + rng.choice(ends) for w in words), rng.choice(["en", "de", None])))
    texts += [(None, "en"), ("", None), (" \n.", "fr"), ("of " * 40_000, "en"), ("the end " * 50, "und")] + texts[:3]
    got = {tuple(r) for r in collocations.collocations(documents(spark, texts), reported).collect()}
    assert got == expected(texts, reported)


def test_many_different_words_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SUFFIXES_HELD", 1 << 10)
    words = [f"x{n}" for n in range(3000)]
    texts = [(" ".join(words), "en")] * 31
    got = {tuple(r) for r in collocations.collocations(documents(spark, texts)).collect()}
    assert got == expected(texts, 2000)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(documents(spark, [("a b", "en")]).limit(0)).collect() == []
