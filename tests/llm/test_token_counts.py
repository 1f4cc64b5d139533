"""Token counts against the tokenizer's own, at every prefix. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from isobar.llm import token_counts

ALPHABET = "aabcdeehinorstt    \n\t.,!?0123ÄßéЖ中😀▁<s>"
DOCS = "doc_id long, text string, n_tokens string, steps long"


def random_text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(ALPHABET) for _ in range(length))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)


@pytest.fixture(scope="module")
def tokenizer(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_counts_of_all_prefixes_are_those_of_the_tokenizer(model_file, tokenizer):
    with open(model_file, "rb") as file:
        counts = token_counts.PrefixCounts(file.read())
    words = [p for p in counts.scores if len(p) > 4]
    texts = [random_text(n, n % 50) for n in range(300)]
    texts += [" ".join(random.Random(n).sample(words, 4)) for n in range(100)] + ["    if x:\n\t\treturn    ", "</s> <0x0A> <unk>"]
    for text in texts:
        got = np.cumsum(np.frombuffer(counts.steps(text), np.int8), dtype=np.int64).tolist()
        assert got == [len(tokenizer.encode(text[: n + 1])) for n in range(len(text))], text


def test_odd_texts_are_counted_whole(spark, model_file, tokenizer):
    texts = [None, "", " ", "z" * 50_000, "of the " * 30_000, "one", "one", "a\0b"]
    rows = [(n if n else None, t, "x", 1) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:6], DOCS)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model_file).collect())
    want = [(n, len((t or "").encode()), len(tokenizer.encode(t or ""))) for n, t in enumerate(texts)]
    assert got == sorted(want + want[5:6])
    assert token_counts.count_tokens(docs.limit(0), model_file).collect() == []


def test_stored_steps_answer_budgets(spark, model_file, tokenizer):
    docs = spark.createDataFrame([(n, random_text(n, 60), "", 0) for n in range(30)] + [(99, "", "", 0)], DOCS)
    stored = token_counts.count_tokens(docs, model_file)
    cut = stored.select("doc_id", token_counts.tokens_at("steps", 25).alias("early"), token_counts.length_within("steps", 12).alias("fits"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in cut.collect():
        text = texts[r.doc_id]
        assert r.early == len(tokenizer.encode(text[:25]))
        assert r.fits == max(n for n in range(len(text) + 1) if len(tokenizer.encode(text[:n])) <= 12)
