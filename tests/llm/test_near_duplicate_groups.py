"""Near-duplicates in large groups and under repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from isobar.llm import near_duplicates
from isobar.session import ensure_checkpoint_dir


def copies(count: int, seed: int) -> list[str]:
    """Copies of one text, each with a few words of its own."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(5000)}" for _ in range(200)]
    out = []
    for n in range(count):
        own = list(words)
        for k in range(3):
            own[rng.randrange(200)] = f"c{n}x{k}"
        out.append(" ".join(own))
    return out


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n string, kept long")


def test_pairs_per_document_do_not_grow_with_the_group(spark):
    ensure_checkpoint_dir(spark)
    per_document = []
    for size in (100, 1000):
        docs = documents(spark, [(n, t, "x", 1) for n, t in enumerate(copies(size, 3))])
        sketches = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(near_duplicates._sketches, near_duplicates._SKETCH_SCHEMA)
        lists = near_duplicates._inverted_lists(sketches).checkpoint()
        per_document.append(near_duplicates._pairs_with_central(lists).count() / size)
        assert {r.component_id for r in near_duplicates.near_duplicates(docs).select("component_id").distinct().collect()} == {0}
    assert per_document[1] < 1.5 * per_document[0]


def test_rows_that_repeat_an_id_are_one_document(spark):
    first, second = copies(2, 5)
    other = " ".join(f"o{n}" for n in range(50))
    rows = [(4, first, "a", 1), (4, first, "a", 1), (4, other, "b", 1), (7, second, "c", 1), (None, first, "d", 1), (None, first, "d", 1), (9, other + " z", "e", 1)]
    docs = documents(spark, rows)
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == [(0, None, True)] * 2 + [(4, 4, True)] * 3 + [(7, 4, False), (9, 4, False)]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 4]
