"""Lines, passages and keys that a large share of all rows has. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from isobar.llm import line_dedup, repeated_passages, skew

DOCS = "doc_id long, text string, size long, found_group string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts):
    return spark.createDataFrame([(n, t, n, None) for n, t in enumerate(texts)], DOCS).repartition(4)


def test_rows_of_one_common_key_are_spread_over_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVIEST", 2)
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 4 > 0, 7).when(F.col("id") % 8 == 0, F.col("id") % 100).cast("long").alias("key"))
    groups = rows.where("key is not null and key != 20").groupBy("key").agg(F.count("*").alias("size"), F.max("id").alias("last"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = skew.join_groups(rows, groups, ["key"], "size").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    key = {n: 7 if n % 4 else n % 100 if n % 8 == 0 else None for n in range(20_000)}
    last = {k: n for n, k in key.items()}
    assert sorted((r.id, r.last) for r in found) == [(n, last[k]) for n, k in key.items() if k not in (None, 20)]
    assert max(Counter(r.task for r in found).values()) < len(found) / 4


def test_lines_match_a_plain_count_with_one_line_almost_everywhere(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVIEST", 1)
    rng = random.Random(3)
    stock = ["All rights of this page reserved", "  ALL rights of this page reserved\t", "short", "", *(f"line number {n} of the stock" for n in range(60))]
    texts = ["\n".join(rng.choice(stock[: 2 if rng.random() < 0.5 else None]) for _ in range(rng.randrange(1, 9))) for _ in range(120)] + [None, ""]
    keys = [[line.strip(" \t\n\v\f\r").translate(LOWER) for line in (t or "").split("\n")] for t in texts]
    owners = defaultdict(set)
    for n, lines in enumerate(keys):
        for line in lines:
            owners[line].add(n)
    lost = [[len(k) >= 20 and len(owners[k]) >= 3 and max(owners[k]) != n for k in lines] for n, lines in enumerate(keys)]
    want = {n: t and "\n".join(x for x, gone in zip(t.split("\n"), lost[n]) if not gone) for n, t in enumerate(texts)}
    got = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert {r.doc_id: r.n_dropped for r in got} == {n: sum(x) for n, x in enumerate(lost)}


def test_a_passage_stays_in_its_first_document_alone(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVIEST", 3)
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage, other = words(90), words(70)
    own = [words(rng.randrange(5, 60)) for _ in range(40)]
    texts = [" ".join([*o, *passage, *(other if n % 5 == 4 else []), *o[::-1]]) for n, o in enumerate(own)]
    texts += [texts[4], " " + " ".join(words(40)), None, ""]
    rows = documents(spark, texts)
    twice = rows.where("doc_id = 3").withColumn("text", F.concat(F.lit("another text "), "text"))
    nameless = rows.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long"))
    got = repeated_passages.drop_repeated_passages(rows.union(twice).union(nameless))
    assert got.columns == rows.columns
    found = defaultdict(list)
    for r in got.collect():
        found[r.doc_id].append(r.text)
    assert found[0] == [texts[0]] and found[None] == [texts[9]]
    assert sorted(found[3]) == sorted([texts[3], "another text " + texts[3]])
    assert [found[n] for n in (41, 42, 43)] == [[texts[41]], [None], [""]]
    for n in range(1, 40):
        if n != 3:
            left = found[n][0].split()
            assert len(set(left) & set(passage)) < 25
            assert [w for w in left if w not in {*passage, *other}] == [*own[n], *own[n][::-1]]
    assert set(other) <= set(found[4][0].split())
    assert len(found[40][0].split()) < 25
