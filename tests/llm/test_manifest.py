"""Proofs of a manifest against a tree that is built whole. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from isobar.llm import manifest

ROWS = "doc_id long, source string, text string, root string, tree long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for level in tree[:-1]:
        first = i - i % 3
        out.append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
        i //= 3
    return out


def expected(rows):
    """(doc_id, leaf, subroot, root, path) of each row."""
    key = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, record(*r[:3]))
    sources: dict = {}
    for r in sorted(rows, key=key):
        sources.setdefault(r[1], []).append(r)
    trees = [levels([record(*r[:3]) for r in found]) for found in sources.values()]
    top = levels([tree[-1][0] for tree in trees])
    return sorted(
        (str(r[0]), tree[0][i], tree[-1][0], top[-1][0], siblings(tree, i) + siblings(top, n))
        for n, (tree, found) in enumerate(zip(trees, sources.values())) for i, r in enumerate(found)
    )


def leaves(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS).repartition(4)
    return frame.withColumn("leaf", manifest.record_digest("doc_id", "source", "text"))


@pytest.mark.parametrize("sizes", [[1], [3], [4], [27, 28, 1], [82, 2, 1, 1, 9, 10]])
def test_proofs_match_a_tree_built_whole(spark, tmp_path, sizes):
    names = [None, "B", "a", "Ä", "", "b"]
    rows = [(7 * n % 101, names[s], f"text {n}\n") for s, size in enumerate(sizes) for n in range(size)]
    found = manifest.prove(leaves(spark, rows), str(tmp_path / "m"))
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect())
    assert got == expected(rows)


def test_odd_rows_have_proofs_and_only_altered_ones_fail(spark, tmp_path):
    rows = [(None, None, None), (None, "s", ""), (5, "s", "a\nb"), (5, "s", "a\nb"), (5, "s", "other"), (6, "s", "é" * 50_000)]
    altered = F.replace("text", F.lit("\n"), F.lit(""))
    given = leaves(spark, rows).withColumn("presented", manifest.record_digest("doc_id", "source", altered))
    found = manifest.audit(given, str(tmp_path / "m")).collect()
    assert sorted(r.leaf for r in found) == sorted(record(*r) for r in rows)
    assert {r.leaf for r in found if not r.verified} == {record(5, "s", "a\nb")}
    want = {leaf: digest(*(a + b for a, b in path)) for _, leaf, _, _, path in expected(rows) if leaf != record(5, "s", "a\nb")}
    assert {r.leaf: r.proof_sha256 for r in found if r.leaf in want} == want


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    assert manifest.prove(leaves(spark, [(1, "s", "t")]).limit(0), str(tmp_path / "m")).collect() == []
