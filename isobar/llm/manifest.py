"""A manifest of hashes that proves for each row whether it is still as it was delivered.

The rows of each source are the leaves of a Merkle tree of their own, and the
roots of these trees are the leaves of one more. Only every STORED-th level is
written. A proof lists the siblings on the way from a row to the root: for each
aligned subtree between two written levels, the levels between are worked out
again from the nodes below, give their siblings and are forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.operators.ordering import with_row_positions
from isobar.session import ensure_checkpoint_dir

ARITY = 3
STORED = 3  # levels from one written level to the next
MOST_BROADCAST = 100_000  # sources whose table of first positions is sent to every executor

_SUBTREE = ARITY**STORED


def record_digest(*values: Column | str) -> Column:
    """SHA-256 in hexadecimal of the values: each its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _height(width: Column) -> Column:
    """Levels above ``width`` leaves until one node is left."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(33)), lambda h: F.pow(F.lit(float(ARITY)), h) < width))


def _parents(level: str) -> Column:
    runs = f"transform(sequence(0, (size({level}) - 1) div {ARITY}), i -> slice({level}, {ARITY} * i + 1, {ARITY}))"
    return F.transform(F.expr(runs), lambda run: F.sha2(F.array_join(run, "").cast("binary"), 256))


def _subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """One row per aligned subtree on a written level: its nodes, and the digests of each level up to the next written one.

    ``rise`` is the number of levels to the next written one, or to the top of the tree.
    """
    members = F.array_sort(F.collect_list(F.struct("index", "digest", "row"))).alias("members")
    out = nodes.groupBy("tree", F.expr(f"index div {_SUBTREE}").alias("block")).agg(members, F.first("height").alias("height"))
    out = out.withColumn("rise", F.greatest(F.lit(0), F.least(F.lit(STORED), F.col("height") - level))).withColumn("level0", F.col("members.digest"))
    for i in range(STORED):
        out = out.withColumn(f"level{i + 1}", _parents(f"level{i}"))
    levels = [f"level{i}" for i in range(STORED + 1)]
    return out.withColumn("levels", F.array(*levels)).drop(*levels)


def _build(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The written levels (tree, index, height, digest, row), and the top node of each tree."""
    written = []

    def write(nodes: DataFrame) -> None:
        path = f"{folder}/{STORED * len(written)}"
        nodes.write.parquet(path)
        written.append(nodes.sparkSession.read.schema(nodes.schema).parquet(path))

    write(leaves)
    height = written[0].agg(F.max("height")).first()[0] or 0
    for level in range(0, height, STORED):
        top = F.expr("levels[rise][0]").alias("digest")
        write(_subtrees(written[-1], level).select("tree", F.col("block").alias("index"), "height", top, F.lit(None).cast("int").alias("row")))
    return written, written[-1].select("tree", "index", "digest")


def _prove(written: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings of each leaf up to the root, from those of the top nodes in ``above`` (tree, index, path, subroot).

    ``path`` has the siblings to the left and to the right for each level, from the leaf upwards.
    """
    siblings = F.expr(f"""
        transform(slice(array({', '.join(str(ARITY**i) for i in range(STORED))}), 1, rise), (span, level) -> named_struct(
            'left', array_join(slice(levels[level], place div span div {ARITY} * {ARITY} + 1, place div span % {ARITY}), ''),
            'right', array_join(slice(levels[level], place div span + 2, {ARITY} - 1 - place div span % {ARITY}), '')))""".replace(
        "place div span", f"cast(index % {_SUBTREE} div span as int)"))
    for number in reversed(range(max(1, len(written) - 1))):
        subtrees = _subtrees(written[number], STORED * number).join(above.withColumnRenamed("index", "block"), ["tree", "block"])
        nodes = subtrees.select("tree", "subroot", F.col("path").alias("higher"), "levels", "rise", F.inline("members"))
        above = nodes.select("tree", "index", "digest", "row", "subroot", F.concat(siblings, "higher").alias("path"))
        if number:
            above = above.drop("digest", "row")
    return above


def fold(digest: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its siblings lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]).cast("binary"), 256))


def prove(leaves: DataFrame, folder: str) -> DataFrame:
    """Write the manifest of ``leaves`` (source, doc_id, leaf and others) to the new ``folder``; return each row's proof.

    Adds, or replaces, subroot, the root of the row's source; root, that of all
    sources; and path, the siblings from the leaf upwards. Leaves stand in the order of their
    doc_id, sources in that of their names in bytes, nulls first in both; rows that
    repeat a doc_id follow in the order of their digests, and each has a proof
    of its own. A source with one row has that row's leaf as its root. An
    empty table gives no rows.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    row = F.struct(*leaves.columns)
    # Rows are read and hashed once; from here on only digests move.
    hashed = leaves.select("source", "doc_id", F.col("leaf").alias("digest"), row.alias("row")).checkpoint()
    placed = with_row_positions(hashed, [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("digest")], "position")
    sources = placed.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("width"))
    sources = with_row_positions(sources, [F.asc("first")], "tree").select(
        F.col("source").alias("name"), "first", _height(F.col("width")).alias("height"), "tree").checkpoint()
    count = sources.count()
    found = placed.join(F.broadcast(sources) if count <= MOST_BROADCAST else sources, F.col("source").eqNullSafe(F.col("name")))
    trees, tops = _build(found.select("tree", (F.col("position") - F.col("first")).alias("index"), "height", "digest", "row"), f"{folder}/sources")

    subroots = tops.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("index"), _height(F.lit(count)).alias("height"), "digest", F.col("tree").alias("row"))
    upper, top = _build(subroots, f"{folder}/root")
    nothing = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    paths = _prove(upper, top.select("tree", "index", nothing.alias("path"), F.col("digest").alias("subroot")))
    above = paths.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("index"), "path", F.struct(F.col("digest").alias("subroot"), F.col("subroot").alias("root")).alias("subroot"))
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    return _prove(trees, above).select(*kept, "subroot.subroot", "subroot.root", "path")


def audit(leaves: DataFrame, folder: str) -> DataFrame:
    """Prove ``leaves`` and check the digests in ``presented``, those of the rows as they are now.

    One row per leaf: doc_id, leaf, subroot, root, proof_sha256 (of all siblings in
    order), folded_root (what ``presented`` and the siblings lead to) and
    verified, whether that is the root.
    """
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    checked = prove(leaves, folder).withColumn("folded_root", fold("presented", "path"))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
