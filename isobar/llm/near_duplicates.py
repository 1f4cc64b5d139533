"""Near-duplicate documents by bottom-k sketches.

One hash function maps each document's five-word shingles to numbers; the
smallest ones are its sketch. Documents with equal shingle sets form a class,
which one of them represents. Representatives that share two successive
retained values meet in an inverted list. The sketch of the union estimates how
similar a pair is, and the full shingle sets decide. Groups are the connected
components of the confirmed links.

In a short list, all members are compared. In long ones, every document is first
compared with a few central members: of those whose retained values occur in the
most documents, so that an original that was copied with changes many times
comes early, the ones that it meets in the most lists. That joins most of a long
list without comparing all its pairs. Where a long list still holds several groups,
its members are compared across groups by their rarest shingles: of two sets
that overlap by SIMILARITY percent, the rarest quarters always share a shingle,
while a passage that many documents quote is not among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.operators.components import connected_components
from isobar.llm.words import shingle_set
from isobar.session import ensure_checkpoint_dir
from isobar.sources.tables import load

SIMILARITY = 75  # least intersection in percent of the union
SKETCH = 20  # retained values; a pair at SIMILARITY shares no list with a chance of about 5 in a million
LEAST_ESTIMATE = 0.35  # estimates this far below SIMILARITY occur with a chance of about 3 in 100,000
LEADERS = 6  # central members that a document is compared with, over all its long lists
BATCH_VALUES = 1 << 18  # shingles sent to Spark at a time, or those of one document

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, sketch array<long>"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for text in batch.column(1).to_pylist():
            values = np.sort(shingle_set(text or b"").view(np.int64))
            sizes.append(len(values))
            keys.append(blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
            sketches.append(values[:SKETCH])
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            values = shingle_set(text.as_py() or b"").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()], pa.int64()), pa.array([values], pa.binary())], names=["doc_id", "shingles"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sets, held = [], [], 0
        for i, text in enumerate(batch.column(1)):
            values = shingle_set(text.as_py() or b"").view(np.int64)
            ids.append(np.full(len(values), batch.column(0)[i].as_py()))
            sets.append(values)
            held += len(values)
            if held >= BATCH_VALUES or i == len(batch) - 1:
                columns = [pa.array(np.concatenate(x), pa.int64()) for x in (ids, sets)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key"])
                ids, sets, held = [], [], 0


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            alike.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """(key, doc_id, n) for every two successive retained values that n > 1 representatives share."""
    next_value = F.transform(F.expr("slice(sketch, 1, size(sketch) - 1)"), lambda v, i: F.xxhash64(v, F.get("sketch", i + 1)))
    entries = classes.where(F.size("sketch") > 1).select("doc_id", F.explode(next_value).alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(shared, "key")


def _pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _pairs_with_central(lists: DataFrame) -> DataFrame:
    """All pairs of short lists, and every member of long ones with the LEADERS central members that it meets in most of them."""
    long_lists, short = lists.where(F.col("n") > LEADERS + 1), lists.where(F.col("n") <= LEADERS + 1).select("key", "doc_id")
    central = long_lists.groupBy("doc_id").agg(F.sum(F.log2("n")).alias("weight"))
    long_lists = long_lists.join(central, "doc_id").select("key", "doc_id", "weight")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "doc_id"))
    leaders = long_lists.withColumn("rank", rank).where(F.col("rank") <= LEADERS).select("key", F.col("doc_id").alias("leader"))
    met = long_lists.join(leaders, "key").where("doc_id != leader").select("doc_id", "leader").repartition("doc_id")
    closest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "leader"))
    closest = met.groupBy("doc_id", "leader").count().withColumn("rank", closest).where(F.col("rank") <= LEADERS)
    others = short.withColumnRenamed("doc_id", "leader")
    return closest.select("doc_id", "leader").union(short.join(others, "key").where("doc_id < leader").select("doc_id", "leader")).select(*_pair("doc_id", "leader")).distinct()


def _outside_main_group(lists: DataFrame) -> DataFrame:
    """Lists (key, doc_id, component) that hold several components; ``outside`` marks members not of the largest one."""
    sizes = lists.groupBy("key", "component").agg(F.count("*").alias("members"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("groups"))
    return lists.join(main.where("groups > 1"), "key").withColumn("outside", F.col("component") != F.col("main"))


def _pairs_across_groups(texts: DataFrame, lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different components that long lists hold and whose rarest shingles meet."""
    long_lists = lists.where(F.col("n") > LEADERS + 1).join(groups, "doc_id")
    members = _outside_main_group(long_lists).select("doc_id").distinct().join(groups, "doc_id").checkpoint()
    entries = texts.join(members, "doc_id", "left_semi").mapInArrow(_shingles, "doc_id long, key long")
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    from_commonest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("n"), "key"))
    rare = (
        entries.join(shared, "key").withColumn("position", from_commonest).join(members, "doc_id")
        .where(100 * F.col("position") >= SIMILARITY * F.col("n_shingles")).drop("n").checkpoint()
    )
    rare = _outside_main_group(rare)
    others = rare.where("outside").select("key", *(F.col(c).alias(f"other_{c}") for c in members.columns), F.col("position").alias("other_position"))
    # Two sets share no more shingles than lie between the rarest shared one and the commonest in either.
    most_shared = F.least("position", "other_position")
    enough = (100 + SIMILARITY) * most_shared >= SIMILARITY * (F.col("n_shingles") + F.col("other_n_shingles"))
    return rare.join(others, "key").where((F.col("component") != F.col("other_component")) & enough).select(*_pair("doc_id", "other_doc_id")).distinct()


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that the union's sketch finds likely and the full shingle sets confirm."""
    for side in "ab":
        part = classes.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"n_{side}"))
        pairs = pairs.join(part, side)
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    in_both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    sizes = 100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    pairs = pairs.where(sizes & (in_both >= LEAST_ESTIMATE * F.size(union))).select("a", "b").checkpoint()
    members = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = texts.join(members, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.mapInArrow(_confirmed, "a long, b long")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (doc_id, n_shingles, component) after joining the components that links lead to."""
    found = connected_components(links).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    component = F.coalesce("joined", "component").alias("component")
    return groups.join(found, "component", "left").select("doc_id", "n_shingles", component)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of five-word shingles overlap by at
    least SIMILARITY percent of the union; component_id is the smallest doc_id
    that links lead to, and kept is true for that document. Texts of fewer words
    have one shingle. A document without words, or without an id, is linked with
    nothing and kept. Rows that repeat a doc_id count as one document, with a link
    wherever one of their texts has one. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = texts.mapInArrow(_sketches, _SKETCH_SCHEMA).checkpoint()
    classes = (
        sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    lists = _inverted_lists(classes).checkpoint()
    groups = classes.select("doc_id", "n_shingles", F.col("doc_id").alias("component"))
    groups = _joined(groups, _links(_pairs_with_central(lists), classes, texts)).checkpoint()
    across = _links(_pairs_across_groups(texts, lists, groups), classes, texts)
    for side in "ab":
        across = across.join(groups.select(F.col("doc_id").alias(side), F.col("component").alias(f"component_{side}")), side)
    groups = _joined(groups, across.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    groups = groups.select("doc_id", F.col("component").alias("found")).distinct()
    groups = classes.join(groups, "doc_id").select("set_key", "found")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id")
    return sketches.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component, F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, with all their columns; of rows that repeat a doc_id one stays."""
    judged = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n"))
    judged = judged.where("not kept or n > 1").checkpoint()
    rest = docs.join(judged, "doc_id", "left_anti").select(*docs.columns)
    repeated = judged.where("kept").select("doc_id")
    if repeated.isEmpty():
        return rest
    return rest.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(load(spark, tables_dir, "documents"))
