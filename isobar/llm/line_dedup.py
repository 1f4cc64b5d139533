"""Removal of lines that occur in many documents.

Lines are compared by the hashes of their normalised text: without white space
at the ends, in lower-case ASCII. A line found in at least LEAST_DOCUMENTS
documents stays only in the one with the largest doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.skew import join_groups
from isobar.session import ensure_checkpoint_dir
from isobar.sources.tables import load

LEAST_DOCUMENTS = 3
LEAST_LENGTH = 20  # code points of a normalised line that is compared

_BLANKS = " \t\n\u000b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _normalised(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document with such lines, the positions of the lines it loses: doc_id, text_key, dropped."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    lines = lines.withColumn("line", _normalised(F.col("line"))).where(F.length("line") >= LEAST_LENGTH)
    # Two hashes with different seeds make 128 bits, so that different lines are not taken for equal at any size.
    keys = lines.select("doc_id", "text_key", "position", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    common = keys.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n"), F.count("*").alias("size"), F.max("doc_id").alias("keeper"))
    common = common.where(F.col("n") >= LEAST_DOCUMENTS).drop("n").checkpoint()
    lost = join_groups(keys, common, ["h1", "h2"], "size").where("doc_id != keeper")
    return lost.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The given rows with ``text`` without repeated lines, and n_lines and n_dropped.

    A null or empty text counts as one empty line and stays as it is. Rows that
    share a doc_id count as one document; rows without one are not counted and
    lose nothing. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    positions = _repeated_lines(docs.select("doc_id", "text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    rows = rows.withColumn("lines", _lines(F.col("row.text")))
    joined = rows.join(positions, (rows.id == positions.doc_id) & (rows.key == positions.text_key), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    )
    fields = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *fields, text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
        F.greatest(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each text of the documents table, with a checksum of what stays."""
    cleaned = drop_repeated_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))
    checksum = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", checksum)
