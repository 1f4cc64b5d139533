"""Passages that occur in several documents, found by content-defined chunks.

A rolling gear hash over the bytes puts a chunk border wherever its value is the
highest in the neighbourhood. Borders so depend on the nearby text alone: an
insertion moves those beside it, and the same passage has the same chunks
wherever it stands. Chunks are compared by digest, and successive chunks that
other documents have too make up a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from isobar.llm.skew import join_groups
from isobar.session import ensure_checkpoint_dir
from isobar.sources.tables import load

REACH = 16  # a border is the highest hash value within so many bytes; chunks have 33 bytes on average
MEMORY = 8  # bytes that a hash value depends on
LEAST_WORDS = 25  # words in successive repeated chunks, all parts together; a repeated passage of over 50 words has at least as many

_GEAR = np.random.default_rng(77).integers(0, 2**32, 256, dtype=np.uint32)
_PIECE = 1 << 20
_CHUNKS_SCHEMA = "doc_id long, chunk int, first_word int, end_word int, digest long"


def gear_hashes(text: np.ndarray) -> np.ndarray:
    """At each byte, the sum of gear values of the last MEMORY bytes, each shifted by four bits per byte of age."""
    h, span = _GEAR[text], 1
    while span < MEMORY:
        older = np.zeros_like(h)
        older[span:] = h[:-span] << np.uint32(4 * span)
        h, span = h + older, 2 * span
    return h


def borders(text: bytes) -> np.ndarray:
    """Chunk borders: positions whose hash is not exceeded within REACH bytes.

    Equal values that close come from short repeated strings; of them, those at
    least REACH bytes after the last border count.
    """
    found, margin = [], MEMORY + REACH
    for at in range(0, len(text), _PIECE):
        start = max(0, at - margin)
        h = gear_hashes(np.frombuffer(text[start : at + _PIECE + REACH], dtype=np.uint8)).astype(np.int64)
        padded = np.pad(h, REACH, constant_values=-1)
        around = np.lib.stride_tricks.sliding_window_view(_running_max(padded, REACH), len(h))
        top = (h >= around[0]) & (h >= around[REACH + 1])
        here = np.flatnonzero(top) + start
        found.append(here[(here >= at) & (here < at + _PIECE)])
    at = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
    if not (np.diff(at) <= REACH).any():
        return at
    kept, last = [], -REACH
    for position in at.tolist():
        if position - last >= REACH:
            kept.append(position)
            last = position
    return np.array(kept, dtype=np.int64)


def _running_max(values: np.ndarray, width: int) -> np.ndarray:
    """Highest of each ``width`` successive values; ``width`` is a power of two."""
    span = 1
    while span < width:
        values = np.maximum(values[:-span], values[span:])
        span *= 2
    return values


def _word_numbers(text: bytes) -> np.ndarray:
    """For each byte, how many words begin after the first byte and up to it."""
    blank = np.isin(np.frombuffer(text, dtype=np.uint8), (9, 10, 11, 12, 13, 32))
    return np.concatenate([np.zeros(1, np.int32), np.cumsum(blank[:-1] & ~blank[1:], dtype=np.int32)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk with its successor: number, first and end word, and the digest of both."""
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            at = borders(text)
            if len(at) < 3:
                continue
            words = _word_numbers(text)[at]
            digests = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(at[:-2].tolist(), at[2:].tolist())], dtype=np.uint64)
            n = len(digests)
            columns = [np.full(n, doc_id), np.arange(n, dtype=np.int32), words[:-2], words[2:], digests.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "chunk", "first_word", "end_word", "digest"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_word, n_words, also_in, kept) of each passage that other documents have too.

    The span is what whole chunks cover: at most some 25 words less than the
    passage. also_in is one of the other documents; kept is true where no smaller
    doc_id has the chunks. Where that changes within a passage, it is given in
    parts, which overlap by one chunk. Each shared chunk is so kept in
    the first document that has it. Null, empty and short texts have no
    passages, nor have rows without an id. Repeats within one document do not
    count, nor do rows that repeat a doc_id. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    chunks = texts.mapInArrow(_chunks, _CHUNKS_SCHEMA)
    owners = chunks.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("size"))
    shared = join_groups(chunks, owners.where("low != high").checkpoint(), ["digest"], "size")
    # Successive chunks with the same decision make a passage; adjoining ones together must be long enough.
    shared = shared.withColumn("kept", F.col("low") == F.col("doc_id"))
    position = F.dense_rank().over(Window.partitionBy("doc_id", "kept").orderBy("chunk"))
    other = F.when(F.col("kept"), F.col("high")).otherwise(F.col("low"))
    passages = shared.withColumn("part", F.col("chunk") - position).groupBy("doc_id", "kept", "part").agg(
        F.min("chunk").alias("chunk"), (F.max("chunk") - F.min("chunk") + 1).alias("n_chunks"),
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.min(other).alias("also_in"),
    )
    before = F.sum("n_chunks").over(Window.partitionBy("doc_id").orderBy("chunk")) - F.col("n_chunks")
    run = Window.partitionBy("doc_id", "run")
    run_words = F.max("end_word").over(run) - F.min("first_word").over(run)
    passages = passages.withColumn("run", F.col("chunk") - before).withColumn("run_words", run_words).where(F.col("run_words") >= LEAST_WORDS)
    return passages.select("doc_id", "first_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "also_in", "kept")


def _without(text: bytes, passages: list[dict]) -> bytes:
    """The text without the words that lie wholly in a passage and touch none that is kept."""
    numbers = _word_numbers(text)
    lost = np.zeros(int(numbers[-1]) + 2, dtype=bool)
    for p in sorted(passages, key=lambda p: p["kept"]):
        first, end = p["first_word"], p["first_word"] + p["n_words"]
        if p["kept"]:
            lost[first : end + 1] = False
        else:
            lost[first + 1 : end] = True
    return np.frombuffer(text, dtype=np.uint8)[~lost[numbers]].tobytes()


@F.arrow_udf(BinaryType())
def _cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
    return pa.array([_without(t, p) for t, p in zip(texts.to_pylist(), passages.to_pylist())], pa.binary())


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The given rows, with each repeated passage only in the first document that has it.

    A text loses the passages that repeated_passages() doesn't keep there, with the
    white space behind each word. Words that a passage covers in part stay, and so
    does what a passage kept in the same text covers: whatever is dropped stands
    whole in a document with a smaller doc_id. Null and empty texts and rows without an id
    stay as they are, and so do rows that share a doc_id but not the text. Equal
    rows are treated alike. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words", "kept")).alias("passages"), F.bool_and("kept").alias("all_kept"))
    found = found.where("not all_kept").select(F.col("doc_id").alias("found_id"), "passages")
    texts = docs.groupBy(F.col("doc_id").alias("text_id")).agg(F.count_distinct(F.xxhash64("text")).alias("n_texts"))
    found = found.join(texts.where("n_texts = 1"), F.col("found_id") == F.col("text_id")).select("found_id", "passages")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("row_id"))
    rows = rows.join(found, F.col("row_id") == F.col("found_id"), "left")
    # Rows without passages hand a blank to the function, so that their texts aren't copied to Python.
    shorter = _cut(F.when(F.col("passages").isNotNull(), F.col("row.text").cast("binary")).otherwise(F.lit(b" ")), F.coalesce("passages", F.array()))
    text = F.when(F.col("passages").isNull(), F.col("row.text")).otherwise(shorter.cast("string"))
    return rows.select(*(text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several texts of the documents table share."""
    return repeated_passages(load(spark, tables_dir, "documents"))
