"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. For a block of rows, the index holds one
bitmap for each dimension and binary digit. A query's scores for the whole
block are then sums of these bitmaps, shifted by the digits of the query's own
components, and are bit-sliced themselves: one bitmap per digit of the score.
The best rows are found from the most significant digit downward; rows that are
still equal after the last digit are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.sources.tables import load

TOP = 5
SCALE = 256
QUERY_EVERY = 50
BLOCK_ROWS = 4096  # rows of one index block, about
BLOCK_QUERIES = 2048  # queries that visit a block together, about


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, codes): every component x as floor(SCALE * x); without vectors that are null or empty or hold null or non-finite values."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), codes.alias("codes"))


def bit_slices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per dimension the smallest code, and bitmaps [dimension, digit, word] of what codes exceed it by."""
    low = codes.min(axis=0)
    above = (codes - low).astype(np.uint64)
    digits = max(1, int(above.max()).bit_length())
    bits = (above.T[:, None, :] >> np.arange(digits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    packed = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")
    padding = -packed.shape[2] % 8
    return low, np.ascontiguousarray(np.pad(packed, ((0, 0), (0, 0), (0, padding)))).view(np.uint64)


def add_up(columns: list[np.ndarray]) -> np.ndarray:
    """Sum of bitmaps as bitmaps [digit, word]; ``columns[i]`` has the bitmaps [n, word] of value 2**i."""
    total, carried, i = [], None, 0
    while i < len(columns) or carried is not None:
        bits = columns[i] if i < len(columns) else carried[:0]
        if carried is not None:
            bits = np.concatenate([bits, carried])
        carries = []
        while len(bits) > 1:
            n = len(bits) // 3
            if n:  # full adders on three bitmaps each
                a, b, c = bits[:n], bits[n : 2 * n], bits[2 * n : 3 * n]
                half = a ^ b
                carries.append((a & b) | (half & c))
                bits = np.concatenate([half ^ c, bits[3 * n :]])
            else:
                carries.append(bits[:1] & bits[1:])
                bits = bits[:1] ^ bits[1:]
        total.append(bits[0] if len(bits) else None)
        carried, i = np.concatenate(carries) if carries else None, i + 1
    zero = np.zeros_like(next(t for t in total if t is not None)) if any(t is not None for t in total) else None
    return np.stack([zero if t is None else t for t in total]) if zero is not None else np.zeros((0, 0), dtype=np.uint64)


def best_rows(score: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest bit-sliced scores among the bitmap ``rows``, ties to smaller positions."""
    sure, open_ = np.zeros_like(rows), rows
    for digit in score[::-1]:
        more = sure | (open_ & digit)
        n = int(np.bitwise_count(more).sum())
        if n > k:
            open_ = open_ & digit
        else:
            sure, open_ = more, open_ & ~digit
            if n == k:
                return _positions(sure)
    return np.concatenate([_positions(sure), _positions(open_)])[:k]


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search_block(ids: np.ndarray, codes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's best k rows of a block, rows with the query's own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, codes = ids[order], codes[order]
    _, slices = bit_slices(codes)
    digits, words = slices.shape[1:]
    everything = np.packbits(np.ones(len(ids), dtype=np.uint8), bitorder="little")
    everything = np.pad(everything, (0, 8 * words - len(everything))).view(np.uint64)
    for query_id, query in zip(query_ids, queries):
        weights = np.abs(query).astype(np.uint64)
        columns = []
        for shift in range(int(weights.max(initial=0)).bit_length()):
            chosen = np.flatnonzero((weights >> np.uint64(shift)) & np.uint64(1))
            # A negative component counts how far a row is from the top of the range, so that all terms add up.
            flip = np.where(query[chosen] < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
            part = slices[chosen] ^ flip
            columns += [np.zeros((0, words), dtype=np.uint64) for _ in range(shift + digits - len(columns))]
            for digit in range(digits):
                columns[shift + digit] = np.concatenate([columns[shift + digit], part[:, digit]])
        rows = everything.copy()
        for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
            rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        for at in best_rows(add_up(columns), rows, k):
            yield int(query_id), int(ids[at]), int(codes[at] @ query)


def top_scores(vectors: DataFrame, is_query, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest integer inner product for each query.

    ``is_query`` is a condition on vec_id. Ties go to smaller ids. Vectors that
    are null or empty, or hold null or non-finite components, take no part, nor does a
    row without an id. Vectors are compared with those of the same length only.
    Rows equal in id and vector count once; a row with the query's id is never
    its result. Fewer than k other rows give as many results. Scores must fit
    64 bits.
    """
    rows = quantised(vectors).distinct()
    n = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = max(1, -(-n[0] // BLOCK_ROWS)), max(1, -(-n[1] // BLOCK_QUERIES))
    block, query_block = (F.pmod(F.xxhash64("vec_id"), F.lit(b)).cast("int") for b in (blocks, query_blocks))
    every_block, every_query_block = (F.explode(F.expr(f"sequence(0, {b - 1})")) for b in (blocks, query_blocks))
    width = F.size("codes").alias("width")
    index = rows.select(block.alias("block"), every_query_block.alias("query_block"), width, "vec_id", "codes")
    queries = rows.where(is_query).select(every_block.alias("block"), query_block.alias("query_block"), width, "vec_id", "codes")

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(asked):
            (ids, codes), (query_ids, wanted) = ((t["vec_id"].to_numpy(), _matrix(t)) for t in (some, asked))
            found = list(search_block(ids, codes, query_ids, wanted, k))
        return pa.Table.from_pandas(pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64"), preserve_index=False)

    keys = ["block", "query_block", "width"]
    best = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    return table["codes"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def embedding_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every QUERY_EVERY-th vector of the embeddings table among all others."""
    return top_scores(load(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
