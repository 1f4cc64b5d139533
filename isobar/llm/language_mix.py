"""Language identification of texts that may mix languages.

The model holds, for each language, how likely each hashed three-byte sequence
is. Expectation-maximisation estimates which shares of the known languages best
explain a text's sequences. Of the sets made of the languages with the largest
shares, the one with the best likelihood less a penalty for each language is
taken; the language with the largest share in it is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.sources.tables import load

BUCKETS = 1 << 14  # hashed three-byte sequences
SMOOTHING = 0.5
STEPS = 6
PENALTY = 0.01  # log-likelihood per sequence that another language must add
UNKNOWN = "und"

_PIECE = 1 << 20
_MIXTURE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


def sequence_counts(text: str) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in the lower-cased text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(text), _PIECE):
        b = np.frombuffer(f" {text[at : at + _PIECE].lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
        hashed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(18)
        counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partition's sequence counts of each language, without zeros."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[lang] = totals.get(lang, 0) + sequence_counts(text)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen])],
            names=["lang", "bucket", "n"],
        )


@dataclass
class LanguageModel:
    """Languages in alphabetical order and the likelihoods of each bucket in them."""

    languages: list[str]
    likelihoods: np.ndarray  # buckets x languages

    def predict(self, text: str | None) -> tuple[str, float, int]:
        """The main language, its estimated share of the text, and how many languages the text mixes."""
        mixture = self.mixture(text)
        return (*mixture[0], len(mixture)) if mixture else (UNKNOWN, 0.0, 0)

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The languages that the text mixes with their estimated shares, the largest first."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return []
        counts = sequence_counts(text)
        seen = np.flatnonzero(counts)
        n, given = counts[seen].astype(np.float64), self.likelihoods[seen]
        shares, _ = _maximise(n, given)
        order = np.argsort(-shares, kind="stable")
        best, chosen = -np.inf, (order[:1], np.ones(1))
        for size in range(1, len(order) + 1):
            part, fit = _maximise(n, given[:, order[:size]])
            if fit - PENALTY * n.sum() * size > best:
                best, chosen = fit - PENALTY * n.sum() * size, (order[:size], part)
        by_share = np.argsort(-chosen[1], kind="stable")
        return [(self.languages[chosen[0][i]], float(min(1.0, chosen[1][i]))) for i in by_share]


def _maximise(n: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the languages' shares; returns them and the log-likelihood."""
    shares = np.full(given.shape[1], 1 / given.shape[1])
    for _ in range(STEPS if len(shares) > 1 else 0):
        shares = shares * ((n / (given @ shares)) @ given) / n.sum()
    return shares, float(n @ np.log(given @ shares))


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a lang; what comes back is bounded by languages x BUCKETS."""
    counts = (
        docs.where("text is not null and lang is not null").select("lang", "text")
        .mapInArrow(_sum_by_language, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"]) if languages else []] += counts["n"]
    return LanguageModel(languages, table / table.sum(axis=0))


def identify(docs: DataFrame, model: LanguageModel, *more: str) -> DataFrame:
    """doc_id, lang_pred, score (the share of the main language), n_languages and languages for each row.

    ``languages`` lists every language of the text with its share, the largest first.
    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model knows no language. Languages with equal shares go by name.
    Every row is judged by itself, also where rows repeat; an empty table gives
    none. ``more`` names columns carried along.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.mixture(t) for t in batch.column("text").to_pylist()]
            langs, scores = ([m[0][i] if m else none for m in found] for i, none in enumerate((UNKNOWN, 0.0)))
            mixtures = pa.array([[{"lang": lang, "share": share} for lang, share in m] for m in found], _MIXTURE)
            rest = batch.drop_columns(["text"])
            columns = [*rest.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(map(len, found), pa.int32()), mixtures]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest.schema.names, "lang_pred", "score", "n_languages", "languages"])

    given = docs.select("doc_id", *more, "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema if f.name != "text")
    return given.mapInArrow(predict, schema + ", lang_pred string, score double, n_languages int, languages array<struct<lang: string, share: double>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the documents table.

    A quarter of the documents, chosen by a checksum of the id, is held out of
    the learning, so that the predictions can be compared with their lang.
    """
    docs = load(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(docs, fit(docs.where("not held_out")), "held_out").select("doc_id", "held_out", "lang_pred", "score", "n_languages", "languages")
