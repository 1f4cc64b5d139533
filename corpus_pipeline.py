"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), docs being what the stage before it
kept, and sf_dir the folder of the input tables. All but the last return the
columns of documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from isobar.llm import line_dedup, near_duplicates, packing, quality_rules, source_mixing
from isobar.session import output_dir
from isobar.sources.tables import load


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the isolation forest, calibrated on the labels table."""
    return quality_rules.keep_good(docs, load(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by the target weights of their domain, language and source; some come twice."""
    return source_mixing.take_mixture(docs, source_mixing.LEVELS, source_mixing.target_weights(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of one length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to a new part of the shared folder and read again."""
    docs = load(spark, sf_dir, "documents")
    folder = f"{output_dir(spark, 'corpus-pipeline', sf_dir)}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
