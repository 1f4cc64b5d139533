"""Connected components of a large graph, found by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (columns a and b), component being its smallest reachable id.

    Each round links the larger neighbours of every node to its smallest one,
    then the smaller ones, until only stars around the smallest ids are left;
    the number of rounds grows with the logarithm of a component's size.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    rest = links.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.union(lowest).distinct()
