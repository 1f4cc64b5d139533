"""Mixing of sources to target weights under a token budget.

Weights stand on the nodes of a tree whose levels are columns of the documents,
such as domain, language and source. The budget goes down the tree by weight.
A node that has too few tokens for its share gives the rest to its siblings
first; only what a whole family can't use goes back to its parent's siblings.
Each leaf then takes the beginning of an endless token stream: all its
documents in a seeded random order, one epoch after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.session import ensure_checkpoint_dir
from isobar.sources.tables import load

MOST_EPOCHS = 2  # how often a document may be used
SEED = 11
BUCKETS = 4096  # parts of a leaf's random order
LONG_FORM = 3000  # characters from which a text counts as long

# Levels of the tree from the top, as SQL over the documents' columns.
LEVELS = {"domain": f"if(length(text) >= {LONG_FORM}, 'long_form', 'short_form')", "lang": "lang", "source": "source"}
# Target weights among siblings; whatever is not named has weight 1.
WEIGHTS = [("domain", "long_form", 3.0), ("domain", "short_form", 2.0), ("lang", "en", 3.0)]


def word_count(text: Column) -> Column:
    """Words of a text: the measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: DataFrame, budget: Column) -> DataFrame:
    """Leaves (level columns and tokens) with the tokens each may take, ``budget``.

    ``weights`` has level, value and weight. ``leaves.tokens`` already counts all
    epochs. Each family of siblings fills up in the order of tokens per weight:
    those that can't use their share take all they have, the others divide the
    rest by weight.
    """
    nodes = leaves
    for depth, level in enumerate(levels):
        family = levels[:depth]
        children = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("tokens").alias("tokens"))
        own = weights.where(F.col("level") == level).select(F.col("value").alias("named"), "weight")
        children = children.join(own, children[level].eqNullSafe(own.named), "left").drop("named")
        children = children.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        siblings = Window.partitionBy(*(family or [F.lit(0)]))
        if family:
            parents = nodes.select(*(F.col(c).alias(f"parent_{c}") for c in family), F.col("budget").alias("given"))
            children = children.join(parents, [children[c].eqNullSafe(parents[f"parent_{c}"]) for c in family])
        else:
            children = children.withColumn("given", F.least(F.sum("tokens").over(siblings), budget))
        filling = siblings.orderBy(F.col("tokens") / F.col("weight"), level)
        before = filling.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("tokens").over(before), F.lit(0))
        weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        children = children.withColumn("per_weight", left / weight_left)
        full = F.col("tokens") <= F.col("per_weight") * F.col("weight")
        # The first child that is not full sets the share per weight for itself and all after it.
        share = F.first(F.when(~full, F.col("per_weight")), ignorenulls=True).over(
            filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        spent = F.when(share.isNull(), F.col("tokens")).otherwise(F.floor(share * F.col("weight"))).cast("long")
        nodes = children.select(*levels[: depth + 1], "tokens", F.least("tokens", spent).alias("budget"))
    return nodes


def _place(levels: dict[str, str], seed: int) -> Column:
    """Place of a row in its leaf's random order: by its id, or by its text and leaf if it has none."""
    by_text = F.xxhash64(F.lit(seed), "text", *(F.expr(c) for c in levels.values()))
    return F.when(F.col("doc_id").isNull(), by_text).otherwise(F.xxhash64(F.lit(seed), "doc_id"))


def mix(docs: DataFrame, levels: dict[str, str], weights: DataFrame, share: float = 1.0, epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per document with its leaf, its tokens and ``copies``, the number of epochs that take it.

    The budget is ``share`` of all tokens. A leaf's stream ends with the document
    in which its budget runs out, which is still taken. Null levels are values
    like any other. A text without words has no tokens and is never taken. Rows
    that are equal in id and tokens come together in the random order and are
    taken or left together, as do rows without an id that are equal in text and
    leaf. An empty table gives no rows.
    """
    return _with_copies(docs, levels, weights, share, epochs, seed).drop("place")


def _with_copies(docs: DataFrame, levels: dict[str, str], weights: DataFrame, share: float, epochs: int, seed: int) -> DataFrame:
    """The result of mix() with each row's place."""
    ensure_checkpoint_dir(docs.sparkSession)
    names = list(levels)
    rows = docs.select("doc_id", *(F.expr(c).alias(n) for n, c in levels.items()), word_count(F.col("text")).alias("tokens"), _place(levels, seed).alias("place"))
    rows = rows.withColumn("bucket", F.pmod(F.shiftright("place", 40), F.lit(BUCKETS))).checkpoint()
    buckets = rows.groupBy(*names, "bucket").agg(F.sum("tokens").alias("tokens"))
    leaves = buckets.groupBy(*names).agg(F.sum("tokens").alias("one_epoch"), (F.sum("tokens") * epochs).alias("tokens")).where("tokens > 0")
    total = rows.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, names, weights, F.lit(int(total * share)))
    budgets = budgets.select(*(F.col(n).alias(f"leaf_{n}") for n in names), "budget", F.floor(F.col("tokens") / epochs).alias("one_epoch"))

    def in_leaf(part: DataFrame, leaf: DataFrame) -> list[Column]:
        return [part[n].eqNullSafe(leaf[f"leaf_{n}"]) for n in names]

    # The bucket in which each leaf's last, partly used epoch ends, and what is left for it.
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("bucket")) - F.col("tokens")
    buckets = buckets.withColumn("so_far", so_far)
    last = (F.col("budget") % F.col("one_epoch")).alias("last")
    cuts = buckets.join(budgets.select("*", last), in_leaf(buckets, budgets)).where("so_far < last and last <= so_far + tokens")
    cuts = cuts.select(*(F.col(f"leaf_{n}") for n in names), F.col("bucket").alias("cut_bucket"), (F.col("last") - F.col("so_far")).alias("rest"))
    edge = rows.join(cuts, [*in_leaf(rows, cuts), rows.bucket == cuts.cut_bucket])
    place = Window.partitionBy(*names).orderBy("place", "doc_id", "tokens").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = edge.withColumn("end", F.sum("tokens").over(place)).groupBy(*(f"leaf_{n}" for n in names), "cut_bucket")
    ends = edge.agg(F.min(F.when(F.col("end") >= F.col("rest"), F.col("place"))).alias("cut_place"))
    limits = budgets.alias("b").join(ends.alias("e"), [F.col(f"b.leaf_{n}").eqNullSafe(F.col(f"e.leaf_{n}")) for n in names], "left")
    limits = limits.select(*(f"b.leaf_{n}" for n in names), F.floor(F.col("budget") / F.col("one_epoch")).alias("whole"), "cut_bucket", "cut_place")
    taken = F.struct("bucket", "place") <= F.struct("cut_bucket", "cut_place")
    copies = F.when(F.col("tokens") > 0, F.col("whole") + F.coalesce(F.when(F.col("cut_bucket").isNotNull(), taken), F.lit(False)).cast("int"))
    return rows.join(limits, in_leaf(rows, limits), "left").select("doc_id", *names, "tokens", F.coalesce(copies, F.lit(0)).cast("int").alias("copies"), "place")


def take_mixture(docs: DataFrame, levels: dict[str, str], weights: DataFrame, share: float = 1.0, epochs: int = MOST_EPOCHS) -> DataFrame:
    """The documents of the mixture with all their columns, each as often as its leaf's stream takes it."""
    plan = _with_copies(docs, levels, weights, share, epochs, SEED).where("copies > 0")
    plan = plan.groupBy(F.col("doc_id").alias("taken_id"), F.col("place").alias("taken_place")).agg(F.max("copies").alias("times"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _place(levels, SEED).alias("place"))
    rows = rows.join(plan, F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.col("place") == F.col("taken_place")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def target_weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(WEIGHTS, "level string, value string, weight double")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mixture of WEIGHTS takes each row of the documents table."""
    return mix(load(spark, tables_dir, "documents"), LEVELS, target_weights(spark))
