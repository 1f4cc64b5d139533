"""Global ordering with dense 1-based row positions.

A global position needs a consistent partitioning between counting and
numbering, so the range-sorted rows are checkpointed once to the shared
folder; positions are then each partition's offset (from per-partition
counts, one row per partition) plus the row's index inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.session import ensure_checkpoint_dir


def with_row_positions(df: DataFrame, order: list[Column], out: str = "row_pos") -> DataFrame:
    """Rows of df with ``out`` numbering them 1..n in the given order."""
    ensure_checkpoint_dir(df.sparkSession)
    staged = (
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = staged.groupBy(F.col("__pid").alias("__p")).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__mid").alias("__first")
    )
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("__p", "__first", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"))
    # One row per partition of the sorted data: a bounded broadcast.
    joined = staged.join(F.broadcast(offsets), staged["__pid"] == offsets["__p"], "inner")
    pos = F.col("__offset") + (F.col("__mid") - F.col("__first")) + F.lit(1)
    cols = [c for c in df.columns]
    return joined.select(*cols, pos.cast("bigint").alias(out))


def sort_order(keys: list[str]) -> list[Column]:
    """Ascending, nulls last, on each key (text compares by binary order)."""
    return [F.asc_nulls_last(k) for k in keys]
