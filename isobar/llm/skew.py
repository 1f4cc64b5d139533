"""A join for rows of which one key may hold a large share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVIEST = 1000  # groups that are broadcast; no other group can hold over one HEAVIESTth of all rows


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` that have a group, with the group's columns in place of the keys and of ``size``.

    ``groups`` has one row for each key, and ``size`` counts the group's rows. The
    HEAVIEST largest groups are broadcast, so their rows are joined where they are. These rows then
    go on under a hash of their own, and no task of the shuffled join gets a large
    group whole. ``keys`` are longs; rows with a null key have no group.
    ``groups`` is read twice and should be a stored table.
    """
    fields = [c for c in groups.columns if c not in (*keys, size)]
    heavy = groups.orderBy(F.desc(size)).limit(HEAVIEST).select(*keys, F.struct(*fields).alias("heavy_group"))
    marked = rows.join(F.broadcast(heavy), keys, "left")
    spread = F.when(F.col("heavy_group").isNotNull(), F.xxhash64(*rows.columns)).otherwise(F.col(keys[0]))
    found = marked.withColumn(keys[0], spread).join(groups.select(*keys, F.struct(*fields).alias("light_group")), keys, "left")
    group = F.coalesce("heavy_group", "light_group")
    own = [c for c in rows.columns if c not in keys]
    return found.where(group.isNotNull()).select(*own, group.alias("found_group")).select(*own, "found_group.*")
