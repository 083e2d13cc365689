"""Grouping items that are linked by what they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.operators.joins import salted_join
from reelvox.session import shared_dir


def linked_groups(items: DataFrame, item: str, key: str) -> DataFrame:
    """(item, group): items that share a key, directly or through others, form a group.

    ``items`` has a row per item and key; null keys link nothing. A group is named
    by its smallest item. In each round an item takes the smallest name known
    under any of its keys, then the name that this name's own item has by now, so that
    long chains take few rounds. Joins are salted: a key may hold most items.
    """
    shared_dir(items.sparkSession)
    groups = items.select(item, F.col(item).alias("group")).distinct().checkpoint()
    several = items.filter(F.col(key).isNotNull()).select(item, key).distinct()
    shared = several.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    spread = F.xxhash64(item)
    links = salted_join(several, shared, key, salt=spread).checkpoint()
    while True:
        smallest = links.join(groups, item).groupBy(key).agg(F.min("group").alias("_low"))
        seen = salted_join(links, smallest, key, salt=spread).groupBy(item).agg(F.min("_low").alias("_low"))
        named = groups.join(seen, item, "left").select(item, "group", F.least("group", "_low").alias("_low")).checkpoint()
        # Names whose own item has taken another one.
        moved = named.filter(F.col("_low") < F.col(item)).select(F.col(item).alias("_low"), F.col("_low").alias("_next"))
        used = moved.join(named.select("_low").distinct(), "_low", "left_semi")
        groups = (salted_join(named, used, "_low", "left", salt=spread)
                  .select(item, F.coalesce("_next", "_low").alias("group"), (F.col("group") != F.col("_low")).alias("_changed"))
                  .checkpoint())
        if groups.filter("_changed").isEmpty():
            return groups.drop("_changed")
        groups = groups.drop("_changed")
