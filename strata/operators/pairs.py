"""Count how often two things occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000  # items of a group that are paired in one task with as many others


def count_pairs(members: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """(item_a, item_b, groups) for each two different items that share a group, the smaller first.

    Repeats of an item within a group count once, and NULLs in neither. Groups of more than
    ``block`` items are cut into blocks, and each two blocks meet in a cell of their own, so that
    the pairs of a very large group are made by many tasks. Every pair meets in one cell.
    """
    rows = (members.select(F.col(group).alias("group"), F.col(item).alias("item")).where("group is not null and item is not null")
            .distinct())
    sizes = rows.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = rows.join(sizes, "group").select("group", "item", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("own"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = own.select("group", F.col("item").alias("item_a"), F.col("own").alias("row"), every.alias("column"))
    right = own.select("group", F.col("item").alias("item_b"), every.alias("row"), F.col("own").alias("column"))
    return (left.join(right, ["group", "row", "column"]).where("item_a < item_b")
            .groupBy("item_a", "item_b").agg(F.count("*").alias("groups")))
