"""Connected components of links of any number, shape and length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def star_links(members: DataFrame, group: str, member: str) -> DataFrame:
    """Link the members of each group as (a, b): every one with the group's smallest.

    A group of n members so gives n - 1 links, not all its pairs. NULLs link with nothing.
    """
    smallest = (members.where(F.col(member).isNotNull()).groupBy(group).agg(F.min(member).alias("b"), F.max(member).alias("greatest"))
                .where("b <> greatest").drop("greatest"))
    return members.join(smallest, group).select(F.col(member).alias("a"), "b").where("a <> b").distinct()


def _finished(tied: DataFrame) -> bool:
    """Whether each ``a`` is tied to one ``b`` only and no ``b`` to a smaller node."""
    ends = tied.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("upward")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("upward")))).alias("e"))
    open_nodes = ends.groupBy("e.node").agg(F.sum("e.upward").alias("upward"), F.count("*").alias("ties"))
    return open_nodes.where("upward > 0 and ties > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node in ``links`` (``a``, ``b``).

    Alternates two steps until every node is tied to the smallest of its component alone:
    neighbours larger than a node are tied to its smallest neighbour, then smaller ones.
    Each round is written to the shared checkpoint folder, and their number grows with
    the logarithm of the longest chain. Nodes that are linked with themselves only don't appear.
    """
    tied = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _finished(tied):
        both = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        tied = stored(small.select("e.a", "e.b").where("a <> b").distinct())
    roots = tied.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
