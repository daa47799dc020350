"""Compare rows within groups of any size, and join links to components.

Groups are cut into cells of bounded size: a group of S blocks becomes one cell for
each pair of its blocks, so no task holds a whole large group and every pair of rows
meets in exactly one cell. Tasks report sums and spanning trees of what they find,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, unique_name


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back, which cuts their lineage."""
    path = f"{checkpoint_dir(rows.sparkSession)}/{unique_name('rows-')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def cells(rows: DataFrame, key: str, item: str, weight: Column, limit: int) -> DataFrame:
    """Rows of groups with two or more rows, once for every cell that they belong to.

    ``limit`` bounds the summed ``weight`` of a block. Adds ``cell`` and ``side``: in a
    cell of two blocks only rows of different sides are to be compared; in a cell of
    one block ``side`` is null.
    """
    blocks = F.greatest(F.ceil(F.sum(weight) / limit), F.lit(1)).cast("int").alias("blocks_")
    sizes = rows.groupBy(key).agg(F.count("*").alias("rows_"), blocks).where("rows_ > 1").drop("rows_")
    own = F.pmod(F.xxhash64(item, F.lit(1)), F.col("blocks_")).cast("int")
    return (rows.join(sizes, key).withColumn("own_", own)
            .withColumn("other_", F.explode(F.sequence(F.lit(0), F.col("blocks_") - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("own_", "other_"), F.greatest("own_", "other_")))
            .withColumn("side", F.when(F.col("own_") != F.col("other_"), F.col("own_") > F.col("other_")))
            .drop("blocks_", "own_", "other_"))


def by_cell(rows: DataFrame, *order: str) -> DataFrame:
    """Bring the rows of each cell together, one cell after the other, in the order given."""
    return rows.repartition("cell").sortWithinPartitions("cell", *order)


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more that end where a cell ends."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            cell = table["cell"].to_numpy()
            last = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if cell[0] != cell[-1] else 0
            if last:
                yield table.slice(0, last).combine_chunks()
                held, count = table.slice(last).to_batches(), len(cell) - last
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def pairs(table: pa.Table, most: int = 500_000, last: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, in portions, for a table sorted by cell.

    ``last`` has the row number up to which each row is paired; rows after it are skipped."""
    cell = table["cell"].to_numpy()
    side = table["side"].fill_null(False).to_numpy().astype(np.int8)
    alone = table["side"].is_null().to_numpy()
    bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(cell)) - 1  # rows of the cell after each row
    if last is not None:
        left = np.minimum(left, last - np.arange(len(cell)))
    begin, total = 0, np.cumsum(left)
    while begin < len(cell):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + most, side="right")))
        n = left[begin:end]
        a = np.repeat(np.arange(begin, end), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        fit = alone[a] | (side[a] != side[b])
        yield a[fit], b[fit]
        begin = end


class Forest:
    """Joins rows to trees and links every row to one of its tree, so links never outnumber rows."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            if not len(a):
                return
            low, high = np.minimum(x, y), np.maximum(x, y)
            _, first = np.unique(high, return_index=True)  # each tree is hung below one other at a time
            self.root[high[first]] = low[first]
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]

    def edges(self, names: np.ndarray) -> pa.RecordBatch:
        """Each joined row's name with the smallest name of its tree, which keeps chains short."""
        least = names.copy()
        np.minimum.at(least, self.root, names)
        b = least[self.root]
        joined = names != b
        return pa.RecordBatch.from_arrays([pa.array(names[joined]), pa.array(b[joined])], names=["a", "b"])


def _finished(tied: DataFrame) -> bool:
    """Whether each ``a`` is tied to one ``b`` only and no ``b`` to a smaller node."""
    ends = tied.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("upward")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("upward")))).alias("e"))
    open_nodes = ends.groupBy("e.node").agg(F.sum("e.upward").alias("upward"), F.count("*").alias("ties"))
    return open_nodes.where("upward > 0 and ties > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``edges`` (``a``, ``b`` long).

    Alternates two steps until every node is tied to the smallest of its component alone:
    neighbours larger than a node are tied to its smallest neighbour, then smaller ones.
    Each round is written to the shared folder, and the number of rounds grows with the
    logarithm of the longest chain.
    """
    tied = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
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
