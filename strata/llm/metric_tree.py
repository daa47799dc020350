"""Exact search for the vectors with the highest inner products, in an M-tree.

One more entry brings every vector to the same length, and the highest inner product then
belongs to the nearest vector, so the bounds of metric trees hold. The tree has three levels.
Routing vectors, drawn from a sample, split the vectors into pages of bounded size.
A page holds leaves, each with a routing vector, the radius that covers its members, and its
distance to the page's routing vector; members keep their distance to that of the leaf.

A question first searches the page it lies in. Its worst answer there bounds all others, and
it goes on only to pages that can hold a better one. Within a page the nearest leaf comes
first, and leaves and members that the stored distances rule out are never compared.

Equal vectors are one member, and their ids are put back into the answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.groups import stored, whole_cells
from strata.llm.integer_vectors import matrix

PAGE = 2000  # members of a page, about
LEAF = 128  # members of a leaf, about
ROUTES = 1024  # most routing vectors of pages
LOWEST = -(1 << 62)  # below every score


@dataclass(frozen=True)
class Space:
    """Vectors of ``width`` entries, made equally long by one more; ``most`` is the largest squared length."""

    width: int
    most: int

    def lifted(self, x: np.ndarray) -> np.ndarray:
        x = x.astype(float)
        return np.column_stack([x, np.sqrt(np.maximum(self.most - (x * x).sum(axis=1), 0))])

    def questions(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.zeros(len(x))]).astype(float)

    @property
    def slack(self) -> float:
        """More than rounding can change a distance by."""
        return 1e-6 * (1 + self.most**0.5)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0))


def _within(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def _leaves(space: Space, routes: np.ndarray):
    """Cut each page into leaves: one row for each, with its members side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, PAGE):
            cell, route, member, least = (table[c].to_numpy() for c in ("cell", "route", "member", "least_id"))
            vectors = matrix(table["vector"].combine_chunks(), space.width)
            bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            for begin, end in zip(bounds, bounds[1:]):
                x, ids = vectors[begin:end], [member[begin:end], least[begin:end]]
                high = space.lifted(x)
                centres = high[:: -(-len(x) // -(-len(x) // LEAF))]
                apart = distances(high, centres)
                leaf = apart.argmin(axis=1)
                order = np.argsort(leaf, kind="stable")
                apart = apart[np.arange(len(x)), leaf][order]
                used, first = np.unique(leaf[order], return_index=True)
                ends = pa.array(np.append(first, len(x)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in ids]
                entries = pa.ListArray.from_arrays(pa.array(np.append(first, len(x)) * space.width, pa.int32()), pa.array(x[order].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), cell[begin])), pa.array(distances(centres[used], routes[[route[begin]]])[:, 0]),
                     pa.array(np.maximum.reduceat(apart, first)), pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * (space.width + 1), pa.int32()), pa.array(centres[used].ravel())),
                     pa.ListArray.from_arrays(ends, pa.array(apart)), *lists, entries],
                    names=["cell", "to_route", "radius", "centre", "apart", "members", "least_ids", "vectors"])

    return run


class _Page:
    """The leaves of one page, as they are read."""

    def __init__(self, space: Space, k: int):
        self.space, self.k, self.leaves, self.centres = space, k, [], None

    def add(self, leaf: dict) -> None:
        self.leaves.append(leaf)
        self.centres = None

    def search(self, asked: np.ndarray, to_route: np.ndarray, floors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each question the best ``k`` members with a score of its floor or more."""
        if self.centres is None:
            self.centres = np.array([leaf["centre"] for leaf in self.leaves])
            self.radius, self.to_route = (np.array([leaf[c] for leaf in self.leaves]) for c in ("radius", "to_route"))
        high, slack = self.space.questions(asked), self.space.slack
        length = (high * high).sum(axis=1)
        # The nearest that a leaf can be, by the stored distances alone.
        nearest = np.abs(to_route[:, None] - self.to_route) - self.radius
        for q in range(len(asked)):
            best = [np.empty(0, np.int64)] * 3
            floor = floors[q]
            reach = self._reach(length[q], floor)
            open_leaves = np.flatnonzero(nearest[q] <= reach + slack)
            to_leaf = distances(high[q : q + 1], self.centres[open_leaves])[0]
            for at in np.argsort(to_leaf - self.radius[open_leaves]):
                if to_leaf[at] - self.radius[open_leaves[at]] > reach + slack:
                    break
                leaf = self.leaves[open_leaves[at]]
                likely = np.flatnonzero(np.abs(leaf["apart"] - to_leaf[at]) <= reach + slack)
                score = leaf["vectors"][likely] @ asked[q]
                good = score >= floor
                likely = likely[good]
                if not len(likely):
                    continue
                best = [np.append(b, v) for b, v in zip(best, (score[good], leaf["least_ids"][likely], leaf["members"][likely]))]
                if len(best[0]) >= self.k:
                    order = np.lexsort((best[1], -best[0]))[: self.k]
                    best = [b[order] for b in best]
                    floor = best[0][-1]
                    reach = self._reach(length[q], floor)
            yield best

    def _reach(self, length: float, floor: int) -> float:
        """The distance at which the inner product falls below ``floor``."""
        return max(length + self.space.most - 2 * float(floor), 0) ** 0.5


def _search(space: Space, k: int):
    """Answer the questions of each page, whose leaves come first."""
    lists = ("centre", "apart", "members", "least_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, page = None, None
        for batch in _within(batches):
            cells, leaf_rows = batch.column("cell").to_numpy(), batch.column("question").is_null().to_numpy(zero_copy_only=False)
            bounds = np.append(np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]) | (leaf_rows[1:] != leaf_rows[:-1]))), len(cells))
            for begin, end in zip(bounds, bounds[1:]):
                if cells[begin] != cell:
                    cell, page = cells[begin], _Page(space, k)
                part = batch.slice(begin, end - begin)
                if leaf_rows[begin]:
                    for i in range(part.num_rows):
                        leaf = {c: part.column(c)[i].values.to_numpy() for c in lists}
                        page.add({**leaf, "vectors": part.column("vectors")[i].values.to_numpy().reshape(-1, space.width),
                                  **{c: part.column(c)[i].as_py() for c in ("radius", "to_route")}})
                elif page.leaves:
                    found = list(page.search(matrix(part.column("vectors"), space.width), part.column("to_route").to_numpy(), part.column("floor").to_numpy()))
                    score, least, member = (np.concatenate([f[i] for f in found]) for i in range(3))
                    asked = np.repeat(part.column("question").to_numpy(), [len(f[0]) for f in found])
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (asked, member, least, score)], names=["question", "member", "least_id", "score"])

    return run


def _answers(leaves: DataFrame, questions: DataFrame, space: Space, k: int) -> DataFrame:
    """Bring questions to the leaves of their pages; returns the best ``k`` members for each question."""
    rows = leaves.unionByName(questions, allowMissingColumns=True)
    return (rows.repartition("cell").sortWithinPartitions("cell", F.col("question").isNotNull())
            .mapInArrow(_search(space, k), "question long, member long, least_id long, score long"))


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner products, exactly.

    ``vectors`` has ``vec_id`` (long) and ``vector``, an array of whole numbers (see
    ``rounded_down``); ``is_query`` picks the queries by their columns. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores stand by rising
    ``vec_id``. A query with fewer than ``k`` others gets all of them.

    Rows without an id or a vector take no part. Shorter vectors count as if filled up
    with zeros. An id that occurs several times answers once with each of its different
    vectors, never answers itself, and asks with its smallest vector. An empty table, or one
    without queries, gives no rows. Other columns are ignored.
    """
    hashes = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    rows = (vectors.withColumn("asks", F.coalesce(is_query, F.lit(False))).where("vec_id is not null and vector is not null")
            .select("vec_id", "vector", "asks", *hashes))

    # Of equal vectors only the k + 1 smallest ids can be among the answers to any query.
    ids = (rows.select("h1", "h2", "vec_id").distinct()
           .withColumn("place", F.row_number().over(Window.partitionBy("h1", "h2").orderBy("vec_id"))).where(F.col("place") <= k + 1)
           .groupBy("h1", "h2").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    members = stored(rows.groupBy("h1", "h2").agg(F.first("vector").alias("vector")).join(ids, ["h1", "h2"])
                     .withColumn("member", F.monotonically_increasing_id()).withColumn("least_id", F.col("ids")[0]))
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda total, v: total + v * v)
    size = members.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(length).alias("most")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not size.n:
        return vectors.sparkSession.createDataFrame([], schema)
    space = Space(size.width, size.most)

    sample = members.orderBy("h1", "h2").limit(min(ROUTES, -(-size.n // PAGE))).select("vector").toArrow()
    routes = space.lifted(matrix(sample["vector"].combine_chunks(), space.width))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = distances(space.lifted(matrix(batch.column("vector"), space.width)), routes)
            route = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(route, pa.int32()), pa.array(apart[np.arange(len(route)), route])],
                                             names=[*batch.schema.names, "route", "apart"])

    placed = stored(members.select("member", "least_id", "vector").mapInArrow(routed, "member long, least_id long, vector array<long>, route int, apart double"))
    sizes = placed.groupBy("route").agg(F.max("apart").alias("radius"), F.ceil(F.count("*") / PAGE).alias("parts"))
    held = sizes.toArrow()
    radius, parts = np.full(len(routes), -np.inf), np.zeros(len(routes), np.int64)
    radius[held["route"].to_numpy()], parts[held["route"].to_numpy()] = held["radius"].to_numpy(), held["parts"].to_numpy()
    part = F.pmod(F.xxhash64("member"), F.col("parts"))
    leaves = stored(placed.join(sizes.select("route", "parts"), "route")
                    .select((F.col("route") * F.lit(1 << 32) + part).alias("cell"), "route", "member", "least_id", "vector")
                    .repartition("cell").sortWithinPartitions("cell")
                    .mapInArrow(_leaves(space, routes), "cell long, to_route double, radius double, centre array<double>, apart array<double>, "
                                                        "members array<long>, least_ids array<long>, vectors array<long>"))

    queries = (rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("vector", "h1", "h2")).alias("v"))
               .select("query_id", "v.h1", "v.h2").join(members.select("h1", "h2", "member"), ["h1", "h2"])
               .select("query_id", F.col("member").alias("question")))
    queries = stored(queries)
    asked = (members.join(queries.select(F.col("question").alias("member")).distinct(), "member")
             .select(F.col("member").alias("question"), F.col("vector").alias("vectors"), F.lit(LOWEST).alias("floor")))

    def sent(home_only: bool):
        """Send questions to the nearest page, or to all others that can hold a better answer."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _within(batches, max(1, 1_000_000 // int(parts.sum()))):
                high = space.questions(matrix(batch.column("vectors"), space.width))
                apart = distances(high, routes)
                home = np.where(parts > 0, apart, np.inf).argmin(axis=1)
                if home_only:
                    row, route, at = np.arange(len(home)), home, 0
                else:
                    reach = np.sqrt(np.maximum((high * high).sum(axis=1) + space.most - 2.0 * batch.column("floor").to_numpy(), 0))
                    row, route = np.nonzero(apart - radius <= reach[:, None] + space.slack)
                    n = parts[route]
                    row, route, at = np.repeat(row, n), np.repeat(route, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    new = (route != home[row]) | (at > 0)
                    row, route, at = row[new], route[new], at[new]
                cell, to_route = (route << 32) + at, apart[row, route]
                for begin in range(0, len(row), 10_000):
                    some = slice(begin, begin + 10_000)
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row[some])).columns, pa.array(cell[some]), pa.array(to_route[some])],
                                                     names=[*batch.schema.names, "cell", "to_route"])
        return run

    columns = "question long, vectors array<long>, floor long, cell long, to_route double"
    nearest = stored(_answers(leaves, asked.mapInArrow(sent(True), columns), space, k + 1))
    floors = nearest.groupBy("question").agg(F.when(F.count("*") > k, F.min("score")).otherwise(LOWEST).alias("floor"))
    others = asked.drop("floor").join(floors, "question").select("question", "vectors", "floor").mapInArrow(sent(False), columns)

    first = lambda rows, n, by, *order: rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), *order))).where(F.col("rank") <= n)
    found = first(nearest.unionByName(_answers(leaves, others, space, k + 1)), k + 1, "question", "least_id", "member")
    named = found.join(members.select("member", F.explode("ids").alias("vec_id")), "member").select("question", "score", "vec_id")
    answers = stored(first(named, k + 1, "question", "vec_id").drop("rank"))
    others_only = queries.join(answers, "question").where("query_id <> vec_id")
    return first(others_only, k, "query_id", "vec_id").select("query_id", "rank", "vec_id", "score")
