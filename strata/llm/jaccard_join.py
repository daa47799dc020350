"""Join documents whose sets of word shingles are nearly equal.

Equal sets are joined first and then treated as one. An inverted index over the lowest
shingles of each set proposes pairs. Its lists stand in the order of size. A shingle's place
in a set bounds the overlap that is still possible, and so the size up to which others can
be linked: the rest of the list is skipped unseen. Pairs whose signatures differ too much
are dropped. Proposed pairs are joined to neighbourhoods.

Sets of a neighbourhood are much alike. Each is described by its differences from what
most of them hold, and the overlap of two sets follows exactly from the overlap of
their differences. Neighbourhoods and index lists of any size are split into bounded cells.
A large neighbourhood is first compared within its cells, which joins most of it; then only
sets outside its largest group are compared with the rest.

Links are counted from the answers of one set, the hub, of each joined group. How many
shingles two sets lack and add against the hub mostly settles whether they are linked, so
sets are counted by these two numbers without being paired. Only sets that they leave open
are compared, by their differences from the hub.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import Forest, by_cell, cells, components, pairs, stored, whole_cells
from strata.llm.words import SPACED, Words, chunks, mix, run_hash


CELL = 1000  # sets of up to a thousand shingles or so that are compared at once


@dataclass(frozen=True)
class Likeness:
    """Sets of runs of ``words`` words link from ``percent`` of intersection over union.

    ``indexed`` shingles of each set are indexed at most. Of two linked sets the lowest
    shingle of the union is in both with a chance of ``percent``, so all of these fail
    together with a chance of (1 - percent / 100) ** indexed."""

    words: int = 5
    percent: int = 80
    indexed: int = 16


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each, and where each text's begin.
    A text of fewer than ``k`` words has all of them as one shingle."""
    words = Words(texts, SPACED)
    hashes, begin = words.runs(k)
    row = words.row[begin]
    for n in range(1, k):
        short = np.flatnonzero(words.count == n)
        hashes = np.append(hashes, run_hash([words.hash[words.first[short] + j] for j in range(n)]))
        row = np.append(row, short)
    order = np.argsort(hashes)
    by_row = row[order].astype(np.uint16) if len(texts) < 1 << 16 else row[order]
    order = order[np.argsort(by_row, kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set 64 bits that say which of 64 ranges hold a shingle, and four bits of the lowest in each."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    part = (hashes >> np.uint64(58)).astype(np.int64)
    lowest = np.ones(len(row), bool)
    lowest[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
    row, part, hashes = row[lowest], part[lowest], hashes[lowest]
    planes = np.zeros((n, 5, 64), bool)
    planes[row, 0, part] = True
    for bit in range(4):
        planes[row, 1 + bit, part] = hashes >> np.uint64(bit) & np.uint64(1)
    return np.packbits(planes, axis=2).reshape(n, 40).view(np.int64)


def _describe(like: Likeness):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            hashes, first = shingle_sets(part.column("text"), like.words)
            n = np.diff(first)
            taken = np.minimum(n - -(-like.percent * n // 100) + 1, like.indexed) * (n > 0)
            lowest = hashes[np.repeat(first[:-1] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())].view(np.int64)
            ends = pa.array(np.append(0, np.cumsum(taken)), pa.int32())
            signs = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * 5, pa.int32()), _signatures(hashes, first).ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(n), pa.array(set_ids(hashes, first), mask=n == 0),
                 pa.ListArray.from_arrays(ends, lowest), signs],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "lowest", "signs"])
    return run


def _overlap(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """The least intersection that links sets of these sizes."""
    return -(-percent * (x + y) // (100 + percent))


def _propose(like: Likeness):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            name, n, at = (table[c].to_numpy() for c in ("set_id", "n_shingles", "place"))
            signs = table["signs"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, 5)
            forest = Forest(len(name))
            # The largest size that reaches the needed overlap with what each set has left from its place on.
            largest = np.maximum(((100 + like.percent) * (n - at) - like.percent * n) // like.percent, 0)
            cell = np.cumsum(np.append(True, table["cell"].to_numpy()[1:] != table["cell"].to_numpy()[:-1])) * (int(n.max(initial=0)) + 1)
            last = np.searchsorted(cell + n, cell + np.minimum(largest, n.max(initial=0)), side="right") - 1
            for a, b in pairs(table, 200_000, np.maximum(last, np.arange(len(n)))):
                needed = _overlap(n[a], n[b], like.percent)
                fit = np.minimum(n[a] - at[a], n[b] - at[b]) >= needed
                a, b, needed = a[fit], b[fit], needed[fit]
                x, y = signs[a], signs[b]
                # Each shingle that only one set has changes one range at most. A range's lowest shingle
                # differs with the chance 1 - percent / 100, and its bits in 15 of 16 of these cases; nine
                # deviations are allowed for. Unlike sets of many shingles differ in nearly all ranges, so
                # that pairs which only have a frequent shingle in common do not grow to one neighbourhood.
                lowest = np.bitwise_count(np.bitwise_or.reduce(x[:, 1:] ^ y[:, 1:], axis=1) & x[:, 0] & y[:, 0]).astype(np.int64)
                odd = lowest + np.bitwise_count(x[:, 0] ^ y[:, 0])
                share = (1 - like.percent / 100) * 15 / 16
                close = (odd <= n[a] + n[b] - 2 * needed) & (lowest <= 64 * share + 9 * np.sqrt(64 * share * (1 - share)))
                forest.join(a[close], b[close])
            yield forest.edges(name)
    return run


def _link(like: Likeness):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 200):
            name, n, cell = (table[c].to_numpy() for c in ("set_id", "n_shingles", "cell"))
            side = table["side"].cast(pa.int8()).fill_null(-1).to_numpy()
            shingles, forest = table["shingles"].combine_chunks().flatten().to_numpy(), Forest(len(name))
            first = np.append(0, np.cumsum(n))
            bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            for begin, end in zip(bounds, bounds[1:]):
                common = _intersections(shingles[first[begin] : first[end]], n[begin:end])
                size, own = n[begin:end], side[begin:end]
                linked = 100 * common >= like.percent * (size[:, None] + size - common)
                a, b = np.nonzero(np.triu(linked & ((own[:, None] < 0) | (own[:, None] != own)), 1))
                forest.join(a + begin, b + begin)
            yield forest.edges(name)
    return run


def _intersections(shingles: np.ndarray, n: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all sets of a cell, from their differences to a hub:
    |x & y| = |hub| - |x - hub| ... counted over shingles where x and y differ from it alike."""
    held, column = np.unique(shingles, return_inverse=True)
    often = np.bincount(column)
    hub = often > len(n) / 2
    row = np.repeat(np.arange(len(n)), n)
    missing = hub.sum() - np.bincount(row, hub[column], len(n)).astype(np.int64)
    common = hub.sum() - missing[:, None] - missing
    differ = np.flatnonzero(np.where(hub, len(n) - often, often) >= 2)
    place = np.full(len(held), -1)
    place[differ] = np.arange(len(differ))
    at = place[column]
    for begin in range(0, len(differ), columns):
        here = (at >= begin) & (at < begin + columns)
        block = np.zeros((len(n), min(columns, len(differ) - begin)), np.float32)
        block[row[here], at[here] - begin] = 1
        block = np.abs(block - hub[differ[begin : begin + columns]])
        common = common + np.rint(block @ block.T).astype(np.int64)
    return common


def _blocks(sets: DataFrame) -> DataFrame:
    """Deal each neighbourhood to cells of bounded weight, every set to one."""
    sizes = sets.groupBy("component").agg(F.ceil(F.sum("weight") / CELL).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks"))
    return sets.join(sizes, "component").select("set_id", F.xxhash64("component", own).alias("cell"), F.lit(None).cast("boolean").alias("side"))


def _cells_apart(sets: DataFrame) -> DataFrame:
    """Cells in which all pairs of a neighbourhood meet but those within its largest group of ``joined`` sets.

    These are linked already. So a neighbourhood that is one group needs no cell, and
    sets of a large group go only to the few cells of those outside it."""
    parts = sets.groupBy("component", "joined").agg(F.sum("weight").alias("weight"))
    sizes = (parts.groupBy("component").agg(F.max_by("joined", F.struct("weight", "joined")).alias("largest"),
                                            F.max("weight").alias("inside"), F.sum("weight").alias("all"), F.count("*").alias("parts"))
             .where("parts > 1")
             .select("component", "largest", F.ceil(F.col("inside") / CELL).alias("inner"),
                     F.greatest(F.ceil((F.col("all") - F.col("inside")) / CELL), F.lit(1)).alias("outer")))
    # Blocks of the sets outside are numbered from 0, those of the largest group follow.
    within = F.col("joined") == F.col("largest")
    place = F.xxhash64("set_id", F.lit(2))
    own = F.when(within, F.col("outer") + F.pmod(place, F.col("inner"))).otherwise(F.pmod(place, F.col("outer")))
    last = F.when(within, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return (sets.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("set_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                    F.when(F.col("own") != F.col("other"), F.col("own") > F.col("other")).alias("side")))


def _settled(like: Likeness, hub: np.ndarray, lacks: np.ndarray, adds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are linked for sure, and which are open, by what each set lacks and adds against their hub."""
    n = hub - lacks + adds
    least = hub[:, None] - lacks[:, None] - lacks
    most = hub[:, None] - np.maximum(lacks[:, None], lacks) + np.minimum(adds[:, None], adds)
    needed = _overlap(n[:, None], n, like.percent)
    return least >= needed, (least < needed) & (most >= needed)


def _linked_kinds(like: Likeness):
    """Count links between kinds of sets, those that lack and add equally many shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 2000):
            kind, hub, lacks, adds, copies, cell = (table[c].to_numpy() for c in ("kind", "hub", "lacks", "adds", "copies", "cell"))
            side = table["side"].cast(pa.int8()).fill_null(-1).to_numpy()
            links, own, unsettled = np.zeros(len(kind), np.int64), np.zeros(len(kind), bool), np.zeros(len(kind), bool)
            bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            for begin, end in zip(bounds, bounds[1:]):
                at = slice(begin, end)
                sure, maybe = _settled(like, hub[at], lacks[at], adds[at])
                apart = (side[at][:, None] < 0) | (side[at][:, None] != side[at])
                links[at], unsettled[at] = (sure & apart) @ copies[at], (maybe & apart).any(axis=1)
                own[at] = np.diag(sure & apart)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kind, links, own, unsettled)], names=["kind", "links", "own", "unsettled"])
    return run


def _linked_sets(like: Likeness):
    """Count the links of pairs that their kinds leave open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 200):
            name, hub, lacks, adds, copies, cell = (table[c].to_numpy() for c in ("set_id", "hub", "lacks", "adds", "copies", "cell"))
            side = table["side"].cast(pa.int8()).fill_null(-1).to_numpy()
            differ, first = table["differ"].combine_chunks().flatten().to_numpy(), np.append(0, np.cumsum(lacks + adds))
            links = np.zeros(len(name), np.int64)
            bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            for begin, end in zip(bounds, bounds[1:]):
                at = slice(begin, end)
                _, maybe = _settled(like, hub[at], lacks[at], adds[at])
                n = hub[at] - lacks[at] + adds[at]
                common = hub[at][:, None] - lacks[at][:, None] - lacks[at] + _intersections(differ[first[begin] : first[end]], (lacks + adds)[at])
                linked = maybe & (common >= _overlap(n[:, None], n, like.percent)) & ((side[at][:, None] < 0) | (side[at][:, None] != side[at]))
                np.fill_diagonal(linked, False)
                links[at] = linked @ copies[at]
            yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(links)], names=["set_id", "links"])
    return run


def _count_links(sets: DataFrame, like: Likeness) -> DataFrame:
    """``links`` of each set with other sets of its ``component``, each counted with its ``copies``."""
    # The set with most copies is the hub: near copies mostly are copies of it.
    hubs = sets.groupBy("component").agg(F.max(F.struct("copies", "set_id")).alias("hub_of"))
    hubs = (sets.join(hubs, "component").where("set_id = hub_of.set_id")
            .select("component", F.col("shingles").alias("hub_shingles")))
    lacks, adds = F.array_except("hub_shingles", "shingles"), F.array_except("shingles", "hub_shingles")
    against = stored(sets.join(hubs, "component").select("component", "set_id", "copies", F.size("hub_shingles").cast("long").alias("hub"),
                                                         lacks.alias("lack"), adds.alias("add"))
                     .select("component", "set_id", "copies", "hub", F.size("lack").cast("long").alias("lacks"), F.size("add").cast("long").alias("adds"),
                             F.concat("lack", "add").alias("differ")).withColumn("kind", F.xxhash64("component", "lacks", "adds")))
    kinds = against.groupBy("component", "kind", "hub", "lacks", "adds").agg(F.sum("copies").alias("copies"))
    settled = (by_cell(cells(kinds, "component", "kind", F.lit(1), CELL).select("kind", "hub", "lacks", "adds", "copies", "cell", "side"))
               .mapInArrow(_linked_kinds(like), "kind long, links long, own boolean, unsettled boolean")
               .groupBy("kind").agg(F.sum("links").alias("links"), F.max("own").alias("own"), F.max("unsettled").alias("unsettled")))
    counted = stored(against.join(settled, "kind"))
    undecided = counted.where("unsettled").select("component", "set_id", "hub", "lacks", "adds", "copies", "differ")
    weight = 1 + (F.col("lacks") + F.col("adds")) / 1000
    compared = (by_cell(cells(undecided, "component", "set_id", weight, CELL).select("set_id", "hub", "lacks", "adds", "copies", "differ", "cell", "side"))
                .mapInArrow(_linked_sets(like), "set_id long, links long"))
    by_kind = counted.select("set_id", (F.col("links") - F.when(F.col("own"), F.col("copies")).otherwise(0)).alias("links"))
    return by_kind.unionByName(compared).groupBy("set_id").agg(F.sum("links").alias("links"))


def join_near_documents(documents: DataFrame, like: Likeness = Likeness(), count_links: bool = True) -> DataFrame:
    """Each document with its ``n_shingles``, ``component_id``, the smallest ``doc_id`` that
    links reach from it (itself without links), and ``n_links``, the documents it is linked with directly
    (left out without ``count_links``).

    Words end at white space and A-Z count as lower case. Documents without words, null
    included, have no shingles and link with nothing. Every row counts: rows that repeat
    an id are documents of their own, and rows without an id take that of the group, if
    any. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = stored(texts.mapInArrow(_describe(like), f"doc_id {id_type}, text_hash long, n_shingles long, set_id long, lowest array<long>, signs array<long>"))
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_hash")).alias("text_of"),
        *[F.first(c).alias(c) for c in ("n_shingles", "lowest", "signs")])
    index = sets.select("set_id", "n_shingles", "signs", F.posexplode("lowest").alias("place", "shingle"))
    links = "a long, b long"
    near = components(by_cell(cells(index, "shingle", "set_id", F.lit(1), 2000), "n_shingles").mapInArrow(_propose(like), links))

    # Only texts of proposed sets are read again, one for each set.
    near = sets.select("set_id", "text_of").join(near.withColumnRenamed("node", "set_id"), "set_id")

    def sets_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            hashes, first = shingle_sets(part.column("text"), like.words)
            shingles = pa.ListArray.from_arrays(pa.array(first, pa.int32()), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("set_id"), part.column("component"), pa.array(np.diff(first)), shingles],
                                             names=["set_id", "component", "n_shingles", "shingles"])

    same_text = F.col("doc_id").eqNullSafe(F.col("text_of.doc_id")) & (F.col("text_hash") == F.col("text_of.text_hash"))
    again = stored(texts.join(near, same_text).groupBy("set_id").agg(F.first("text").alias("text"), F.first("component").alias("component"))
                   .mapInArrow(sets_again, "set_id long, component long, n_shingles long, shingles array<long>"))
    compared = ["set_id", "n_shingles", "shingles", "cell", "side"]
    weighed = again.select("set_id", "component", (1 + F.col("n_shingles") / 1000).alias("weight"))
    inner = stored(by_cell(again.join(_blocks(weighed), "set_id").select(compared)).mapInArrow(_link(like), links))
    found = components(inner).withColumnRenamed("node", "set_id").withColumnRenamed("component", "joined")
    apart = _cells_apart(weighed.join(found, "set_id", "left").withColumn("joined", F.coalesce("joined", "set_id")))
    outer = by_cell(again.join(apart, "set_id").select(compared)).mapInArrow(_link(like), links)
    joined = components(inner.unionByName(outer)).withColumnRenamed("node", "set_id")
    groups = (sets.select("set_id", "doc_id", "copies").join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answers = groups.join(least, "component").select("set_id", "component_id", "copies")
    facts = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        linked = again.select("set_id", "n_shingles", "shingles").join(joined, "set_id").join(sets.select("set_id", "copies"), "set_id")
        answers = (answers.join(_count_links(linked, like), "set_id", "left")
                   .select("set_id", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
        facts.append(F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    return described.select("doc_id", "n_shingles", "set_id").join(stored(answers), "set_id", "left").select(facts)
