"""Find benchmark text in documents, however small a part of a document it is.

A document contains a benchmark window only if it contains the window's rarest
shingle, so that shingle alone is indexed. Where a document has one, the place of
the shingle in the window tells where the window would begin; windows that would
cross the text's ends are dropped, and the rest are verified over all their words.

The index holds one block of benchmark items at a time, so its size on a worker is
bounded however large the benchmark is. Documents are read in place, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import ALPHANUMERIC, Words, chunks, distinct, found_in, run_hash

ADDED = "n_words long, n_hit long, items array<string>, hit_from array<long>, hit_to array<long>"


@dataclass
class Windows:
    """Distinct windows of a block of items, and for each the items that hold it."""

    size: np.ndarray  # words
    hash: np.ndarray
    shingles: np.ndarray  # windows x offsets; unused offsets repeat the first
    items: list[np.ndarray]  # item names by window


def benchmark_windows(items: pa.Table, window: int, shingle: int) -> Windows:
    """Windows of ``window`` words of each item; a shorter item is one window."""
    words = Words(items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string()), ALPHANUMERIC)
    names = np.array(items["item_id"].to_pylist(), object)
    starts, sizes = [], []
    for row in np.flatnonzero(words.count):
        n = min(window, words.count[row])
        begin = np.arange(words.first[row], words.first[row + 1] - n + 1)
        starts.append(begin)
        sizes.append(np.full(len(begin), n))
    if not starts:
        return Windows(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty((0, 1), np.uint64), [])
    start, size = np.concatenate(starts), np.concatenate(sizes)
    whole, parts = np.zeros(len(start), np.uint64), np.zeros((len(start), max(1, window - shingle + 1)), np.uint64)
    for n in np.unique(size):
        at = np.flatnonzero(size == n)
        k = min(shingle, n)
        whole[at] = run_hash([words.hash[start[at] + j] for j in range(n)])
        for offset in range(parts.shape[1]):
            o = offset if offset <= n - k else 0
            parts[at, offset] = run_hash([words.hash[start[at] + o + j] for j in range(k)])
    _, first, place = distinct(whole)
    order = np.argsort(place, kind="stable")
    held = np.split(names[words.row[start]][order], np.cumsum(np.bincount(place))[:-1])
    return Windows(size[first], whole[first], parts[first], [np.array([x for x in set(h) if x is not None], object) for h in held])


def _count_shingles(documents: DataFrame, shingles: np.ndarray, widths: list[int]) -> np.ndarray:
    """How often all documents hold each of the sorted ``shingles``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shingles), np.int64)
        for part in chunks(batches):
            words = Words(part.column("text"), ALPHANUMERIC)
            for k in widths:
                total += np.bincount(found_in(words.runs(k)[0], shingles)[1], minlength=len(shingles))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["shingle", "n"])

    found = (documents.select(F.col("text").cast("string")).mapInArrow(count, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(shingles), np.int64)
    counts[found["shingle"].to_numpy()] = found["n"].to_numpy()
    return counts


def _scan(documents: DataFrame, windows: Windows, counts: np.ndarray, shingles: np.ndarray, shingle: int) -> DataFrame:
    """Add the hits of one block of windows to those that ``documents`` has."""
    rarity = counts[np.searchsorted(shingles, windows.shingles)]
    offset = rarity.argmin(axis=1)
    token = windows.shingles[np.arange(len(offset)), offset]
    order = np.argsort(token, kind="stable")
    tokens, begins = np.unique(token[order], return_index=True)
    begins = np.append(begins, len(order))
    widths = sorted({int(min(shingle, n)) for n in windows.size})

    def hits(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each occurrence of a window, and which window it is."""
        starts, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for k in widths:
            run, at = words.runs(k)
            near, of = found_in(run, tokens)
            n = begins[of + 1] - begins[of]
            entry = order[np.repeat(begins[of] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            start = np.repeat(at[near], n) - offset[entry]
            row, size = words.row[np.repeat(at[near], n)], windows.size[entry]
            fits = (start >= words.first[row]) & (start + size <= words.first[row + 1]) & (np.minimum(size, shingle) == k)
            start, entry, size = start[fits], entry[fits], size[fits]
            for m in np.unique(size):
                here = np.flatnonzero(size == m)
                same = run_hash([words.hash[start[here] + j] for j in range(m)]) == windows.hash[entry[here]]
                starts.append(start[here][same])
                which.append(entry[here][same])
        return np.concatenate(starts), np.concatenate(which)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text_"):
            words = Words(part.column("text_"), ALPHANUMERIC)
            start, window = hits(words)
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + windows.size[window], -1)
            for name, sign in (("hit_from", 1), ("hit_to", -1)):
                earlier = part.column(name)
                base = np.repeat(words.first[:-1], np.diff(earlier.offsets.to_numpy()))
                np.add.at(edge, earlier.flatten().to_numpy() + base, sign)
            hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
            total = np.concatenate([[0], np.cumsum(hit[1:-1])])
            row = np.repeat(np.arange(part.num_rows), words.count)
            items = part.column("items").to_pylist()
            for r, w in np.unique(np.stack([row[start], window]), axis=1).T if len(start) else ():
                items[r] = sorted({*items[r], *windows.items[w]})
            border = np.zeros(len(row) + 1, bool)
            border[words.first] = True
            opens = np.flatnonzero(hit[1:-1] & (~hit[:-2] | border[:-1]))
            closes = np.flatnonzero(hit[1:-1] & (~hit[2:] | border[1:]))
            at = pa.array(np.searchsorted(opens, words.first), pa.int32())
            new = {"n_words": pa.array(words.count), "n_hit": pa.array(total[words.first[1:]] - total[words.first[:-1]]),
                   "items": pa.array(items, pa.list_(pa.string())),
                   "hit_from": pa.ListArray.from_arrays(at, opens - words.first[row[opens]]),
                   "hit_to": pa.ListArray.from_arrays(at, closes + 1 - words.first[row[opens]])}
            yield pa.RecordBatch.from_arrays([new.get(c, part.column(c)) for c in part.schema.names], names=part.schema.names)

    return documents.mapInArrow(scan, documents.schema)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 3,
                        block_items: int = 20_000) -> DataFrame:
    """Add to each document the benchmark text it holds.

    Words are runs of letters, digits and non-ASCII characters, compared without regard
    to the case of A-Z. New columns: ``n_words``, ``n_hit`` (words inside an occurrence
    of a window), ``items`` (ids of the items found, sorted as strings), and the word
    ranges ``hit_from`` to ``hit_to`` (exclusive). Columns of these names are replaced;
    all others stay. Null and empty texts have no words. Items that repeat count once,
    items without words match nothing, and an item without an id marks words but is not
    listed. ``block_items`` bounds how many items are indexed at once.
    """
    added = [field.split(" ")[0] for field in ADDED.split(", ")]
    marked = documents.drop(*added).withColumns({
        "text_": F.coalesce(F.col("text").cast("string"), F.lit("")), "n_words": F.lit(0).cast("long"),
        "n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
        "hit_from": F.array().cast("array<long>"), "hit_to": F.array().cast("array<long>")})
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = max(1, -(-items.count() // block_items))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = benchmark_windows(part.toArrow(), window, shingle)
        shingles = np.unique(windows.shingles)
        widths = sorted({int(min(shingle, n)) for n in windows.size})
        counts = _count_shingles(documents, shingles, widths) if len(shingles) else np.zeros(0, np.int64)
        if len(shingles) or block == 0:
            marked = _scan(marked, windows, counts, shingles, shingle)
    return marked.drop("text_")
