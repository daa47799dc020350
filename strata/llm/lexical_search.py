"""Rank documents for each of many items by the terms they share.

The search is reversed: an inverted index over the terms of the items goes to every task,
and the documents stream through it. First each document is reduced to the counts of those
of its terms that some item has, which also gives the statistics that the weights need.
Then each task scores its documents for all items at once and keeps the best of each item,
and the tasks' best are merged.

Items are indexed in blocks of bounded size, and the documents are read once for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.groups import stored
from strata.llm.words import ALPHANUMERIC, Words, chunks, distinct, found_in

POSTINGS = 1_000_000  # pairs of item and term in a block of the index, about
CELLS = 1_000_000  # scores held at once


def _counts(row: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each term number stands in each row: rows in order, terms and counts."""
    pair, count = np.unique(row * terms + term, return_counts=True)
    return pair // terms, pair % terms, count


class Index:
    """The items of each term. Built from rows of ``item_id``, ``term`` and ``n``."""

    def __init__(self, rows: pa.Table):
        items = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        self.item_ids = items.dictionary
        term, n = rows["term"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        self.terms, _, place = distinct(term)
        order = np.argsort(place, kind="stable")
        self.items, self.n = items.indices.to_numpy()[order].astype(np.int64), n[order]
        self.first = np.searchsorted(place[order], np.arange(len(self.terms) + 1))

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's length and the counts of its terms in the index."""
        for part in chunks(batches):
            words = Words(part.column("text"), ALPHANUMERIC)
            at, place = found_in(words.hash, self.terms)
            row, term, count = _counts(words.row[at], place, len(self.terms))
            ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.count), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(count, pa.int64()))], names=["doc_id", "n", "terms", "counts"])


class Scorer:
    """Keeps the best ``k`` documents of each item."""

    def __init__(self, index: Index, weight: np.ndarray, documents: int, length: int, k: int):
        self.index, self.weight, self.documents, self.length, self.k = index, weight, documents, length, k

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64)] * 3  # item, score, document
        floor = np.ones(len(self.index.item_ids), np.int64)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, scores in self._scores(batch):
                least = floor
                if len(scores) > self.k:
                    least = np.maximum(floor, np.partition(scores, len(scores) - self.k, axis=0)[len(scores) - self.k])
                row, item = np.nonzero(scores >= least)
                if not len(row):
                    continue
                item, score, doc = (np.append(b, v) for b, v in zip(best, (item, scores[row, item], ids[begin + row])))
                order = np.lexsort((doc, -score, item))
                item = item[order]
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                order = order[rank < self.k]
                best = [item[rank < self.k], score[order], doc[order]]
                full = rank[rank < self.k] == self.k - 1
                floor[best[0][full]] = best[1][full]
        item, score, doc = best
        yield pa.RecordBatch.from_arrays([self.index.item_ids.take(pa.array(item)), pa.array(doc), pa.array(score)], names=["item_id", "doc_id", "score"])

    def _scores(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of some documents (rows, from the number given) for all items (columns)."""
        index, lists = self.index, batch.column("terms")
        first = lists.offsets.to_numpy() - lists.offsets.to_numpy()[0]
        term, count = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        # 75 plus a quarter of the length in percent of the mean length.
        n, place = np.unique(batch.column("n").to_numpy(), return_inverse=True)
        norm = np.array([75 + 25 * int(x) * self.documents // self.length for x in n])[place]
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        value = self.weight[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[row]))
        held = np.diff(index.first)[term]  # items that have the term
        work = np.append(0, np.cumsum(held))[first]
        most, begin = max(1, CELLS // len(index.item_ids)), 0
        while begin < batch.num_rows:
            end = min(begin + most, max(begin + 1, int(np.searchsorted(work, work[begin] + CELLS, side="right")) - 1), batch.num_rows)
            some = slice(first[begin], first[end])
            n = held[some]
            entry = np.repeat(index.first[term[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            scores = np.zeros((end - begin) * len(index.item_ids), np.int64)
            np.add.at(scores, np.repeat(row[some] - begin, n) * len(index.item_ids) + index.items[entry], np.repeat(value[some], n) * index.n[entry])
            yield begin, scores.reshape(end - begin, -1)
            begin = end


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, by BM25 in whole numbers.

    ``documents`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores stand by rising
    ``doc_id``. Terms are letters, digits and non-ASCII characters in a row, A-Z in lower case,
    and are told apart by 64-bit hashes. A term counts as often as the item repeats it, by its
    rarity among the documents, and the more often it stands in a document, with less gained each time.

    Null and empty texts have no terms. Rows of documents that repeat an id are ranked each for
    itself; those without an id count as documents in the statistics but are never returned.
    Rows of items that repeat an id are one item with the terms of all its different texts. If
    either table is empty there are no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, doc_id long, score long"

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = Words(part.column("text"), ALPHANUMERIC)
            held, _, place = distinct(words.hash)
            row, term, count = _counts(words.row, place, max(1, len(held)))
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(row)), pa.array(held[term].view(np.int64)), pa.array(count)],
                                             names=["item_id", "term", "n"])

    index = stored(items.select("item_id", F.col("text").cast("string")).distinct().mapInArrow(terms, f"item_id {id_type}, term long, n long")
                   .groupBy("item_id", "term").agg(F.sum("n").alias("n")))
    blocks = -(-index.count() // POSTINGS)
    found = spark.createDataFrame([], schema)
    texts = documents.select("doc_id", F.col("text").cast("string"))
    for block in range(blocks):
        part = Index(index.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if not len(part.terms):
            continue
        counted = stored(texts.mapInArrow(part.counts, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0"))
        total = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
        if not total.documents:
            break
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        having = np.zeros(len(part.terms), np.int64)
        having[holders["term"].to_numpy()] = holders["count"].to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * int(df) + 1))) for df in having])
        scorer = Scorer(part, weight, total.documents, total.length, k)
        found = found.unionByName(counted.where("doc_id is not null").select("doc_id", "n", "terms", "counts").mapInArrow(scorer.best, schema))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
