"""Score texts with an interpolated, modified Kneser-Ney model of word pairs.

Training counts word pairs task by task, packs them as sorted arrays and merges them by
range of the first word's hash. The model is a set of sorted hash arrays in the shared
folder. Workers map these files into memory, so a model of any size costs them only
the pages that a chunk of text touches.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import SPACED, Words, chunks, distinct, mix
from strata.session import checkpoint_dir, unique_name

START, END = np.uint64(0x5354415254 << 20), np.uint64(0x454E44 << 28)  # stand before and after each text
HELD_PAIRS = 1_500_000  # pairs that a task gathers before it packs them


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair. It takes all 64 bits: very many different words can follow one word."""
    return mix(first * np.uint64(3) + second)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each token, the tokens of all texts (each ends with END), and where each text begins."""
    words = Words(texts, SPACED)
    first = words.first + np.arange(len(texts) + 1)
    token = np.full(first[-1], END)
    token[np.arange(len(words.hash)) + words.row] = words.hash
    before = np.append(START, token[:-1])
    before[first[:-1]] = START
    return before, token, first


def _store(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write arrays one after the other. A repeated task replaces the file with an equal one."""
    files, path = fs.FileSystem.from_uri(folder)
    draft = f"{path}/.{unique_name(name)}"
    with files.open_output_stream(draft) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).tobytes())
    files.move(draft, f"{path}/{name}")


@cache
def _mapped(folder: str, name: str) -> np.ndarray:
    """The bytes of a file, mapped into memory; from a remote store by way of a nameless local file."""
    files, path = fs.FileSystem.from_uri(folder)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", np.uint8, "r")
    with tempfile.NamedTemporaryFile() as copy, files.open_input_stream(f"{path}/{name}") as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy.name, np.uint8, "r")


@dataclass
class HashArrays:
    """Sorted keys with counts beside them, in one file for each range of word hashes."""

    folder: str
    kind: str
    sizes: dict[int, int]  # rows by range
    ranges: int
    columns: int

    def __call__(self, keys: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
        """The counts of each key, as columns; zeros for unknown keys. ``words`` are the
        hashes that the keys are filed under, if not the keys themselves."""
        wanted, at, place = distinct(keys)
        found = np.zeros((len(wanted), self.columns), np.int64)
        part = range_of(wanted if words is None else words[at], self.ranges)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(self.ranges + 1))
        for r, n in self.sizes.items():
            rows = order[bounds[r] : bounds[r + 1]]
            here = wanted[rows]
            if len(here) and n:
                data = _mapped(self.folder, f"{self.kind}-{r}")
                held = data[: 8 * n].view(np.uint64)
                at = np.minimum(np.searchsorted(held, here), n - 1)
                counts = data[8 * n :].view(np.uint32).reshape(self.columns, n)
                found[rows] = counts[:, at].T * (held[at] == here)[:, None]
        return found[place]


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if (n[:4] <= 0).any():
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], 0, [0, 0.99, 1.99, 2.99])


@dataclass
class PairModel:
    pairs: HashArrays  # count
    contexts: HashArrays  # count, and how many words follow it once, twice and more often
    words: HashArrays  # count, and number of different words before it
    tokens: int
    vocabulary: int
    contexts_of: np.ndarray  # sum over words of different words before them; how many have 1, 2, 3 or more
    pair_discounts: np.ndarray
    word_discounts: np.ndarray

    def probabilities(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after the word before it, and its count."""
        count, kinds = self.words(token).T
        total = max(self.contexts_of[0], 1)
        spare = self.word_discounts[1:] @ self.contexts_of[1:] if self.contexts_of[0] else 1.0
        alone = (np.maximum(kinds - self.word_discounts[np.minimum(kinds, 3)], 0) + spare / (self.vocabulary + 1)) / total
        pair = self.pairs(_pair_keys(before, token), before)[:, 0]
        context = self.contexts(before)
        seen = np.maximum(context[:, 0], 1)
        weight = np.where(context[:, 0] > 0, context[:, 1:] @ self.pair_discounts[1:], 1.0)
        return (np.maximum(pair - self.pair_discounts[np.minimum(pair, 3)], 0) + weight * alone) / seen, count


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the sum of each of the values for them."""
    held, _, place = distinct(keys)
    return held, *(np.bincount(place, v, len(held)).astype(np.int64) for v in values)


def _packed(part: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each range, with its entries as bytes; ``part`` is sorted."""
    held, begin = np.unique(part, return_index=True)
    for r, a, b in zip(held, begin, [*begin[1:], len(part)]):
        yield pa.RecordBatch.from_arrays([pa.array([r]), *(pa.array([c[a:b].tobytes()]) for c in columns.values())],
                                         names=["part", *columns])


def _unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])


def train(texts: DataFrame, range_bytes: int = 16 << 20) -> PairModel:
    """Count all of ``texts`` (column ``text``; null is empty) and store the model.

    About ``range_bytes`` of text go to one range of the model, which one task merges.
    """
    folder = f"{checkpoint_dir(texts.sparkSession)}/{unique_name('model-')}"
    folder = folder if ":" in folder else f"file://{folder}"
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    texts = texts.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = 1 + int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            before, token, n = (np.concatenate(c) for c in zip(*held))
            key, at, place = distinct(_pair_keys(before, token))
            return before[at], token[at], np.bincount(place, n).astype(np.uint32)

        def packed() -> Iterator[pa.RecordBatch]:
            before, token, n = merged()
            order = np.argsort(before, kind="stable")
            before, token, n = before[order], token[order], n[order]
            new = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
            follow, part = np.diff(np.append(new, len(before))).astype(np.uint32), range_of(before, ranges)
            edge = np.searchsorted(part, np.arange(ranges + 1))
            heads = np.searchsorted(part[new], np.arange(ranges + 1))
            for r in np.flatnonzero(np.diff(edge)):
                a, b, x, y = edge[r], edge[r + 1], heads[r], heads[r + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r]), *(pa.array([c.tobytes()]) for c in (before[new[x:y]], follow[x:y], token[a:b], n[a:b]))],
                    names=["part", "before", "follow", "token", "n"])

        size = 0
        for chunk in chunks(batches):
            before, token, _ = _tokens(chunk.column("text"))
            held.append((before, token, np.ones(len(token), np.uint32)))
            size += len(token)
            if size > HELD_PAIRS:
                held = [merged()]
                size = len(held[0][0])
                if size > 2 * HELD_PAIRS // 3:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    def merge_pairs(table: pa.Table) -> pa.Table:
        before = np.repeat(_unpacked(table, "before", "u8"), _unpacked(table, "follow", "u4"))
        token, n = _unpacked(table, "token", "u8"), _unpacked(table, "n", "u4")
        key, at, place = distinct(_pair_keys(before, token))
        before, token, n = before[at], token[at], np.bincount(place, n).astype(np.int64)
        r = table["part"][0].as_py()
        _store(folder, f"pairs-{r}", [key, n.astype(np.uint32)])
        context = _sums(before, n, n == 1, n == 2, n > 2)
        _store(folder, f"contexts-{r}", [context[0], *(c.astype(np.uint32) for c in context[1:])])
        word, total, kinds = _sums(token, n, np.ones(len(n)))
        rows = [*_packed(range_of(word, ranges), word=word, total=total.astype(np.uint32), kinds=kinds.astype(np.uint32))]
        facts = [len(key), len(context[0]), *((n == i).sum() for i in (1, 2, 3, 4))]
        out = pa.Table.from_batches(rows)
        return out.append_column("source", pa.array([r] * len(rows))).append_column(
            "facts", pa.array([facts] + [None] * (len(rows) - 1), pa.list_(pa.int64())))

    def merge_words(table: pa.Table) -> pa.Table:
        word, total, kinds = _sums(_unpacked(table, "word", "u8"), _unpacked(table, "total", "u4"), _unpacked(table, "kinds", "u4"))
        r = table["part"][0].as_py()
        _store(folder, f"words-{r}", [word, total.astype(np.uint32), kinds.astype(np.uint32)])
        sources = [[s, *f] for s, f in zip(table["source"].to_pylist(), table["facts"].to_pylist()) if f]
        facts = [len(word), total.sum(), kinds.sum(), *((kinds == i).sum() for i in (1, 2, 3, 4))]
        return pa.table({"part": [r], "facts": pa.array([facts], pa.list_(pa.int64())), "sources": pa.array([sources], pa.list_(pa.list_(pa.int64())))})

    pairs = texts.mapInArrow(count, "part long, before binary, follow binary, token binary, n binary")
    words = pairs.groupBy("part").applyInArrow(merge_pairs, "part long, word binary, total binary, kinds binary, source long, facts array<long>")
    done = words.groupBy("part").applyInArrow(merge_words, "part long, facts array<long>, sources array<array<long>>").collect()
    sources = {s[0]: s[1:] for row in done for s in row.sources}
    of_words = np.array([row.facts for row in done], np.int64).reshape(-1, 7).sum(axis=0)
    of_pairs = np.array([*sources.values()], np.int64).reshape(-1, 6).sum(axis=0)
    arrays = lambda kind, sizes, columns: HashArrays(folder, kind, sizes, ranges, columns)
    return PairModel(
        arrays("pairs", {r: f[0] for r, f in sources.items()}, 1), arrays("contexts", {r: f[1] for r, f in sources.items()}, 4),
        arrays("words", {row.part: row.facts[0] for row in done}, 2), int(of_words[1]), int(of_words[0]),
        np.array([of_words[2], of_words[3], of_words[4], of_words[0] - of_words[3] - of_words[4]]), discounts(of_pairs[2:]), discounts(of_words[3:]))


def score(documents: DataFrame, model: PairModel) -> DataFrame:
    """The log10 probability of each text, its end included.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (by single words, with half a count added), ``score`` and ``perplexity``. Words end at
    white space and A-Z count as lower case. A null or empty text is its end alone. Every
    row is scored for itself; other columns are ignored. Without training text all tokens
    are equally likely.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=2 << 20):
            before, token, first = _tokens(chunk.column("text"))
            chance, count = model.probabilities(before, token)
            single = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            add = lambda x: np.add.reduceat(x, first[:-1])
            n, total = np.diff(first), add(np.log10(chance))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), *map(pa.array, (n, add((count > 0).astype(np.int64)), add(single), total, 10 ** np.minimum(-total / n, 300)))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, perplexity double")
