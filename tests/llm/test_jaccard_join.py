from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import jaccard_join
from strata.llm.jaccard_join import Likeness, _intersections, join_near_documents
from tests.llm.rows import SPACED, documents, lower


def components_by_hand(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("words, percent, cell", [(3, 90, 1000), (5, 80, 1000), (2, 60, 1000), (5, 80, 3), (2, 60, 4)])
def test_equals_brute_force(spark, monkeypatch, words, percent, cell):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    docs = documents(spark, 300, seed=words)
    rows = docs.collect()
    sets = []
    for r in rows:
        w = SPACED.findall(lower(r.text))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    roots = components_by_hand(len(rows), linked)
    least = {}
    for r, root in zip(rows, roots):
        if r.doc_id is not None:
            least[root] = min(r.doc_id, least.get(root, r.doc_id))
    links = [sum(linked(i, j) for j in range(len(rows)) if i != j) for i in range(len(rows))]
    want = Counter((r.doc_id, len(s), least.get(root), n) for r, s, root, n in zip(rows, sets, roots, links))
    got = Counter(tuple(r) for r in join_near_documents(docs, Likeness(words, percent)).collect())
    assert got == want
    assert len(set(roots)) < len(rows) - 10


def near_copies(n, words, edits, seed=1):
    """Copies of one text, each with a few words of its own."""
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(words)]
    made = []
    for i in range(n):
        text = list(base)
        for _ in range(draw.randint(0, edits)):
            text[draw.randrange(words)] = f"e{i}x{draw.randrange(3)}"
        made.append(" ".join(text))
    return made


@pytest.mark.parametrize("cell", [1000, 20])
def test_links_of_a_large_group_of_near_copies(spark, monkeypatch, cell):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    texts = near_copies(300, 120, 5) + near_copies(1, 120, 0) * 50
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    want = [sum(100 * len(a & b) >= 90 * len(a | b) for b in sets) - 1 for a in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in join_near_documents(docs, Likeness(3, 90)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == want
    assert min(want) < max(want) - 50


def test_very_many_repeats_of_one_row(spark):
    """Only one row of each set is compared, however often it is repeated."""
    text = " ".join(f"w{i}" for i in range(400))
    rows = spark.range(10_000).select(F.lit(7).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    docs = rows.unionByName(spark.createDataFrame([(8, text + " end"), (9, "other words")], "doc_id long, text string"))
    got = Counter(tuple(r) for r in join_near_documents(docs).collect())
    assert got == {(7, 396, 7, 10_000): 10_000, (8, 397, 7, 10_000): 1, (9, 1, 9, 0): 1}


def test_intersections_from_differences():
    draw = np.random.RandomState(4)
    sets = [np.flatnonzero(draw.rand(60) < p) for p in (0.9, 0.9, 0.95, 0.1, 0.5, 1.0, 0.9)]
    got = _intersections(np.concatenate(sets), np.array([len(s) for s in sets]), columns=7)
    want = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    off = ~np.eye(len(sets), dtype=bool)
    assert (got[off] == want[off]).all()


def test_no_documents(spark):
    assert join_near_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_frequent_shingle_joins_no_unlike_sets():
    draw = np.random.default_rng(3)
    sets = [np.append(np.uint64(7), draw.integers(1 << 20, (1 << 64) - 1, 299, np.uint64)) for _ in range(300)]
    near = sets[0].copy()
    near[-20:] += np.uint64(1)
    sets = [np.sort(x) for x in (*sets, near)]
    n = len(sets)
    signs = jaccard_join._signatures(np.concatenate(sets), np.arange(n + 1) * 300).reshape(n, -1)
    cell = pa.RecordBatch.from_pydict({"set_id": np.arange(n), "n_shingles": np.full(n, 300), "place": np.zeros(n, np.int64), "signs": pa.array(list(signs)),
                                       "cell": np.zeros(n, np.int64), "side": pa.nulls(n, pa.bool_())})
    assert [e for batch in jaccard_join._propose(jaccard_join.Likeness())([cell]) for e in batch.to_pylist()] == [{"a": n - 1, "b": 0}]
