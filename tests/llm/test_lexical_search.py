from __future__ import annotations

import math
from collections import Counter

import pytest

from strata.llm import lexical_search
from strata.llm.lexical_search import best_documents
from tests.llm.rows import ALPHANUMERIC, documents, lower


def by_hand(docs, items, k):
    """Every document scored for every item, term by term."""
    held = [(i, Counter(ALPHANUMERIC.findall(lower(t)))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    count, length = len(held), sum(n for _, _, n in held)
    having = Counter(t for _, c, _ in held for t in c)
    texts = {}
    for i, t in items:
        texts.setdefault(i, set()).add(t)
    want = []
    for item, parts in texts.items():
        asked = sum((Counter(ALPHANUMERIC.findall(lower(t))) for t in parts), Counter())
        scores = []
        for i, c, n in held:
            m = 100 - 25 + (25 * n * count) // length
            score = sum(q * math.floor(1000 * math.log((2 * count + 2) / (2 * having[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
                        for t, q in asked.items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return want


ITEMS = [(0, "The MIT license"), (1, "中文 über über a1"), (2, None), (3, "..."), (4, "unheard"), (5, "one two two three"), (5, "one two two three"),
         (5, "Cc by"), (6, "x" * 5000), (None, "gnu of")]


@pytest.mark.parametrize("postings, cells", [(1_000_000, 1_000_000), (6, 40)])
def test_equals_brute_force(spark, monkeypatch, postings, cells):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    docs = documents(spark, 200).repartition(3)
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id int, text string, rank int")
    got = Counter(tuple(r) for r in best_documents(docs, items, 7).collect())
    assert got == Counter(by_hand([(r.doc_id, r.text) for r in docs.collect()], ITEMS, 7))
    assert len({i for i, _, _, _ in got}) == 5


def test_nothing_to_rank(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    none = spark.createDataFrame([], docs)
    some = spark.createDataFrame([(1, "a b")], docs)
    assert best_documents(none, spark.createDataFrame([(1, "a")], items)).collect() == []
    assert best_documents(some, spark.createDataFrame([], items)).collect() == []
    assert best_documents(spark.createDataFrame([(1, None)], docs), spark.createDataFrame([(1, "a")], items)).collect() == []
    # A term that every document has still counts a little while there are few documents.
    assert [tuple(r)[:3] for r in best_documents(some, spark.createDataFrame([(7, "B b")], items)).collect()] == [(7, 1, 1)]
