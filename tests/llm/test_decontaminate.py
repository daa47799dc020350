from __future__ import annotations

from collections import Counter

import pytest

from strata.llm.decontaminate import find_benchmark_text
from tests.llm.rows import ALPHANUMERIC, documents, lower, texts

ITEMS = [(1, " ".join(texts(40)[-2].split()[:25])), (1, "of the one"), (2, texts(40)[20]), (10, "The, of"), (3, None), (4, "..."),
         (None, "gnu general"), (5, "b2"), (6, " ".join("abcdefghijkl")), (2, texts(40)[20])]


def brute_force(text, items, size=10):
    words = ALPHANUMERIC.findall(lower(text))
    hit, found = set(), set()
    for item, passage in items:
        own = ALPHANUMERIC.findall(lower(passage))
        for w in ([own[i : i + size] for i in range(len(own) - size + 1)] or [own]) if own else []:
            for i in range(len(words) - len(w) + 1):
                if words[i : i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), tuple(sorted(found))


@pytest.mark.parametrize("items, block_items", [(ITEMS, 100), (ITEMS, 3), (ITEMS[:1] + ITEMS[8:], 100), ([], 10)])
def test_equals_brute_force(spark, items, block_items):
    docs = documents(spark).limit(100)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_text(docs, benchmark, block_items=block_items)
    assert set(docs.columns) < set(got.columns)
    rows = got.collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows) == Counter(
        (d.doc_id, *brute_force(d.text, items)) for d in docs.collect())
    for r in rows:
        assert sum(b - a for a, b in zip(r.hit_from, r.hit_to)) == r.n_hit


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_benchmark_text(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0
