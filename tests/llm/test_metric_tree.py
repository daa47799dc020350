from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import metric_tree
from strata.llm.metric_tree import highest_products


def by_hand(rows, k):
    held = [(i, np.array(v)) for i, v in rows if i is not None and v is not None]
    want = []
    for q, v in held:
        if q % 10 == 0:
            scores = sorted((-int(v @ x), i) for i, x in held if i != q)[:k]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(want)


def search(spark, rows, k=10):
    frame = spark.createDataFrame([(i, v, 1.5) for i, v in rows], "vec_id long, vector array<long>, score double").repartition(4)
    return sorted(tuple(r) for r in highest_products(frame, F.col("vec_id") % 10 == 0, k).collect())


@pytest.mark.parametrize("page, leaf", [(2000, 128), (40, 7), (25, 1)])
def test_equals_brute_force(spark, monkeypatch, page, leaf):
    monkeypatch.setattr(metric_tree, "PAGE", page)
    monkeypatch.setattr(metric_tree, "LEAF", leaf)
    draw = np.random.RandomState(page)
    centres = draw.randn(8, 6) * 30
    x = np.rint(centres[draw.randint(0, 8, 500)] + draw.randn(500, 6) * 3).astype(int)
    x[::3] = x[0]  # a third of all are copies
    x[7] = 0
    rows = [(i * 7 % 1000, v.tolist()) for i, v in enumerate(x)]
    assert search(spark, [*rows, (2000, None), (None, [1] * 6)]) == by_hand(rows, 10)


def test_few_vectors_and_other_lengths(spark):
    rows = [(0, [1, 2]), (1, [3]), (2, [1, 2, 9]), (10, [0, 0, 1])]
    assert search(spark, rows) == [(0, 1, 2, 5), (0, 2, 1, 3), (0, 3, 10, 0), (10, 1, 2, 9), (10, 2, 0, 0), (10, 3, 1, 0)]


def test_repeated_ids(spark):
    assert search(spark, [(0, [1]), (0, [1]), (0, [5]), (3, [2]), (3, [2]), (3, [4])]) == [(0, 1, 3, 4), (0, 2, 3, 2)]


def test_nothing_to_search(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [4])]) == []
    assert search(spark, [(1, [4]), (2, [5])]) == []
