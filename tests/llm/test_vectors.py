from __future__ import annotations

from collections import Counter

import numpy as np

from strata.llm.groups import components
from strata.llm.vectors import near_duplicate_vectors
from tests.llm.test_jaccard_join import components_by_hand


def test_equals_brute_force(spark):
    draw = np.random.RandomState(3)
    centres = draw.randn(12, 24)
    rows = [(i, (centres[i % 12] + draw.randn(24) * draw.choice([0, 0.05, 0.12])).tolist(), int(i % 12 % 3)) for i in range(260)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [1.0, None], 1), (904, [], 1), (905, rows[0][1], None),
           (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, [float("inf")] * 24, 1), (909, [1e300] * 24, 1), (910, [1e-300] * 24, 1)]
    rows += [*odd, (5, rows[5][1], rows[5][2])]
    usable = lambda v, label: label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    unit = [np.array(v) / np.abs(v).max() if usable(v, label) else None for _, v, label in rows]
    unit = [u if u is None else u / np.linalg.norm(u) for u in unit]
    linked = lambda i, j: (unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j])
                           and unit[i] @ unit[j] >= 0.98)
    roots = components_by_hand(len(rows), linked)
    least = {root: min(r[0] for r, x in zip(rows, roots) if x == root) for root in roots}
    want = Counter((r[0], sum(linked(i, j) for j in range(len(rows)) if i != j), least[root], r[0] == least[root])
                   for i, (r, root) in enumerate(zip(rows, roots)))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert Counter(tuple(r) for r in near_duplicate_vectors(frame, block=7).collect()) == want
    assert Counter(tuple(r) for r in near_duplicate_vectors(frame).collect()) == want


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(140, 139), (7, 7), (200, -3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 141)}, 200: -3, -3: -3}
