"""Components of links, against a plain walk."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm.groups import Forest, components


def walked(links):
    """The smallest node that each node reaches."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(near):
        open_nodes = [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in least:
                least[node] = start
                open_nodes += near[node]
    return least


CHAIN = [(n, n + 1) for n in range(-20, 20)]
STAR = [(n, 5) for n in range(6, 40)]
RANDOM = [(random.Random(n).randrange(200), random.Random(-n - 1).randrange(200)) for n in range(150)]


@pytest.mark.parametrize("links", [CHAIN, STAR, STAR + STAR, RANDOM, []])
def test_components_are_those_of_a_walk(spark, links):
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    assert len(rows) == len(found)
    assert found == {n: least for n, least in walked([x for x in links if x[0] != x[1]]).items()}


def test_forest_links_every_joined_row_to_the_smallest_name():
    forest = Forest(6)
    forest.join(np.array([0, 1, 4]), np.array([1, 2, 5]))
    batch = forest.edges(np.array([9, 3, 7, 1, 8, 8]))
    assert set(zip(batch["a"].to_pylist(), batch["b"].to_pylist())) == {(9, 3), (7, 3)}
