"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from comptoir.operators.graph import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent if root(x) != x}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 50)] + [(7, 7), (3, None), (None, None)],
    [(random.Random(i).randrange(200), random.Random(i + 999).randrange(200)) for i in range(150)],
    [],
])
def test_components_match_union_find(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert found == union_find(links)


def test_text_nodes_use_code_point_order(spark):
    frame = spark.createDataFrame([("é", "z"), ("z", "Z")], "a string, b string")
    found = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert found == {"é": "Z", "z": "Z"}
