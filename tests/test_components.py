"""Connected components against a plain search, and how many edges are compared in rounds."""

from __future__ import annotations

import random

from rankline import components


def _searched(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_random_graphs(spark):
    for n in (12, 40, 90):
        draw = random.Random(n)
        edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(n)]
        edges = [(a, b) for a, b in edges if a != b]
        got = components.connected_components(spark.createDataFrame(edges + edges[:3], "a int, b int")).collect()
        assert sorted(tuple(r) for r in got) == sorted(_searched(edges).items())


def test_only_entangled_nodes_are_compared_in_rounds(spark, monkeypatch):
    sizes, search = [], components._contracted
    monkeypatch.setattr(components, "_contracted", lambda edges: sizes.append(edges.count()) or search(edges))
    edges = [(n, n + 1000) for n in range(100)] + [(500, 1001)]
    got = dict(tuple(r) for r in components.connected_components(spark.createDataFrame(edges, "a int, b int")).collect())
    assert sizes == [1] and got[500] == got[1001] == got[1] == 1 and got[1002] == 2 and len(got) == 201
