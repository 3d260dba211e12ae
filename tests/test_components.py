"""Connected components against a plain search, with long paths and hubs."""

from __future__ import annotations

import random

from ballotgrid.operators.components import connected_components


def expected(edges):
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for root in sorted(near):
        todo = [root]
        while todo:
            if (x := todo.pop()) not in found:
                found[x] = root
                todo += near[x]
    return found


def test_paths_hubs_loops_and_nulls(spark):
    rng = random.Random(3)
    path = list(range(1000, 1300))
    rng.shuffle(path)
    edges = [*zip(path, path[1:]), *((5, i) for i in range(20, 90)), (7, 7), (8, None), (None, None), (5, 20), (20, 5)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
