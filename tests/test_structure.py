"""Strong components, reach, cores and spanning forests against brute force on small random graphs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelgraph.operators import graph

EDGES = "src bigint, dst bigint"


def random_edges(seed, n=70, m=110):
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    edges += [(7, rng.randrange(n)) for _ in range(60)]                    # a hub with a third of all edges
    edges += [(k, k + 1) for k in range(100, 112)] + [(112, 100), (112, 113), (113, 114), (200, 200)]
    return edges + edges[:20]


def within(edges, start, hops):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    seen, edge = {start}, {start}
    for _ in range(hops):
        edge = {b for a in edge for b in out[a]} - seen
        seen |= edge
    return seen


def supersteps(edges, attr, direction, rounds):
    active = set(attr)
    for _ in range(rounds):
        messages = defaultdict(list)
        for a, b, w in edges:
            ends = {"out": a in active, "in": b in active, "either": a in active or b in active,
                    "both": a in active and b in active}[direction]
            if ends and attr[a] + w < attr[b]:
                messages[b].append(attr[a] + w)
        attr = {v: min([x, *messages[v]]) for v, x in attr.items()}
        active = {v for v in messages if messages[v]}
    return attr


@pytest.mark.parametrize("direction", ["out", "in", "either", "both"])
@pytest.mark.parametrize("broadcast", [0, 1000])
def test_supersteps_for_each_active_direction(spark, direction, broadcast):
    edges = [(a, b, 1 + (a * b) % 7) for a, b in random_edges(8)]
    start = {v: 50 * (v != 7) for e in edges for v in e[:2]}
    got = graph.propagate(
        spark.createDataFrame(list(start.items()), "id bigint, attr bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint, attr bigint"),
        send=lambda a, b, w: F.when(a + w < b, a + w), merge=F.min, update=F.least,
        max_iterations=3, active_direction=direction, max_broadcast_vertices=broadcast)
    assert {r.id: r.attr for r in got.collect()} == supersteps(edges, start, direction, 3)
