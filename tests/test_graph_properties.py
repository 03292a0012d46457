"""Properties linking the graph operators, on seeded random graphs."""

import random

import pytest
from pyspark.sql import functions as F

from reelgraph.operators import graph as G


def random_edges(spark, seed, n=30, m=70):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def collect(df, value):
    return {r["id"]: r[value] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_bfs_equals_repeated_relaxation(spark, seed):
    e = random_edges(spark, seed)
    state = G.seeded_sources(e, [0, 1])
    for _ in range(4):
        state = G.relax(state, e)
    assert collect(G.hop_distances(e, [0, 1], 4), "distance") == collect(state, "distance")


@pytest.mark.parametrize("seed", [3, 4])
def test_unit_weight_paths_equal_unbounded_bfs(spark, seed):
    e = random_edges(spark, seed)
    hops = collect(G.hop_distances(e, [0], 1000), "distance")
    if not hops:
        pytest.skip("source has no out-edge")
    paths = collect(G.shortest_paths(e.withColumn("weight", F.lit(1.0)), 0), "distance")
    assert {k: v for k, v in paths.items() if v != float("inf")} == {k: float(v) for k, v in hops.items()}


def test_results_do_not_depend_on_partitioning(spark):
    e = random_edges(spark, 9, n=40, m=120)
    ranks = collect(G.pagerank(e), "rank")
    spread = collect(G.pagerank(e.repartition(7)), "rank")
    assert ranks.keys() == spread.keys()
    assert all(abs(ranks[k] - spread[k]) < 1e-12 for k in ranks)
    comps = collect(G.connected_components(e.repartition(5)), "component_id")
    assert comps == collect(G.connected_components(e.coalesce(1)), "component_id")
