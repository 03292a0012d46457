"""Queries without an exact SQL statement: error bounds, brute force, determinism."""

import math

from pyspark.sql import functions as F

from reelgraph.operators import graph as G
from reelgraph.plans import follows, ratings, weighted


def test_rating_quantiles_within_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    r = spark.read.parquet(f"{folder}/movie_ratings.parquet").filter("rating IS NOT NULL")
    values = {}
    for row in r.groupBy("movie_id").agg(F.collect_list("rating").alias("v")).collect():
        values[row.movie_id] = sorted(row.v)
    for q in ratings.approx_rating_quantiles(spark, folder).collect():
        v = values[q.movie_id]
        assert q.n_ratings == len(v)
        for share, got in ((0.5, q.p50), (0.9, q.p90)):
            assert got in v
            below = sum(x < got for x in v) / len(v)
            at_or_below = sum(x <= got for x in v) / len(v)
            assert below <= share + 0.01 and at_or_below >= share - 0.01


def test_distinct_followers_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    f = spark.read.parquet(f"{folder}/follows.parquet")
    est = follows.approx_distinct_followers(spark, folder).first()
    exact_followers = f.select("follower_id").distinct().count()
    exact_followed = f.select("user_id").distinct().count()
    assert abs(est.n_followers_est - exact_followers) <= 0.02 * exact_followers
    assert abs(est.n_followed_est - exact_followed) <= 0.02 * exact_followed


def test_bands_and_rules_agree_with_shortest_paths(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    paths = {r.id: r.distance for r in weighted.shortest_paths(spark, folder).collect()}
    bands = {}
    for d in paths.values():
        if d != math.inf:
            bands[math.floor(d)] = bands.get(math.floor(d), 0) + 1
    got = {r.band: r.n_vertices for r in weighted.shortest_path_histogram(spark, folder).collect()}
    assert got == bands
    rules = {r.id: r.distance for r in weighted.propagate(spark, folder).collect()}
    assert rules.keys() == paths.keys()
    assert all(rules[k] == paths[k] or abs(rules[k] - paths[k]) < 1e-9 for k in paths)


def test_lognormal_graph_is_seeded_and_well_formed(spark):
    n = 500
    ids = spark.range(n)
    a = G.lognormal_edges(ids, n, seed=3)
    b = G.lognormal_edges(ids.repartition(7), n, seed=3)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert rows_a != sorted(tuple(r) for r in G.lognormal_edges(ids, n, seed=4).collect())
    assert all(0 <= s < n and 0 <= d < n and w == 1.0 for s, d, w in rows_a)
    degrees = {}
    for s, _, _ in rows_a:
        degrees[s] = degrees.get(s, 0) + 1
    assert max(degrees.values()) < n
    # log-normal(mu=4, sigma=1.3): median out-degree exp(4) ~ 55
    median = sorted(degrees.values())[len(degrees) // 2]
    assert 35 <= median <= 85
