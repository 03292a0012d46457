"""Triangles, greedy audiences, generated graphs, restated means and feed merges against plain Python."""

import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from reelgraph.plans import follows, ratings, weighted

from table_schemas import FOLLOW_SCHEMA, RATING_SCHEMA

D, T = dt.date, dt.datetime


def random_follows(seed, accounts, n):
    rng = random.Random(seed)
    rows = [(rng.randrange(accounts), rng.randrange(accounts)) for _ in range(n)]
    return rows + [(0, f) for f in range(accounts)] + rows[:5]


def test_triangles_equal_brute_force(spark, tables):
    rows = random_follows(1, 25, 60) + [(90, 90)]
    near = {frozenset(r) for r in rows if r[0] != r[1]}
    ids = {i for r in rows for i in r}
    got = {r.id: r for r in follows.account_triangles(spark, tables(follows=(rows, FOLLOW_SCHEMA))).collect()}
    assert got.keys() == ids
    for i in ids:
        others = [j for j in ids if frozenset((i, j)) in near and j != i]
        n = sum(frozenset(p) in near for p in itertools.combinations(others, 2))
        assert (got[i].n_neighbours, got[i].n_triangles) == (len(others), n)
        pairs = len(others) * (len(others) - 1) / 2
        assert got[i].clustering == (pytest.approx(n / pairs) if pairs else None)


@pytest.mark.parametrize("candidates", [2, 1000])
def test_widest_audience_equals_greedy_choice(spark, tables, candidates):
    rows = random_follows(2, 30, 90)[:90] + [(50, 50)]
    audience = {}
    for user, follower in rows:
        if user != follower:
            audience.setdefault(user, set()).add(follower)
    reached, want = set(), []
    while len(want) < 8:
        user = min(audience, key=lambda u: (-len(audience[u] - reached), u))
        new = len(audience[user] - reached)
        if not new:
            break
        reached |= audience[user]
        want.append((len(want) + 1, user, new, len(reached)))
    folder = tables(follows=(rows, FOLLOW_SCHEMA))
    got = follows.greedy_audience(follows.edges(spark, folder), 8, candidates).collect()
    assert [tuple(r) for r in got] == want


def test_audience_ends_when_nobody_is_left(spark, tables):
    folder = tables(follows=([(1, 2), (1, 3), (4, 3), (5, 5)], FOLLOW_SCHEMA))
    assert [tuple(r) for r in follows.widest_audience(spark, folder).collect()] == [(1, 1, 2, 2)]


def test_edges_are_drawn_in_many_tasks(spark):
    numbered = spark.range(200).withColumnRenamed("id", "number").coalesce(1)
    spread = weighted.drawn_edges(numbered, mu=1.0, sigma=0.5, vertices_per_task=20)
    per_task = spread.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 5 and max(n for _, n in per_task) < spread.count() / 2
    at_once = weighted.drawn_edges(numbered, mu=1.0, sigma=0.5)
    assert sorted(spread.collect()) == sorted(at_once.collect())


def test_generated_graph_and_its_distances(spark):
    ids = spark.range(0, 3000, 3)
    a = {r.id: r for r in weighted.distances_in_generated_graph(ids, mu=1.0, sigma=0.5).collect()}
    again = weighted.distances_in_generated_graph(ids.repartition(5), mu=1.0, sigma=0.5).collect()
    assert {r.id: (sorted(r.following), r.distance) for r in again} == {i: (sorted(r.following), r.distance) for i, r in a.items()}
    assert a.keys() == set(range(0, 3000, 3)) and {t for r in a.values() for t in r.following} <= a.keys()
    assert statistics.median(len(r.following) for r in a.values()) in (2, 3)
    distance, queue = {42: 0.0}, [42]
    for vertex in queue:
        for target in a[vertex].following:
            if target not in distance:
                distance[target] = distance[vertex] + 1
                queue.append(target)
    assert {i: r.distance for i, r in a.items()} == {i: distance.get(i, math.inf) for i in a}
    assert all(r.distance == math.inf for r in weighted.distances_in_generated_graph(ids, source=1, mu=1.0).collect())


def test_months_restated_after_publication(spark, tables):
    # Made-up deliveries around the midnight that publishes January: 8 February.
    rows = [(1, 1, 4, D(2004, 1, 5), T(2004, 2, 7, 23, 59)), (1, 2, 1, D(2004, 1, 31), T(2004, 2, 8)),
            (2, 1, 3, D(2004, 1, 5), T(2004, 1, 6)), (3, 1, 5, D(2004, 12, 5), T(2005, 3, 1)),
            (2, 2, None, D(2004, 1, 5), T(2005, 1, 6))]
    got = {tuple(r) for r in ratings.restated_monthly_means(spark, tables(movie_ratings=(rows, RATING_SCHEMA))).collect()}
    assert got == {(1, D(2004, 1, 1), 1, 4.0, 2, 2.5), (3, D(2004, 12, 1), 0, None, 1, 5.0)}
