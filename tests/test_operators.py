"""Small operators: update joins, triplets, tagged unions, positions, top-k."""

from pyspark.sql import functions as F

from reelgraph.operators import graph as G
from reelgraph.operators.joins import broadcast_if_small, has_at_most, join_update
from reelgraph.operators.ranking import global_positions, top_k, top_k_per_group
from reelgraph.operators.sets import union_tagged


def test_join_update_changes_only_matched_rows(spark):
    state = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "id bigint, value double")
    updates = spark.createDataFrame([(2, 10.0), (9, 90.0)], "id bigint, delta double")
    out = join_update(state, updates, "id", {"value": F.col("value") + F.col("delta")})
    assert out.columns == ["id", "value"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1.0), (2, 12.0), (3, 3.0)]


def test_triplets_carry_both_ends(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    rows = sorted(tuple(r) for r in G.triplets(edges, vertices, "name")
                  .select("src", "dst", "src_attr", "dst_attr").collect())
    assert rows == [(1, 2, "a", "b"), (2, 3, "b", None)]


def test_union_tagged_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, s string")
    b = spark.createDataFrame([(2.5,)], "v double")
    rows = union_tagged("kind", left=a, right=b).collect()
    assert {r.kind: (r.id, r.s, r.v) for r in rows} == {"left": (1, "x", None), "right": (None, None, 2.5)}


def test_positions_and_top_k(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("g"), F.col("id"))
    ranked = global_positions(df, [F.desc("id")]).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, 501))
    assert [r.id for r in ranked[:3]] == [499, 498, 497]
    best = top_k(df, 5, [F.asc("g"), F.desc("id")]).orderBy("position").collect()
    assert [(r.g, r.id) for r in best] == [(0, 481), (0, 444), (0, 407), (0, 370), (0, 333)]
    per = top_k_per_group(df, ["g"], 2, [F.asc("id")]).filter("g = 3").orderBy("position").collect()
    assert [r.id for r in per] == [3, 40]


def test_size_checked_broadcast(spark):
    small = spark.range(10)
    assert has_at_most(small, 10) and not has_at_most(small, 9)
    joined = spark.range(100).join(broadcast_if_small(small, 10), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    kept = spark.range(100).join(broadcast_if_small(spark.range(50), 10), "id")
    assert kept.count() == 50
