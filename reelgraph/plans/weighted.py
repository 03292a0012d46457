"""Weighted-graph analyses: single-source shortest paths, their distance
bands, the generic superstep operator applied to the same problem, and a
seeded synthetic graph generator sized from the follower graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import graph as G
from reelgraph.operators import structure
from reelgraph.operators.iteration import materialize, next_round
from reelgraph.operators.ranking import global_positions
from reelgraph.sources import tables

SOURCE = 42


def weighted(spark: SparkSession, folder: str) -> DataFrame:
    w = tables.weighted_edges(spark, folder, "src_id", "dst_id", "weight")
    return w.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight")


def shortest_paths(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Least total weight from ``source`` to every vertex (+Infinity if unreachable)."""
    return G.shortest_paths(weighted(spark, folder), source)


def shortest_path_histogram(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Reachable vertices per whole-number distance band from ``source``."""
    d = shortest_paths(spark, folder, source)
    reachable = d.filter(F.col("distance") != F.lit(math.inf))
    return (reachable.groupBy(F.floor("distance").cast("bigint").alias("band"))
                     .agg(F.count(F.lit(1)).alias("n_vertices")))


def propagate(spark: SparkSession, folder: str, source: int = SOURCE,
              max_iterations: int | None = None) -> DataFrame:
    """Shortest distances from ``source`` written as user rules for the generic
    superstep operator: a vertex sends ``distance + weight`` along an edge when
    that beats the target's distance, messages combine with ``min``, and a
    vertex keeps the lesser of its distance and the message.  Gives the same
    finite distances as ``shortest_paths``; unreached vertices stay +Infinity.
    The superstep cap defaults to the number of vertices, which no shortest
    path can exceed without a negative cycle.
    """
    w = weighted(spark, folder)
    links = (w.filter(F.col("weight").isNotNull())
              .groupBy("src", "dst").agg(F.min("weight").alias("attr")))
    vertices = G.vertex_ids(w).select(
        "id", F.when(F.col("id") == F.lit(source), F.lit(0.0)).otherwise(F.lit(math.inf)).alias("attr"))
    if max_iterations is None:
        max_iterations = max(vertices.count(), 1)

    def send(src_attr, dst_attr, edge_attr):
        offer = src_attr + edge_attr
        return F.when(offer < dst_attr, offer)

    result = G.propagate(vertices, links, send=send, merge=F.min,
                         update=lambda attr, msg: F.least(attr, msg),
                         max_iterations=max_iterations, active_direction="out")
    return result.select("id", F.col("attr").alias("distance"))


def spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest set of edges that still links everything the weighted graph links, in any direction."""
    return structure.spanning_forest(weighted(spark, folder))


def synthetic_lognormal_graph(spark: SparkSession, folder: str, mu: float = 4.0,
                              sigma: float = 1.3, seed: int = 0) -> DataFrame:
    """A seeded log-normal graph with as many vertices as the follower graph
    has following accounts, for exercising the graph jobs at any scale.

    Vertex ids are 0..n-1; columns ``src_id, dst_id, weight`` (all weights 1.0).
    """
    n = tables.follows(spark, folder, "follower_id").agg(
        F.count_distinct("follower_id").alias("n")).first()["n"]
    if not n:
        return spark.createDataFrame([], "src_id bigint, dst_id bigint, weight double")
    ids = spark.range(n).select(F.col("id"))
    g = G.lognormal_edges(ids, n, mu, sigma, seed)
    return g.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "weight")


#: A vertex has over a hundred edges on average, so a few vertices already make a large task.
VERTICES_PER_TASK = 10_000


def drawn_edges(numbered: DataFrame, mu: float = 4.0, sigma: float = 1.3, seed: int = 0,
                vertices_per_task: int = VERTICES_PER_TASK) -> DataFrame:
    """Log-normal edges between the vertices whose ``number`` runs from 0 up, drawn for so many vertices in a task.

    The vertices themselves are few bytes and often come in a single partition.
    """
    n = numbered.count()
    spread = numbered.select(F.col("number").alias("id")).repartition(max(1, -(-n // vertices_per_task)), "id")
    return next_round(G.lognormal_edges(spread, n, mu, sigma, seed, whole=F.floor))


def distances_in_generated_graph(ids: DataFrame, source: int = SOURCE, mu: float = 4.0, sigma: float = 1.3,
                                 seed: int = 0) -> DataFrame:
    """A log-normal graph over the distinct ``id`` of ``ids``, and each vertex's distance from ``source``.

    Vertices are numbered in the order of their ids and the edges drawn from the
    numbers, so the same ids and seed always give the same graph.
    """
    numbered = materialize(global_positions(ids, [F.asc("id")])
                           .select("id", (F.col("position") - 1).alias("number")))
    start = numbered.filter(F.col("id") == source).first()
    links = drawn_edges(numbered, mu, sigma, seed)
    following = (links.join(numbered.select(F.col("number").alias("dst"), F.col("id").alias("target")), "dst")
                      .groupBy(F.col("src").alias("number")).agg(F.sort_array(F.collect_list("target")).alias("following")))
    distances = G.shortest_paths(links, start["number"] if start else -1).withColumnRenamed("id", "number")
    at_source = F.when(F.col("id") == source, F.lit(0.0))
    return (numbered.join(following, "number", "left").join(distances, "number", "left")
                    .select("id", F.coalesce("following", F.array().cast("array<bigint>")).alias("following"),
                            F.coalesce(at_source, "distance", F.lit(math.inf)).alias("distance")))


def generated_graph_distances(spark: SparkSession, folder: str, source: int = SOURCE, seed: int = 0) -> DataFrame:
    """A random graph over the vertices of the weighted graph, with the distance of each from ``source``."""
    return distances_in_generated_graph(G.vertex_ids(weighted(spark, folder)), source, seed=seed)
