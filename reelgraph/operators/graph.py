"""Graph algorithms as loops of DataFrame joins and aggregations.

Edges are DataFrames with ``src`` and ``dst`` (and ``weight`` where lengths
matter); vertices are keyed by ``id``.  There is no graph library: every round
is a join of the active vertices with the edges, a grouped aggregation of the
messages, and a join back into the vertex table.  Each round's vertex table is
checkpointed, so plans stay flat and a lost executor only re-reads one round.

Skew: a single vertex may own a large share of all edges.  Messages are always
combined with partial (map-side) aggregation before they are shuffled, and
``spread_hot_sources`` splits the out-edges of very high-degree vertices over
several partitions so no task holds all of them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.iteration import lay_out, materialize, next_round
from reelgraph.operators.joins import join_update

INFINITY = float("inf")


def follow_edges(follows: DataFrame) -> DataFrame:
    """``user,follower`` rows as directed edges follower -> followed."""
    return follows.select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Out-edges per vertex, parallel edges and self-loops included."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Every id that is an edge endpoint, once."""
    return (edges.select(F.col("src").alias("id"))
                 .union(edges.select(F.col("dst").alias("id"))).distinct())


def triplets(edges: DataFrame, vertices: DataFrame, attr: str) -> DataFrame:
    """Each edge with the ``attr`` column of both ends (null where a vertex is absent)."""
    src = vertices.select(F.col("id").alias("src"), F.col(attr).alias("src_attr"))
    dst = vertices.select(F.col("id").alias("dst"), F.col(attr).alias("dst_attr"))
    return edges.join(src, "src", "left").join(dst, "dst", "left")


# --------------------------------------------------------------------------
# Breadth-first distances


def seeded_sources(edges: DataFrame, sources: Sequence[int]) -> DataFrame:
    """Sources that have at least one out-edge, at distance 0.

    The filter on ``src`` is pushed into the edge scan.
    """
    return (edges.filter(F.col("src").isin(list(sources)))
                 .select(F.col("src").alias("id")).distinct()
                 .withColumn("distance", F.lit(0)))


def relax(state: DataFrame, edges: DataFrame) -> DataFrame:
    """One round: every vertex of ``state`` offers distance + 1 to its
    out-neighbours and each vertex keeps its least distance."""
    offers = (state.join(edges.select(F.col("src").alias("id"), "dst"), "id")
                   .select(F.col("dst").alias("id"), (F.col("distance") + 1).alias("distance")))
    return (state.select("id", "distance").unionByName(offers)
                 .groupBy("id").agg(F.min("distance").alias("distance")))


def hop_distances(edges: DataFrame, sources: Sequence[int], max_hops: int = 5,
                  seeds: DataFrame | None = None, start_round: int = 0,
                  visited: DataFrame | None = None,
                  on_round: Callable[[int, DataFrame], DataFrame] | None = None,
                  max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Least hop count from the seeded sources, for vertices within ``max_hops``.

    Only the newly reached vertices (the frontier) send offers, so each round
    touches the edges of one distance layer.  The frontier and the reached
    set are counted every round (the count also ends the loop); while either
    holds at most ``max_broadcast_rows`` rows it is broadcast, so the edge
    scan joins it without a shuffle and a vertex with very many out-edges is
    spread over the input splits.  ``on_round(round, frontier)`` may persist
    each finished layer and return the stored copy (restartable runs pass the
    last stored layer as ``seeds`` with its round and ``visited``).
    """
    frontier = seeds if seeds is not None else seeded_sources(edges, sources)
    if on_round is None:
        frontier = materialize(frontier)
    elif seeds is None:
        frontier = on_round(0, frontier)
    reached = visited if visited is not None else frontier
    n_frontier = frontier.count()
    n_reached = reached.count() if visited is not None else n_frontier
    links = edges.select("src", "dst")

    def small(df: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(df) if rows <= max_broadcast_rows else df

    for hop in range(start_round + 1, max_hops + 1):
        if n_frontier == 0:
            break
        sending = small(frontier.select(F.col("id").alias("src")), n_frontier)
        nxt = (links.join(sending, "src")
                    .select(F.col("dst").alias("id")).distinct()
                    .join(small(reached.select("id"), n_reached), "id", "left_anti")
                    .withColumn("distance", F.lit(hop)))
        nxt = on_round(hop, nxt) if on_round else materialize(nxt)
        n_frontier = nxt.count()
        if n_frontier == 0:
            break
        reached = reached.unionByName(nxt)
        n_reached += n_frontier
        frontier = nxt
    return reached


# --------------------------------------------------------------------------
# Rank propagation


def hot_sources(degrees: DataFrame, max_edges_per_task: int) -> DataFrame:
    """src and n_buckets of the vertices with more out-edges than one task should hold.

    ``degrees`` holds ``id, out_degree``.  There are fewer of them than tasks' worth of edges.
    """
    return materialize(degrees.filter(F.col("out_degree") > max_edges_per_task).select(
        F.col("id").alias("src"), F.ceil(F.col("out_degree") / F.lit(max_edges_per_task)).cast("int").alias("n_buckets")))


def spread_hot_sources(edges: DataFrame, hot: DataFrame) -> DataFrame:
    """Edges with a ``salt`` that splits the out-edges of ``hot`` vertices into
    their buckets; ordinary vertices keep one bucket.

    The result is laid out by (src, salt), so rounds that join vertex values
    onto it shuffle only the vertex side.
    """
    salt = F.pmod(F.xxhash64("dst"), F.coalesce("n_buckets", F.lit(1))).cast("int")
    return lay_out(edges.join(F.broadcast(hot), "src", "left").withColumn("salt", salt).drop("n_buckets"), "src", "salt")


def for_every_salt(values: DataFrame, hot: DataFrame) -> DataFrame:
    """``values`` (src, ...) once for each bucket of edges that ``spread_hot_sources`` made."""
    salts = F.sequence(F.lit(0), F.coalesce("n_buckets", F.lit(1)) - 1)
    return values.join(F.broadcast(hot), "src", "left").withColumn("salt", F.explode(salts)).drop("n_buckets")


def pagerank(edges: DataFrame, damping: float = 0.85, iterations: int = 10,
             max_edges_per_task: int = 5_000_000, max_broadcast_vertices: int = 1_000_000) -> DataFrame:
    """Damped rank propagation with the update rule of the follower reports.

    N is the number of vertices with an out-edge.  Every vertex starts at 1/N.
    Each round, a vertex with at least one in-edge takes
    ``(1 - damping) / N + damping * sum(rank(u) / outdeg(u))`` over its in-edges
    (parallel edges count); a vertex without in-edges keeps its rank.  Sinks
    pass nothing on and ranks are not normalised.

    When the vertex table has at most ``max_broadcast_vertices`` rows (counted
    once), each round broadcasts the per-vertex shares to the edge scan and
    the new sums back to the vertex table: the edges are never shuffled and a
    vertex with very many out-edges is spread over the input splits.  Beyond
    that bound, the edges are hash-partitioned once on (src, salt), with the
    out-edges of hot vertices salted over several buckets, and only vertex
    values are shuffled each round.
    """
    links = edges.select("src", "dst")
    degrees = materialize(out_degrees(links))
    n = degrees.count()
    vertices = materialize(vertex_ids(links).join(degrees, "id", "left")
                           .select("id", F.coalesce("out_degree", F.lit(0)).alias("out_degree")))
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    base = F.lit((1.0 - damping) / n)
    ranks = materialize(vertices.withColumn("rank", F.lit(1.0 / n)))

    def step(total: Column) -> Column:
        return F.when(total.isNotNull(), base + F.lit(damping) * total).otherwise(F.col("rank"))

    if vertices.count() <= max_broadcast_vertices:
        for _ in range(iterations):
            shares = ranks.filter(F.col("out_degree") > 0).select(
                F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share"))
            sums = (links.join(F.broadcast(shares), "src")
                         .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("total")))
            ranks = next_round(ranks.join(F.broadcast(sums), "id", "left")
                                     .select("id", "out_degree", step(F.col("total")).alias("rank")))
        return ranks.select("id", "rank")

    hot = hot_sources(degrees, max_edges_per_task)
    salted = spread_hot_sources(links, hot)
    for _ in range(iterations):
        shares = ranks.filter(F.col("out_degree") > 0).select(
            F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share"))
        sums = (for_every_salt(shares, hot).join(salted, ["src", "salt"])
                      .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("total")))
        ranks = next_round(ranks.join(sums, "id", "left")
                                .select("id", "out_degree", step(F.col("total")).alias("rank")))
    return ranks.select("id", "rank")


# --------------------------------------------------------------------------
# Weighted shortest paths


def shortest_paths(edges: DataFrame, source: int, max_rounds: int | None = None,
                   max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Least total weight from ``source`` to every vertex; +Infinity if unreachable.

    Bellman-Ford over the frontier of improved vertices: only vertices whose
    distance dropped in the last round send offers.  Rows with a null weight
    are not edges (their ends are still vertices); of parallel edges only the
    lightest matters.  One vertex table, with a mark on improved vertices, is
    written per round.  The improved vertices are counted each round (which also
    ends the loop) and broadcast while they are at most ``max_broadcast_rows``.
    Without negative cycles no path needs more rounds than there are
    vertices, so reaching that many rounds (or ``max_rounds``) raises instead
    of looping forever.
    """
    start = F.col("id") == F.lit(source)
    state = materialize(vertex_ids(edges).select(
        "id", F.when(start, F.lit(0.0)).otherwise(F.lit(INFINITY)).alias("distance"), start.alias("improved")))
    cap = max_rounds if max_rounds is not None else max(state.count(), 1)
    links = materialize(edges.filter(F.col("weight").isNotNull())
                             .groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    for rounds in itertools.count():
        sending = state.filter("improved").select(F.col("id").alias("src"), F.col("distance").alias("base"))
        n_sending = sending.count()
        if n_sending == 0:
            return state.select("id", "distance")
        if rounds >= cap:
            raise RuntimeError(
                f"shortest paths still improving after {rounds} rounds: "
                "a negative cycle is reachable from the source")
        offers = (links.join(F.broadcast(sending) if n_sending <= max_broadcast_rows else sending, "src")
                       .groupBy(F.col("dst").alias("id"))
                       .agg(F.min(F.col("base") + F.col("weight")).alias("offer")))
        state = next_round(state.join(offers, "id", "left").select(
            "id", F.least("distance", "offer").alias("distance"),
            F.coalesce(F.col("offer") < F.col("distance"), F.lit(False)).alias("improved")))


# --------------------------------------------------------------------------
# Generic supersteps


def propagate(vertices: DataFrame, edges: DataFrame,
              send: Callable[[Column, Column, Column], Column],
              merge: Callable[[Column], Column],
              update: Callable[[Column, Column], Column],
              initial_message: Column | None = None,
              max_iterations: int | None = None, active_direction: str = "either",
              max_broadcast_vertices: int = 1_000_000) -> DataFrame:
    """Run user rules over a graph in supersteps (the vertex-program model).

    ``vertices`` has ``id`` and ``attr``; ``edges`` has ``src``, ``dst`` and
    ``attr``.  With ``initial_message`` every vertex first runs
    ``update(attr, initial_message)``.  Then, each superstep, every edge with an
    active end evaluates ``send(src_attr, dst_attr, edge_attr)``; a null result
    sends nothing.  A vertex is active when it was updated in the previous
    step (all are at the start); ``active_direction`` says which end counts:
    ``"out"`` (the source), ``"in"`` (the target), ``"either"`` or ``"both"``.  Messages to one vertex are
    combined with the aggregate ``merge`` (e.g. ``F.min``, ``F.sum``), and
    each vertex that received one takes ``update(attr, message)``.  The loop
    stops when no message is sent or after ``max_iterations`` supersteps, if given.
    The edges are laid out once; each superstep first keeps those with an active end and
    moves only these to the values of the other end.  Returns ``id, attr``.
    """
    from reelgraph.operators.links import Links

    state = vertices.select("id", "attr")
    if initial_message is not None:
        state = state.select("id", update(F.col("attr"), initial_message).alias("attr"))
    state = materialize(state.withColumn("active", F.lit(True)))
    forward = edges.select("src", "dst", F.col("attr").alias("edge_attr"))
    if active_direction != "in":
        by_source = Links(forward, max_broadcast_vertices)
    if active_direction in ("in", "either"):
        by_target = Links(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "edge_attr"),
                          max_broadcast_vertices)

    def active_edges(links: Links, other_end: DataFrame, here: str, there: str) -> DataFrame:
        """Edges whose first end is active and whose second is in ``other_end``, with the values of both."""
        near = links.send(state.filter("active").select("id", F.col("attr").alias(here)))
        return (links.look_up(near, other_end.select("id", F.col("attr").alias(there)), "dst")
                     .select("src", "dst", "edge_attr", "src_attr", "dst_attr"))

    for _ in itertools.count() if max_iterations is None else range(max_iterations):
        parts = []
        if active_direction != "in":
            parts.append(active_edges(by_source, state.filter("active") if active_direction == "both" else state,
                                      "src_attr", "dst_attr"))
        if active_direction in ("in", "either"):
            # Edges with two active ends are among those found by their source already.
            rest = state.filter("not active") if active_direction == "either" else state
            parts.append(active_edges(by_target, rest, "dst_attr", "src_attr").select(
                F.col("dst").alias("src"), F.col("src").alias("dst"), "edge_attr", "src_attr", "dst_attr"))
        messages = materialize(
            reduce(DataFrame.unionByName, parts)
            .select("dst", send(F.col("src_attr"), F.col("dst_attr"), F.col("edge_attr")).alias("msg"))
            .filter(F.col("msg").isNotNull())
            .groupBy(F.col("dst").alias("id")).agg(merge(F.col("msg")).alias("msg")))
        if messages.isEmpty():
            break
        state = next_round(join_update(state.withColumn("active", F.lit(False)), messages, "id",
                                        {"attr": update(F.col("attr"), F.col("msg")), "active": F.lit(True)}))
    return state.select("id", "attr")


# --------------------------------------------------------------------------
# Connected components


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each undirected edge in both directions, from one pass over ``pairs``."""
    both = F.explode(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
                             F.struct(F.col("lo").alias("u"), F.col("hi").alias("v"))))
    return pairs.select(both.alias("e")).select("e.u", "e.v")


def _beside_least(rows: DataFrame, least: DataFrame, max_edges_per_task: int) -> DataFrame:
    """``rows`` (u, v) with the ``m`` that ``least`` (u, m, n) has for their ``u``.

    In the end every vertex of a component hangs on one, so a join on ``u`` would put them all
    in one task.  Vertices with more than ``max_edges_per_task`` rows are few and are broadcast.
    """
    hot = F.broadcast(least.filter(F.col("n") > max_edges_per_task))
    others = rows.join(hot, "u", "left_anti").join(least.filter(F.col("n") <= max_edges_per_task), "u")
    return rows.join(hot, "u").union(others).select("u", "v", "m")


def _large_star(pairs: DataFrame, max_edges_per_task: int) -> DataFrame:
    both = _both_ways(pairs)
    least = both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    return (_beside_least(both.filter(F.col("v") > F.col("u")), least, max_edges_per_task)
            .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo")).distinct())


def _small_star(pairs: DataFrame, max_edges_per_task: int) -> DataFrame:
    smaller = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    linked = (_beside_least(smaller, least, max_edges_per_task).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
              .union(least.select(F.col("u").alias("hi"), F.col("m").alias("lo"))))
    return linked.filter(F.col("hi") != F.col("lo")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100, max_edges_per_task: int = 100_000) -> DataFrame:
    """Weakly connected components, labelled by their smallest vertex id.

    Alternates the small-star and large-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
    set stops changing, which happens exactly when it is a set of stars.  Each step is a grouped minimum and a join, linear in
    the edges, and the number of rounds grows only logarithmically with the
    graph, unlike label propagation whose rounds grow with the diameter.
    The small star comes first: it leaves a vertex that hangs on many hubs one link,
    and the hubs links among themselves, before the large star looks at both ends.
    Edges are kept as (hi, lo) pairs with hi > lo; at the end every vertex
    points straight at its component's least id.
    """
    vertices = vertex_ids(edges)
    pairs = materialize(
        edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
             .distinct())
    for _ in range(max_rounds):
        pairs = next_round(_large_star(_small_star(pairs, max_edges_per_task), max_edges_per_task))
        # The steps leave the edges unchanged exactly when they form stars, i.e. every
        # vertex points at one other at most, and none at a vertex that itself points further.
        pointing = pairs.groupBy(F.col("hi").alias("lo")).agg(F.count(F.lit(1)).alias("n"))
        further = pairs.select("lo").distinct().join(pointing, "lo", "left_semi")
        if pointing.filter("n > 1").select("lo").union(further).isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    labels = pairs.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component_id"))
    return (vertices.join(labels, "id", "left")
                    .select("id", F.coalesce("component_id", "id").alias("component_id")))


# --------------------------------------------------------------------------
# Synthetic graphs


def _unit_uniform(*cols: Column) -> Column:
    """A uniform draw in (0, 1) derived from a hash of ``cols``."""
    bits = F.pmod(F.xxhash64(*cols), F.lit(1 << 52))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def lognormal_edges(vertex_ids_df: DataFrame, n: int, mu: float = 4.0, sigma: float = 1.3,
                    seed: int = 0, whole: Callable[[Column], Column] = F.round) -> DataFrame:
    """Edges with log-normal out-degrees and uniform targets over ids 0..n-1.

    ``vertex_ids_df`` has ``id`` in 0..n-1.  Each vertex draws
    ``whole(exp(mu + sigma * z))`` (z standard normal, Box-Muller over hashed
    uniforms), redrawing while the degree is not below ``n``; targets are uniform over 0..n-1 and every weight is 1.0.  Draws
    depend only on (seed, id), so any partitioning gives the same graph.
    """
    seed_col = F.lit(seed).cast("bigint")

    def draw(t: Column) -> Column:
        u1, u2 = (_unit_uniform(seed_col, 2 * t + k, F.col("id")) for k in (0, 1))
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        return whole(F.exp(F.lit(mu) + F.lit(sigma) * z)).cast("bigint")

    # Enough draws that one in a billion vertices finds no degree below n (and gets none).
    fits = 0.5 * math.erfc((mu - math.log(n - 0.5)) / sigma / math.sqrt(2)) if n > 0 else 1.0
    tries = min(math.ceil(math.log(1e-9) / math.log1p(-min(fits, 1 - 1e-9))), 1_000_000) if fits else 1
    later = F.aggregate(F.sequence(F.lit(1), F.lit(max(tries, 2))), F.lit(None).cast("bigint"),
                        lambda found, t: F.coalesce(found, F.when(draw(t) < n, draw(t))))
    first = draw(F.lit(0))
    degree = F.when(first < n, first).otherwise(F.coalesce(later, F.lit(0)))
    with_degree = vertex_ids_df.select("id", degree.alias("degree")).filter(F.col("degree") > 0)
    return (with_degree
            .select(F.col("id").alias("src"),
                    F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("degree") - 1)).alias("k"))
            .select("src",
                    F.pmod(F.xxhash64(seed_col, F.lit(-1), F.col("src"), F.col("k")),
                           F.lit(n)).alias("dst"),
                    F.lit(1.0).alias("weight")))
