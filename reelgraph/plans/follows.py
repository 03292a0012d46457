"""Follower-graph analyses.

A ``follows`` row ``user_id, follower_id`` is the directed edge
follower -> followed.  Edges are never de-duplicated unless a query says so.
Degree and count queries are grouped aggregations with map-side partial
aggregation, so heavily followed accounts do not pile up in one task;
iterative queries (hop distances, rank, components) are loops of joins in
``reelgraph.operators.graph``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.operators import graph as G
from reelgraph.operators.iteration import materialize
from reelgraph.operators.joins import broadcast_if_small
from reelgraph.operators.ranking import top_k, top_k_per_group
from reelgraph.operators.sets import union_tagged
from reelgraph.session import workspace
from reelgraph.sources import tables
from reelgraph.sources.state import RoundStore, is_committed

SOURCES = (14701391, 1)
MAX_HOPS = 5


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.follow_edges(tables.follows(spark, folder, "user_id", "follower_id"))


def load_follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges ``src_id`` (follower) -> ``dst_id`` (followed), one per row."""
    e = edges(spark, folder)
    return e.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"))


LOAD_FOLLOW_EDGES_SQL = "SELECT follower_id AS src_id, user_id AS dst_id FROM follows"


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Whom each follower follows, repeats kept, sorted ascending."""
    e = edges(spark, folder)
    return e.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("following"))


ADJACENCY_LISTS_SQL = """
SELECT follower_id AS id, list_sort(list(user_id)) AS following FROM follows GROUP BY follower_id
"""


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Follow rows leaving each account that follows someone."""
    return G.out_degrees(edges(spark, folder))


OUT_DEGREES_SQL = "SELECT follower_id AS id, count(*) AS out_degree FROM follows GROUP BY follower_id"


def vertex_table(e: DataFrame) -> DataFrame:
    """Every vertex with its out-degree (0 if none) and the initial rank 1/N,
    N being the number of vertices with an out-edge."""
    degrees = materialize(G.out_degrees(e))
    n = degrees.count()
    initial = (1.0 / n) if n else None
    return (G.vertex_ids(e).join(degrees, "id", "left")
             .select("id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                     F.lit(initial).cast("double").alias("initial_rank")))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The follower graph's vertex table with out-degree and initial rank."""
    return vertex_table(edges(spark, folder))


GRAPH_VERTICES_SQL = """
WITH v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows),
d AS (SELECT follower_id AS id, count(*) AS c FROM follows GROUP BY follower_id)
SELECT v.id, COALESCE(d.c, 0) AS out_degree,
       1.0 / (SELECT count(DISTINCT follower_id) FROM follows) AS initial_rank
FROM v LEFT JOIN d USING (id)
"""


def graph_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Each follow edge with the out-degree of both ends (0 for non-followers)."""
    e = edges(spark, folder)
    degrees = G.out_degrees(e)
    src = degrees.select(F.col("id").alias("src"), F.col("out_degree").alias("src_out_degree"))
    dst = degrees.select(F.col("id").alias("dst"), F.col("out_degree").alias("dst_out_degree"))
    joined = e.join(src, "src").join(dst, "dst", "left")
    return joined.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "src_out_degree",
                         F.coalesce("dst_out_degree", F.lit(0)).alias("dst_out_degree"))


GRAPH_TRIPLETS_SQL = """
WITH d AS (SELECT follower_id AS id, count(*) AS c FROM follows GROUP BY follower_id)
SELECT f.follower_id AS src_id, f.user_id AS dst_id, ds.c AS src_out_degree, COALESCE(dd.c, 0) AS dst_out_degree
FROM follows f JOIN d ds ON ds.id = f.follower_id LEFT JOIN d dd ON dd.id = f.user_id
"""


# --------------------------------------------------------------------------
# Hop distances


def relax_step(spark: SparkSession, folder: str, sources: Sequence[int] = SOURCES) -> DataFrame:
    """One breadth-first round from the seeded sources."""
    e = edges(spark, folder)
    return G.relax(G.seeded_sources(e, sources), e).select("id", F.col("distance").cast("int"))


RELAX_STEP_SQL = """
WITH e AS (SELECT follower_id AS src, user_id AS dst FROM follows),
s AS (SELECT DISTINCT src AS id, 0 AS d FROM e WHERE src IN (14701391, 1)),
o AS (SELECT id, d FROM s UNION ALL SELECT e.dst, s.d + 1 FROM s JOIN e ON e.src = s.id)
SELECT id, CAST(min(d) AS INTEGER) AS distance FROM o GROUP BY id
"""


def hop_distances(spark: SparkSession, folder: str, sources: Sequence[int] = SOURCES,
                  max_hops: int = MAX_HOPS) -> DataFrame:
    """Least hop count from the seeded sources, for accounts within ``max_hops``."""
    e = edges(spark, folder)
    return G.hop_distances(e, sources, max_hops).select("id", F.col("distance").cast("int"))


HOP_DISTANCES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM follows),
bfs(id, d) AS (
  SELECT DISTINCT src, 0 FROM e WHERE src IN (14701391, 1)
  UNION
  SELECT e.dst, bfs.d + 1 FROM bfs JOIN e ON e.src = bfs.id WHERE bfs.d < 5)
SELECT id, CAST(min(d) AS INTEGER) AS distance FROM bfs GROUP BY id
"""


def histogram_of(distances: DataFrame) -> DataFrame:
    return (distances.groupBy(F.col("distance").cast("int").alias("distance"))
                     .agg(F.count(F.lit(1)).alias("n_vertices")).orderBy("distance"))


def hop_histogram(spark: SparkSession, folder: str, sources: Sequence[int] = SOURCES,
                  max_hops: int = MAX_HOPS) -> DataFrame:
    """Accounts per hop distance from the sources, ascending."""
    return histogram_of(hop_distances(spark, folder, sources, max_hops))


HOP_HISTOGRAM_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM follows),
bfs(id, d) AS (
  SELECT DISTINCT src, 0 FROM e WHERE src IN (14701391, 1)
  UNION
  SELECT e.dst, bfs.d + 1 FROM bfs JOIN e ON e.src = bfs.id WHERE bfs.d < 5),
m AS (SELECT id, min(d) AS d FROM bfs GROUP BY id)
SELECT CAST(d AS INTEGER) AS distance, count(*) AS n_vertices FROM m GROUP BY d
"""


def _claim_state(e: DataFrame, path: str, sources: list[int]) -> None:
    """Note at ``path`` what a run works on, or check that an earlier run's note says the same."""
    run = e.agg(F.count("*").alias("edges"), F.sum(F.xxhash64("src", "dst") % (1 << 31)).alias("digest")).select(
        "edges", "digest", F.lit(",".join(map(str, sources))).alias("sources"))
    if not is_committed(e.sparkSession, path):
        run.write.mode("overwrite").parquet(path)
    elif e.sparkSession.read.parquet(path).first() != run.first():
        raise ValueError(f"the state beside {path} is of other sources or edges")


def restartable_distances(e: DataFrame, state_dir: str, sources: Sequence[int] = SOURCES,
                          max_hops: int = MAX_HOPS) -> DataFrame:
    """Hop distances whose every finished round is stored in ``state_dir``.

    Round r's folder holds the vertices first reached at distance r.  On start
    the job resumes after the last round whose folder was committed; a round
    cut short has no commit marker and is simply written again.  State of other
    sources or other edges is refused; fewer hops than stored give fewer rows.
    """
    spark = e.sparkSession
    store = RoundStore(spark, state_dir)
    _claim_state(e, f"{store.root}/run", sorted(set(sources)))
    done = store.completed()
    # Rounds must be consecutive from 0; anything after a gap is redone.
    last = -1
    for r in done:
        if r != last + 1:
            break
        last = r
    if last < 0:
        reached = G.hop_distances(e, sources, max_hops, on_round=store.write)
    else:
        rounds = list(range(last + 1))
        frontier = store.read(last)
        visited = store.read_many(rounds)
        if last >= max_hops or frontier.isEmpty():
            reached = visited
        else:
            reached = G.hop_distances(e, sources, max_hops, seeds=frontier, start_round=last,
                                      visited=visited, on_round=store.write)
    return reached.filter(F.col("distance") <= max_hops).select("id", F.col("distance").cast("int"))


def restartable_hop_distances(spark: SparkSession, folder: str, sources: Sequence[int] = SOURCES,
                              max_hops: int = MAX_HOPS) -> DataFrame:
    """Hop distances with durable per-round state (see ``restartable_distances``)."""
    return restartable_distances(edges(spark, folder), workspace(spark, "restartable_hop_distances"),
                                 sources, max_hops)


RESTARTABLE_HOP_DISTANCES_SQL = HOP_DISTANCES_SQL


# --------------------------------------------------------------------------
# Rank


def pagerank(spark: SparkSession, folder: str, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    """Rank of every account after ``iterations`` rounds (see ``graph.pagerank``)."""
    return G.pagerank(edges(spark, folder), damping, iterations)


def _pagerank_sql(rounds: int = 10, damping: float = 0.85) -> str:
    parts = ["""WITH e AS (SELECT follower_id AS src, user_id AS dst FROM follows),
deg AS (SELECT src, count(*) AS c FROM e GROUP BY src),
nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM deg),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
r0 AS (SELECT id, 1.0 / (SELECT n FROM nn) AS rank FROM v)"""]
    for i in range(1, rounds + 1):
        parts.append(
            f"""r{i} AS (SELECT v.id, CASE WHEN s.t IS NULL THEN v.rank
                 ELSE {1 - damping!r} / (SELECT n FROM nn) + {damping!r} * s.t END AS rank
  FROM r{i - 1} v LEFT JOIN (SELECT e.dst, sum(p.rank / deg.c) AS t FROM e
       JOIN r{i - 1} p ON p.id = e.src JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON s.dst = v.id)""")
    return ",\n".join(parts) + f"\nSELECT id, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql()


def pagerank_top(spark: SparkSession, folder: str, k: int = 30, damping: float = 0.85,
                 iterations: int = 10) -> DataFrame:
    """The k highest ranks (ordered on the rank rounded to 9 places, then id)."""
    ranks = pagerank(spark, folder, damping, iterations)
    best = top_k(ranks.withColumn("_r9", F.round("rank", 9)), k, [F.desc("_r9"), F.asc("id")])
    return best.select("position", "id", "rank").orderBy("position")


PAGERANK_TOP_SQL = ("WITH ranks AS (" + _pagerank_sql() + """)
SELECT CAST(row_number() OVER (ORDER BY round(rank, 9) DESC, id) AS INTEGER) AS position, id, rank
FROM ranks ORDER BY position LIMIT 30""")


# --------------------------------------------------------------------------
# Counts and summaries


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per followed account: follow rows and distinct followers."""
    f = tables.follows(spark, folder, "user_id", "follower_id")
    return f.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_distinct("follower_id").alias("n_followers"))


FOLLOWER_COUNTS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT follower_id) AS n_followers FROM follows GROUP BY user_id
"""


def most_followed(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k accounts with the most distinct followers."""
    f = tables.follows(spark, folder, "user_id", "follower_id")
    counts = f.groupBy("user_id").agg(F.count_distinct("follower_id").alias("n_followers"))
    best = top_k(counts, k, [F.desc("n_followers"), F.asc("user_id")])
    return best.select("position", "user_id", "n_followers").orderBy("position")


MOST_FOLLOWED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_followers DESC, user_id) AS INTEGER) AS position, user_id, n_followers
FROM (SELECT user_id, count(DISTINCT follower_id) AS n_followers FROM follows GROUP BY user_id)
ORDER BY position LIMIT 100
"""


def approx_distinct_followers(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct followers and followed accounts (HyperLogLog++)."""
    f = tables.follows(spark, folder, "user_id", "follower_id")
    return f.agg(F.approx_count_distinct("follower_id", rsd).cast("double").alias("n_followers_est"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("n_followed_est"))


def graph_summary(e: DataFrame) -> DataFrame:
    """One-row size summary of an edge table.

    Per-edge and per-vertex rows are unioned into one input so a single
    aggregation produces the whole row (no join of one-row results).
    """
    pairs = (e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
              .select("copies", (F.col("src") == F.col("dst")).alias("is_self")))
    roles = (e.select(F.col("src").alias("id"), F.lit(True).alias("f"), F.lit(False).alias("d"))
              .union(e.select(F.col("dst").alias("id"), F.lit(False).alias("f"), F.lit(True).alias("d")))
              .groupBy("id").agg(F.max("f").alias("follows"), F.max("d").alias("followed"))
              .select("follows", "followed"))
    both = union_tagged("kind", edge=pairs, vertex=roles)
    edge, vertex = F.col("kind") == "edge", F.col("kind") == "vertex"
    return both.agg(
        F.coalesce(F.sum(F.when(edge, F.col("copies"))), F.lit(0)).cast("bigint").alias("n_edges"),
        F.count_if(edge).alias("n_distinct_edges"),
        F.count_if(vertex & F.col("follows")).alias("n_followers"),
        F.count_if(vertex & F.col("followed")).alias("n_followed"),
        F.count_if(vertex).alias("n_vertices"),
        F.coalesce(F.sum(F.when(edge & F.col("is_self"), F.col("copies"))), F.lit(0)).cast("bigint")
         .alias("n_self_follows"),
        F.count_if(vertex & ~F.col("follows")).alias("n_sinks"),
        F.count_if(vertex & ~F.col("followed")).alias("n_sources_only"))


def follower_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Edges, distinct edges, followers (rank N), followed, vertices, self-follows,
    sinks and accounts nobody follows."""
    return graph_summary(edges(spark, folder))


FOLLOWER_GRAPH_SUMMARY_SQL = """
WITH v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows)
SELECT (SELECT count(*) FROM follows) AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT follower_id, user_id FROM follows)) AS n_distinct_edges,
       (SELECT count(DISTINCT follower_id) FROM follows) AS n_followers,
       (SELECT count(DISTINCT user_id) FROM follows) AS n_followed,
       (SELECT count(*) FROM v) AS n_vertices,
       (SELECT count(*) FROM follows WHERE follower_id = user_id) AS n_self_follows,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT follower_id FROM follows)) AS n_sinks,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT user_id FROM follows)) AS n_sources_only
"""


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts have each out-degree and each in-degree (0 included)."""
    e = edges(spark, folder)
    degrees = G.out_degrees(e).join(G.in_degrees(e), "id", "full")
    pairs = degrees.select(F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.coalesce("out_degree", F.lit(0)).alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.coalesce("in_degree", F.lit(0)).alias("degree")),
    )).alias("d")).select("d.direction", F.col("d.degree").cast("bigint").alias("degree"))
    return pairs.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


DEGREE_DISTRIBUTION_SQL = """
WITH v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows),
o AS (SELECT follower_id AS id, count(*) AS c FROM follows GROUP BY 1),
i AS (SELECT user_id AS id, count(*) AS c FROM follows GROUP BY 1),
d AS (SELECT v.id, COALESCE(o.c, 0) AS od, COALESCE(i.c, 0) AS idg FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id))
SELECT 'out' AS direction, od AS degree, count(*) AS n_vertices FROM d GROUP BY od
UNION ALL
SELECT 'in', idg, count(*) FROM d GROUP BY idg
"""


def distinct_links(e: DataFrame) -> DataFrame:
    """Distinct follower -> followed pairs without self-follows."""
    return e.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs a < b where a follows b and b follows a.

    The join key is the pair itself, which is unique after de-duplication, so
    popular accounts cause no skew.
    """
    links = distinct_links(edges(spark, folder))
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (links.filter(F.col("src") < F.col("dst")).join(back, ["src", "dst"])
                 .select(F.col("src").alias("account_a"), F.col("dst").alias("account_b")))


MUTUAL_FOLLOWS_SQL = """
WITH p AS (SELECT DISTINCT follower_id AS a, user_id AS b FROM follows WHERE follower_id <> user_id)
SELECT p.a AS account_a, p.b AS account_b FROM p JOIN p q ON q.a = p.b AND q.b = p.a WHERE p.a < p.b
"""


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components, each labelled by its least account id."""
    return G.connected_components(edges(spark, folder))


def _hub_offers(links: DataFrame, hubs: DataFrame, followers: DataFrame, k: int) -> DataFrame:
    """account_id, suggested_id and ``shared``, how many hubs link the two: the best that hubs alone offer.

    Accounts that follow the same hubs share one ranked list.  Each reads so many of its places that
    ``k`` remain even if the list begins with the account itself and all that it follows.
    """
    shared = (followers.select("hubs").distinct().join(F.broadcast(hubs), F.col("hubs").bitwiseAND(F.col("bit")) != 0)
                       .join(links.withColumnRenamed("src", "hub"), "hub")
                       .groupBy("hubs", F.col("dst").alias("suggested_id")).agg(F.count("*").alias("shared")))
    best_first = Window.partitionBy("hubs").orderBy(F.desc("shared"), "suggested_id")
    lists = materialize(shared.withColumn("place", F.row_number().over(best_first)))
    places = F.sequence(F.lit(1), (F.col("n_out") + k + 1).cast("int"))
    return (followers.select(F.col("src").alias("account_id"), "hubs", F.explode(places).alias("place"))
                     .join(broadcast_if_small(lists), ["hubs", "place"])
                     .filter(F.col("suggested_id") != F.col("account_id")).select("account_id", "suggested_id", "shared"))


def suggestions(e: DataFrame, k: int = 10, max_paths: int = 2_000_000, max_hubs: int = 16,
                accounts: DataFrame | None = None) -> DataFrame:
    """Friends-of-friends suggestions: per account a, candidates c reached by
    a -> b -> c (c not a, not already followed by a), scored by the number of
    distinct middle accounts b; the k best per account, or per account in the ``src`` of ``accounts``.

    An account with more two-step paths through it than the graph has links is a hub.
    The ``max_hubs`` largest would make the paths grow with the square of the graph, so
    theirs are not formed: a bit mask tells which hubs an account follows and which follow
    a candidate, and the bits in common complete the count of the other paths.  Candidates
    that only hubs lead to come from lists (see ``_hub_offers``).

    The other paths are counted with map-side partial aggregation per (a, c)
    before the shuffle; the per-account cut to k also runs before the final
    exchange.  The followers of an account with more than ``max_paths`` paths
    through it are dealt into parts, so no task forms them all.
    """
    links = materialize(distinct_links(e))
    n_links = links.count()
    through = materialize(
        links.groupBy(F.col("dst").alias("mid")).agg(F.count("*").alias("n_in"))
             .join(links.groupBy(F.col("src").alias("mid")).agg(F.count("*").alias("n_out")), "mid")
             .select("mid", (F.col("n_in") * F.col("n_out")).alias("n_paths"))
             .filter(F.col("n_paths") > min(max_paths, n_links)))
    largest = through.filter(F.col("n_paths") > n_links).orderBy(F.desc("n_paths"), "mid").limit(max_hubs).collect()
    hubs = e.sparkSession.createDataFrame([(r["mid"], 1 << i) for i, r in enumerate(largest)], "hub bigint, bit bigint")
    known_hubs = F.broadcast(hubs)
    asking = links if accounts is None else materialize(links.join(accounts, "src", "left_semi").select("src", "dst"))
    followers = materialize(asking.join(known_hubs, F.col("dst") == F.col("hub"), "left")
                                  .groupBy("src").agg(F.sum("bit").alias("hubs"), F.count("*").alias("n_out"))
                                  .filter(F.col("hubs").isNotNull()))
    followed = materialize(links.join(known_hubs, F.col("src") == F.col("hub"))
                                .groupBy("dst").agg(F.sum("bit").alias("followed_by")))
    busy = broadcast_if_small(through.filter(F.col("n_paths") > max_paths)
                                     .select("mid", F.ceil(F.col("n_paths") / max_paths).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    first = (asking.join(known_hubs, F.col("dst") == F.col("hub"), "left_anti")
                   .join(broadcast_if_small(followers.select("src", "hubs")), "src", "left")
                   .select(F.col("src").alias("account_id"), F.col("dst").alias("mid"), "hubs").join(busy, "mid", "left")
                   .select("account_id", "mid", "hubs", F.pmod(F.xxhash64("account_id"), parts).alias("part")))
    second = (links.join(known_hubs, F.col("src") == F.col("hub"), "left_anti")
                   .join(broadcast_if_small(followed), "dst", "left")
                   .select(F.col("src").alias("mid"), F.col("dst").alias("suggested_id"), "followed_by").join(busy, "mid", "left")
                   .select("mid", "suggested_id", "followed_by",
                           F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part")))
    in_common = F.coalesce(F.bit_count(F.col("hubs").bitwiseAND(F.col("followed_by"))), F.lit(0)).cast("bigint")
    paths = (first.join(second, ["mid", "part"])
                  .filter(F.col("suggested_id") != F.col("account_id"))
                  .select("account_id", "suggested_id", F.lit(1).alias("path"), in_common.alias("shared"), F.lit(0).alias("known")))
    by_hubs = _hub_offers(links, hubs, followers, k).select(
        "account_id", "suggested_id", F.lit(0).alias("path"), "shared", F.lit(0).alias("known"))
    # Existing follows ride in the same aggregation as tagged rows, so ruling
    # them out needs no join of its own.
    known = asking.select(F.col("src").alias("account_id"), F.col("dst").alias("suggested_id"),
                          F.lit(0).alias("path"), F.lit(0).cast("bigint").alias("shared"), F.lit(1).alias("known"))
    fresh = (paths.unionByName(by_hubs).unionByName(known).groupBy("account_id", "suggested_id")
                  .agg((F.sum("path") + F.max("shared")).cast("bigint").alias("score"), F.max("known").alias("known"))
                  .filter((F.col("known") == 0) & (F.col("score") > 0)))
    best = top_k_per_group(fresh, ["account_id"], k, [F.desc("score"), F.asc("suggested_id")])
    return best.select("account_id", "position", "suggested_id", "score")


def follow_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Up to k accounts to follow per account, from the accounts it follows."""
    return suggestions(edges(spark, folder), k)


FOLLOW_SUGGESTIONS_SQL = """
WITH p AS (SELECT DISTINCT follower_id AS a, user_id AS b FROM follows WHERE follower_id <> user_id),
c AS (SELECT p1.a AS account_id, p2.b AS suggested_id, count(*) AS score
      FROM p p1 JOIN p p2 ON p1.b = p2.a WHERE p2.b <> p1.a GROUP BY 1, 2),
f AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.a = c.account_id AND p.b = c.suggested_id)),
r AS (SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY score DESC, suggested_id) AS INTEGER) AS position,
             suggested_id, score FROM f)
SELECT * FROM r WHERE position <= 10
"""


def follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New distinct followers of each account per load batch, with the running total.

    A follow counts in the first batch that delivers it; sending it again adds nothing.
    """
    first = (tables.read_table(spark, folder, "follow_loads", "user_id", "follower_id", "loaded_at")
             .groupBy("user_id", "follower_id").agg(F.min("loaded_at").alias("loaded_at")))
    new = first.groupBy("user_id", "loaded_at").agg(F.count("*").alias("n_new"))
    so_far = Window.partitionBy("user_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    return new.withColumn("n_followers", F.sum("n_new").over(so_far))


FOLLOWER_GROWTH_SQL = """
WITH f AS (SELECT user_id, follower_id, min(loaded_at) AS loaded_at FROM follow_loads GROUP BY 1, 2)
SELECT user_id, loaded_at, count(*) AS n_new,
       CAST(sum(count(*)) OVER (PARTITION BY user_id ORDER BY loaded_at) AS BIGINT) AS n_followers
FROM f GROUP BY 1, 2
"""


def triangles(e: DataFrame) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every account.

    Each pair of neighbours points to the end that has more of them, so no account
    points at more than about sqrt(2 * pairs) others, however many follow it, and
    each triangle is found once, from its least connected account.
    """
    pairs = materialize(e.filter(F.col("src") != F.col("dst"))
                         .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id"))
                               .groupBy("id").agg(F.count("*").alias("n_neighbours")))
    rank = lambda end: degrees.select(F.col("id").alias(end), F.struct("n_neighbours", "id").alias(f"rank_{end}"))
    arcs = materialize(pairs.join(rank("a"), "a").join(rank("b"), "b")
                            .select(F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high"))
                            .select(F.col("low.id").alias("low"), "high"))
    wedges = (arcs.select("low", F.col("high").alias("mid")).join(arcs, "low")
                  .filter(F.col("mid") < F.col("high"))
                  .select("low", F.col("mid.id").alias("mid"), F.col("high.id").alias("high")))
    closing = arcs.select(F.col("low").alias("mid"), F.col("high.id").alias("high"))
    found = (wedges.join(closing, ["mid", "high"]).select(F.explode(F.array("low", "mid", "high")).alias("id"))
                   .groupBy("id").agg(F.count("*").alias("n_triangles")))
    n = F.col("n_neighbours")
    return (G.vertex_ids(e).join(degrees, "id", "left").join(found, "id", "left")
             .select("id", F.coalesce(n, F.lit(0)).alias("n_neighbours"),
                     F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
             .withColumn("clustering", F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2))))


def account_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How tightly knit each account's surroundings are."""
    return triangles(edges(spark, folder))


ACCOUNT_TRIANGLES_SQL = """
WITH p AS (SELECT DISTINCT least(user_id, follower_id) AS a, greatest(user_id, follower_id) AS b
           FROM follows WHERE user_id <> follower_id),
t AS (SELECT x.a AS i, x.b AS j, y.b AS k FROM p x JOIN p y ON x.b = y.a JOIN p z ON z.a = x.a AND z.b = y.b),
c AS (SELECT id, count(*) AS n FROM (SELECT i AS id FROM t UNION ALL SELECT j FROM t UNION ALL SELECT k FROM t) GROUP BY id),
d AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM p UNION ALL SELECT b FROM p) GROUP BY id),
v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows)
SELECT v.id, coalesce(d.n, 0) AS n_neighbours, coalesce(c.n, 0) AS n_triangles,
       CASE WHEN d.n > 1 THEN coalesce(c.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM v LEFT JOIN d USING (id) LEFT JOIN c USING (id)
"""


def greedy_audience(e: DataFrame, k: int = 30, candidates: int = 1000) -> DataFrame:
    """Up to ``k`` accounts, each chosen for the most followers that the earlier ones miss.

    Ties go to the smaller id.  Only the ``candidates`` accounts with most followers
    are compared, as sets of them that followers share.  An account adds no more than
    all its followers, so a choice that beats the largest account left out beats them
    all; otherwise the search widens.  The driver sees one row per choice.
    """
    spark = e.sparkSession
    links = materialize(distinct_links(e))
    sizes = materialize(links.groupBy(F.col("dst").alias("user_id")).agg(F.count("*").alias("n")))
    chosen: list[tuple[int, int, int, int]] = []
    shared = None
    while len(chosen) < k:
        if shared is None:
            largest = materialize(sizes.orderBy(F.desc("n"), "user_id").limit(candidates + 1))
            outside = (largest.orderBy("n", F.desc("user_id")).first() if largest.count() > candidates else None)
            compared = largest if outside is None else largest.filter(F.col("user_id") != outside["user_id"])
            shared = materialize(links.join(broadcast_if_small(compared.select(F.col("user_id").alias("dst"))), "dst")
                                      .groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("accounts"))
                                      .groupBy("accounts").agg(F.count("*").alias("n")))
        reached = F.array(*[F.lit(c[1]).cast("bigint") for c in chosen]).cast("array<bigint>")
        best = (shared.filter(~F.arrays_overlap("accounts", reached))
                      .select(F.explode("accounts").alias("user_id"), "n")
                      .groupBy("user_id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "user_id").first())
        if outside is not None and (best is None or (-best["n"], best["user_id"]) > (-outside["n"], outside["user_id"])):
            candidates, shared = candidates * 8, None
            continue
        if best is None:
            break
        before = chosen[-1][3] if chosen else 0
        chosen.append((len(chosen) + 1, best["user_id"], best["n"], before + best["n"]))
    return spark.createDataFrame(chosen, "position int, user_id bigint, n_new bigint, n_reached bigint")


def widest_audience(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """The ``k`` accounts that together reach the most followers, chosen one after another."""
    return greedy_audience(edges(spark, folder), k)
