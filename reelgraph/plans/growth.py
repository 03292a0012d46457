"""What the load times of follows tell: how an audience grew, and whether its growth could be foretold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.operators.iteration import materialize, next_round
from reelgraph.operators.joins import broadcast_if_small
from reelgraph.operators.ranking import global_positions
from reelgraph.plans.follows import MAX_HOPS, SOURCES, suggestions
from reelgraph.sources import tables


def first_loads(spark: SparkSession, folder: str) -> DataFrame:
    """src, dst and the time ``since`` which each follow is known; sending it again changes nothing."""
    return (tables.read_table(spark, folder, "follow_loads", "follower_id", "user_id", "loaded_at")
            .groupBy(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
            .agg(F.min("loaded_at").alias("since")))


def distance_history(links: DataFrame, sources: Sequence[int] = SOURCES, max_hops: int = MAX_HOPS) -> DataFrame:
    """id, since and distance: every time at which an account came nearer to the sources.

    A path exists once the last of its links does.  So one search is enough for all load
    batches: each round finds the earliest time at which an account can be reached with
    one hop more, and only accounts that this makes reachable earlier go on to the next.
    """
    links = materialize(links)
    frontier = materialize(links.filter(F.col("src").isin(list(sources)))
                                .groupBy(F.col("src").alias("id")).agg(F.min("since").alias("since")))
    earliest, steps = frontier, frontier.withColumn("distance", F.lit(0))
    for hop in range(1, max_hops + 1):
        sending = broadcast_if_small(frontier.select(F.col("id").alias("src"), F.col("since").alias("reached")))
        offers = (links.join(sending, "src").groupBy(F.col("dst").alias("id"))
                       .agg(F.min(F.greatest("since", "reached")).alias("since")))
        known = earliest.select("id", F.col("since").alias("before"))
        frontier = next_round(offers.join(known, "id", "left")
                                    .filter(F.col("before").isNull() | (F.col("since") < F.col("before")))
                                    .select("id", "since"))
        if frontier.isEmpty():
            break
        steps = steps.unionByName(frontier.withColumn("distance", F.lit(hop)))
        earliest = next_round(earliest.unionByName(frontier).groupBy("id").agg(F.min("since").alias("since")))
    return steps


def hop_history(spark: SparkSession, folder: str, sources: Sequence[int] = SOURCES, max_hops: int = MAX_HOPS) -> DataFrame:
    """How the circle around the source accounts grew: each load that brought an account in or nearer."""
    steps = distance_history(first_loads(spark, folder), sources, max_hops)
    return steps.select("id", F.col("since").alias("loaded_at"), "distance")


def _hop_history_sql(max_hops: int = MAX_HOPS) -> str:
    rounds = "".join(f""",
r{h} AS (SELECT id, min(t) AS t FROM (
    SELECT id, t FROM r{h - 1} UNION ALL
    SELECT f.user_id, greatest(f.loaded_at, r.t) FROM follow_loads f JOIN r{h - 1} r ON f.follower_id = r.id) GROUP BY id)"""
                     for h in range(1, max_hops + 1))
    every = " UNION ALL ".join(f"SELECT id, t, {h} AS h FROM r{h}" for h in range(max_hops + 1))
    return f"""
WITH r0 AS (SELECT follower_id AS id, min(loaded_at) AS t FROM follow_loads
            WHERE follower_id IN {SOURCES} GROUP BY 1){rounds}
SELECT id, t AS loaded_at, CAST(min(h) AS INTEGER) AS distance FROM ({every}) GROUP BY id, t
"""


HOP_HISTORY_SQL = _hop_history_sql()


def popular_suggestions(known: DataFrame, accounts: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The most-followed accounts in order (dst, place), and per account of ``accounts`` (src) the
    place ``last`` up to which its k suggestions reach and how many it gets.

    An account is never shown itself or whom it follows.  Each of those that stands before the
    k-th suggestion pushes it down by one place, so no list has to be formed for any account.
    """
    ranked = known.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    places = materialize(global_positions(ranked, [F.desc("n"), F.asc("dst")], "place").select("dst", "place"))
    hidden = (known.select("src", "dst").unionByName(accounts.select("src", F.col("src").alias("dst")))
                   .join(accounts, "src", "left_semi").join(broadcast_if_small(places), "dst"))
    order = F.row_number().over(Window.partitionBy("src").orderBy("place"))
    skipped = (hidden.withColumn("before", F.col("place") - order).groupBy("src")
                     .agg(F.count_if(F.col("before") < k).alias("skipped"), F.count(F.lit(1)).alias("n_hidden")))
    none = F.lit(0).cast("bigint")
    reach = accounts.join(skipped, "src", "left").select(
        "src", (F.coalesce("skipped", none) + k).alias("last"),
        F.least(F.lit(k), F.lit(places.count()) - F.coalesce("n_hidden", none)).alias("n_suggested"))
    return places, reach


def foretold(links: DataFrame, cutoff: str, k: int = 10) -> DataFrame:
    """Precision and recall of two predictors of the follows that are new since ``cutoff``."""
    links = materialize(links.filter(F.col("src") != F.col("dst")))
    is_new = F.col("since") >= F.to_timestamp_ntz(F.lit(cutoff))
    known, new = links.filter(~is_new).select("src", "dst"), links.filter(is_new).select("src", "dst")
    accounts = materialize(new.select("src").distinct())
    pair = ["src", "dst"]
    made = materialize(suggestions(known, k, accounts=accounts)
                       .select(F.col("account_id").alias("src"), F.col("suggested_id").alias("dst")))
    places, reach = popular_suggestions(known, accounts, k)
    reach = materialize(reach)
    hits = {"suggestions": new.join(made, pair, "left_semi"),
            "most_followed": (new.join(broadcast_if_small(places), "dst").join(reach, "src")
                                 .filter(F.col("place") <= F.col("last")))}
    n_made = {"suggestions": made.agg(F.count(F.lit(1)).alias("n_suggested")),
              "most_followed": reach.agg(F.coalesce(F.sum("n_suggested"), F.lit(0)).alias("n_suggested"))}
    rows = [(name, accounts.count(), new.count(), n_made[name].first()[0], hits[name].count()) for name in hits]
    counts = links.sparkSession.createDataFrame(
        rows, "predictor string, n_accounts bigint, n_new bigint, n_suggested bigint, n_hits bigint")
    share = lambda of: F.col("n_hits") / F.nullif(F.col(of), F.lit(0))
    return counts.withColumns({"precision": share("n_suggested"), "recall": share("n_new")})


def suggestion_accuracy(spark: SparkSession, folder: str, cutoff: str = "2006-01-01", k: int = 10) -> DataFrame:
    """How many later follows the follow suggestions foretell, beside suggesting the most-followed accounts."""
    return foretold(first_loads(spark, folder), cutoff, k)


SUGGESTION_ACCURACY_SQL = """
WITH f AS (SELECT follower_id AS a, user_id AS b, min(loaded_at) AS t FROM follow_loads
           WHERE follower_id <> user_id GROUP BY 1, 2),
known AS (SELECT a, b FROM f WHERE t < TIMESTAMP '2006-01-01'),
new AS (SELECT a, b FROM f WHERE t >= TIMESTAMP '2006-01-01'),
scored AS (SELECT DISTINCT a FROM new),
offers AS (
    SELECT 'suggestions' AS predictor, p.a, q.b, count(*) AS n
    FROM known p JOIN known q ON p.b = q.a WHERE p.a <> q.b AND p.a IN (FROM scored) GROUP BY ALL
    UNION ALL
    SELECT 'most_followed', s.a, r.b, r.n
    FROM scored s JOIN (SELECT b, count(*) AS n FROM known GROUP BY b) r ON s.a <> r.b),
made AS (
    SELECT * FROM offers ANTI JOIN known USING (a, b)
    QUALIFY row_number() OVER (PARTITION BY predictor, a ORDER BY n DESC, b) <= 10),
counts AS (
    SELECT predictor, (SELECT count(*) FROM scored) AS n_accounts, (SELECT count(*) FROM new) AS n_new,
           count(made.a) AS n_suggested, count(new.a) AS n_hits
    FROM (VALUES ('suggestions'), ('most_followed')) v(predictor)
    LEFT JOIN made USING (predictor) LEFT JOIN new ON made.a = new.a AND made.b = new.b GROUP BY predictor)
SELECT *, n_hits / nullif(n_suggested, 0) AS precision, n_hits / nullif(n_new, 0) AS recall FROM counts
"""
