"""Ratings in time: how long each one was valid, and what was known when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.sources import tables

RATING_COLUMNS = ("movie_id", "user_id", "rating", "rated_on", "loaded_at")
UNKNOWN_DAY = "1900-01-01"


def periods(ratings: DataFrame) -> DataFrame:
    """The days from which and up to which each rating of a (movie, user) pair was the valid one.

    Of a pair's ratings on one day the last to arrive counts, so a pair is cut to a row per day,
    in each task first, before its days are put in order.  The last period of a pair is open.
    """
    pair = ["movie_id", "user_id"]
    daily = (ratings.filter(F.col("rating").isNotNull() & (F.col("rated_on") != F.to_date(F.lit(UNKNOWN_DAY))))
                    .groupBy(*pair, "rated_on").agg(F.max(F.struct("loaded_at", "rating")).alias("last"))
                    .select(*pair, F.col("last.rating").alias("rating"), F.col("rated_on").alias("valid_from")))
    in_order = Window.partitionBy(*pair).orderBy("valid_from")
    changes = (daily.withColumn("before", F.lag("rating").over(in_order))
                    .filter(F.col("before").isNull() | (F.col("before") != F.col("rating"))).drop("before"))
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_order))


def rating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """History of every account's opinion of every movie."""
    return periods(tables.ratings(spark, folder, *RATING_COLUMNS))


RATING_PERIODS_SQL = """
WITH daily AS (
    SELECT movie_id, user_id, rated_on, arg_max(rating, (loaded_at, rating)) AS rating FROM movie_ratings
    WHERE rating IS NOT NULL AND rated_on <> DATE '1900-01-01' GROUP BY ALL),
marked AS (SELECT *, lag(rating) OVER (PARTITION BY movie_id, user_id ORDER BY rated_on) AS before FROM daily)
SELECT movie_id, user_id, rating, rated_on AS valid_from,
       lead(rated_on) OVER (PARTITION BY movie_id, user_id ORDER BY rated_on) AS valid_to
FROM marked WHERE before IS DISTINCT FROM rating
"""


def with_earlier(ratings: DataFrame, key: str, n: str, total: str) -> DataFrame:
    """``ratings`` with the number ``n`` and ``total`` of the key's ratings that arrived before each one.

    Each month's totals run up to the month, and the ratings within a month are summed on their
    own, so a movie or account with very many ratings is split over as many tasks as there are
    months.  The ratings themselves are shuffled once; those that arrived together are taken off
    the running sums again.
    """
    rows = ratings.withColumn("month", F.year("loaded_at") * 12 + F.month("loaded_at"))
    by_month = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (rows.groupBy(key, "month").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
                  .select(key, "month", F.coalesce(F.sum("n").over(by_month), F.lit(0)).alias("n_earlier"),
                          F.coalesce(F.sum("total").over(by_month), F.lit(0)).alias("earlier")))
    so_far = Window.partitionBy(key, "month").orderBy("loaded_at")
    together = Window.partitionBy(key, "month", "loaded_at")

    def before(value):
        return value.over(so_far) - value.over(together)

    return (rows.withColumn(n, before(F.count(F.lit(1)))).withColumn(total, before(F.sum("rating")))
                .join(months, [key, "month"])
                .withColumn(n, F.col(n) + F.col("n_earlier")).withColumn(total, F.col(total) + F.col("earlier"))
                .drop("month", "n_earlier", "earlier"))


def in_context(ratings: DataFrame) -> DataFrame:
    """Every rating with the count and mean of what its movie and its account had when it arrived."""
    out = ratings.filter(F.col("rating").isNotNull()).select(*RATING_COLUMNS)
    for name, key in (("user", "user_id"), ("movie", "movie_id")):
        out = with_earlier(out, key, f"n_{name}_before", f"total_{name}")

    def mean(name):
        n = F.col(f"n_{name}_before")
        return F.when(n > 0, F.col(f"total_{name}") / n).alias(f"avg_{name}_before")

    return out.select(*RATING_COLUMNS, "n_movie_before", mean("movie"), "n_user_before", mean("user"))


def ratings_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating beside how its movie had been rated and how its account had rated until then."""
    return in_context(tables.ratings(spark, folder, *RATING_COLUMNS))


RATINGS_IN_CONTEXT_SQL = """
SELECT movie_id, user_id, rating, rated_on, loaded_at,
       count(*) OVER movie AS n_movie_before, avg(rating) OVER movie AS avg_movie_before,
       count(*) OVER account AS n_user_before, avg(rating) OVER account AS avg_user_before
FROM movie_ratings WHERE rating IS NOT NULL
WINDOW movie AS (PARTITION BY movie_id ORDER BY loaded_at
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       account AS (PARTITION BY user_id ORDER BY loaded_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
