"""Weekly charts of the most-rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.operators.ranking import top_k_per_group
from reelgraph.sources import tables

UNKNOWN_DAY = "1900-01-01"


def chart_positions(ratings: DataFrame, k: int = 100) -> DataFrame:
    """week (its Monday), position, movie_id, n_raters and each movie's record on the charts so far.

    An account counts once per movie and week, so a movie's raters are counted in
    many tasks; each task then keeps only its best k movies of a week.  What is
    left for the record is k rows a week.
    """
    day = F.col("rated_on")
    raters = (ratings.filter(day.isNotNull() & (day != F.to_date(F.lit(UNKNOWN_DAY))))
                     .groupBy(F.date_sub(day, F.weekday(day)).alias("week"), "movie_id")
                     .agg(F.count_distinct("user_id").alias("n_raters")))
    charts = top_k_per_group(raters, ["week"], k, [F.desc("n_raters"), F.asc("movie_id")])
    weeks = Window.partitionBy("movie_id").orderBy("week")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week").over(weeks) == F.date_sub("week", 7)
    return charts.select(
        "week", "position", "movie_id", "n_raters",
        F.when(week_before, F.lag("position").over(weeks)).alias("last_position"),
        F.min("position").over(so_far).alias("best_position"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"))


def weekly_charts(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most-rated movies of each week with their titles, places the week before and records.

    A movie with several titles shows the first of them in alphabetical order.
    """
    charts = chart_positions(tables.ratings(spark, folder, "movie_id", "user_id", "rated_on"), k)
    titles = tables.titles(spark, folder, "movie_id", "title").groupBy("movie_id").agg(F.min("title").alias("title"))
    return charts.join(titles, "movie_id", "left").select(
        "week", "position", "movie_id", "title", "n_raters", "last_position", "best_position", "weeks_on_chart")


WEEKLY_CHARTS_SQL = """
WITH raters AS (
    SELECT CAST(date_trunc('week', rated_on) AS DATE) AS week, movie_id, count(DISTINCT user_id) AS n_raters
    FROM movie_ratings WHERE rated_on <> DATE '1900-01-01' GROUP BY ALL),
charts AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY n_raters DESC, movie_id) AS INTEGER) AS position
    FROM raters QUALIFY position <= 100)
SELECT c.week, c.position, c.movie_id, (SELECT min(title) FROM movie_titles t WHERE t.movie_id = c.movie_id) AS title,
       c.n_raters, (SELECT b.position FROM charts b WHERE b.movie_id = c.movie_id AND b.week = c.week - 7) AS last_position,
       min(c.position) OVER so_far AS best_position, count(*) OVER so_far AS weeks_on_chart
FROM charts c WINDOW so_far AS (PARTITION BY c.movie_id ORDER BY c.week)
"""
