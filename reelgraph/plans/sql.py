"""Queries written as SQL text over named views of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.sources import tables


def sql_views(spark: SparkSession, text: str, **named: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and
    answer ``text`` over them."""
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


# The top-title report in Spark SQL: per-movie sums and counts first, then
# pooled per (year, stored title), best 100 with the same tie-breaks.
TOP_TITLES_SPARK_SQL = """
WITH m AS (
  SELECT movie_id, sum(rating) AS total, count(rating) AS n
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
t AS (
  SELECT movie_id,
         coalesce(CASE WHEN year_raw RLIKE '^[0-9]{1,4}\\\\z' THEN CAST(year_raw AS INT) END, 0) AS year,
         regexp_replace(title, ',+\\\\z', '') AS stored
  FROM movie_titles),
g AS (
  SELECT year, stored, CAST(sum(total) AS DOUBLE) / sum(n) AS avg_rating
  FROM t JOIN m USING (movie_id) GROUP BY year, stored),
best AS (
  SELECT * FROM g ORDER BY avg_rating DESC, year, stored LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, year, stored) AS INT) AS position,
       year, replace(stored, ',', '') AS title, avg_rating
FROM best
"""


def top_titles_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The top-100 (year, title) report answered by Spark SQL over views."""
    return sql_views(spark, TOP_TITLES_SPARK_SQL,
                     movie_ratings=tables.ratings(spark, folder, "movie_id", "rating"),
                     movie_titles=tables.titles(spark, folder))
