"""Title catalog checks: typed titles, bad years, repeated ids, pooled groups,
and the ids on only one side of the rating/title join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.titles import (YEAR_PATTERN, release_year, release_year_or_zero,
                                        title_first, title_plain, title_whole)
from reelgraph.sources import tables


def typed_titles(titles: DataFrame) -> DataFrame:
    """Numeric year (null unless plain digits) and the three title forms."""
    return titles.select("movie_id", "year_raw", release_year("year_raw").alias("year"),
                         title_whole("title").alias("title_whole"),
                         title_first("title").alias("title_first"),
                         title_plain("title").alias("title_plain"))


def parse_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The title catalog with a typed year and whole / first-part / comma-free titles."""
    return typed_titles(tables.titles(spark, folder))


PARSE_TITLES_SQL = """
SELECT movie_id, year_raw,
       CASE WHEN regexp_matches(year_raw, '^[0-9]{1,4}$') THEN CAST(year_raw AS INTEGER) END AS year,
       rtrim(title, ',') AS title_whole, split_part(title, ',', 1) AS title_first,
       replace(title, ',', '') AS title_plain
FROM movie_titles
"""


def bad_title_years(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows whose year text is not one to four plain digits."""
    t = tables.titles(spark, folder)
    return t.filter(~F.col("year_raw").rlike(YEAR_PATTERN) | F.col("year_raw").isNull())


BAD_TITLE_YEARS_SQL = """
SELECT movie_id, year_raw, title FROM movie_titles
WHERE year_raw IS NULL OR NOT regexp_matches(year_raw, '^[0-9]{1,4}$')
"""


def duplicate_title_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids on two or more title rows, with all their titles (binary order)."""
    t = tables.titles(spark, folder, "movie_id", "title")
    grouped = t.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.sort_array(F.collect_list("title")).alias("titles"))
    return grouped.filter(F.col("n_rows") >= 2)


DUPLICATE_TITLE_IDS_SQL = """
SELECT movie_id, count(*) AS n_rows, list_sort(list(title)) AS titles
FROM movie_titles GROUP BY movie_id HAVING count(*) >= 2
"""


def shared_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """(year, stored title) pairs carried by two or more movie ids."""
    t = tables.titles(spark, folder)
    keyed = t.select(release_year_or_zero("year_raw").alias("year"),
                     title_whole("title").alias("title"), "movie_id")
    grouped = keyed.groupBy("year", "title").agg(F.sort_array(F.collect_set("movie_id")).alias("movie_ids"))
    return grouped.filter(F.size("movie_ids") >= 2)


SHARED_TITLE_GROUPS_SQL = """
SELECT COALESCE(CASE WHEN regexp_matches(year_raw, '^[0-9]{1,4}$') THEN CAST(year_raw AS INTEGER) END, 0) AS year,
       rtrim(title, ',') AS title, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM movie_titles GROUP BY 1, 2 HAVING count(DISTINCT movie_id) >= 2
"""


def unrated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows whose movie id has no rating row."""
    # One row per movie crosses the network, however many ratings a movie has.
    rated = tables.ratings(spark, folder, "movie_id").distinct()
    return tables.titles(spark, folder).join(rated, "movie_id", "left_anti")


UNRATED_TITLES_SQL = """
SELECT * FROM movie_titles t
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.movie_id = t.movie_id)
"""


def orphan_rating_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids with ratings but no title row, with their rating rows.

    Counted first (one row per movie after map-side aggregation), then
    anti-joined with the catalog.
    """
    counts = (tables.ratings(spark, folder, "movie_id")
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings")))
    return counts.join(tables.titles(spark, folder, "movie_id"), "movie_id", "left_anti")


ORPHAN_RATING_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM movie_ratings r
WHERE NOT EXISTS (SELECT 1 FROM movie_titles t WHERE t.movie_id = r.movie_id)
GROUP BY movie_id
"""
