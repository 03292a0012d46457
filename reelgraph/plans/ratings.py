"""Rating analytics: counts, means and ranked title reports.

All means are pooled from per-movie sums and counts.  The rating fact table is
reduced to one row per movie (with map-side partial aggregation, so a movie
holding a large share of all rows never lands whole in one task) before it
meets the title catalog; the catalog join is therefore between two small
inputs, and adaptive execution broadcasts whichever side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.functions.numeric import mean_of, round_half_up
from reelgraph.functions.titles import (release_year, release_year_or_zero, title_first,
                                        title_plain, title_whole)
from reelgraph.operators.ranking import global_positions, top_k, top_k_per_group
from reelgraph.sources import tables

# --------------------------------------------------------------------------
# Shared cores


def movie_totals(ratings: DataFrame) -> DataFrame:
    """``movie_id, total, n``: sum and count of non-null ratings per movie."""
    return (ratings.filter(F.col("rating").isNotNull())
                   .groupBy("movie_id")
                   .agg(F.sum("rating").alias("total"), F.count("rating").alias("n")))


def movie_means(ratings: DataFrame) -> DataFrame:
    """``movie_id, avg_rating`` over non-null ratings."""
    return movie_totals(ratings).select("movie_id", mean_of(F.col("total"), F.col("n")).alias("avg_rating"))


def titles_with_means(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every title row whose movie has a non-null rating, with the movie's mean.
    An id on two title rows yields two rows with the same mean."""
    return titles.join(movie_means(ratings), "movie_id")


# --------------------------------------------------------------------------
# Counts per movie


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie: repeats, re-ratings and null fields all count."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per movie id."""
    return rating_counts(tables.ratings(spark, folder, "movie_id"))


MOVIE_RATING_COUNTS_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM movie_ratings GROUP BY movie_id
"""


def rating_histogram(ratings: DataFrame) -> DataFrame:
    return (ratings.filter(F.col("rating").isNotNull())
                   .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings")))


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per movie and star value (values outside 1..5 reported as they are)."""
    return rating_histogram(tables.ratings(spark, folder, "movie_id", "rating"))


MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n_ratings
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""


# --------------------------------------------------------------------------
# Means per movie and period


def yearly_means(ratings: DataFrame, places: int = 7) -> DataFrame:
    """Mean per movie and calendar year of the rating, rounded half up."""
    usable = ratings.filter(F.col("rating").isNotNull() & F.col("rated_on").isNotNull())
    grouped = (usable.groupBy("movie_id", F.year("rated_on").alias("year"))
                     .agg(F.sum("rating").alias("total"), F.count("rating").alias("n")))
    return grouped.select(
        "movie_id", "year",
        F.format_string("%d-%04d", F.col("movie_id"), F.col("year")).alias("movie_year"),
        round_half_up(mean_of(F.col("total"), F.col("n")), places).alias("avg_rating"))


def movie_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per movie and rating year, to 7 places, keyed ``movie_id-year``."""
    return yearly_means(tables.ratings(spark, folder, "movie_id", "rating", "rated_on"))


MOVIE_YEAR_MEANS_SQL = """
SELECT movie_id, CAST(year(rated_on) AS INTEGER) AS year,
       CAST(movie_id AS VARCHAR) || '-' || lpad(CAST(year(rated_on) AS VARCHAR), 4, '0') AS movie_year,
       floor(sum(rating)::DOUBLE / count(*) * 1e7 + 0.5) / 1e7 AS avg_rating
FROM movie_ratings WHERE rating IS NOT NULL AND rated_on IS NOT NULL
GROUP BY movie_id, year(rated_on)
"""


def monthly_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per movie and calendar month of the rating."""
    r = tables.ratings(spark, folder, "movie_id", "rating", "rated_on")
    usable = r.filter(F.col("rating").isNotNull() & F.col("rated_on").isNotNull())
    grouped = (usable.groupBy("movie_id", F.trunc("rated_on", "month").alias("month"))
                     .agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("total")))
    return grouped.select("movie_id", "month", "n_ratings",
                          mean_of(F.col("total"), F.col("n_ratings")).alias("avg_rating"))


MONTHLY_MOVIE_MEANS_SQL = """
SELECT movie_id, CAST(date_trunc('month', rated_on) AS DATE) AS month, count(*) AS n_ratings,
       sum(rating)::DOUBLE / count(*) AS avg_rating
FROM movie_ratings WHERE rating IS NOT NULL AND rated_on IS NOT NULL
GROUP BY movie_id, date_trunc('month', rated_on)
"""


def restated_means(ratings: DataFrame, days: int = 7) -> DataFrame:
    """Monthly movie means that rows loaded after publication changed, as published and as now.

    A month is published ``days`` days after its end, from the rows loaded before
    that midnight.  Repeated rows count each time.
    """
    published = F.date_add(F.add_months(F.trunc("rated_on", "month"), 1), days).cast("timestamp_ntz")
    known = F.col("loaded_at") < published
    grouped = (ratings.filter(F.col("rating").isNotNull() & F.col("rated_on").isNotNull())
                      .groupBy("movie_id", F.trunc("rated_on", "month").alias("month"))
                      .agg(F.count_if(known).alias("n_published"),
                           F.sum(F.when(known, F.col("rating"))).alias("total_published"),
                           F.count("rating").alias("n_now"), F.sum("rating").alias("total_now")))
    return grouped.filter(F.col("n_now") > F.col("n_published")).select(
        "movie_id", "month", "n_published", mean_of(F.col("total_published"), F.col("n_published")).alias("avg_published"),
        "n_now", mean_of(F.col("total_now"), F.col("n_now")).alias("avg_now"))


def restated_monthly_means(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Monthly movie means that late ratings changed after publication."""
    return restated_means(tables.ratings(spark, folder, "movie_id", "rating", "rated_on", "loaded_at"), days)


RESTATED_MONTHLY_MEANS_SQL = """
WITH r AS (SELECT movie_id, rating, CAST(date_trunc('month', rated_on) AS DATE) AS month,
                  loaded_at < date_trunc('month', rated_on) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS known
           FROM movie_ratings WHERE rating IS NOT NULL AND rated_on IS NOT NULL)
SELECT movie_id, month, count(*) FILTER (WHERE known) AS n_published, avg(rating) FILTER (WHERE known) AS avg_published,
       count(*) AS n_now, avg(rating) AS avg_now
FROM r GROUP BY movie_id, month HAVING NOT bool_and(known)
"""


def movie_rating_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation and extremes per movie."""
    r = tables.ratings(spark, folder, "movie_id", "rating").filter(F.col("rating").isNotNull())
    return r.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


MOVIE_RATING_SPREAD_SQL = """
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       stddev_samp(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def movie_median_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median per movie (mean of the two middle values for an even count).

    The exact percentile aggregate keeps a value -> frequency map per group;
    ratings take a handful of values, so that state stays tiny and merges
    map-side even for the movie with the most rows.
    """
    r = tables.ratings(spark, folder, "movie_id", "rating").filter(F.col("rating").isNotNull())
    return r.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.percentile(F.col("rating"), F.lit(0.5)).cast("double").alias("median_rating"))


MOVIE_MEDIAN_RATING_SQL = """
SELECT movie_id, count(rating) AS n_ratings, CAST(median(rating) AS DOUBLE) AS median_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


# --------------------------------------------------------------------------
# Per account and per day


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: rows, distinct movies, mean rating, first and last day."""
    r = tables.ratings(spark, folder, "user_id", "movie_id", "rating", "rated_on")
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_on").alias("first_rated_on"), F.max("rated_on").alias("last_rated_on"))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(rated_on) AS first_rated_on, max(rated_on) AS last_rated_on
FROM movie_ratings GROUP BY user_id
"""


def top_raters(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k accounts with the most rating rows."""
    counts = (tables.ratings(spark, folder, "user_id")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings")))
    ranked = top_k(counts, k, [F.desc("n_ratings"), F.asc("user_id")])
    return ranked.select("position", "user_id", "n_ratings")


TOP_RATERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS position,
       user_id, n_ratings
FROM (SELECT user_id, count(*) AS n_ratings FROM movie_ratings GROUP BY user_id)
ORDER BY position LIMIT 100
"""


def daily_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating day: rows, distinct raters and mean rating."""
    r = (tables.ratings(spark, folder, "rated_on", "user_id", "rating")
         .filter(F.col("rated_on").isNotNull()))
    return r.groupBy("rated_on").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))


DAILY_RATING_VOLUME_SQL = """
SELECT rated_on, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM movie_ratings WHERE rated_on IS NOT NULL GROUP BY rated_on
"""


# --------------------------------------------------------------------------
# Approximate summaries


def approx_distinct_raters(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++, relative std. error ``rsd``).

    Sketches merge map-side, so the estimate costs one fixed-size state per
    movie per task (about 12 KB at the default ``rsd``; the aggregation spills
    when a task holds too many) however many rows a movie holds; repeated rows
    hash alike and never raise it.  The default keeps small movies, where the
    estimator is least exact, well inside a 10% error.
    """
    r = tables.ratings(spark, folder, "movie_id", "user_id")
    return r.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))


def approx_rating_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per movie (rank error about 1/accuracy)."""
    r = tables.ratings(spark, folder, "movie_id", "rating").filter(F.col("rating").isNotNull())
    q = r.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"))
    return q.select("movie_id", "n_ratings", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))


def approx_top_movies(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most-rated movies with their counts.

    Counting per movie with map-side partial aggregation leaves one row per
    movie per task, which is smaller than any frequency sketch with the same
    error bound, so the counts reported are exact (zero error).
    """
    counts = rating_counts(tables.ratings(spark, folder, "movie_id"))
    ranked = top_k(counts.withColumnRenamed("n_ratings", "n_ratings_est"), k,
                   [F.desc("n_ratings_est"), F.asc("movie_id")])
    return ranked.select("position", "movie_id", "n_ratings_est")


# --------------------------------------------------------------------------
# Title reports


def title_report(ratings: DataFrame, titles: DataFrame, places: int = 7) -> DataFrame:
    """Mean per movie on each title row; title cut at its first comma; rounded."""
    joined = titles_with_means(ratings, titles)
    return joined.select("movie_id", "year_raw", title_first("title").alias("title"),
                         round_half_up(F.col("avg_rating"), places).alias("avg_rating"))


def title_means_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per movie on each of its title rows, title before its first comma,
    raw year text, mean rounded half up to 7 places."""
    return title_report(tables.ratings(spark, folder, "movie_id", "rating"),
                        tables.titles(spark, folder))


TITLE_MEANS_REPORT_SQL = """
WITH m AS (SELECT movie_id, sum(rating)::DOUBLE / count(*) AS mean
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT t.movie_id, t.year_raw, split_part(t.title, ',', 1) AS title,
       floor(m.mean * 1e7 + 0.5) / 1e7 AS avg_rating
FROM movie_titles t JOIN m USING (movie_id)
"""


def labeled_means(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Unrounded mean with the label ``year: title``; null label for a bad year."""
    joined = titles_with_means(ratings, titles)
    label = F.concat(release_year("year_raw").cast("string"), F.lit(": "), title_first("title"))
    return joined.select("movie_id", label.alias("label"), "avg_rating")


def title_means_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean per movie labelled ``year: title`` (null when the year is bad)."""
    return labeled_means(tables.ratings(spark, folder, "movie_id", "rating"),
                         tables.titles(spark, folder))


TITLE_MEANS_LABELED_SQL = """
WITH m AS (SELECT movie_id, sum(rating)::DOUBLE / count(*) AS mean
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT t.movie_id,
       CASE WHEN regexp_matches(t.year_raw, '^[0-9]{1,4}$')
            THEN CAST(CAST(t.year_raw AS INTEGER) AS VARCHAR) || ': ' || split_part(t.title, ',', 1) END AS label,
       m.mean AS avg_rating
FROM movie_titles t JOIN m USING (movie_id)
"""


def ranked_title_rows(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every rated title row, best mean first, numbered 1..n."""
    joined = titles_with_means(ratings, titles).select(
        "movie_id", "avg_rating", release_year_or_zero("year_raw").alias("year"),
        title_whole("title").alias("title"))
    order = [F.desc("avg_rating"), F.asc("movie_id"), F.asc("title")]
    ranked = global_positions(joined, order)
    return ranked.select("position", "movie_id", "avg_rating",
                         F.concat(F.col("year").cast("string"), F.lit(": "), F.col("title")).alias("label"))


def ranked_titles(spark: SparkSession, folder: str) -> DataFrame:
    """All rated title rows ranked by mean, whole titles, unknown years as 0."""
    return ranked_title_rows(tables.ratings(spark, folder, "movie_id", "rating"),
                             tables.titles(spark, folder))


RANKED_TITLES_SQL = """
WITH m AS (SELECT movie_id, sum(rating)::DOUBLE / count(*) AS mean
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
r AS (SELECT t.movie_id, m.mean AS avg_rating, rtrim(t.title, ',') AS title,
             COALESCE(CASE WHEN regexp_matches(t.year_raw, '^[0-9]{1,4}$') THEN CAST(t.year_raw AS INTEGER) END, 0) AS year
      FROM movie_titles t JOIN m USING (movie_id))
SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id, title) AS position,
       movie_id, avg_rating, CAST(year AS VARCHAR) || ': ' || title AS label
FROM r
"""


def pooled_title_means(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Mean per (year, stored title) group, pooling every id of the group.

    Each movie's sum and count are attached to each of its title rows, then
    merged per group as total over count (never a mean of means).
    """
    keyed = titles.select("movie_id", release_year_or_zero("year_raw").alias("year"),
                          title_whole("title").alias("stored"))
    grouped = (keyed.join(movie_totals(ratings), "movie_id")
                    .groupBy("year", "stored")
                    .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    return grouped.select("year", "stored", mean_of(F.col("total"), F.col("n")).alias("avg_rating"))


def best_title_groups(ratings: DataFrame, titles: DataFrame, k: int = 100,
                      strip_commas: bool = True) -> DataFrame:
    """The k best (year, title) groups; ties by year, then stored title."""
    pooled = pooled_title_means(ratings, titles)
    ranked = top_k(pooled, k, [F.desc("avg_rating"), F.asc("year"), F.asc("stored")])
    shown = title_plain("stored") if strip_commas else F.col("stored")
    return ranked.select("position", "year", shown.alias("title"), "avg_rating").orderBy("position")


def top_titles(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k best-rated (year, title) groups, commas removed from shown titles."""
    return best_title_groups(tables.ratings(spark, folder, "movie_id", "rating"),
                             tables.titles(spark, folder), k, strip_commas=True)


def top_titles_unstripped(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The top-title report with inner commas kept in the shown titles."""
    return best_title_groups(tables.ratings(spark, folder, "movie_id", "rating"),
                             tables.titles(spark, folder), k, strip_commas=False)


_POOLED_SQL = """
WITH j AS (
  SELECT COALESCE(CASE WHEN regexp_matches(t.year_raw, '^[0-9]{1,4}$') THEN CAST(t.year_raw AS INTEGER) END, 0) AS year,
         rtrim(t.title, ',') AS stored, r.rating
  FROM movie_ratings r JOIN movie_titles t USING (movie_id) WHERE r.rating IS NOT NULL),
g AS (SELECT year, stored, sum(rating)::DOUBLE / count(*) AS avg_rating FROM j GROUP BY year, stored),
p AS (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, year, stored) AS INTEGER) AS position, * FROM g)
"""

TOP_TITLES_SQL = _POOLED_SQL + """
SELECT position, year, replace(stored, ',', '') AS title, avg_rating FROM p WHERE position <= 100
"""

TOP_TITLES_UNSTRIPPED_SQL = _POOLED_SQL + """
SELECT position, year, stored AS title, avg_rating FROM p WHERE position <= 100
"""


def top_titles_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best-rated title rows of each release year (unknown year = 0)."""
    joined = titles_with_means(tables.ratings(spark, folder, "movie_id", "rating"),
                               tables.titles(spark, folder))
    rows = joined.select(release_year_or_zero("year_raw").alias("year"), "movie_id", "title", "avg_rating")
    best = top_k_per_group(rows, ["year"], k, [F.desc("avg_rating"), F.asc("movie_id"), F.asc("title")])
    return best.select("year", "position", "movie_id", "title", "avg_rating")


TOP_TITLES_PER_YEAR_SQL = """
WITH m AS (SELECT movie_id, sum(rating)::DOUBLE / count(*) AS mean
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
r AS (SELECT COALESCE(CASE WHEN regexp_matches(t.year_raw, '^[0-9]{1,4}$') THEN CAST(t.year_raw AS INTEGER) END, 0) AS year,
             t.movie_id, t.title, m.mean AS avg_rating
      FROM movie_titles t JOIN m USING (movie_id)),
p AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC, movie_id, title) AS INTEGER) AS position,
             movie_id, title, avg_rating FROM r)
SELECT * FROM p WHERE position <= 10
"""


def release_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of all ratings grouped by the rated movie's release year (0 = unknown).

    Per-movie sums and counts are joined to the title rows (an id on two rows
    counts in both) and pooled per year.
    """
    totals = movie_totals(tables.ratings(spark, folder, "movie_id", "rating"))
    keyed = tables.titles(spark, folder, "movie_id", "year_raw").select(
        "movie_id", release_year_or_zero("year_raw").alias("year"))
    grouped = keyed.join(totals, "movie_id").groupBy("year").agg(
        F.sum("n").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
        F.sum("total").alias("total"))
    return grouped.select("year", "n_ratings", "n_movies",
                          mean_of(F.col("total"), F.col("n_ratings")).alias("avg_rating"))


RELEASE_YEAR_MEANS_SQL = """
SELECT COALESCE(CASE WHEN regexp_matches(t.year_raw, '^[0-9]{1,4}$') THEN CAST(t.year_raw AS INTEGER) END, 0) AS year,
       count(*) AS n_ratings, count(DISTINCT t.movie_id) AS n_movies, sum(r.rating)::DOUBLE / count(*) AS avg_rating
FROM movie_ratings r JOIN movie_titles t USING (movie_id) WHERE r.rating IS NOT NULL
GROUP BY 1
"""


def titles_with_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalog with rating rows and mean per title row (0 / null if unrated)."""
    r = tables.ratings(spark, folder, "movie_id", "rating")
    stats = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                      F.sum("rating").alias("total"), F.count("rating").alias("n"))
    joined = tables.titles(spark, folder).join(stats, "movie_id", "left")
    return joined.select("movie_id", "year_raw", "title",
                         F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                         mean_of(F.col("total"), F.col("n")).alias("avg_rating"))


TITLES_WITH_STATS_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n, avg(rating) AS a FROM movie_ratings GROUP BY movie_id)
SELECT t.movie_id, t.year_raw, t.title, COALESCE(s.n, 0) AS n_ratings, s.a AS avg_rating
FROM movie_titles t LEFT JOIN s USING (movie_id)
"""


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the accounts that began rating in a month, how many rate in each later month.

    Rows without a known day (null or 1900-01-01) don't count; any rating value does.
    """
    months = (tables.ratings(spark, folder, "user_id", "rated_on").filter("rated_on != date'1900-01-01'")
              .select("user_id", F.trunc("rated_on", "month").alias("month")).distinct())
    began = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    active = (began.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("n_active")))
    # Every account of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("n_active") / F.col("cohort_size"))


RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_on) AS DATE) AS month FROM movie_ratings
           WHERE rated_on <> DATE '1900-01-01'),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_active,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2
"""
