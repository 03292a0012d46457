"""Rating reports on a small 15-row sample and on odd rows."""

import datetime as dt

import pytest

from reelgraph.plans import catalog, ratings

from table_schemas import RATING_SCHEMA, TITLE_SCHEMA

DAY = dt.date(2022, 8, 5)
LOAD = dt.datetime(2022, 8, 6, 1, 2, 3)
# movie -> [(user, rating)]: a 15-row sample with known report lines
SAMPLE = {32: [(15, 4), (12, 3), (10, 1)],
          45: [(10, 2), (11, 4), (15, 4), (13, 5), (12, 2)],
          67: [(12, 3), (15, 4), (10, 2), (13, 2), (11, 1), (14, 2), (16, 2)]}
SAMPLE_TITLES = [(31, "1999", "Classic Albums: Meat Loaf: Bat Out of Hell"),
                 (32, "2004", "ABC Primetime: Mel Gibson's The Passion of the Christ"),
                 (45, "1999", "The Love Letter"),
                 (46, "1964", "Rudolph the Red-Nosed Reindeer"),
                 (67, "1997", "Vampire Journals")]


def sample_ratings():
    return [(m, u, r, DAY, LOAD) for m, rows in SAMPLE.items() for u, r in rows]


@pytest.fixture
def sample(tables):
    return tables(movie_ratings=(sample_ratings(), RATING_SCHEMA),
                  movie_titles=(SAMPLE_TITLES, TITLE_SCHEMA))


def test_counts_and_yearly_means(spark, sample):
    counts = {r.movie_id: r.n_ratings for r in ratings.movie_rating_counts(spark, sample).collect()}
    assert counts == {32: 3, 45: 5, 67: 7}
    means = sorted((r.movie_year, r.avg_rating) for r in ratings.movie_year_means(spark, sample).collect())
    assert means == [("32-2022", 2.6666667), ("45-2022", 3.4), ("67-2022", 2.2857143)]


def test_title_report_lines(spark, sample):
    rows = ratings.title_means_report(spark, sample).orderBy("movie_id").collect()
    lines = [f"{r.year_raw}: {r.title}  {r.avg_rating}" for r in rows]
    assert lines == ["2004: ABC Primetime: Mel Gibson's The Passion of the Christ  2.6666667",
                     "1999: The Love Letter  3.4", "1997: Vampire Journals  2.2857143"]


def test_labeled_and_ranked(spark, sample):
    labeled = {r.label: r.avg_rating for r in ratings.title_means_labeled(spark, sample).collect()}
    assert labeled["1999: The Love Letter"] == 3.4
    assert labeled["2004: ABC Primetime: Mel Gibson's The Passion of the Christ"] == pytest.approx(8 / 3)
    ranked = ratings.ranked_titles(spark, sample).orderBy("position").collect()
    assert [f"{r.avg_rating:.2f}\t{r.label}" for r in ranked] == [
        "3.40\t1999: The Love Letter",
        "2.67\t2004: ABC Primetime: Mel Gibson's The Passion of the Christ",
        "2.29\t1997: Vampire Journals"]
    assert [r.position for r in ranked] == [1, 2, 3]


def test_top_titles_lines(spark, sample):
    rows = ratings.top_titles(spark, sample).collect()
    assert [f"{r.avg_rating:.3f}\t{r.year}   {r.title}" for r in rows] == [
        "3.400\t1999   The Love Letter",
        "2.667\t2004   ABC Primetime: Mel Gibson's The Passion of the Christ",
        "2.286\t1997   Vampire Journals"]


@pytest.fixture
def odd(tables):
    # Made-up rows: a bad year, comma titles, a pooled (year, title) group,
    # an id on two title rows, a rating without a title, null ratings.
    rows = [(1, 10, 4, DAY, LOAD),
            (2, 10, 5, DAY, LOAD), (2, 11, 5, DAY, LOAD), (3, 12, 2, DAY, LOAD),
            (4, 10, 3, DAY, LOAD), (5, 10, 1, DAY, LOAD),
            (6, 10, 2, DAY, LOAD), (6, 10, 2, DAY, LOAD),
            (7, 13, 5, None, LOAD), (8, 14, None, DAY, LOAD), (8, 15, 3, DAY, LOAD)]
    titles = [(1, "NULL", "A, B"), (2, "2001", "Twin"), (3, "2001", "Twin,"),
              (4, "1990", "X, The"), (5, "1990", "X The"), (6, "1980", "Dup one"),
              (6, "1980", "Dup two"), (8, " 1987", "Spaced"), (9, "1999.0", "Unrated")]
    return tables(movie_ratings=(rows, RATING_SCHEMA), movie_titles=(titles, TITLE_SCHEMA))


def test_odd_title_forms(spark, odd):
    report = {(r.movie_id, r.title): r for r in ratings.title_means_report(spark, odd).collect()}
    assert report[(1, "A")].year_raw == "NULL" and report[(1, "A")].avg_rating == 4.0
    labeled = {r.movie_id: r.label for r in ratings.title_means_labeled(spark, odd).collect()}
    assert labeled[1] is None and labeled[8] is None and labeled[2] == "2001: Twin"
    ranked = {r.movie_id: r.label for r in ratings.ranked_titles(spark, odd).collect()}
    assert ranked[1] == "0: A, B" and ranked[8] == "0: Spaced"


def test_top_titles_pools_groups(spark, odd):
    rows = ratings.top_titles(spark, odd).collect()
    by_key = {(r.year, r.title): r.avg_rating for r in rows}
    # ids 2 and 3 share (2001, "Twin") once the trailing comma is removed:
    # pooled (5 + 5 + 2) / 3, never the mean of the two means.
    assert by_key[(2001, "Twin")] == pytest.approx(4.0)
    # "X, The" and "X The" stay two groups that print alike.
    assert sorted(r.avg_rating for r in rows if r.title == "X The") == [1.0, 3.0]
    assert by_key[(0, "A B")] == 4.0
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    unstripped = {r.title for r in ratings.top_titles_unstripped(spark, odd).collect()}
    assert "X, The" in unstripped and "A, B" in unstripped


def test_duplicate_ids_and_orphans(spark, odd):
    report = ratings.title_means_report(spark, odd).filter("movie_id = 6").collect()
    assert sorted(r.title for r in report) == ["Dup one", "Dup two"]
    assert {r.avg_rating for r in report} == {2.0}
    counts = {r.movie_id: r.n_ratings for r in ratings.movie_rating_counts(spark, odd).collect()}
    assert counts[7] == 1 and counts[6] == 2 and counts[8] == 2
    assert [r.movie_id for r in catalog.orphan_rating_movies(spark, odd).collect()] == [7]
    assert [r.movie_id for r in catalog.unrated_titles(spark, odd).collect()] == [9]
    dup = catalog.duplicate_title_ids(spark, odd).collect()
    assert [(r.movie_id, r.titles) for r in dup] == [(6, ["Dup one", "Dup two"])]
    bad = sorted(r.movie_id for r in catalog.bad_title_years(spark, odd).collect())
    assert bad == [1, 8, 9]


def test_median_and_spread(spark, odd):
    med = {r.movie_id: r.median_rating for r in ratings.movie_median_rating(spark, odd).collect()}
    assert med[2] == 5.0 and med[8] == 3.0
    spread = {r.movie_id: r for r in ratings.movie_rating_spread(spark, odd).collect()}
    assert spread[3].stddev_rating is None and spread[2].stddev_rating == 0.0


def test_approximate_summaries_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    r = spark.read.parquet(f"{folder}/movie_ratings.parquet")
    exact = {x.movie_id: x.n for x in r.groupBy("movie_id").agg({"user_id": "count"})
             .withColumnRenamed("count(user_id)", "n").collect()}
    distinct = {x[0]: x[1] for x in r.selectExpr("movie_id", "user_id").distinct()
                .groupBy("movie_id").count().collect()}
    est = {x.movie_id: x.n_users_est for x in ratings.approx_distinct_raters(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - distinct[m]) <= 0.1 * distinct[m] for m in est)
    top = ratings.approx_top_movies(spark, folder).collect()
    assert [t.position for t in top] == list(range(1, len(top) + 1))
    assert top[0].n_ratings_est == max(exact.values())
