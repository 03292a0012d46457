"""The physical plans have the shape the design relies on."""

import pytest

from reelgraph.operators import graph as G
from reelgraph.plans import follows, ratings


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_top_k_is_take_ordered(spark, folder):
    assert "TakeOrderedAndProject" in plan(ratings.top_titles(spark, folder))
    assert "TakeOrderedAndProject" in plan(follows.most_followed(spark, folder))


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(ratings.movie_rating_counts(spark, folder))
    assert "ReadSchema: struct<movie_id:bigint>" in text
    text = plan(ratings.title_means_report(spark, folder))
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in text
    assert "PushedFilters: [IsNotNull(rating)" in text


def test_ratings_aggregate_before_the_catalog_join(spark, folder):
    text = optimized(ratings.top_titles(spark, folder))
    join_at = text.index("Join Inner")
    # the per-movie partial sums sit below the join on the ratings side
    assert "Aggregate [movie_id" in text[join_at:]


def test_group_limit_runs_before_the_shuffle(spark, folder):
    assert "WindowGroupLimit" in plan(follows.follow_suggestions(spark, folder))


def test_rank_plans_stay_flat(spark, folder):
    e = follows.edges(spark, folder)
    short = len(optimized(G.pagerank(e, iterations=2)))
    long = len(optimized(G.pagerank(e, iterations=6)))
    assert long <= short * 1.2


def test_hot_movie_is_combined_before_the_shuffle(spark, tables):
    import datetime as dt

    from table_schemas import RATING_SCHEMA, TITLE_SCHEMA

    day, load = dt.date(2005, 1, 1), dt.datetime(2005, 1, 2)
    # Made-up skewed ratings: movie 217 holds a third of all rows.
    rows = [(217, u, 1 + u % 5, day, load) for u in range(3000)]
    rows += [(m, u, 1 + (m + u) % 5, day, load) for m in range(1, 301) for u in range(20)]
    folder = tables(movie_ratings=(rows, RATING_SCHEMA),
                    movie_titles=([(217, "1999", "Hot"), (5, "1999", "Cold")], TITLE_SCHEMA))
    df = ratings.top_titles(spark, folder)
    text = plan(df)
    exchange = text.index("Exchange hashpartitioning(movie_id")
    assert "partial_sum(rating" in text[exchange:]
    got = {r.title: r.avg_rating for r in df.collect()}
    assert got["Hot"] == sum(1 + u % 5 for u in range(3000)) / 3000
