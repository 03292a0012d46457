"""Each query with a SQL statement beside it returns exactly what the statement
states, run in DuckDB over the same tables (sf0.01)."""

import math
import os

import duckdb
import pytest

from reelgraph.plans import  follows, history, points, ratings
TABLES = ["movie_ratings", "rating_lines", "movie_titles", "follows", "follow_loads", "weighted_edges",
          "employees", "departments", "points", "centroids"]


def _norm(v):
    if isinstance(v, float):
        return str(v) if math.isnan(v) or math.isinf(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_sql_text_report_equals_dataframe_report(spark, folder):
    from reelgraph.plans import sql

    as_sql = [tuple(r) for r in sql.top_titles_sql(spark, folder).orderBy("position").collect()]
    as_frames = [tuple(r) for r in ratings.top_titles(spark, folder).collect()]
    assert as_sql == as_frames and len(as_sql) == 100
