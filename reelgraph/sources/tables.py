"""Parquet tables of the project, addressed by a folder and a table name.

Readers select only the columns a job needs, so Catalyst prunes the Parquet
scan down to them (``ReadSchema`` in the plan) and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "movie_ratings"
RATING_LINES = "rating_lines"
TITLES = "movie_titles"
FOLLOWS = "follows"
WEIGHTED_EDGES = "weighted_edges"
EMPLOYEES = "employees"
DEPARTMENTS = "departments"
POINTS = "points"
CENTROIDS = "centroids"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """movie_id, user_id, rating, rated_on, loaded_at."""
    return read_table(spark, folder, RATINGS, *columns)


def titles(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """movie_id, year_raw, title."""
    return read_table(spark, folder, TITLES, *columns)


def rating_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """file_name, line_no, line."""
    return read_table(spark, folder, RATING_LINES, *columns)


def follows(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """user_id (followed), follower_id (following)."""
    return read_table(spark, folder, FOLLOWS, *columns)


def weighted_edges(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """src_id, dst_id, weight."""
    return read_table(spark, folder, WEIGHTED_EDGES, *columns)


def employees(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, EMPLOYEES, *columns)


def departments(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, DEPARTMENTS, *columns)


def points(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, POINTS, *columns)


def centroids(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, CENTROIDS, *columns)
