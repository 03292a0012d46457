"""Points and centroids: distances to every centroid, nearest-centroid
assignment, and k-means (Lloyd's algorithm) from given starting centres.

The centroid list is small by nature (k rows).  It becomes literal arrays of at
most ``CENTRES_PER_ARRAY`` centres, so every point meets every centre through
array functions inside one projection: no join and no shuffle of the points.
Each k-means round is one aggregation of the points by assigned centre; only
the k new centres travel back to the driver.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.sources import tables

CENTRES_PER_ARRAY = 10_000


def centre_list(centroids: DataFrame) -> list[tuple[int, float, float]]:
    """The centroids as (id, x, y), sorted by id."""
    rows = centroids.select("centroid_id", "x", "y").orderBy("centroid_id").collect()
    return [(int(r[0]), float(r[1]), float(r[2])) for r in rows]


def centre_arrays(centres: list[tuple[int, float, float]], size: int = CENTRES_PER_ARRAY) -> list[Column]:
    """The centres as literal arrays of structs; Spark parses each text once, while planning."""
    texts = [json.dumps([{"centroid_id": cid, "x": x, "y": y} for cid, x, y in centres[at:at + size]])
             for at in range(0, max(len(centres), 1), size)]
    return [F.from_json(F.lit(t), "array<struct<centroid_id: bigint, x: double, y: double>>") for t in texts]


def _distance(px: Column, py: Column, c: Column) -> Column:
    dx = px - c["x"]
    dy = py - c["y"]
    return F.sqrt(dx * dx + dy * dy)


def candidates(px: Column, py: Column, centres: list[tuple[int, float, float]],
               size: int = CENTRES_PER_ARRAY) -> Column:
    """One struct (centroid_id, distance, x, y) per centre, in centroid_id order."""
    return F.concat(*[F.transform(some, lambda c: F.struct(
        c["centroid_id"].alias("centroid_id"), _distance(px, py, c).alias("distance"),
        c["x"].alias("x"), c["y"].alias("y"))) for some in centre_arrays(centres, size)])


def nearest(px: Column, py: Column, centres: list[tuple[int, float, float]],
            size: int = CENTRES_PER_ARRAY) -> Column:
    """The (distance, centroid_id) struct of the nearest centre; ties go to the
    smaller id.  Null when a coordinate is null."""
    best = [F.array_min(F.transform(some, lambda c: F.struct(
        _distance(px, py, c).alias("distance"), c["centroid_id"].alias("centroid_id"))))
        for some in centre_arrays(centres, size)]
    return F.when(px.isNotNull() & py.isNotNull() & F.lit(len(centres) > 0), F.array_min(F.array(*best)))


def point_centroid_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every point with the distance to every centroid, in centroid order."""
    centres = centre_list(tables.centroids(spark, folder))
    p = tables.points(spark, folder, "point_id", "x", "y")
    return p.select("point_id", "x", "y", candidates(F.col("x"), F.col("y"), centres).alias("candidates"))


def assign(points: DataFrame, centres: list[tuple[int, float, float]]) -> DataFrame:
    best = nearest(F.col("x"), F.col("y"), centres)
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.centroid_id").alias("centroid_id"),
        F.col("_best.distance").alias("distance"))


def nearest_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Each point with its nearest centroid and the distance to it."""
    centres = centre_list(tables.centroids(spark, folder))
    return assign(tables.points(spark, folder, "point_id", "x", "y"), centres)


NEAREST_CENTROIDS_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, point_id, x, y FROM points),
d AS (SELECT p.rid, c.centroid_id,
             sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS dist
      FROM p CROSS JOIN centroids c WHERE p.x IS NOT NULL AND p.y IS NOT NULL),
b AS (SELECT rid, arg_min(centroid_id, (dist, centroid_id)) AS cid, min(dist) AS dist FROM d GROUP BY rid)
SELECT p.point_id, p.x, p.y, b.cid AS centroid_id, b.dist AS distance FROM p LEFT JOIN b USING (rid)
"""


def kmeans(points: DataFrame, centres: list[tuple[int, float, float]], max_rounds: int = 20):
    """Lloyd's algorithm from ``centres``.

    Each round assigns every point with both coordinates to its nearest centre
    and moves each centre to the mean of its points (a centre with none
    stays).  The round also re-assigns with the previous centres and counts
    the points whose centre changed; the loop ends when none changed or after
    ``max_rounds``.  Returns (centres, points per centre in the last round).
    """
    # Read once and kept (memory, spilling to disk) for all rounds; a lost
    # block is recomputed from the source.
    usable = (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select("x", "y")
                    .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        centres, counts = _lloyd_rounds(usable, centres, max_rounds)
    finally:
        usable.unpersist()
    return centres, counts


def _lloyd_rounds(usable: DataFrame, centres: list[tuple[int, float, float]], max_rounds: int):
    previous = None
    counts: dict[int, int] = {}
    for _ in range(max_rounds):
        now = nearest(F.col("x"), F.col("y"), centres)["centroid_id"]
        changed = (F.lit(1) if previous is None else
                   F.when(now != nearest(F.col("x"), F.col("y"), previous)["centroid_id"], 1).otherwise(0))
        stats = (usable.select(now.alias("cid"), "x", "y", changed.alias("changed"))
                       .groupBy("cid").agg(F.avg("x").alias("x"), F.avg("y").alias("y"),
                                           F.count(F.lit(1)).alias("n"), F.sum("changed").alias("changed"))
                       .collect())
        moved = {int(r["cid"]): (float(r["x"]), float(r["y"])) for r in stats}
        counts = {int(r["cid"]): int(r["n"]) for r in stats}
        n_changed = sum(int(r["changed"]) for r in stats)
        if previous is not None and n_changed == 0:
            break
        previous = centres
        centres = [(cid, *moved.get(cid, (x, y))) for cid, x, y in centres]
    return centres, counts


def kmeans_centroids(spark: SparkSession, folder: str, max_rounds: int = 20) -> DataFrame:
    """Final k-means centres with the number of points assigned in the last round."""
    start = centre_list(tables.centroids(spark, folder))
    centres, counts = kmeans(tables.points(spark, folder, "x", "y"), start, max_rounds)
    rows = [(cid, x, y, counts.get(cid, 0)) for cid, x, y in centres]
    return spark.createDataFrame(rows, "centroid_id bigint, x double, y double, n_points bigint")


def kmeans_clusters(spark: SparkSession, folder: str, max_rounds: int = 20) -> DataFrame:
    """Every point with its final k-means cluster (null without coordinates)."""
    start = centre_list(tables.centroids(spark, folder))
    p = tables.points(spark, folder, "point_id", "x", "y")
    centres, _ = kmeans(p, start, max_rounds)
    return assign(p, centres).select("point_id", "centroid_id")
