"""Exact k-means over integer vectors, with bounds that spare most distances.

Each vector keeps its distances to its own and to the second nearest centroid, and the
round in which they were measured.  The centroids of all rounds are kept, so a bound is
loosened by how far a centroid lies from where it was in that round: the norm of its whole
displacement, which is at most the sum of its moves and often far less.  A vector whose
bounds still part the two keeps its cluster; the others are measured against all centroids.

A round reads the vectors where they lie and writes them with their new bounds, so they
are never shuffled; only sums per cluster are.  All arithmetic that decides a cluster or a
result is exact: distances are whole numbers, and bounds leave room for rounding.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.batches import store
from reelgraph.sources.tables import read_table

DIMENSIONS = 64
STEPS = 64              # whole steps to a unit of a component
CLUSTERS = 16
ROUNDS = 3
LARGEST = 1 << 27       # steps; squared distances of 64 such components fit 64 bits
_EXACT_FLOAT = 1 << 22  # up to here their products and sums are exact as doubles too

STATE = "vec_id bigint, vector array<int>, cluster int, measured int, nearest bigint, second bigint"


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, steps: int = STEPS) -> DataFrame:
    """vec_id and the components in whole steps, rounded down.

    Vectors of another length and those with a null or non-finite component are left out,
    and so are those with a component beyond ``LARGEST`` steps.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / steps, F.lit(False)))
    return (embeddings.filter((F.size("embedding") == dimensions) & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("int"))
                    .alias("vector")))


def first_centroids(vectors: DataFrame, k: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of their id, or all if there are fewer."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(rank, "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every centroid."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < _EXACT_FLOAT else np.int64
    x, c = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def _displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """[round, centroid]: how far it has come since that round, and how far any other one has."""
    moved = np.stack([np.sqrt(((history[-1] - old).astype(np.float64) ** 2).sum(1)) for old in history])
    others = np.stack([np.delete(moved, j, axis=1).max(1, initial=0) for j in range(moved.shape[1])], axis=1)
    return moved, others


class Assigner:
    """Assigns vectors to the last centroids of ``history``, measuring only where bounds fail."""

    def __init__(self, history: list[np.ndarray]):
        self.history = history
        self.moved, self.others = _displacements(history)

    def measure(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest centroid (the smaller number on ties) and the two least squared distances.

        With a single centroid the second distance is the greatest number there is.
        """
        d = _squared(x, self.history[-1])
        cluster = d.argmin(1)
        rows = np.arange(len(x))
        nearest = d[rows, cluster]
        d[rows, cluster] = np.iinfo(np.int64).max
        return cluster, nearest, d.min(1, initial=np.iinfo(np.int64).max)

    def own_distance(self, x: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        return ((x - self.history[-1][cluster]) ** 2).sum(1)

    def update(self, x, cluster, measured, nearest, second) -> np.ndarray:
        """Brings the given arrays up to date in place; returns the indices of the vectors measured anew."""
        lower = np.sqrt(second.astype(np.float64)) - self.others[measured, cluster]
        upper = np.sqrt(nearest.astype(np.float64)) + self.moved[measured, cluster]
        room = 1e-9 * (1 + np.sqrt(second.astype(np.float64)) + upper)
        open_ = np.flatnonzero(upper + room >= lower)
        exact = np.sqrt(self.own_distance(x[open_], cluster[open_]).astype(np.float64))
        open_ = open_[exact + room[open_] >= lower[open_]]
        cluster[open_], nearest[open_], second[open_] = self.measure(x[open_])
        measured[open_] = len(self.history) - 1
        return open_


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def assign(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` after the round of the last centroids; at first it has ids and vectors only."""
    def run(batches):
        assigner = Assigner(history)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            if batch.num_columns == 2:
                cluster, nearest, second = assigner.measure(x)
                measured = np.full(len(x), len(history) - 1)
            else:
                cluster, measured, nearest, second = (batch.column(i).to_numpy().copy() for i in range(2, 6))
                assigner.update(x, cluster, measured, nearest, second)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(measured, pa.int32()),
                 pa.array(nearest, pa.int64()), pa.array(second, pa.int64())],
                ["vec_id", "vector", "cluster", "measured", "nearest", "second"])

    return state.mapInArrow(run, STATE)


def mean_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every cluster, rounded down; an empty cluster keeps its centroid."""
    sums = state.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("vector")[i]) for i in range(centroids.shape[1])]).alias("sums")).collect()
    new = centroids.copy()
    for row in sums:        # one row per cluster
        new[row["cluster"]] = [s // row["n"] for s in row["sums"]]
    return new


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) \
        -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster and squared distance of every vector; the final centroids).

    ``vectors`` has vec_id and vector, as ``whole_vectors`` gives them.  Repeated rows count
    each time; with fewer than ``k`` vectors there are as many clusters; an empty table
    gives no rows and no centroids.
    """
    history = [first_centroids(vectors, k, seed)]
    schema = "vec_id bigint, cluster int, distance bigint"
    if not len(history[0]):
        return vectors.sparkSession.createDataFrame([], schema), history[0]
    state = vectors
    for _ in range(rounds):
        state = store(assign(state, history), "vector_clusters")
        history.append(mean_centroids(state, history[-1]))

    def distances(batches):
        assigner = Assigner(history)
        for batch in batches:
            if batch.num_rows:
                cluster = batch.column(2).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(assigner.own_distance(_matrix(batch.column(1)), cluster))],
                    ["vec_id", "cluster", "distance"])

    return store(assign(state, history).mapInArrow(distances, schema), "vector_clusters"), history[-1]


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row of ``embeddings`` with its cluster, the cluster's inertia and its centroid's digest."""
    embeddings = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    clustered, centroids = cluster_vectors(whole_vectors(embeddings))
    inertia = {r["cluster"]: r["inertia"] for r in
               clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return clustered.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
