"""Exact k-means over whole-number vectors that compares most vectors with their own centroid only.

Each vector keeps a lower bound of its distance to every other centroid. When centroids move, the bound
is loosened by what the movement can take away from any vector in the cluster. That is less than the
movement itself: a cluster's vectors lie in a sphere around its old centroid, and the plane through that
centre and a moved centroid's old and new place shows how much nearer it can have come. A vector is
compared with all centroids only if its own is no longer surely the nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaclim.llm.tables import read, stored

#: Components become whole numbers of this part of one.
SCALE = 256
#: Whole numbers up to this size have exact distances; vectors with larger ones are left out.
LARGEST = 1 << 26
#: Up to this size floating-point products are exact, too.
FLOAT_EXACT = 1 << 21
#: Distances count as surely smaller only beyond this relative difference.
MARGIN = 1e-9


def whole_vectors(vectors: DataFrame, width: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector``: vectors of exactly ``width`` finite components, each as ``floor(SCALE * x)``."""
    x = F.col(vector_col)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    usable = (F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) * SCALE < LARGEST))
    return vectors.filter(usable).select(F.col(id_col).alias("vec_id"), scaled.cast("array<int>").alias("vector"))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every centroid."""
    largest = max(abs(points).max(initial=0), abs(centroids).max(initial=0))
    kind = np.float64 if largest <= FLOAT_EXACT else np.int64
    a, b = points.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much any centroid but its own can have come nearer to a vector of each cluster.

    Let m be the middle of a centroid's way from p to q. A vector x whose direction from m has the angle t
    to that way has |x - p| - |x - q| <= |q - p| cos t if t is below a right angle, and <= 0 otherwise. The
    sphere of a cluster, with its centre at distance d and angle s, holds no smaller angle than
    s - asin(radius / d).
    """
    way = new - old
    length = np.sqrt((way * way).sum(1))
    to_centre = old[:, None] - (old + new)[None] / 2
    d = np.sqrt((to_centre ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to_centre * way).sum(2) / (d * length), -1, 1))
        least = angle - np.arcsin(np.clip(radius[:, None] / d, 0, 1))
    nearer = np.where(radius[:, None] >= d, length, length * np.cos(np.clip(least, 0, np.pi / 2)))
    # Angles are rounded to about eight places.
    nearer = np.where(length > 0, np.minimum(length, nearer + 1e-6 * length), 0.0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1, initial=0) * (1 + MARGIN)


def _assign(centroids: np.ndarray, loosened: np.ndarray | None):
    """Function for mapInPandas: gives each vector its nearest centroid, its distance and its lower bound."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["vector"].to_numpy()).astype(np.int64) if len(batch) else np.empty((0, 1), np.int64)
            if loosened is None:
                cluster = np.zeros(len(batch), np.int64)
                distance, bound = np.zeros(len(batch), np.int64), np.full(len(batch), -1.0)
            else:
                cluster = batch["cluster"].to_numpy(np.int64)
                distance = ((points - centroids[cluster]) ** 2).sum(1)
                bound = batch["bound"].to_numpy(np.float64) - loosened[cluster]
            unsure = np.flatnonzero(np.sqrt(distance) * (1 + MARGIN) >= bound)
            if len(unsure):
                every = squared_distances(points[unsure], centroids)
                nearest = every.argmin(1)
                rows = np.arange(len(unsure))
                distance[unsure], cluster[unsure] = every[rows, nearest], nearest
                if len(centroids) > 1:
                    every[rows, nearest] = np.iinfo(np.int64).max
                    bound[unsure] = np.sqrt(every.min(1)) * (1 - MARGIN)
                else:
                    bound[unsure] = np.inf
            scanned = np.zeros(len(batch), bool)
            scanned[unsure] = True
            yield batch[["vec_id", "vector"]].assign(cluster=cluster.astype(np.int32), distance=distance, bound=bound,
                                                     scanned=scanned)

    return assign


def _first_centroids(points: DataFrame, k: int, seed: str) -> np.ndarray:
    """The vectors with the ``k`` smallest hashes of seed and id; ``k`` rows reach the driver."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = (points.filter("vec_id is not null").select(digest.alias("digest"), "vector")
            .orderBy("digest", "vector").limit(k).collect())
    return np.array([r.vector for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 40, moves: int = 5, width: int = 64, seed: str = "2",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Clusters of all vectors after ``moves`` movements of ``k`` centroids, and the final centroids.

    Returns one row per vector: ``vec_id, vector, cluster, distance, bound, scanned``. ``distance`` is the squared
    distance to its centroid, ``bound`` lies below the distance to any other, and ``scanned`` tells whether the last
    round compared the vector with all centroids. Ties go to the smaller number; a centroid without vectors stays.
    Centroids move to the mean of their vectors, rounded down.

    Vectors of another length, with NULL, NaN or infinite components or with components of ``LARGEST / SCALE``
    or more are left out. Repeated rows are kept and count as often as they occur; a row without an id is no
    first centroid. With fewer than ``k`` vectors there are fewer centroids.
    """
    points = whole_vectors(vectors, width, id_col, vector_col)
    centroids = _first_centroids(points, k, seed)
    kind = points.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, vector array<int>, cluster int, distance long, bound double, scanned boolean"
    if not len(centroids):
        return points.limit(0).selectExpr("vec_id", "vector", "0 cluster", "0L distance", "0D bound", "false scanned"), centroids
    now = stored(points.mapInPandas(_assign(centroids, None), schema), "clusters")
    for _ in range(moves):
        # Sums are added up in each task first: k rows a task are shuffled, k rows reach the driver.
        sums = now.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"),
                                          *[F.sum(F.col("vector")[i].cast("long")).alias(f"s{i}") for i in range(width)])
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for row in sums.collect():
            moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(width)]
            radius[row.cluster] = np.sqrt(row.farthest) * (1 + MARGIN)
        loosened = loosening(centroids.astype(float), moved.astype(float), radius)
        centroids = moved
        now = stored(now.mapInPandas(_assign(centroids, loosened), schema), "clusters")
    return now, centroids


def corpus_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all embeddings, with the spread of each cluster and a checksum of its centroid."""
    found, centroids = cluster_vectors(read(spark, root, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    every = spread.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return (found.join(F.broadcast(every.join(names, "cluster")), "cluster")  # a row for each centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
