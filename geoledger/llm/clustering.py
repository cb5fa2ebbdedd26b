"""Exact k-means on integer vectors, with bounds from an n-simplex projection."""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.session import ship_with_tasks, stored

#: Components are multiplied by this and rounded down.
SCALE = 64
#: Larger components are not accepted, so that squared distances fit 64-bit integers.
LARGEST = float(1 << 21)


def squared(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to one target."""
    away = points - target
    return np.einsum("ij,ij->i", away, away)


class Simplex:
    """Coordinates of a point from its distances to a few pivots.

    Together with the pivots, a point forms a simplex.  The point's apex has the coordinates of its foot in the pivots' span and
    its height above it.  Two apexes on the same side are at most as far apart as the
    points themselves; with one of them mirrored, they are at least as far apart.
    """

    def __init__(self, candidates: np.ndarray, pivots: int):
        self.pivots, edges = [candidates[0]], np.zeros((0, candidates.shape[1]))
        for point in candidates[1:]:
            edge = (point - candidates[0]).astype(float)
            basis = np.linalg.qr(edges.T)[0]
            # A pivot that lies almost in the span of the others would make the coordinates inexact.
            if len(self.pivots) < pivots and np.linalg.norm(edge - basis @ (basis.T @ edge)) > 0.05 * np.linalg.norm(edge):
                self.pivots.append(point)
                edges = np.vstack([edges, edge])
        self.sides = (edges * edges).sum(1)
        self.base = np.linalg.cholesky(edges @ edges.T) if len(edges) else np.zeros((0, 0))

    def apexes(self, points: np.ndarray) -> np.ndarray:
        distances = np.stack([squared(points, p) for p in self.pivots], axis=1).astype(float)
        foot = np.linalg.solve(self.base, (distances[:, :1] + self.sides - distances[:, 1:]).T / 2).T if len(self.base) else distances[:, 1:]
        height = np.sqrt(np.maximum(distances[:, 0] - (foot * foot).sum(1), 0))
        return np.column_stack([foot, height])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (the first of equally near ones) and its squared distance.

    ``apexes`` and ``centres`` are the projections of points and centroids.  A centroid is compared in full
    unless another one is surely nearer.
    """
    foot = np.stack([((apexes[:, :-1] - c[:-1]) ** 2).sum(1) for c in centres], axis=1)
    low = foot + (apexes[:, -1:] - centres[:, -1]) ** 2
    high = foot + (apexes[:, -1:] + centres[:, -1]) ** 2
    slack = 1e-6 * (1 + high.max(1, keepdims=True))  # far above the rounding of the projection
    possible = low <= high.min(1, keepdims=True) + slack
    distances = np.full(possible.shape, np.iinfo(np.int64).max)
    for j, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, j])
        distances[rows, j] = squared(points[rows], centroid)
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best]


def _matrix(column: pa.ListArray, width: int, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, pivots: int = 8, seed: int = 1) -> DataFrame:
    """Assign vectors to ``k`` centroids after ``rounds`` rounds of k-means in exact integer arithmetic.

    ``vectors`` has columns ``vec_id`` and ``embedding``.  Components become ``floor(64 * x)``.  The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``.  Each round moves every centroid that has vectors to their mean, rounded down.
    Every vector's projection onto the pivots is computed once and kept; a round then
    compares it with those centroids only that the projection does not rule out.  The driver gets sums per cluster, nothing
    that grows with the table.

    Returns per vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256`` (of the final centroid's components, joined by commas).  Left out are null vectors and those with
    another number of components or with null, infinite, undefined or huge ones (beyond 2 ** 21).  Repeated
    rows count as often as they occur.  With fewer than ``k`` vectors each starts a centroid.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_with_tasks(sys.modules[__name__])
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    grid = vectors.filter((F.size("embedding") == dimensions) & sound).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["point"] for r in grid.orderBy(order, "point").limit(k).collect()], np.int64)
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], result)
    simplex = Simplex(centroids, pivots)
    size = len(simplex.pivots)

    def project(batches):
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("point"), dimensions, np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))], names=["vec_id", "point", "apex"])

    projected = stored(grid.mapInArrow(project, "vec_id long, point array<int>, apex array<double>"), "projected-vectors")

    def sums(centroids, centres):
        def run(batches):
            counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                points = _matrix(batch.column("point"), dimensions, np.int64)
                best, _ = nearest(points, _matrix(batch.column("apex"), size, float), centroids, centres)
                counts += np.bincount(best, minlength=len(centroids))
                for j in np.unique(best).tolist():
                    totals[j] += points[best == j].sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(list(totals), pa.list_(pa.int64()))],
                                             names=["cluster", "n", "totals"])
        return run

    for _ in range(rounds):
        moved = (projected.mapInArrow(sums(centroids, simplex.apexes(centroids)), "cluster int, n long, totals array<long>")
                 .select("cluster", "n", F.posexplode("totals").alias("at", "total"))
                 .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("n > 0"))
        centroids = centroids.copy()
        for row in moved.collect():
            centroids[row["cluster"], row["at"]] = row["total"] // row["n"]
    centres = simplex.apexes(centroids)

    def assign(batches):
        for batch in batches:
            best, distance = nearest(_matrix(batch.column("point"), dimensions, np.int64), _matrix(batch.column("apex"), size, float), centroids, centres)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(projected.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [(j, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j].tolist())).encode()).hexdigest()) for j, own in inertia.items()]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(*(part.split(" ")[0] for part in result.split(", ")))
