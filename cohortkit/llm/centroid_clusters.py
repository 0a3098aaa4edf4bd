"""Exact k-means on integer vectors, with most centroids ruled out by their distances to pivots.

Each vector's distances to a few pivots are taken once. Together they fix its place as the apex over a
simplex that the pivots span: coordinates along the pivots, and a height. The distance between two apexes is
never above that of their vectors, and with one height turned round it is never below it. A centroid whose lower
bound is above another's upper bound can't be the nearest; the rest are compared in whole numbers, so neither
rounding nor the partitioning changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import stored
from cohortkit.runtime import ship_package

#: Largest component as a whole number: squared distances of up to 500 components then fit in 64 bits.
LARGEST = 1 << 26
#: Pivots at most, and how much of the largest distance a pivot must stand off the ones before it.
PIVOTS, OFF = 6, 0.05


def squared_distances(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one other."""
    apart = vectors - other
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Simplex:
    """Pivots and the coordinates of each but the first, which is the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of vectors from their distances to the pivots; the last one is the height."""
        squares = np.stack([squared_distances(vectors, p) for p in self.pivots], 1).astype(np.float64)
        out = np.zeros((len(vectors), len(self.pivots)))
        for i, corner in enumerate(self.corners):
            length = corner @ corner
            out[:, i] = ((squares[:, 0] - squares[:, i + 1] + length) / 2 - out[:, :i] @ corner[:i]) / corner[i]
        out[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (out[:, :-1] ** 2).sum(1), 0))
        return out


def span_simplex(candidates: np.ndarray) -> Simplex:
    """A simplex of candidates that stand well off each other; flat ones would make the bounds imprecise."""
    simplex = Simplex(candidates[:1], np.zeros((0, 0)))
    for vector in candidates[1:]:
        apex = simplex.apexes(vector[None, :])[0]
        if len(simplex.pivots) < PIVOTS and apex[-1] > OFF * max(np.linalg.norm(apex), np.abs(simplex.corners).max(initial=1)):
            corners = np.zeros((len(apex), len(apex)))
            corners[:-1, :-1] = simplex.corners
            corners[-1] = apex
            simplex = Simplex(np.concatenate([simplex.pivots, vector[None, :]]), corners)
    return simplex


def possible(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns, by their apexes) may be nearest to the vectors (rows, by theirs)."""
    along = ((apexes[:, None, :-1] - centroids[None, :, :-1]) ** 2).sum(2)
    lower = along + (apexes[:, None, -1] - centroids[None, :, -1]) ** 2
    upper = along + (apexes[:, None, -1] + centroids[None, :, -1]) ** 2
    # far more than rounding can add up to
    slack = 1e-6 * ((apexes ** 2).sum(1)[:, None] + (centroids ** 2).sum(1)[None, :]) + 1
    return lower - slack <= (upper + slack).min(1, keepdims=True)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest on ties) and squared distance of every vector."""
    open_ = possible(apexes, simplex.apexes(centroids))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        distance = squared_distances(vectors[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and units (``floor(scale * x)`` of every component x) of the vectors with exactly ``dimensions`` finite ones."""
    plain = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    unit = lambda x: F.when(F.abs(scale * x) < LARGEST, F.floor(scale * x)).otherwise(
        F.raise_error(F.lit(f"a vector component is too large: times {scale} it must stay below {LARGEST}")).cast("bigint"))
    return plain.where((F.size("embedding") == dimensions) & finite).select("vec_id", F.transform("embedding", unit).alias("units"))


def cluster_vectors(vectors: DataFrame, dimensions: int, clusters: int = 8, rounds: int = 10, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of ``vectors`` (vec_id, embedding), and the centroids as whole numbers.

    Components count as ``floor(scale * x)``. Vectors that are null, hold null or non-finite values or have another
    number of components than ``dimensions`` are left out; one with a component of 2**26 or more after scaling
    stops the job, since distances would overflow. Centroids start as the vectors with the smallest SHA-256 of
    "seed:vec_id"; with fewer than ``clusters`` vectors there are fewer centroids, and without any no rows. Each round
    assigns all vectors and moves every centroid that has some to the floor of their mean. Rows with
    equal or null vec_id are clustered one by one; those without an id come last in the choice of the start.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = whole_vectors(vectors, dimensions, scale)
    start = F.coalesce(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256), F.lit("none"))
    first = whole.withColumn("start", start).orderBy("start", "units").limit(clusters).select("units").collect()
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, dimensions), np.int64)
    centroids = np.array([r.units for r in first], np.int64)
    simplex = span_simplex(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), np.int64))
            limits = np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(limits), pa.array(apexes.ravel()))],
                                             ["vec_id", "units", "apex"])

    placed = stored(whole.mapInArrow(place, "vec_id bigint, units array<bigint>, apex array<double>"))

    def assign(at: np.ndarray):
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cluster, distance = nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), np.float64), at, simplex)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
        return assigned

    def add_up(at: np.ndarray):
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, count = np.zeros(at.shape, np.int64), np.zeros(len(at), np.int64)
            for batch in batches:
                units = _matrix(batch.column(1), np.int64)
                cluster, _ = nearest(units, _matrix(batch.column(2), np.float64), at, simplex)
                np.add.at(sums, cluster, units)
                count += np.bincount(cluster, minlength=len(at))
            number, place = np.divmod(np.arange(sums.size), sums.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (number, place, sums.ravel(), count[number])],
                                             ["cluster", "place", "total", "n"])
        return added

    for _ in range(rounds):
        moved = (placed.mapInArrow(add_up(centroids), "cluster bigint, place bigint, total bigint, n bigint")
                 .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
        before, centroids = centroids, centroids.copy()
        for row in moved:
            centroids[row.cluster, row.place] = row.total // row.n
        if (before == centroids).all():
            break  # all further rounds would give the same
    return placed.mapInArrow(assign(centroids), "vec_id bigint, cluster int, distance bigint"), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every 64-component embedding of a folder, with the clusters' inertia and a digest of their centroids."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 64)
    assigned = stored(assigned)
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string")
    about = sums.join(names, "cluster").select("cluster", "cluster_inertia", F.sha2(F.col("components").cast("binary"), 256).alias("centroid_sha256"))
    whole = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    return assigned.join(F.broadcast(about.crossJoin(whole)), "cluster").select(  # one row a cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
