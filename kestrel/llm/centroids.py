"""Exact k-means over integer vectors, with most centroids ruled out by their outlines.

A few vectors serve as pivots.  From its distances to them a vector gets the coordinates of an
apex over the simplex that the pivots span, one for each pivot.  The distance of two apexes is a
lower bound of the real distance, and that with one apex turned to the other side an upper one.
Each vector's apex is computed once and stored; each round gives the centroids theirs, keeps for
every vector the centroids whose lower bound is within the least upper bound, and compares only
those over all components, in whole numbers.  The result equals that of plain comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import read_corpus, stored

#: Scaled components stay below this, so that squared distances fit a long.
LARGEST_COMPONENT = 1 << 27
#: Pivots that would make the simplex flatter than this are passed over.
FLATTEST = 1e4
#: What rounding may add to the bounds, as a share of the squared lengths they are made of.
SLACK = 1e-5

LABELS = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
TOTALS = [T.StructField("cluster_inertia", T.LongType()), T.StructField("inertia", T.LongType()),
          T.StructField("centroid", T.ArrayType(T.LongType()))]


class Simplex:
    """Pivots, and the apexes of other vectors over them."""

    def __init__(self, candidates: np.ndarray):
        self.pivots, self.base = candidates[:1], np.zeros((0, 0))
        for pivot in candidates[1:]:
            pivots = np.vstack([self.pivots, pivot])
            sides = (pivots[1:] - pivots[0]).astype(float)
            lengths = np.linalg.eigvalsh(sides @ sides.T)
            if lengths[0] > 0 and lengths[-1] < lengths[0] * FLATTEST**2:
                self.pivots, self.base = pivots, np.linalg.cholesky(sides @ sides.T)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each vector; the last coordinate is its height over the pivots."""
        squared = np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float)
        sides = squared_distances(self.pivots[1:], self.pivots[0]).astype(float)
        foot = np.linalg.solve(self.base, (squared[:, :1] - squared[:, 1:] + sides).T / 2).T
        height = np.sqrt(np.maximum(squared[:, 0] - (foot**2).sum(axis=1), 0))
        return np.c_[foot, height]


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the smaller number among equals) and squared distance."""
    lengths = (apexes**2).sum(axis=1)[:, None] + (centroid_apexes**2).sum(axis=1)
    lower = lengths - 2 * apexes @ centroid_apexes.T
    upper = lower + 4 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    slack = SLACK * lengths + 1e-6
    possible = lower - slack <= (upper + slack).min(axis=1, keepdims=True)
    best, distance = np.full(len(vectors), -1), np.full(len(vectors), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        d = squared_distances(vectors[rows], centroid)
        closer = d < distance[rows]
        best[rows[closer]], distance[rows[closer]] = k, d[closer]
    return best, distance


def _points(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _with_apexes(batches: Iterator[pa.RecordBatch], simplex: Simplex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = simplex.apexes(_points(batch, simplex.pivots.shape[1]))
            ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], names=[*batch.schema.names, "apex"])


def _assigned(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    outlines = simplex.apexes(centroids)
    for batch in batches:
        if batch.num_rows:
            points = _points(batch, centroids.shape[1])
            apexes = batch.column("apex").flatten().to_numpy(zero_copy_only=False).reshape(-1, outlines.shape[1])
            yield batch, points, *nearest(points, apexes, centroids, outlines)


def _cluster_sums(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each cluster of a task its number of vectors (place -1), the sum of their distances
    (place -2) and the sums of their components."""
    k, width = centroids.shape
    sums = np.zeros((k, width + 2), np.int64)
    for _, points, best, distance in _assigned(batches, simplex, centroids):
        for cluster in np.unique(best):
            own = best == cluster
            sums[cluster] += np.r_[points[own].sum(axis=0), distance[own].sum(), own.sum()]
    cluster, place = np.nonzero(np.broadcast_to(sums[:, -1:] > 0, sums.shape))
    places = np.r_[np.arange(width), -2, -1]
    yield pa.RecordBatch.from_arrays(
        [pa.array(cluster.astype(np.int32)), pa.array(places[place].astype(np.int32)), pa.array(sums[cluster, place])],
        names=["cluster", "place", "total"])


def _labelled(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, _, best, distance in _assigned(batches, simplex, centroids):
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the scaled and floored components, of every vector that has
    ``width`` components, all of them finite."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size(vector_col) == width) & finite)
    kept = kept.select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("point"))
    fits = F.forall("point", lambda x: F.abs(x) < LARGEST_COMPONENT)
    too_large = F.raise_error(F.lit("a component is too large for exact distances"))
    return kept.select("vec_id", F.when(fits, F.col("point")).otherwise(too_large).cast("array<int>").alias("point"))


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 8, rounds: int = 10,
            width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Every usable vector with its ``cluster``, squared ``distance`` to that centroid,
    ``cluster_inertia`` and ``inertia`` (the distances summed over the cluster and over all),
    and ``centroid``, the final centroid's components.

    Components become ``floor(scale * x)``.  Vectors that are null, have another number of
    components than ``width``, or hold a null or a value that is not finite are left out.  The
    first centroids are the ``clusters`` vectors whose SHA-256 of ``seed:id`` is smallest; with
    fewer vectors there are fewer clusters.  Of equally near centroids the one with the smaller
    number wins, and one that loses all its vectors stays where it is.  Rows that repeat count
    each time.  Components of 2**27 and more after scaling end the job with an error, for no
    long holds their distances.
    """
    points = integer_vectors(vectors, id_col, vector_col, width, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(draw, "vec_id", "point").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], T.StructType([points.schema["vec_id"], *LABELS, *TOTALS]))
    centroids = np.array([r.point for r in first], np.int64)
    simplex = Simplex(centroids)
    with_apexes = T.StructType([*points.schema.fields, T.StructField("apex", T.ArrayType(T.DoubleType()))])
    points = stored(points.mapInArrow(partial(_with_apexes, simplex=simplex), with_apexes), "apexes")

    def totals() -> np.ndarray:
        """Component sums, summed distance and number of vectors of each cluster."""
        sums = points.mapInArrow(partial(_cluster_sums, simplex=simplex, centroids=centroids), "cluster int, place int, total long")
        found = np.zeros((len(centroids), width + 2), np.int64)
        for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            found[r.cluster, r.place] = r.total
        return found

    for _ in range(rounds):
        sums = totals()
        moved = np.where(sums[:, -1:] > 0, sums[:, :width] // np.maximum(sums[:, -1:], 1), centroids)
        if (moved == centroids).all():
            break  # all further rounds would repeat this one
        centroids = moved
    inertia = totals()[:, -2].tolist()
    labelled = points.mapInArrow(
        partial(_labelled, simplex=simplex, centroids=centroids), T.StructType([points.schema["vec_id"], *LABELS]))
    of_cluster = lambda values: F.get(F.array(*values), F.col("cluster"))
    return labelled.select(
        "*", of_cluster([F.lit(x) for x in inertia]).cast("long").alias("cluster_inertia"), F.lit(sum(inertia)).cast("long").alias("inertia"),
        of_cluster([F.array(*map(F.lit, c.tolist())).cast("array<long>") for c in centroids]).alias("centroid"))


def cluster_report(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of all embeddings, with SHA-256 of each final centroid."""
    found = cluster(read_corpus(spark, base, "embeddings", "vec_id", "embedding"))
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(text.cast("binary"), 256).alias("centroid_sha256"))
