"""Centroid clustering of integer vectors, with centroids ruled out by a few PCA-rotated coordinates."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomspark.llm.common import cut

# Components must stay below this, so that squared distances and their sums fit into 64 bits.
_LARGEST = 1 << 27
_SLICE = 8192


def scaled_integers(vectors: DataFrame, length: int, scale: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``, the components ``x`` as integers ``floor(scale * x)``.

    Vectors of another length are left out, and so are those with a component
    that is null, not finite or too large for sums in 64 bits.
    """
    whole = F.expr(f"transform(vector, x -> floor({scale}D * double(x)))")
    usable = F.expr(f"size(vector) = {length} and forall(vector, x -> x is not null and not isnan(x) "
                    f"and abs({scale}D * double(x)) < {_LARGEST}D)")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    return rows.where(usable).select("vec_id", whole.cast("array<int>").alias("v"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors and an orthonormal basis, the directions of largest variance first (one a column)."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                x = _matrix(batch.column(0).slice(at, _SLICE), np.float64)
                x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("v").mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((length + 1) ** 2)
    for row in sums.collect():
        total[row["at"]] = row["value"]
    total = total.reshape(length + 1, -1)
    n = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / n
    _, axes = np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))
    return mean, axes[:, ::-1]


def nearest(x: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, centre_leading: np.ndarray,
            centre_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each integer vector and its squared distance, both exact; ties go to the smaller number.

    ``leading`` holds the vectors' first rotated coordinates and ``rest`` the
    norm of the others.  The squared distance in the leading coordinates plus
    the squared difference of the rests never exceeds the true one.  Centroids
    whose bound is above the distance to the most promising one are skipped.
    """
    bound = ((leading * leading).sum(axis=1)[:, None] - 2 * leading @ centre_leading.T
             + (centre_leading * centre_leading).sum(axis=1) + (rest[:, None] - centre_rest) ** 2)
    # Room for rounding: the terms above are far larger than what is left of them.
    slack = 1e-9 * ((leading * leading).sum(axis=1) + rest * rest + (centroids.astype(np.float64) ** 2).sum(axis=1).max() + 1)

    def exact(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        away = x[rows] - centre
        return np.einsum("ij,ij->i", away, away)

    best = bound.argmin(axis=1)
    distance = exact(np.arange(len(x)), centroids[best])
    first = best.copy()
    for number, centre in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= distance + slack) & (first != number))
        found = exact(rows, centre)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[nearer]], distance[rows[nearer]] = number, found[nearer]
    return best, distance


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024,
                      seed: int = 3, leading: int = 16, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Lloyd's algorithm in whole numbers: the same clusters on any number of machines.

    Components become integers, see ``scaled_integers``, which says what rows
    are left out.  The first centroids are the ``k`` vectors whose ids have the
    smallest SHA-256 of ``seed:vec_id``.  Every round moves a centroid to the
    floor of its vectors' mean; one without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared) for each vector,
    and the final centroids.  Fewer than ``k`` vectors give as many clusters.
    Rows that repeat an id are vectors of their own; a missing id starts none
    unless too few others exist.  An empty table gives no rows and no centroids.
    """
    whole = scaled_integers(vectors, length, scale, id_col, vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    mean, axes = principal_axes(whole, length)

    def rotated(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = (x - mean) @ axes
        return turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                first, rest = rotated(_matrix(part.column("v"), np.float64))
                offsets = pa.array(np.arange(len(first) + 1) * first.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(first.ravel())), pa.array(rest)],
                    names=["vec_id", "v", "leading", "rest"])

    stored = cut(whole.mapInArrow(rotate, "vec_id long, v array<int>, leading array<double>, rest double"))
    first = stored.orderBy(order.asc_nulls_last(), "v").limit(k).select("v").collect()
    centroids = np.array([row["v"] for row in first], np.int64).reshape(-1, length)

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> Iterator[tuple]:
        turned = rotated(centres.astype(np.float64))
        for at in range(0, batch.num_rows, _SLICE):
            part = batch.slice(at, _SLICE)
            x = _matrix(part.column("v"), np.int64)
            yield part, x, *nearest(x, _matrix(part.column("leading"), np.float64), part.column("rest").to_numpy(),
                                    centres, *turned)

    def sums_of(centres: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The last column counts the vectors.
            sums = np.zeros((len(centres), length + 1), np.int64)
            for batch in batches:
                for _, x, cluster, _ in assigned(batch, centres):
                    for number in range(len(centres)):
                        rows = x[cluster == number]
                        sums[number] += [*rows.sum(axis=0), len(rows)]
            yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "value": sums.ravel()})

        return run

    for _ in range(rounds if len(centroids) else 0):
        sums = np.zeros(len(centroids) * (length + 1), object)
        moved = stored.mapInArrow(sums_of(centroids), "at long, value long").groupBy("at").agg(
            F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
        for row in moved.collect():
            sums[row["at"]] = int(row["value"])
        sums = sums.reshape(len(centroids), -1)
        centroids = np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old
                              for row, old in zip(sums, centroids, strict=True)], np.int64)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()),
                                                  pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return stored.mapInArrow(label, "vec_id long, cluster int, distance long"), centroids.tolist()


def cluster_report(clusters: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add each cluster's and the whole clustering's summed distances, and a SHA-256 of the cluster's centroid."""
    clusters = cut(clusters)
    inertia = {row["cluster"]: row["inertia"] for row in
               clusters.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = [(number, inertia.get(number, 0), sum(inertia.values()),
               hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
              for number, centre in enumerate(centroids)]
    return clusters.join(F.broadcast(clusters.sparkSession.createDataFrame(
        totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
