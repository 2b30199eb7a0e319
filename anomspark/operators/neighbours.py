"""Exact nearest neighbours of every point, and the radius at which density clustering stops calling it noise.

Space is cut into boxes that hold about equally many points, by medians of a
sample.  Every point first finds its nearest neighbours in its own box.  Their
distance limits the search: the point then visits only boxes that reach into
that ball.  The cost depends on the number of neighbours asked for and not on
how many points lie within some radius, so dense clumps cost no more than
sparse regions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_DEEPEST = 16
_SAMPLED_PER_BOX = 24
_FOUND = "id long, others array<long>, distances array<double>, weights array<long>"


def median_splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value of each split of a complete binary tree, the root first; each cuts its widest axis at the median."""
    axes, values = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf)
    parts = {0: sample}
    for node in range(len(axes)):
        part = parts.pop(node)
        if len(part):
            axes[node] = np.ptp(part, axis=0).argmax()
            values[node] = np.median(part[:, axes[node]])
        low = part[:, axes[node]] <= values[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[low], part[~low]
    return axes, values


def box_of(x: np.ndarray, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The number of each point's box."""
    node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(x) and node[0] < len(axes):
        node = 2 * node + 1 + (x[rows, axes[node]] > values[node])
    return node - len(axes)


def _points(table: pa.Table | pa.RecordBatch, dims: int) -> np.ndarray:
    return np.stack([np.asarray(table.column(f"x{i}")) for i in range(dims)], axis=1)


def _nearest(x: np.ndarray, y: np.ndarray, ids: np.ndarray, weights: np.ndarray, k: int,
             reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each ``x``: ids, distances and weights of its nearest ``y``, until they weigh ``k`` or lie beyond ``reach``."""
    most = min(k, len(y))
    for at in range(0, len(x), 256):
        squares = sum((x[at:at + 256, None, i] - y[:, i]) ** 2 for i in range(x.shape[1]))
        near = np.argpartition(squares, most - 1, axis=1)[:, :most]
        found = np.take_along_axis(squares, near, axis=1)
        order = np.argsort(found, axis=1, kind="stable")
        near, found = np.take_along_axis(near, order, axis=1), np.sqrt(np.take_along_axis(found, order, axis=1))
        own = weights[near]
        needed = (np.cumsum(own, axis=1) - own < k) & (found <= reach[at:at + 256, None])
        for others, distances, weight, keep in zip(near, found, own, needed, strict=True):
            yield ids[others[keep]], distances[keep], weight[keep]


def _found(ids: np.ndarray, rows: Iterator[tuple]) -> dict[str, pa.Array]:
    others, distances, weights = zip(*rows, strict=True)
    return {"id": pa.array(ids), "others": pa.array(others, pa.list_(pa.int64())),
            "distances": pa.array(distances, pa.list_(pa.float64())), "weights": pa.array(weights, pa.list_(pa.int64()))}


def nearest_neighbours(places: DataFrame, feats: Sequence[str], k: int, box_rows: int = 4096,
                       visitors: int = 20000) -> DataFrame:
    """The nearest places around each one, itself first, until they weigh ``k`` together: ``id, other, distance, weight``.

    ``places`` has a unique ``id``, a ``weight`` (how many points lie there)
    and no null feature.  No two places may have the same features.
    """
    dims = len(feats)
    ensure_checkpoint_dir(places.sparkSession)
    points = places.select("id", "weight", *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(feats)])
    columns = [f"x{i}" for i in range(dims)]
    n = points.count()
    depth = min(_DEEPEST, max(0, math.ceil(math.log2(max(n, 1) / box_rows))))
    share = min(1.0, _SAMPLED_PER_BOX * 2 ** depth / max(n, 1))
    sample = points.select(*columns).sample(share, seed=7).collect() if depth else []
    axes, values = median_splits(np.array(sample, float).reshape(-1, dims), depth)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(box_of(_points(batch, dims), axes, values))],
                                             names=[*batch.schema.names, "box"])

    typed = "id long, weight long, " + ", ".join(f"{c} double" for c in columns)
    settled = points.mapInArrow(settle, f"{typed}, box long").checkpoint()

    def at_home(table: pa.Table) -> pa.Table:
        x, ids, weights = _points(table, dims), np.asarray(table["id"]), np.asarray(table["weight"])
        found = _found(ids, _nearest(x, x, ids, weights, k, np.full(len(x), np.inf)))
        reach = [d[-1].as_py() if sum(w.as_py()) >= k else math.inf
                 for d, w in zip(found["distances"], found["weights"], strict=True)]
        return pa.table({**found, "reach": reach, "box": table["box"], **{c: table[c] for c in columns}})

    home = settled.groupBy("box").applyInArrow(
        at_home, f"{_FOUND}, reach double, box long, " + ", ".join(f"{c} double" for c in columns)).checkpoint()
    edges = settled.groupBy("box").agg(*[F.min(c) for c in columns], *[F.max(c) for c in columns]).collect()
    boxes = np.array([row[0] for row in edges], np.int64)
    low, high = (np.array([row[i:i + dims] for row in edges], float).reshape(-1, dims) for i in (1, 1 + dims))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, reach, own = _points(batch, dims), np.asarray(batch.column("reach")), np.asarray(batch.column("box"))
            step = max(1, 4_000_000 // max(1, len(boxes)))
            for at in range(0, len(x), step):
                part = slice(at, at + step)
                gap = sum(np.maximum(0, np.maximum(low[:, i] - x[part, None, i], x[part, None, i] - high[:, i])) ** 2
                          for i in range(dims))
                row, box = np.nonzero((np.sqrt(gap) <= reach[part, None]) & (own[part, None] != boxes))
                taken = batch.take(pa.array(row + at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(boxes[box]), *(taken.column(c) for c in ("id", "reach", *columns))],
                    names=["box", "id", "reach", *columns])

    away = home.select("id", "reach", "box", *columns).mapInArrow(
        visit, "box long, id long, reach double, " + ", ".join(f"{c} double" for c in columns)).checkpoint()
    # A box with many visitors receives them in several groups.
    groups = away.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / visitors).cast("int").alias("groups"))
    guests = away.join(groups, "box").withColumn("group", F.pmod(F.xxhash64("id"), F.col("groups")).cast("int")).drop("groups")
    hosts = settled.join(groups, "box").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")

    def meet(some: pa.Table, own: pa.Table) -> pa.Table:
        if not len(some):
            return pa.table({name: pa.array([], kind) for name, kind in zip(
                ("id", "others", "distances", "weights"),
                (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int64())), strict=True)})
        return pa.table(_found(np.asarray(some["id"]), _nearest(
            _points(some, dims), _points(own, dims), np.asarray(own["id"]), np.asarray(own["weight"]), k,
            np.asarray(some["reach"]))))

    met = guests.groupBy("box", "group").cogroup(hosts.groupBy("box", "group")).applyInArrow(meet, _FOUND)
    pairs = home.select("id", "others", "distances", "weights").unionByName(met).select(
        "id", F.explode(F.arrays_zip("others", "distances", "weights")).alias("p")).select(
        "id", F.col("p.others").alias("other"), F.col("p.distances").alias("distance"), F.col("p.weights").alias("weight"))
    before = Window.partitionBy("id").orderBy("distance", "other").rowsBetween(Window.unboundedPreceding, -1)
    return pairs.withColumn("before", F.coalesce(F.sum("weight").over(before), F.lit(0))).where(
        F.col("before") < k).drop("before")


def noise_thresholds(points: DataFrame, feats: Sequence[str], min_samples: int = 20, box_rows: int = 4096) -> DataFrame:
    """Add to ``points`` the radii from which density clustering calls each row core, and no longer noise.

    ``core_distance`` is the distance to the ``min_samples``-th nearest row,
    the row itself counted first.  ``noise_below`` is the least radius at which
    the row is core or lies within that radius of a core row.  For any ``eps``,
    the noise rows of DBSCAN are those with ``noise_below > eps``.

    Rows with equal features are searched once and counted by their number, so
    no key is needed.  Features must not be null.  Both columns are null if
    there are fewer than ``min_samples`` rows.
    """
    ensure_checkpoint_dir(points.sparkSession)
    feats = list(feats)
    places = points.groupBy(*feats).agg(F.count(F.lit(1)).alias("weight")).withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()
    near = nearest_neighbours(places, feats, min_samples, box_rows).checkpoint()
    core = near.groupBy("id").agg(F.when(F.sum("weight") >= min_samples, F.max("distance")).alias("core_distance"))
    # A row farther away than the last of these cannot lower the radius: the row itself is core by then.
    reached = near.join(core.select(F.col("id").alias("other"), F.col("core_distance").alias("_other")), "other").groupBy(
        "id").agg(F.min(F.when(F.col("_other").isNotNull(), F.greatest("distance", "_other"))).alias("noise_below"))
    known = places.join(core, "id").join(reached, "id").select(*feats, "core_distance", "noise_below")
    return points.join(known, feats)
