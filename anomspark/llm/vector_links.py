"""Near-duplicate vectors by an inverted multi-index: a grid of cells from one codebook for each half."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomspark.llm.common import components, cut, groups_of, meeting_blocks, star_edges


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision, one a row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 1))
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _distances(x: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """How much farther each half is from each centre of its codebook than from the nearest one (squared)."""
    out, half = [], books[0].shape[1]
    for part, book in zip((x[:, :half], x[:, half:]), books, strict=True):
        d = (part * part).sum(axis=1)[:, None] - 2 * part @ book.T + (book * book).sum(axis=1)
        out.append(d - d.min(axis=1, keepdims=True))
    return out


def fit_codebooks(vectors: DataFrame, cells_each: int, min_cosine: float, recall: float,
                  sample_rows: int = 20000) -> tuple[list[np.ndarray], float]:
    """Two codebooks, and how far a search has to go to find the share ``recall`` of vectors at ``min_cosine``.

    Both come from at most ``sample_rows`` vectors.  The reach is the largest
    that three kinds of partners of sampled vectors need: their farthest true
    partners in the sample, and made-up ones at exactly ``min_cosine``, in
    random directions and in those in which the data vary.
    """
    sample = cut(vectors.orderBy(F.xxhash64("id")).limit(sample_rows).select("id", "vector"))
    x = _matrix(pa.array([row["vector"] for row in sample.select("vector").collect()], pa.list_(pa.float64())))
    half, books = max(1, x.shape[1] // 2), []
    # Divided by the largest component first, so that no square of a tiny one vanishes.
    unit = sample.select(F.expr("transform(vector, v -> double(v) / array_max(transform(vector, x -> abs(double(x)))))").alias(
        "v")).withColumn("v", F.expr("transform(v, x -> x / sqrt(aggregate(v, 0D, (a, y) -> a + y * y)))"))
    for part in (F.slice("v", 1, half), F.slice("v", half + 1, x.shape[1])):
        if x.shape[1] == 1 and books:
            books.append(np.empty((1, 0)))
            continue
        model = KMeans(k=cells_each, seed=1, maxIter=10, initMode="random").fit(cut(unit.select(
            array_to_vector(part).alias("features"))))
        books.append(np.array(model.clusterCenters()))
    rng = np.random.default_rng(1)
    found = np.concatenate([_farthest_partners(x, at, min_cosine) for at in range(0, min(len(x), 5000), 500)], axis=1)
    one, other, base = (x[rng.integers(0, len(x), 20000)] for _ in range(3))
    reaches = [_reach(x[found[0]], x[found[1]], books, recall)] if found.size else []
    for away in (rng.standard_normal(base.shape), one - other):
        away -= (away * base).sum(axis=1, keepdims=True) * base
        away /= np.maximum(np.sqrt((away * away).sum(axis=1, keepdims=True)), 1e-12)
        reaches.append(_reach(base, min_cosine * base + math.sqrt(1 - min_cosine ** 2) * away, books, recall))
    return books, max(reaches)


def _farthest_partners(x: np.ndarray, at: int, min_cosine: float) -> np.ndarray:
    """Those of 500 rows from ``at`` on that have a partner in another row, and the farthest such row of each."""
    cosines = x[at:at + 500] @ x.T
    rows = np.arange(len(cosines))
    cosines[rows, at + rows] = 2
    cosines[cosines < min_cosine] = 2
    partners = cosines.argmin(axis=1)
    linked = cosines[rows, partners] < 2
    return np.stack([at + rows[linked], partners[linked]])


def _reach(x: np.ndarray, partners: np.ndarray, books: list[np.ndarray], recall: float) -> float:
    """How far a search from ``x`` has to go to meet the share ``recall`` of ``partners`` in their own cells."""
    rows = np.arange(len(x))
    return float(np.quantile(sum(d[rows, p.argmin(axis=1)] for d, p in zip(
        _distances(x, books), _distances(partners, books), strict=True)), recall))


def _visits(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells of the grid whose two distances sum to at most ``reach``, row by row, nearest rows and cells first."""
    rows, columns = np.argsort(first), np.argsort(second)
    near = second[columns]
    for i in rows:
        n = np.searchsorted(near, reach - first[i], side="right")
        if not n:
            return
        for j in columns[:n]:
            yield int(i), int(j)


def _visiting_blocks(rows: DataFrame, places: DataFrame, block_rows: int = 1000, task_rows: int = 20000) -> DataFrame:
    """Like ``meeting_blocks``, but only visitors of a cell meet its own vectors, and neither meet among themselves.

    A visitor is sent once for every block of the cell's own vectors, which is
    once for most cells; those few are copied to all blocks of visitors.
    ``places`` has the rows' ``bucket`` and ``home`` alone, to be counted.
    """
    own, visits = F.count_if("home"), F.count_if(~F.col("home"))
    sizes = places.groupBy("bucket").agg(own.alias("own_size"), visits.alias("visits")).where("own_size > 0 and visits > 0").select(
        "bucket", F.ceil(F.col("own_size") / block_rows).cast("int").alias("homes"),
        F.ceil(F.col("visits") / (4 * block_rows)).cast("int").alias("guests"), (F.col("own_size") + F.col("visits")).alias("size"))
    tasks = int((sizes.agg(F.sum("size")).first()[0] or 0) // task_rows) + 1
    block = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("guests")).otherwise(F.col("homes")) - 1))
    placed = rows.join(sizes.drop("size"), "bucket").withColumn("block", block).withColumn("other", others)
    # Blocks of visitors are numbered from -1 down, so that none bears the number of a block of the cell's own.
    left = F.when(F.col("home"), -1 - F.col("other")).otherwise(-1 - F.col("block"))
    right = F.when(F.col("home"), F.col("block")).otherwise(F.col("other"))
    return (placed.withColumn("left", left).withColumn("right", right)
            .withColumn("own", F.when(F.col("home"), F.col("right")).otherwise(F.col("left")))
            .drop("homes", "guests", "block", "other")
            .withColumn("task", F.pmod(F.xxhash64("bucket", "left", "right"), F.lit(tasks))))


def _compare(min_cosine: float):
    """Links between the vectors of some pairs of blocks: their number for each, and stars that connect them."""

    def run(table: pa.Table) -> pa.Table:
        table, _, starts = groups_of(table)
        x, ids = _matrix(table["vector"]), table["id"].to_numpy()
        weight, own = table["weight"].to_numpy(), table["own"].to_numpy()
        left, right = table["left"].to_numpy(), table["right"].to_numpy()
        links, a, b = np.zeros(len(ids), np.int64), [], []
        for lo, hi in zip(starts, [*starts[1:], len(ids)], strict=True):
            # Rows are sorted by their own block, the left one first.
            mid = lo + np.searchsorted(own[lo:hi], right[lo])
            top, low = (slice(lo, mid), slice(mid, hi)) if left[lo] != right[lo] else (slice(lo, hi),) * 2
            near = (x[top] @ x[low].T >= min_cosine)
            if top == low:
                np.fill_diagonal(near, False)
            links[top] += near @ weight[low]
            if top != low:
                links[low] += weight[top] @ near
            i, j = np.nonzero(near)
            i, j = star_edges(ids[top][i], ids[low][j])
            a.append(i)
            b.append(j)
        linked = links > 0
        a, b = star_edges(np.concatenate(a), np.concatenate(b))
        return pa.table({"id": np.concatenate([ids[linked], a]), "links": np.concatenate([links[linked], 0 * a]),
                         "other": np.concatenate([ids[linked], b])})

    return run


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95,
                   rows_per_cell: int = 64, recall: float = 0.9999) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and number the groups they form.

    The halves of a vector are each assigned to the nearest centre of a
    codebook; the pairs of centres form a grid of cells.  Every vector is
    compared with those in the cells around its own, nearest first, until the
    share ``recall`` of all partners is reached.  Equal vectors are compared
    once and counted by their number.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id``
    (the smallest id reachable) and ``kept`` (whether that is its own).
    Vectors that are null, zero or not of the commonest length, or hold a null
    or non-finite component, link with nothing; so do rows without an id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    largest = F.expr("array_max(transform(vector, v -> abs(v)))")
    usable = (F.col("vec_id").isNotNull() & ~F.expr("exists(vector, v -> v is null)") & (largest > 0)
              & ~F.isnan(largest) & (largest < float("inf")))
    good = rows.where(usable)
    length = good.agg(F.mode(F.size("vector"), True)).first()[0]
    if length is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    usable = F.coalesce(usable & (F.size("vector") == length), F.lit(False))
    good = rows.where(usable)
    distinct = cut(good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")))
    cells_each = max(1, min(1024, math.ceil(math.sqrt(distinct.count() / rows_per_cell))))
    books, reach = fit_codebooks(distinct, cells_each, min_cosine, recall)

    def placed(columns: list[str], visiting: bool = True) -> DataFrame:
        """Vectors in their own cells and, if ``visiting``, in those around them, with some of their columns."""
        schema = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("home", T.BooleanType()),
                               *(distinct.schema[c] for c in columns)])

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000)):
                first, second = _distances(_matrix(part.column("vector")), books)
                homes = first.argmin(axis=1) * len(books[1]) + second.argmin(axis=1)
                row, cell = [], []
                for i, home in enumerate(homes):
                    # Two vectors meet in the cell with the lower number.
                    found = [c for a, b in _visits(first[i], second[i], reach) if (c := a * len(books[1]) + b) < home] if visiting else []
                    cell += [int(home), *found]
                    row += [i] * (len(found) + 1)
                rows = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int64()), pa.array(np.array(cell) == homes[row]),
                     *(part.column(c).take(rows) for c in columns)], names=schema.names)

        return distinct.select("id", "weight", "vector").mapInArrow(visit, schema)

    whole = ["id", "weight", "vector"]
    compared = [blocks.drop("home").groupBy("task").applyInArrow(_compare(min_cosine), "id long, links long, other long")
                for blocks in (meeting_blocks(placed(whole, visiting=False)), _visiting_blocks(placed(whole), placed([])))]
    found = cut(compared[0].unionByName(compared[1]))
    groups = components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    numbered = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    linked = good.join(numbered, "vector").select("vec_id", "n_links", "component_id")
    rest = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
