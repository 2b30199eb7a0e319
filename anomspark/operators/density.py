"""Exact DBSCAN (Ester et al., KDD 1996) as Spark joins, without listing every pair of points.

Neighbours are points within Euclidean distance ``eps`` (squared distance at
most ``eps * eps``), the point itself included.  A point is core with at least
``min_samples`` neighbours, border when it is not core but has a core
neighbour, and noise otherwise.  Clusters are connected groups of core points
plus their borders.

Level-0 cells have side ``eps / sqrt(d)`` (slightly less), so the points of one
cell are all neighbours of each other.  A cell with ``min_samples`` points is
therefore all core, and only points of emptier cells have to be counted.

Neighbour counting is a range count over a hierarchy of such cells; level ``l``
halves the side ``l`` times, and every cell is summarised by its point count
and the bounding box of its points.  Cells are compared with cells first:

* the boxes as a whole within ``eps``  -> add the cell's count, once for the cell;
* the boxes farther apart than ``eps`` -> skip;
* otherwise                            -> compare the query cell's points with the
  box in the same way, and where that is still open, refine into child cells or,
  once a cell holds few points, compare point by point.

Because the boxes are built from the points' own coordinates, these decisions
agree exactly with point-by-point floating-point distances.

Clusters are connected groups of cells with core points.  Most links between
cells follow from their boxes or outermost points.  Only pairs of cells that
are in different groups after that are searched for a pair of close points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import shifted_ratio
from ..session import ensure_checkpoint_dir
from .graph import components


def _sum(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


class _Grid:
    def __init__(self, dims: int, eps: float, max_level: int):
        self.d = dims
        self.eps = eps
        self.eps2 = eps * eps
        self.s0 = eps / (math.sqrt(dims) * (1.0 + 1e-9))
        self.reach = int(math.ceil(eps / self.s0))
        self.max_level = max_level

    def key(self, level: int, axis: int) -> str:
        return f"_k{level}_{axis}"

    def keys(self, level: int) -> list[str]:
        return [self.key(level, a) for a in range(self.d)]

    def key_cols(self, feats: Sequence[str], level: int) -> dict[str, Column]:
        side = self.s0 / (2 ** level)
        return {self.key(level, a): F.floor(F.col(f) / F.lit(side)).cast("long") for a, f in enumerate(feats)}


def _cells(points: DataFrame, feats: Sequence[str], grid: _Grid, level: int) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    for a, f in enumerate(feats):
        aggs += [F.min(f).alias(f"_lo{a}"), F.max(f).alias(f"_hi{a}")]
    return points.withColumns(grid.key_cols(feats, level)).groupBy(*grid.keys(level)).agg(*aggs)


def _classify(cand: DataFrame, grid: _Grid) -> DataFrame:
    far, near = [], []
    for a in range(grid.d):
        q, lo, hi = F.col(f"_q{a}"), F.col(f"_lo{a}"), F.col(f"_hi{a}")
        g = F.greatest(F.abs(q - lo), F.abs(q - hi))
        far.append(g * g)
        gap = F.greatest(lo - q, F.lit(0.0), q - hi)
        near.append(gap * gap)
    return cand.withColumns({"_maxd2": _sum(far), "_mind2": _sum(near)}).filter(F.col("_mind2") <= grid.eps2)


def _cell_pairs(left: DataFrame, right: DataFrame, grid: _Grid) -> DataFrame:
    """Pairs of level-0 cells whose boxes come within ``eps``; ``_whole`` if all their points do.

    ``left`` has the cell's coordinates ``_own*`` and its box ``_a*``, ``_b*``;
    ``right`` is a table of :func:`_cells`.  Cells are looked up by at most
    three axes, so that the number of places to look does not explode with the
    number of features; the boxes decide about the others.
    """
    looked = range(min(grid.d, 3))
    steps = product(range(-grid.reach, grid.reach + 1), repeat=len(looked))
    offsets = F.expr(f"explode(array({', '.join('array' + str(step).replace(',)', ')') for step in steps)}))")
    places = left.withColumn("_off", offsets).withColumns(
        {f"_look{a}": F.col(f"_own{a}") + F.col("_off")[a] for a in looked}).drop("_off")
    pairs = places.join(right, [places[f"_look{a}"] == right[grid.key(0, a)] for a in looked]).drop(*[f"_look{a}" for a in looked])
    near, far = [], []
    for a in range(grid.d):
        low, high, lo, hi = (F.col(f"{name}{a}") for name in ("_a", "_b", "_lo", "_hi"))
        gap, width = F.greatest(lo - high, F.lit(0.0), low - hi), F.greatest(F.abs(hi - low), F.abs(high - lo))
        near.append(gap * gap)
        far.append(width * width)
    return pairs.filter(_sum(near) <= grid.eps2).withColumn("_whole", _sum(far) <= grid.eps2)


def range_counts(queries: DataFrame, targets: DataFrame, feats: Sequence[str], eps: float, by_cell: bool = False,
                 enum_limit: int = 16, max_level: int = 10, pair_budget: int | None = None) -> DataFrame:
    """For each query point, the number of targets within ``eps``: ``(_qid, cnt)`` with ``cnt > 0``.

    ``queries`` is ``(_qid, feats...)`` and ``targets`` is ``(_tid, feats...)``,
    with no null feature.  With ``by_cell`` there is a row per query and level-0
    target cell, whose coordinates are ``_n0, _n1, ...``.  The result is
    checkpointed, so callers can reuse it without recomputation.

    Partial cells holding at most ``enum_limit`` points are compared point by
    point; larger ones are refined.  When all remaining partial cells together
    need at most ``pair_budget`` point comparisons (by default 2.5 million per
    core of the cluster), they are compared at once and refinement stops early.
    """
    d = len(feats)
    grid = _Grid(d, eps, max_level)
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    if pair_budget is None:
        pair_budget = 2_500_000 * spark.sparkContext.defaultParallelism
    qpts = queries.select("_qid", *[F.col(f).alias(f"_q{a}") for a, f in enumerate(feats)]).withColumns(
        {f"_own{a}": F.floor(F.col(f"_q{a}") / F.lit(grid.s0)).cast("long") for a in range(d)})
    own = [f"_own{a}" for a in range(d)]
    boxes = qpts.groupBy(*own).agg(*[F.min(f"_q{a}").alias(f"_a{a}") for a in range(d)],
                                   *[F.max(f"_q{a}").alias(f"_b{a}") for a in range(d)])
    pairs = _cell_pairs(boxes, _cells(targets, feats, grid, 0), grid)
    near = pairs.filter(~F.col("_whole")).drop("_whole", *[f"_{side}{a}" for a in range(d) for side in "ab"])
    cand = qpts.join(near, own, "inner").drop(*own)
    cells = [f"_n{a}" for a in range(d)] if by_cell else []

    def node_cols(level: int) -> list[Column]:
        return [F.shiftright(F.col(grid.key(level, a)), level).alias(f"_n{a}") for a in range(d)]

    def counted(rows: DataFrame, level: int, count: Column) -> DataFrame:
        return rows.select("_qid", *node_cols(level), count.alias("cnt")).groupBy("_qid", *cells).agg(F.sum("cnt").alias("cnt"))

    # Cells that lie within eps as a whole count alike for all points of the query cell.
    whole = pairs.filter("_whole").select(*own, *node_cols(0), "_cnt").groupBy(*own, *cells).agg(F.sum("_cnt").alias("cnt"))
    results = [qpts.join(whole, own).select("_qid", *cells, "cnt")]
    for level in range(max_level + 1):
        # A reliable checkpoint per level keeps every level's plan short.
        classified = _classify(cand, grid).checkpoint(eager=True)
        full = classified.filter(F.col("_maxd2") <= grid.eps2)
        results.append(counted(full, level, F.col("_cnt")))
        partial = classified.filter(F.col("_maxd2") > grid.eps2)
        last = level == max_level
        if not last:
            pending = partial.agg(F.count_if(F.col("_cnt") > enum_limit).alias("big"),
                                  F.sum("_cnt").alias("pairs")).first()
            last = pending["big"] == 0 or (pending["pairs"] or 0) <= pair_budget
        small = partial if last else partial.filter(F.col("_cnt") <= enum_limit)
        points = small.select("_qid", *[f"_q{a}" for a in range(d)], *grid.keys(level)).join(
            targets.withColumns(grid.key_cols(feats, level)).select(*grid.keys(level), *[F.col(f).alias(f"_t{a}") for a, f in enumerate(feats)]),
            grid.keys(level), "inner")
        d2 = _sum([(F.col(f"_q{a}") - F.col(f"_t{a}")) * (F.col(f"_q{a}") - F.col(f"_t{a}")) for a in range(d)])
        results.append(counted(points.filter(d2 <= grid.eps2), level, F.lit(1)))
        if last:
            break
        big = partial.filter(F.col("_cnt") > enum_limit)
        parents = big.select("_qid", *[f"_q{a}" for a in range(d)],
                             *[F.col(grid.key(level, a)).alias(f"_p{a}") for a in range(d)])
        children = _cells(targets, feats, grid, level + 1).withColumns(
            {f"_p{a}": F.shiftright(F.col(grid.key(level + 1, a)), 1) for a in range(d)})
        cand = parents.join(children, [f"_p{a}" for a in range(d)], "inner").drop(*[f"_p{a}" for a in range(d)])
    union = reduce(DataFrame.unionByName, results)
    return union.groupBy("_qid", *cells).agg(F.sum("cnt").alias("cnt")).checkpoint(eager=True)


def _cell_groups(core: DataFrame, feats: Sequence[str], grid: _Grid) -> DataFrame:
    """Level-0 cells ``_n*`` with core points and ``comp``, the smallest core id of the cluster they belong to."""
    d = len(feats)
    cells = [f"_n{a}" for a in range(d)]
    keyed = core.withColumns(grid.key_cols(feats, 0))
    place = F.struct(*[F.col(f).alias(f"x{a}") for a, f in enumerate(feats)])
    # The outermost points of a cell are the likeliest to have a neighbour in the next one.
    outer = [edge(place, F.col(f)) for f in feats for edge in (F.min_by, F.max_by)]
    nodes = keyed.groupBy(*grid.keys(0)).agg(
        F.min("_id").alias("node"), F.count(F.lit(1)).alias("_cnt"), F.array(*outer).alias("_outer"),
        *[F.min(f).alias(f"_lo{a}") for a, f in enumerate(feats)], *[F.max(f).alias(f"_hi{a}") for a, f in enumerate(feats)]).checkpoint()
    left = nodes.select(F.col("node").alias("a"), F.col("_outer").alias("_mine"),
                        *[F.col(grid.key(0, a)).alias(f"_own{a}") for a in range(d)],
                        *[F.col(f"_{old}{a}").alias(f"_{new}{a}") for a in range(d) for old, new in (("lo", "a"), ("hi", "b"))])
    pairs = _cell_pairs(left, nodes, grid).filter(F.col("a") < F.col("node"))

    def close(p: Column, q: Column) -> Column:
        return _sum([(p[f"x{a}"] - q[f"x{a}"]) * (p[f"x{a}"] - q[f"x{a}"]) for a in range(d)]) <= grid.eps2

    linked = F.col("_whole") | F.exists("_mine", lambda p: F.exists("_outer", lambda q: close(p, q)))
    pairs = pairs.select("a", F.col("node").alias("b"), linked.alias("linked")).checkpoint()

    def grouped(edges: DataFrame) -> DataFrame:
        found = components(edges).withColumnRenamed("id", "node")
        return nodes.select("node").join(found, "node", "left").select(
            "node", F.coalesce("component_id", "node").alias("comp")).checkpoint()

    groups = grouped(pairs.filter("linked"))
    sides = [groups.select(F.col("node").alias(side), F.col("comp").alias(f"comp_{side}")) for side in "ab"]
    unsure = pairs.filter("not linked").join(sides[0], "a").join(sides[1], "b").filter("comp_a <> comp_b").select("a", "b").checkpoint()
    if not unsure.isEmpty():
        named = keyed.join(nodes.select(*grid.keys(0), "node"), grid.keys(0))
        left, right = (named.join(unsure.select(F.col(side).alias("node")).distinct(), "node", "left_semi") for side in "ab")
        near = range_counts(left.select(F.col("_id").alias("_qid"), *feats), right.select(F.col("_id").alias("_tid"), *feats),
                            feats, grid.eps, by_cell=True)
        found = near.join(left.select(F.col("_id").alias("_qid"), F.col("node").alias("a")), "_qid").join(
            nodes.select(F.col("node").alias("b"), *[F.col(grid.key(0, a)).alias(c) for a, c in enumerate(cells)]), cells)
        groups = grouped(pairs.filter("linked").select("a", "b").unionByName(found.select("a", "b").distinct()))
    return nodes.join(groups, "node").select(*[F.col(grid.key(0, a)).alias(c) for a, c in enumerate(cells)], "comp")


def _numbered(values: DataFrame, name: str, number: str) -> DataFrame:
    """Different values of a column with their place in ascending order, from 0; no task sorts all of them."""
    ordered = values.select(name).distinct().repartitionByRange(name).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(name)) - 1
    return ordered.withColumn("_place", place).join(F.broadcast(sizes.withColumn("_before", before)), "_part").select(
        name, (F.col("_place") + F.col("_before")).cast("int").alias(number))


def dbscan(points: DataFrame, id_col: str, feats: Sequence[str], eps: float, min_samples: int,
           with_labels: bool = True, with_counts: bool = True) -> DataFrame:
    """``(id, neighbours, point_type, label)`` for every point; noise has label -1.

    ``points`` must not hold null features (filter them first).  Clusters are
    numbered 0, 1, ... by their smallest core id; a border point takes the
    lowest cluster number among its core neighbours.  Without ``with_labels``
    the label is left out (enough for outlier detection), without
    ``with_counts`` the number of neighbours, which then need not be known for
    points in well-filled cells.
    """
    d = len(feats)
    grid = _Grid(d, eps, 0)
    ensure_checkpoint_dir(points.sparkSession)
    cells = [f"_n{a}" for a in range(d)]
    pts = points.select(F.col(id_col).alias("_id"), *feats).withColumns(
        {f"_n{a}": c for a, c in enumerate(grid.key_cols(feats, 0).values())}).checkpoint(eager=True)
    full = pts.groupBy(*cells).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") >= min_samples).select(
        *cells, F.lit(True).alias("_full"))
    placed = pts.join(full, cells, "left")
    asked = placed if with_counts else placed.filter(F.col("_full").isNull())
    counts = range_counts(asked.select(F.col("_id").alias("_qid"), *feats), pts.select(F.col("_id").alias("_tid"), *feats), feats, eps)
    typed = placed.join(counts.select(F.col("_qid").alias("_id"), F.col("cnt").alias("neighbours")), "_id", "left").withColumn(
        "_core", F.col("_full").isNotNull() | F.coalesce(F.col("neighbours") >= min_samples, F.lit(False))).checkpoint(eager=True)
    core = typed.filter("_core").select("_id", *feats)
    # Only points that are not core have to look for the core points around them.
    near = range_counts(typed.filter("not _core").select(F.col("_id").alias("_qid"), *feats),
                        core.withColumnRenamed("_id", "_tid"), feats, eps, by_cell=True).withColumnRenamed("_qid", "_id")
    if with_labels:
        groups = _cell_groups(core, feats, grid)
        groups = groups.join(_numbered(groups, "comp", "_cluster"), "comp").drop("comp").checkpoint()
        reached = near.join(groups, cells).groupBy("_id").agg(F.min("_cluster").alias("_near"))
        typed = typed.join(groups, cells, "left")
    else:
        reached = near.select("_id", F.lit(0).alias("_near")).distinct()
    typed = typed.join(reached, "_id", "left")
    kind = F.when(F.col("_core"), "core").when(F.col("_near").isNotNull(), "border").otherwise("noise")
    out = [F.col("_id").alias(id_col), *([F.col("neighbours").cast("long")] if with_counts else []), kind.alias("point_type")]
    if with_labels:
        out.append(F.when(F.col("_core"), F.col("_cluster")).otherwise(F.coalesce("_near", F.lit(-1))).cast("int").alias("label"))
    return typed.select(*out)


def min_max_scale(df: DataFrame, cols: Sequence[str], prefix: str = "scaled_") -> DataFrame:
    """Add ``<prefix><col> = (x - min) / (max - min)`` over the whole column (0 when constant).

    The minima and maxima are one scalar-subquery aggregate.
    """
    stats = df.select(F.struct(*[F.min(F.col(c).cast("double")).alias(f"mn{i}") for i, c in enumerate(cols)],
                               *[F.max(F.col(c).cast("double")).alias(f"mx{i}") for i, c in enumerate(cols)])
                      .alias("s")).scalar()
    out = {}
    for i, c in enumerate(cols):
        x, lo, hi = F.col(c).cast("double"), stats[f"mn{i}"], stats[f"mx{i}"]
        out[f"{prefix}{c}"] = shifted_ratio(x, lo, hi - lo)
    return df.withColumns(out)
