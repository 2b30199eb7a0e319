"""Exact ranked search for texts by the terms they share with each query, longest impact vectors first."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomspark.llm.common import cut, remove_own, texts_of
from anomspark.llm.terms import terms_of
from anomspark.session import run_dir

# Room for the vectors that a task looks at together, in numbers.
_ROOM = 2_000_000
# How many of a query's heaviest terms the coordinate bound looks at.
_FOCUS = 4
# The share of the vectors that the first buckets take, longest first.
_BUCKETS = (1 / 64, 1 / 16, 1 / 4, 1)
_RESULT = "item_id long, doc_id long, score long"


def _term_counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and the numbers and counts of those in ``vocabulary``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            totals, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found, often = np.unique(np.fromiter((known[w] for w in words if w in known), np.int32), return_counts=True)
                totals.append(len(words))
                terms.append(found)
                counts.append(often)
                ends.append(ends[-1] + len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).astype(np.int32)))
                   for values in (terms, counts))], names=["doc_id", "n", "terms", "counts"])

    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _term_weights(counted: DataFrame, size: int, documents: int) -> np.ndarray:
    """Each term's whole-number weight, from the number of documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(held), "n": held[held > 0]})

    held = np.zeros(size, np.int64)
    for row in counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row["term"]] = row["n"]
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)


def _impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, total: int, penalty: int) -> DataFrame:
    """Replace counts by whole-number impacts and add ``length``, the norm of the vector ``sqrt(weight) * impact``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            # In Python's integers, as the product may pass 64 bits.
            norms = np.array([100 - penalty + penalty * n * documents // total for n in batch.column("n").to_pylist()], np.int64)
            impacts = (10 ** 9 * counts) // (1000 * counts + 8 * np.repeat(norms, sizes))
            rows = np.repeat(np.arange(batch.num_rows), sizes)
            squares = np.bincount(rows, weights[terms] * impacts.astype(np.float64) ** 2, minlength=batch.num_rows)
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(squares)),
                 pa.ListArray.from_arrays(ends, pa.array(terms.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(impacts.astype(np.int32)))],
                names=["doc_id", "length", "terms", "impacts"])

    return counted.mapInArrow(run, "doc_id long, length double, terms array<int>, impacts array<int>").where("length > 0")


class _Queries:
    """The terms of a block of queries, as numbers, and what bounds the scores of a vector against them."""

    def __init__(self, items: list[tuple[int, np.ndarray]], weights: np.ndarray):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.terms = [terms for _, terms in items]
        self.weights = [weights[terms] for terms in self.terms]
        self.root = np.sqrt(weights.astype(np.float64))
        self.length = np.array([math.sqrt(w.sum()) for w in self.weights])
        heaviest = [terms[np.argsort(-w, kind="stable")[:_FOCUS]] for terms, w in zip(self.terms, self.weights, strict=True)]
        # Queries with few terms repeat none: the spare places point at a term without weight.
        self.focus = np.full((len(items), _FOCUS), len(weights))
        for row, terms in zip(self.focus, heaviest, strict=True):
            row[:len(terms)] = terms
        padded = np.append(self.root, 0.0)
        self.focus_weight = padded[self.focus]
        self.rest = np.sqrt(np.maximum(self.length ** 2 - (self.focus_weight ** 2).sum(axis=1), 0))


def _top(found: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of some (ids, scores), equal scores by smaller id."""
    ids, scores = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(queries: _Queries, least: np.ndarray, k: int):
    """Find in some vectors each query's ``k`` best of at least the score ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least_here = np.maximum(least, 1)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(least)
        step = max(1, _ROOM // len(queries.root))
        for batch in (whole.slice(at, step) for whole in batches for at in range(0, whole.num_rows, step)):
            lengths, ids = batch.column("length").to_numpy(), batch.column("doc_id").to_numpy()
            # Cauchy-Schwarz: no query scores more than the product of both lengths.
            active = np.flatnonzero(queries.length * lengths.max() * (1 + 1e-9) >= least_here)
            if not len(active):
                continue
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            dense = np.zeros((len(ids), len(queries.root) + 1), np.int64)
            dense[np.repeat(np.arange(len(ids)), sizes), batch.column("terms").flatten().to_numpy()] = (
                batch.column("impacts").flatten().to_numpy())
            # The heaviest coordinates count as they are, the others by Cauchy-Schwarz.
            inside, outside = np.zeros((len(ids), len(active))), np.repeat(lengths[:, None] ** 2, len(active), axis=1)
            for place in range(_FOCUS):
                part = dense[:, queries.focus[active, place]] * queries.focus_weight[active, place]
                inside += part * queries.focus_weight[active, place]
                outside -= part * part
            # Differences of large squares lose digits; leave room for them.
            outside = np.sqrt(np.maximum(outside, 0) + 1e-9 * lengths[:, None] ** 2)
            near = (inside + queries.rest[active] * outside) * (1 + 1e-9) >= least_here[active]
            for place, number in enumerate(active):
                rows = np.flatnonzero(near[:, place])
                if not len(rows):
                    continue
                scores = dense[rows[:, None], queries.terms[number]] @ queries.weights[number]
                good = scores >= least_here[number]
                if good.any():
                    best[number] = _top([best[number], (ids[rows[good]], scores[good])], k)
                    if len(best[number][0]) == k:
                        least_here[number] = max(least_here[number], best[number][1][-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(queries.ids, [len(found) for found, _ in best])),
             *(pa.array(np.concatenate(part)) for part in zip(*best, strict=True))], names=["item_id", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` best rows with their ``rank``; first within parts, so that no task holds all finds of an item."""
    best = [F.desc("score"), F.asc("doc_id")]
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*best))).where(F.col("rank") <= k)
    return parts.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best))).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, length_penalty: int = 90, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                     block_items: int = 500) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A document scores ``weight * impact`` for each different term of the item
    that it holds.  Rare terms weigh more; the impact grows with the term's
    count and falls with the document's length, the more so the higher
    ``length_penalty`` (0 to 100).  All of it is in whole numbers.

    Documents become vectors of impacts, sorted by length.  The search starts
    with the longest and drops a query as soon as no shorter vector can reach
    its ``k``-th best score; others are ruled out by their heaviest terms, and
    the rest are scored.  Items are searched in blocks of ``block_items``.

    Only scores above 0 count; equal ones are ordered by id.  Null and empty
    texts have no terms.  Items that share an id are one item with the terms of
    all.  Documents that share an id are ranked each by itself; those without
    an id are left out, as are items without one.
    """
    texts = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long")).where("doc_id is not null")
    wanted = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    wanted = wanted.where("item_id is not null").groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    rows = wanted.orderBy("item_id").toLocalIterator()
    blocks = []
    while block := [(r["item_id"], sorted({t for text in r["texts"] for t in terms_of(text)})) for r in islice(rows, block_items)]:
        blocks.append(_block(texts, [item for item in block if item[1]], k, length_penalty))
    found = blocks[0] if blocks else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for other in blocks[1:]:
        found = found.unionByName(other)
    return found


def _block(texts: DataFrame, items: list[tuple[int, list[bytes]]], k: int, penalty: int) -> DataFrame:
    """``ranked_documents`` for the terms of one block of items."""
    spark = texts.sparkSession
    vocabulary = {term: number for number, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    counted = cut(_term_counts(texts, vocabulary))
    documents, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    found = spark.createDataFrame([], _RESULT)
    if not documents or not items:
        return _ranked(found, k)
    weights = _term_weights(counted, len(vocabulary), documents)
    queries = _Queries([(i, np.array([vocabulary[t] for t in terms])) for i, terms in items], weights)
    path = run_dir(spark, "impact_vectors")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _impact_vectors(counted, weights, documents, total, penalty).repartitionByRange(
        partitions, F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")).write.parquet(path)
    vectors = spark.read.schema("doc_id long, length double, terms array<int>, impacts array<int>").parquet(path)
    ends = vectors.agg(F.percentile_approx("length", [1 - share for share in _BUCKETS], 1000), F.max("length")).first()
    least, above = np.ones(len(items), np.int64), ends[1]
    for number, low in enumerate(ends[0] or []):
        if (queries.length * above * (1 + 1e-9) < least).all():
            break
        bucket = vectors.where(F.col("length") <= above)
        if number < len(_BUCKETS) - 1:
            bucket = bucket.where(F.col("length") > low)
        found = cut(_ranked(found.unionByName(bucket.mapInArrow(_search(queries, least, k), _RESULT)), k).drop("rank"))
        # The k-th best score so far is the least that a shorter vector has to reach.
        full = found.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
        reached = {row["item_id"]: row["score"] for row in full.collect()}
        least = np.array([reached.get(i, 1) for i, _ in items], np.int64)
        above = low
    remove_own(spark, path)
    return _ranked(found, k)
