"""Shards of near-equal bytes, tokens and rows, packed by the dot product with the room left."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomspark.llm.common import cut, texts_of

MEASURES = ["size", "tokens", "rows"]


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, largest items first, where its dot product with the room left is highest.

    ``items`` has one row per item and one column per measure, each as a share
    of the measure's total.
    """
    room = np.full((shards, items.shape[1]), 1 / shards)
    chosen = np.zeros(len(items), int)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(room @ items[i])
        room[chosen[i]] -= items[i]
    return chosen


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8,
                    bins: int = 4096) -> DataFrame:
    """Put every document into one of ``shards`` shards, so that bytes, tokens and rows are near equal in all.

    Equal texts form a group and go to one shard, unless the group holds over
    an eighth of a shard's share; then it is split into pieces below that.
    Groups over ``1 / bins`` of a total (at most three times ``bins`` of them)
    are placed one by one; the others are first gathered into ``bins`` items by
    a hash, so the list to place stays small however long the table is.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes and one
    more), ``text_crc32``, ``shard`` and ``slot``, the gapless place in the
    shard.  Tokens are words between white space.  A null text counts as empty.
    """
    texts = texts_of(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    base = cut(texts.select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.md5("text").alias("text_key")))
    sums = [F.sum(m).alias(m) for m in MEASURES]
    totals = [max(1, total or 0) for total in base.agg(*sums).first()]
    share = F.greatest(*(F.col(m) / F.lit(total) for m, total in zip(MEASURES, totals, strict=True)))
    large = cut(base.groupBy("text_key").agg(*sums).withColumn("share", share).where(F.col("share") > 1 / bins).select(
        "text_key", F.ceil(F.col("share") * 8 * shards).cast("int").alias("pieces")))

    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("string")
    item = F.when(F.col("pieces").isNotNull(), F.concat_ws(":", "text_key", piece)).otherwise(
        F.pmod(F.xxhash64("text_key"), F.lit(bins)).cast("string"))
    dealt = base.join(F.broadcast(large), "text_key", "left").withColumn("item", item)
    items = dealt.groupBy("item").agg(*sums).orderBy("item").collect()
    chosen = place(np.array([[row[m] for m in MEASURES] for row in items], float).reshape(-1, 3) / totals, shards)
    plan = docs.sparkSession.createDataFrame(
        [(row["item"], int(shard)) for row, shard in zip(items, chosen, strict=True)], "item string, shard int")
    placed = dealt.join(F.broadcast(plan), "item").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(1024)))

    # Slots: rows are numbered inside 1024 parts of each shard, behind the rows of the parts before.
    before = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select("shard", "part", F.expr(
        "sum(n) over (partition by shard order by part) - n").alias("before"))
    numbered = placed.withColumn("place", F.expr(
        "row_number() over (partition by shard, part order by doc_id, text_crc32) - 1"))
    return numbered.join(F.broadcast(before), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))
