"""Near-duplicate texts by SimHash fingerprints, compared in blocks of equal bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomspark.llm.common import components, cut, groups_of, map_texts, meeting_blocks, star_edges, texts_of

HASH_SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit SimHash of the text's word shingles; 0 if it has no word.

    A-Z are lower-cased and words end at ASCII white space.  A bit is 1 if it
    is set in over half the shingles' XXH64 hashes, repeats included.  A text
    shorter than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``bits`` (the SimHash as a long) for every row; a null text has no words."""

    def run(texts: Iterator[str]) -> Iterator[tuple]:
        return ((simhash(text, shingle_words),) for text in texts)

    return map_texts(texts_of(docs, id_col, text_col), [("bits", T.LongType())], run)


def _close_pairs(max_bits: int):
    """Links between fingerprints of one pair of blocks, as stars around the smallest fingerprint."""

    def run(table: pa.Table) -> pa.Table:
        table, group, _ = groups_of(table)
        bits = table["id"].to_numpy()
        own, within = table["own"].to_numpy(), table["left"].to_numpy() == table["right"].to_numpy()
        rows, step = np.arange(len(bits)), 0
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(rows):
            step += 1
            rows = rows[rows + step < len(bits)]
            rows = rows[group[rows] == group[rows + step]]
            far = rows + step
            meet = (within[rows] | (own[rows] != own[far])) & (
                np.bitwise_count((bits[rows] ^ bits[far]).view(np.uint64)) <= max_bits)
            a, b = np.concatenate([a, bits[rows[meet]]]), np.concatenate([b, bits[far[meet]]])
            if len(a) > 500_000:
                a, b = star_edges(a, b)
        a, b = star_edges(a, b)
        return pa.table({"a": a, "b": b})

    return run


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Connected groups of fingerprints that differ in at most ``max_bits`` bits: columns ``id``, ``component_id``.

    ``prints`` has one row for each different fingerprint, in column ``id``.
    The 64 bits are split into ``max_bits + 2`` blocks.  Two close fingerprints
    agree in at least two whole blocks, so every pair of blocks is a join key;
    the fingerprints that share one are compared exactly.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = []
    for i, (x, y) in enumerate(combinations(masks, 2)):
        mask = x | y
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(i), F.col("id").bitwiseAND(F.lit(mask))))
    rows = prints.select("id", F.explode(F.array(*keys)).alias("bucket"))
    links = meeting_blocks(rows).groupBy("task").applyInArrow(_close_pairs(max_bits), "a long, b long")
    return components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``bits`` and ``component_id``,
    the smallest id of the group.  Copies share a fingerprint and meet once, as
    one fingerprint, however many they are.  Texts without words (null or
    blank) have fingerprint 0 and are grouped like all others.  A null id is
    never the smallest, unless the group has no other.
    """
    prints = cut(text_fingerprints(docs, id_col, text_col, shingle_words))
    first = cut(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    near = close_fingerprints(first.select(F.col("bits").alias("id")), max_bits)
    grouped = first.join(near.withColumnRenamed("id", "bits"), "bits", "left").withColumn(
        "component_id", F.coalesce("component_id", "bits"))
    smallest = grouped.groupBy("component_id").agg(F.min("first").alias("smallest"))
    labels = grouped.join(smallest, "component_id").select("bits", F.col("smallest").alias("component_id"))
    return prints.join(labels, "bits").select("doc_id", "bits", "component_id")
