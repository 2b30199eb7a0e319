"""Training sequences of a fixed length, filled with documents that lie close together on a Hilbert curve."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomspark.llm.common import texts_of
from anomspark.llm.tokens import word_encoder

DIMENSIONS, BITS = 3, 16


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of points with coordinates from 0 to 2**bits - 1, one point a row."""
    x = np.ascontiguousarray(points.T, np.int64)
    n = len(x)
    # Undo the turns and reflections of each finer cube, then take the Gray code apart.
    for bit in (1 << k for k in range(bits - 1, 0, -1)):
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << k for k in range(bits - 1, 0, -1)):
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> k) & 1)
    return keys


def _point(text: str) -> list[float]:
    """The text's word counts, projected to a few dimensions by the words' hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    sums = [float(((hashes >> np.uint32(10 * i)) & np.uint32(1023)).sum()) - 511.5 * len(words) for i in range(DIMENSIONS)]
    # A sum over n words has a spread of 296 * sqrt(n).
    return [s / (296 * max(1.0, len(words)) ** 0.5) for s in sums] if words else [0.0] * DIMENSIONS


def packed_sequences(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     length: int = 2048, end_id: int = 1, task_bytes: int = 16 << 20) -> DataFrame:
    """Fill sequences of ``length`` tokens with the documents in the order of their Hilbert keys.

    Each document is its text's ids and then ``end_id``.  It is cut wherever a
    sequence is full, so only the last sequence of each task's stretch of the
    curve has room left; a task packs about ``task_bytes`` of text.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is one piece with the end id; repeated rows are packed each.
    """
    texts = texts_of(docs, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    kind = texts.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind)] + [T.StructField(n, T.LongType()) for n in ("start", "length")]
                          + [T.StructField("ids", T.BinaryType())]
                          + [T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array([_point(text.as_py() or "") for text in batch.column("text")]).reshape(-1, DIMENSIONS)
            scaled = ((np.tanh(points / 4) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(scaled))],
                                             names=["doc_id", "text", "curve_key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        sequence, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                while start < total:
                    take = min(length - filled, total - start)
                    rows.append((doc_id, start, take, ids[4 * start:4 * (start + take)], total, sequence, filled))
                    start, filled = start + take, filled + take
                    if filled == length:
                        sequence, filled = sequence + 1, 0
            out = to_arrow_schema(schema)
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                              zip(zip(*rows, strict=True), out, strict=True)] if rows else
                                             [pa.array([], field.type) for field in out], schema=out)

    keyed = texts.mapInArrow(key, T.StructType([*texts.schema.fields, T.StructField("curve_key", T.LongType())]))
    ordered = keyed.repartitionByRange(int(size // task_bytes) + 1, "curve_key", "doc_id").sortWithinPartitions(
        "curve_key", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(pack, schema)
