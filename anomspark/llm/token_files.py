"""Token ids stored as canonical Huffman codes, in blocks that are decoded on their own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomspark.llm.common import cut, texts_of
from anomspark.llm.tokens import word_encoder

MAX_BITS = 16
BLOCK = 512
CHUNK_TOKENS = 1 << 20
CHUNKS = ("part long, chunk long, n_ids long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, "
          "payload binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of the best prefix code with no code over ``max_bits``, for symbols with these counts (package-merge)."""
    order = np.argsort(counts, kind="stable")
    weights, n = counts[order].astype(np.int64), len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    levels, items = [], weights
    for _ in range(max_bits):
        leaf = np.concatenate([np.ones(n, bool), np.zeros(len(items) - n if levels else 0, bool)])
        sort = np.argsort(items, kind="stable")
        items, leaf = items[sort], leaf[sort]
        levels.append(leaf)
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([weights, pairs])
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        lengths[:leaves] += 1
        take = 2 * (take - leaves)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: shorter ones first, ids in ascending order within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order].astype(np.int64)
        # In a table of all MAX_BITS-bit strings each code owns the strings that begin with it.
        owned = np.int64(1) << (MAX_BITS - lengths)
        first = np.cumsum(owned) - owned
        top = int(ids.max()) + 1 if len(ids) else 1
        self.length, self.code = np.zeros(top, np.uint64), np.zeros(top, np.uint64)
        self.length[ids], self.code[ids] = lengths, first
        self.symbols = np.zeros(1 << MAX_BITS, np.uint32)
        self.steps = np.ones(1 << MAX_BITS, np.int64)
        self.symbols[:owned.sum()], self.steps[:owned.sum()] = np.repeat(ids, owned), np.repeat(lengths, owned)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string, and the bit at which every ``BLOCK``-th id begins."""
        lengths = self.length[ids]
        starts = np.cumsum(lengths) - lengths
        word, shift = (starts >> np.uint64(5)).astype(np.int64), starts & np.uint64(31)
        # A code lies in one 32-bit word or runs over into the next.
        wide = self.code[ids] << (np.uint64(64 - MAX_BITS) - shift)
        words = np.zeros(int(word[-1]) + 3, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(wide >> np.uint64(32), first)
        over = wide & np.uint64(0xFFFFFFFF)
        runs = over != 0
        words[word[runs] + 1] |= over[runs]
        return words.astype(">u4").tobytes(), starts[::BLOCK].astype(np.int64)

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit string; all blocks are read side by side, one id of each at a time."""
        words = np.frombuffer(payload, ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at, out = checkpoints.copy(), np.empty((min(BLOCK, n), len(checkpoints)), np.uint32)
        for step in range(len(out)):
            if step and step == n - (len(at) - 1) * BLOCK and len(at) == len(checkpoints):
                at = at[:-1]  # the last block ends here
            key = (pairs[at >> 5] >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)
            key = key.astype(np.int64)
            out[step, :len(at)] = self.symbols[key]
            at = at + self.steps[key]
        return out.T.reshape(-1)[:n]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, task_bytes: int = 16 << 20) -> None:
    """Write the ids of all texts, each followed by ``end_id``, below ``path`` in ascending order of document id.

    ``path/codes`` holds each id's code length, fitted to its count in all
    texts.  ``path/ids`` holds chunks of about a million ids: the documents in
    it, the bit string, and the bit at which every 512th id begins.  A null
    text counts as empty; rows without an id come first.
    """
    texts = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        held: list[bytes] = []
        names: list[int | None] = []
        chunk = size = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": [part], "chunk": [chunk], "n_ids": [size], "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "doc_tokens": [[len(x) // 4 for x in held]], "plain": [pa.compress(b"".join(held), "zstd", asbytes=True)]})

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text")), strict=True):
                held.append(ids + end)
                names.append(doc_id)
                size += len(held[-1]) // 4
                if size >= CHUNK_TOKENS:
                    yield flush()
                    held, names, chunk, size = [], [], chunk + 1, 0
        if held:
            yield flush()

    # The codes need the counts of all ids, so the ids are saved first: each text is encoded once.
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    chunks = cut(texts.repartitionByRange(int(size // task_bytes) + 1, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, "part long, chunk long, n_ids long, doc_ids array<long>, doc_tokens array<long>, plain binary"))

    def ids_in(plain: pa.BinaryScalar, n_ids: pa.Int64Scalar) -> np.ndarray:
        return np.frombuffer(pa.decompress(plain.as_buffer(), 4 * n_ids.as_py(), "zstd"), "<u4")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                found = np.bincount(ids_in(*row), minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "n": pa.array(total[ids], pa.int64())})

    rows = chunks.select("plain", "n_ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n")).orderBy("id").collect()
    ids = np.array([row[0] for row in rows], np.int64)
    lengths = code_lengths(np.array([row[1] for row in rows], np.int64))
    spark = docs.sparkSession
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths, strict=True)], "id long, length int").coalesce(
        1).write.parquet(f"{path}/codes")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                payload, checkpoints = book.encode(ids_in(row.column("plain")[0], row.column("n_ids")[0]))
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:-1], pa.array([checkpoints], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                    names=[*row.schema.names[:-1], "checkpoints", "payload"])

    chunks.mapInArrow(shorten, CHUNKS).write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files below ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()
    ids, lengths = np.array([c["id"] for c in codes], np.int64), np.array([c["length"] for c in codes], np.int64)
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/ids")
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.expr("sum(n) over (order by part) - n").alias("before"))
    within = chunks.select("part", "chunk", F.expr(
        "sum(n_ids) over (partition by part order by chunk) - n_ids").alias("inside"))
    starts = within.join(parts, "part").select("part", "chunk", (F.col("before") + F.col("inside")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                data = book.decode(row["payload"], np.array(row["checkpoints"], np.int64), row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                begins = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(begins + row["start"], pa.int64()),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids": pa.array([data[4 * a:4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary())})

    return chunks.join(starts, ["part", "chunk"]).select(
        "start", "n_ids", "doc_ids", "doc_tokens", "checkpoints", "payload").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")
