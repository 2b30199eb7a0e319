"""Removal of passages that repeat an earlier one, found by doubling the length of repeated windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomspark.llm.common import free_other_stages, texts_of

# Texts of about this many bytes are hashed together; a longer text is taken alone.
PIECE_BYTES = 1_000_000
BLOCK_BYTES = 1 << 15
IN_WORD = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, in place."""
    x *= ODD
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


# Values of all bytes at the first places of a word, which nearly all words end within.
COMMON = _mixed(np.arange(64 << 8, dtype=np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and where each text's words begin and end among them.

    A word's hash is the sum of one random-looking value for each of its bytes
    and their places, so whole blocks of text are hashed at once.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = IN_WORD[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = offsets[offsets < len(data)]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    hashes = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data), BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, len(data))
        i, j = max(np.searchsorted(starts, low, "right") - 1, 0), np.searchsorted(starts, high)
        if i == j:
            continue
        # The first word may have begun in the block before.
        here = np.maximum(starts[i:j], low)
        place = np.arange(here[0], high) - np.repeat(starts[i:j], np.diff(here, append=high))
        place <<= 8
        place |= data[here[0]:high]
        values = COMMON[place] if place.max() < len(COMMON) else _mixed(place.view(np.uint64))
        values *= solid[here[0]:high]
        hashes[i:j] += np.add.reduceat(values, here - here[0])
    return hashes, np.searchsorted(starts, offsets)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the windows made of each ``left`` window and the ``right`` one that follows it."""
    x = left * ODD ^ (right + (left >> np.uint64(29)))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words, by start, made by doubling and one overlapping step."""
    reached = 1
    while reached < length:
        step = min(reached, length - reached)
        hashes = _joined(hashes[:-step], hashes[step:])
        reached += step
    return hashes


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbouring hashes stands, the first one if equal."""
    at = np.arange(len(hashes))
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        reached += step
    return at


def _full_windows(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie in one text, and the number of that text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.arange(len(text))
    whole = start + window <= bounds[1:][text]
    return start[whole], text[whole]


def _by_pieces(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``function`` on rows whose texts have about ``PIECE_BYTES`` together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        free_other_stages()
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
                if (result := function(batch.slice(start, end - start))) is not None:
                    yield result
                start = end

    return df.mapInArrow(run, schema)


def _later_copies(texts: DataFrame) -> DataFrame:
    """Ids of the texts that stand whole in a document with a smaller id."""
    digests = texts.select("doc_id", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("doc_id > first").select("doc_id").distinct().withColumn(
        "is_copy", F.lit(True))


def _with_values(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Texts with the array of their ``hash`` values; the texts stay where they are."""
    lists = hashes.groupBy("doc_id").agg(F.collect_list("hash").alias("found"))
    return texts.join(lists.hint("shuffle_hash"), "doc_id", "left")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = 20, first_length: int = 10) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts earlier in the table.

    Earlier means in a document with a smaller id, or further up in the same
    document.  Words end at ASCII white space and are compared unchanged.
    Windows are judged on the input, not on what is left of it.

    The search begins with windows of ``first_length`` words.  Of those inside
    a longer window only the one with the smallest hash has to be looked up,
    as equal windows share it.  Where it repeats, the window is extended to
    twice the length and looked up again, until it has ``window`` words.
    Whole copies of an earlier text are known by their digest and left out.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by one space.  A null text has no words.
    A row without an id keeps all its words and hides none.  Ids should be
    unique: rows that repeat both id and text are one document, each kept.
    """
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    texts = texts_of(docs, id_col, text_col)
    nameless, texts = texts.where("doc_id is null"), texts.where("doc_id is not null")
    copies = _later_copies(texts)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every step below reads the texts from this one exchange.
    texts = texts.repartition(partitions, "doc_id").join(copies.hint("shuffle_hash"), "doc_id", "left")

    repeated = None
    for level, length in enumerate(lengths):
        before = lengths[level - 1] if level else None
        source = texts if repeated is None else _with_values(texts, repeated)
        source = source.where("is_copy is null" + (" and found is not null" if level else ""))

        def look_up(piece: pa.RecordBatch, length=length, before=before) -> pa.RecordBatch | None:
            words, bounds = word_hashes(piece.column("text"))
            start, text = _full_windows(bounds, window)
            if not len(start):
                return None
            if before:
                # Only windows that hold a repeated window of the level before go on.
                shorter = window_hashes(words, before)
                found = piece.column("found").flatten().to_numpy().view(np.uint64)
                held = np.isin(shorter[_least(shorter, window - before + 1)[start]], found)
                start, text = start[held], text[held]
            hashes = window_hashes(words, length)
            chosen = _least(hashes, window - length + 1)[start]
            new = np.diff(chosen, prepend=-1) != 0
            chosen, text = hashes[chosen[new]], text[new]
            # A window may also repeat inside its own document.
            _, one, counts = np.unique(chosen + text.astype(np.uint64) * ODD, return_index=True, return_counts=True)
            return pa.record_batch({"hash": chosen[one].view(np.int64), "doc_id": piece.column("doc_id").cast(
                pa.int64()).take(pa.array(text[one])), "often": counts > 1})

        columns = ["doc_id", "text"] + ["found"] * bool(level)
        looked = _by_pieces(source.select(*columns), look_up, "hash long, doc_id long, often boolean")
        shared = looked.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"),
                                            F.max("often").alias("within")).where("n > 1 or within")
        repeated = looked.join(shared, "hash")
        if length == window:
            # The first document that has a window keeps it, but for repeats inside itself.
            repeated = repeated.where("doc_id > first or often").withColumn("hash", F.expr("if(doc_id > first, hash, null)"))
        repeated = repeated.select("doc_id", "hash")

    def strip(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = [text.split() for text in piece.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
        lengths = np.array([len(w) for w in words])
        removed = np.where(piece.column("is_copy").fill_null(False).to_numpy(zero_copy_only=False) & (lengths >= window), lengths, 0)
        kept = [b"" if gone else b" ".join(w) for w, gone in zip(words, removed, strict=True)]
        # Documents without a list of repeated windows stay as they are.
        listed = np.flatnonzero(piece.column("found").is_valid().to_numpy(zero_copy_only=False))
        if len(listed):
            some = piece.take(pa.array(listed))
            hashes, bounds = word_hashes(some.column("text"))
            start, text = _full_windows(bounds, window)
            keys = window_hashes(hashes, window)[start] + text.astype(np.uint64) * ODD
            found = some.column("found")
            owner = np.repeat(np.arange(len(listed)), found.value_lengths().to_numpy()).astype(np.uint64)
            hidden = np.isin(keys, found.flatten().to_numpy().view(np.uint64) + owner * ODD)
            again = np.ones(len(keys), bool)
            again[np.unique(keys, return_index=True)[1]] = False
            start = start[hidden | again]
            edges = np.bincount(start, minlength=len(hashes) + 1) - np.bincount(start + window, minlength=len(hashes) + 1)
            keep = np.cumsum(edges)[:-1] == 0
            for i, low, high in zip(listed, bounds[:-1], bounds[1:], strict=True):
                if not (stay := keep[low:high]).all():
                    removed[i] = high - low - np.count_nonzero(stay)
                    kept[i] = b" ".join(compress(words[i], stay.tolist()))
        return pa.record_batch({"doc_id": piece.column("doc_id").cast(pa.int64()), "n_words": lengths,
                                "n_removed": removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    source = _with_values(texts, repeated).select("doc_id", "text", "is_copy", "found")
    nameless = nameless.selectExpr("doc_id", "text", "false as is_copy", "cast(null as array<bigint>) as found")
    return _by_pieces(source.unionByName(nameless), strip, "doc_id long, n_words long, n_removed long, kept string")
