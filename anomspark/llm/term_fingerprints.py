"""Document fingerprints by I-Match: hashes of the mid-frequency terms that fall into random parts of a lexicon."""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomspark.llm.common import texts_of
from anomspark.llm.terms import terms_of

SUBSETS = 64
# A text with fewer terms in the lexicon than this is known by all its terms.
FEWEST_TERMS = 4
_COUNTED_AT_ONCE = 400_000


def lexicon(docs: DataFrame, text_col: str = "text", min_share: float = 0.001, max_share: float = 0.2) -> dict[bytes, int]:
    """Terms that stand in at least ``min_share`` and at most ``max_share`` of all documents, with a hash each.

    The lower end bounds the size: if documents have ``d`` different terms on
    average, no more than ``d / min_share`` terms can be that common.
    """
    from xxhash import xxh64_intdigest

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"term": pa.array(seen.keys(), pa.binary()),
                                               "n": pa.array(seen.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                seen.update(set(terms_of(text.as_py())))
                if len(seen) > _COUNTED_AT_ONCE:
                    yield counted()
                    seen.clear()
        yield counted()

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    n = texts.count()
    counts = texts.mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n").between(min_share * n, max_share * n)).select("term")
    return {(term := bytes(row["term"])): xxh64_intdigest(term) for row in common.toLocalIterator()}


class Fingerprint(NamedTuple):
    """Two rows of 16-bit hashes, one for each part of the lexicon; 0 where the text has no term of that part.

    The first row looks at one in ``2 ** level`` of the lexicon's terms, the
    second at half of those, so that texts of other lengths share a row.
    """

    level: int
    hashes: np.ndarray

    def __str__(self) -> str:
        return base64.b64encode(bytes([self.level]) + self.hashes.astype("<u2").tobytes()).decode()


def parse(fingerprint: str) -> Fingerprint:
    """Read a fingerprint back from its text form."""
    data = base64.b64decode(fingerprint)
    return Fingerprint(data[0], np.frombuffer(data, "<u2", offset=1).reshape(2, SUBSETS))


def fingerprint(terms: Sequence[bytes], known: dict[bytes, int]) -> Fingerprint:
    """The fingerprint of a text's terms under a lexicon.

    Enough of the lexicon is looked at to leave up to one of the text's terms
    for each of its 64 random parts.  A part's hash covers all its terms that
    the text holds, so it changes with any of them.
    """
    from xxhash import xxh64_intdigest

    found = set(map(known.get, terms))
    found.discard(None)
    if len(found) < FEWEST_TERMS:
        found = set(map(xxh64_intdigest, terms))
    ordered = np.sort(np.fromiter(found, np.uint64, len(found)))
    level = max(0, (len(ordered) - 1) // SUBSETS).bit_length()
    rows = np.zeros((2, SUBSETS), np.uint64)
    for row, at in zip(rows, (level, level + 1), strict=True):
        looked = ordered[:np.searchsorted(ordered, np.uint64((1 << 64 - at) - 1), side="right")]
        mixed = looked * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        np.add.at(row, (mixed >> np.uint64(58)).astype(np.intp), mixed | np.uint64(1))
    hashes = (rows * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)
    return Fingerprint(level, np.where(rows > 0, np.maximum(hashes, np.uint64(1)), np.uint64(0)).astype(np.uint16))


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """The share of equal hashes among the lexicon parts of which either text has a term; 1 for equal fingerprints."""
    level = max(a.level, b.level)
    if level > min(a.level, b.level) + 1:
        return 0.0
    x, y = a.hashes[level - a.level], b.hashes[level - b.level]
    used = np.count_nonzero(x | y)
    if not used:
        return float(a.level == b.level and np.array_equal(a.hashes, b.hashes))
    return np.count_nonzero((x == y) & (x > 0)) / used


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_share: float = 0.001, max_share: float = 0.2) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty, and all empty texts are alike."""
    known = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text_col, min_share, max_share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for batch in batches:
            prints = [str(fingerprint(terms_of(text.as_py()), terms)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())],
                                             names=["doc_id", "fingerprint"])

    texts = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return texts.mapInArrow(run, "doc_id long, fingerprint string")


def _followed(texts: DataFrame) -> DataFrame:
    """Rows in ranges of ``doc_id``, each range sorted and ended by a copy of the row that follows it (``guest``).

    The first range follows the last.  Ranges begin at ids that exist, so each
    row finds its follower in its own task and texts are moved once.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * partitions
    least, starts = texts.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()
    starts = np.unique(np.array([least or 0, *(starts or [])], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            at = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
            first = np.flatnonzero(starts[at] == ids.to_numpy())
            for rows, where, guest in ((batch, at, False),
                                       (batch.take(pa.array(first)), (at[first] - 1) % len(starts), True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where, pa.int64()), pa.array(np.full(len(where), guest)), rows.column("doc_id"),
                     rows.column("text")], names=["range", "guest", "doc_id", "text"])

    dealt = texts.mapInArrow(deal, "range long, guest boolean, doc_id long, text string")
    return dealt.repartition(partitions, "range").sortWithinPartitions("range", "guest", "doc_id", "text")


def compared_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_share: float = 0.001, max_share: float = 0.2) -> DataFrame:
    """How well fingerprints stand up to a heavy edit, and how rarely they take other texts for copies.

    In the edit, the last half of a text's characters gives way to as many of
    the following document's first ones (all of them, if it has fewer).  The
    row with the next larger id follows; the first follows the last.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited`` (the
    edited text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness of the text's fingerprint to those of the
    edited text and of the following document.  A null text counts as empty.
    Rows that share an id follow each other by their text; rows without an id
    come last, as if they had the largest possible one.
    """
    largest = np.iinfo(np.int64).max
    texts = texts_of(docs, id_col, text_col).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(largest))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text_col, min_share, max_share))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, terms = None, known.value
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            rows = []
            for place, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                here = (place, doc_id, text, fingerprint(terms_of(text), terms))
                if before is not None and before[0] == place:
                    _, last_id, last, own = before
                    half = len(last) // 2
                    edited = last[:len(last) - half] + text[:half]
                    changed = fingerprint(terms_of(edited), terms)
                    rows.append((None if last_id == largest else last_id, len(last), edited, str(own), str(changed),
                                 likeness(own, changed), likeness(own, here[3])))
                before = None if guest else here
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.string()] * 3,
                                                          pa.float64(), pa.float64()), strict=True)],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _followed(texts).mapInArrow(
        compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
