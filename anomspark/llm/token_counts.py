"""Token counts by a shared table of frequent words and a cache of the rest in each worker."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomspark.llm.common import drop_newest, kept_in_worker, map_texts, texts_of

KEPT_WORDS = 600_000


def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _single_spaced(text: str) -> bool:
    """Whether the text is words with one space between them; only then are they encoded one by one."""
    return not ("  " in text or text[:1] == " " or text[-1:] == " " or "▁" in text)


def frequent_words(texts: DataFrame, size: int = 65536, per_task: int = 30000) -> list[str]:
    """The ``size`` words that stand most often in all texts, as far as each task's ``per_task`` commonest tell.

    Every task counts all its words and reports only its commonest, so the
    words themselves are never shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update((text.as_py() or "").split(" "))
            if len(seen) > KEPT_WORDS:
                seen = Counter(dict(seen.most_common(KEPT_WORDS // 2)))
        words = seen.most_common(per_task)
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in words], pa.string()),
                                          "n": pa.array([n for _, n in words], pa.int64())})

    counts = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 table_size: int = 65536) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, as SentencePiece encodes it whole.

    No piece of the model goes on after a space, so a text has as many tokens
    as its words.  The lengths of the ``table_size`` most frequent words are
    sent to all workers; other words are encoded once by each worker that meets
    them.  Texts with runs of spaces, or spaces at an end, are encoded whole.
    A null text counts as empty.
    """
    texts = texts_of(docs, id_col, text_col)
    words = frequent_words(texts, table_size)
    table = docs.sparkSession.sparkContext.broadcast(
        dict(zip(words, map(len, _processor(model_file).encode(words, num_threads=1)), strict=True)))

    def run(rows: Iterator[str]) -> Iterator[tuple]:
        frequent = table.value
        processor, rare = kept_in_worker(model_file, lambda: (_processor(model_file), {}))
        for text in rows:
            if not _single_spaced(text):
                yield len(text.encode()), len(processor.encode(text))
                continue
            counts = list(map(frequent.get, parts := text.split(" ")))
            if None in counts:
                missed = [word for word, n in zip(parts, counts, strict=True) if n is None]
                drop_newest(rare, KEPT_WORDS)
                new = list(set(missed).difference(rare))
                rare.update(zip(new, map(len, processor.encode(new, num_threads=1)), strict=True))
                yield len(text.encode()), sum(filter(None, counts)) + sum(map(rare.__getitem__, missed))
            else:
                yield len(text.encode()), sum(counts)

    return map_texts(texts, [("n_bytes", T.LongType()), ("n_tokens", T.LongType())], run)
