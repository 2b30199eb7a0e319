"""Toxicity scores of texts whose disguised words are restored first."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomspark.llm.common import cut, drop_newest, kept_in_worker, map_texts, texts_of

# Letters that a digit or sign can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = " .-_*'~"
# Signs around a word that can only be punctuation.
PUNCTUATION = ".,;:?\"'"
KEPT_WORDS = 300_000

_edges = re.compile(r"^[\W_]+|[\W_]+$")
_signs = re.escape("".join(c for c in LOOKALIKES if not c.isalnum()))
_signs_before, _signs_after = re.compile(rf"[{_signs}]*$"), re.compile(rf"[{_signs}]*")
_twice = re.compile(r"(.)\1")
_thrice = re.compile(r"(.)\1\1")
_all_twice = re.compile(r"(?:(.)\1)+")
_spelled_out = re.compile(r"(?<!\S)(?:\w[ .\-_*])+\w(?!\w)")


def character_model(texts: DataFrame, least_share: float = 2e-6) -> dict[tuple[str, str], float]:
    """Log probabilities of each character after the one before, from all words of ``texts``.

    A space stands for the start and end of a word.  Pairs that make up less
    than ``least_share`` of all are left out, so there are at most
    ``1 / least_share`` of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for part in (batch.column("text")[i:i + 1000] for batch in batches for i in range(0, batch.num_rows, 1000)):
            words: Counter = Counter()
            for text in part:
                words.update((text.as_py() or "").lower().split())
            if not words:
                continue
            joined = " " + " ".join(words) + " "
            codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
            often = np.repeat(np.fromiter(words.values(), np.int64), [len(w) + 1 for w in words])
            pairs, at = np.unique((codes[:-1] << 21) | codes[1:], return_inverse=True)
            total.update(dict(zip(pairs.tolist(), np.bincount(at, often).astype(np.int64).tolist(), strict=True)))
        yield pa.RecordBatch.from_pydict({"pair": pa.array(list(total), pa.int64()),
                                          "n": pa.array(list(total.values()), pa.int64())})

    counts = cut(texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    all_pairs = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") >= F.lit(all_pairs * least_share)).collect()
    after: Counter = Counter()
    for pair, n in rows:
        after[pair >> 21] += n
    return {(chr(pair >> 21), chr(pair & 0x1FFFFF)): math.log(n / after[pair >> 21]) for pair, n in rows}


def restore(word: str, model: dict[tuple[str, str], float]) -> str:
    """The likeliest reading of a disguised word, by a Viterbi search over its possible characters.

    A look-alike sign may be one of its letters, a repeated letter may count
    once, and a separator between letters may be nothing or a word's end.
    """
    unseen = -14.0
    read, paths = [], {" ": (0.0, "")}
    for i, char in enumerate(word):
        if len(paths) == 1 and char.isalpha() and not (i and word[i - 1] == char):
            # One path and one way to go on: nothing to search.
            (last, (score, _)), = paths.items()
            read.append(char)
            paths = {char: (score + model.get((last, char), unseen), "")}
            continue
        options = [(letter, -1.0) for letter in LOOKALIKES.get(char, "")]
        if char in SEPARATORS:
            options += [("", -0.5), (" ", -2.0)]
        elif char.isalpha():
            options.append((char, 0.0))
            if i and word[i - 1] == char:
                options.append(("", -1.0))
        elif not options:
            options.append(("", -2.0))
        new: dict[str, tuple[float, str]] = {}
        for last, (score, text) in paths.items():
            for letter, cost in options:
                now = score + cost + (model.get((last, letter), unseen) if letter else 0.0)
                end = letter or last
                if end not in new or now > new[end][0]:
                    new[end] = (now, text + letter)
        paths = new
        if len(paths) > 1 and i % 1000 == 999:
            paths = dict([max(paths.items(), key=lambda path: path[1])])
        if len(paths) == 1:
            # What all paths share is settled, so the cost grows with the length only.
            (last, (score, text)), = paths.items()
            read.append(text)
            paths = {last: (score, "")}
    return "".join(read) + max((score + model.get((last, " "), unseen), text) for last, (score, text) in paths.items())[1]


class _Readings(dict):
    """Features of white-space separated words: the restored words and their beginnings."""

    def __init__(self, model: dict[tuple[str, str], float], known: frozenset[str] | None = None):
        super().__init__()
        self.model, self.known = model, known
        self.known_starts = None if known is None else {f[:3] for f in known}

    def readings(self, word: str) -> Iterator[str]:
        """What a word may say: signs at its edges are punctuation or letters, doubled letters are meant or not."""
        word = word.lower()
        plain = word.strip(PUNCTUATION)
        if plain.isalpha() and not _twice.search(plain):
            yield plain
            return
        plain = _edges.sub("", word)
        start = word.find(plain) if plain else len(word)
        before, after = _signs_before.search(word[:start])[0], _signs_after.match(word[start + len(plain):])[0]
        if plain.isalpha() and not _thrice.search(plain):
            yield plain
        if plain and (not plain.isalpha() or _twice.search(plain)):
            yield restore(plain, self.model)
        if _all_twice.fullmatch(plain):
            yield plain[::2]
        # Each edge may hold letters, one letter in several signs, or none.
        for disguised in {a + plain + b for a in ("", before[-1:], before) for b in ("", after[:1], after)} - {plain}:
            yield restore(disguised, self.model)

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = []
        for part in {part: None for reading in self.readings(word) for part in reading.split()}:
            if self.known_starts is not None and f"{part}$"[:3] not in self.known_starts:
                continue
            found.append(part + "$")
            found += [part[:n] for n in range(3, min(len(part), 8) + 1)]
        if self.known is not None:
            found = [f for f in found if f in self.known]
        drop_newest(self, KEPT_WORDS)
        self[word] = value = tuple(found)
        return value

    def of(self, text: str) -> set[str]:
        words = set(text.split())
        words.update(x.replace(" ", ".") for x in _spelled_out.findall(text))
        return {f for word in words for f in self[word]}


def _features(texts: DataFrame, model: dict, known: frozenset[str] | None) -> DataFrame:
    def run(rows: Iterator[str]) -> Iterator[tuple]:
        readings = _Readings(model, known)
        return ((sorted(readings.of(text)),) for text in rows)

    return map_texts(texts, [("found", T.ArrayType(T.StringType()))], run)


def learn_markers(texts: DataFrame, labels: DataFrame, model: dict, max_markers: int = 5000,
                  max_documents: int = 20000) -> tuple[float, dict[str, float]]:
    """Fit which words and beginnings of words mark a toxic text: an intercept, and a weight for each.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  At most
    ``max_documents`` labelled texts are used, picked by a hash of the id.
    Beginnings that are significantly more frequent in toxic texts (likelihood
    ratio, corrected for the number tried) go into a sparse logistic
    regression.  Without labels of both kinds every text gets the same score.
    """
    picked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(max_documents)
    sample = cut(texts.join(F.broadcast(picked), "doc_id"))
    sizes = {row[0]: row[1] for row in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not bad or not good:
        return (4.0 if bad else -4.0), {}
    base = bad / (bad + good)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings, seen = _Readings(model), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                seen[int(toxic.as_py())].update(readings.of(text.as_py() or ""))
        for kind in (0, 1):
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(list(seen[kind]), pa.string()), "toxic": pa.array([kind] * len(seen[kind]), pa.int64()),
                "n": pa.array(list(seen[kind].values()), pa.int64())})

    counts = cut(sample.select("text", "toxic").mapInArrow(count, "feature string, toxic long, n long").groupBy(
        "feature").agg(F.sum(F.expr("n * toxic")).alias("bad"), F.sum(F.expr("n * (1 - toxic)")).alias("good")))
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    gain = 2 * (F.col("bad") * F.log(share / base)
                + F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    least = 2 * math.log(max(2, counts.count()))
    rows = counts.where(F.col("bad") > 0).withColumn("gain", gain).where((share > base) & (F.col("gain") > least)).orderBy(
        F.desc("gain"), "feature").limit(max_markers).collect()
    if not rows:
        return math.log(base / (1 - base)), {}
    names = [row["feature"] for row in rows]
    found = _features(sample, model, frozenset(names)).join(F.broadcast(picked), "doc_id")
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="found", outputCol="features").setBinary(True)
    fit = LogisticRegression(labelCol="toxic", elasticNetParam=1.0, regParam=0.0005, maxIter=100).fit(
        cut(vectors.transform(found).select("features", "toxic")))
    weights = fit.coefficients.toArray()
    return float(fit.intercept), {names[i]: float(weights[i]) for i in np.flatnonzero(weights)}


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_documents: int = 20000) -> DataFrame:
    """Score every text between 0 and 1, higher for texts like those labelled toxic.

    A character model of all texts restores look-alike signs, stretched
    letters and spelled-out words; the restored words are then scored.  Returns
    ``doc_id``, ``score`` and ``predicted`` (1 from 0.5 up) for every row.  A
    null or empty text gets the score of a text without any marker.
    """
    texts = texts_of(docs, id_col, text_col)
    model = character_model(texts)
    intercept, weights = learn_markers(texts, labels, model, max_documents=max_documents)
    known, key = frozenset(weights), uuid.uuid4().hex

    def run(rows: Iterator[str]) -> Iterator[tuple]:
        readings = kept_in_worker(key, lambda: _Readings(model, known))
        for text in rows:
            total = intercept + sum(weights[f] for f in sorted(readings.of(text)))
            yield (1 / (1 + math.exp(-max(-500.0, min(500.0, total)))),)

    scores = map_texts(texts, [("score", T.DoubleType())], run)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
