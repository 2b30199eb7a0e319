"""Term fingerprints, integer clusters and ranked search against plain versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from anomspark.llm.exact_clusters import centroid_clusters, cluster_report
from anomspark.llm.lexical_search import ranked_documents
from anomspark.llm.term_fingerprints import compared_with_edits, fingerprint, lexicon, likeness, parse, text_fingerprints
from anomspark.llm.terms import terms_of

COLUMNS = "doc_id long, text string, range long, n int, terms string, guest boolean"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("bcdfgh") + rng.choice("aeiou") * rng.randint(1, 3) + str(int(rng.paretovariate(0.6)) % 900)
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    some = [prose(rng, rng.choice([5, 40, 150, 400])) for _ in range(120)]
    return [*some, some[3], some[3], None, "", "  \n", "one", "Ünï-code ÀÉ x2", prose(rng, 9000), some[5].upper(), "!?"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 7, t, 1, 2, "t", True) for i, t in enumerate(texts)], COLUMNS).repartition(5)


def test_fingerprints_of_edited_and_next_texts(docs, texts):
    got = {r["doc_id"]: r for r in compared_with_edits(docs).collect()}
    known = lexicon(docs)
    plain = [t or "" for t in texts]
    counts = Counter(term for t in plain for term in set(terms_of(t)))
    assert set(known) == {t for t, n in counts.items() if 0.001 * len(plain) <= n <= 0.2 * len(plain)}
    assert sorted(got) == [7 * i for i in range(len(plain))]
    for i, text in enumerate(plain):
        after = plain[(i + 1) % len(plain)]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        row = got[7 * i]
        own, changed, other = (fingerprint(terms_of(t), known) for t in (text, edited, after))
        assert (row["n_chars"], row["edited"]) == (len(text), edited)
        assert (row["fingerprint"], row["edited_fingerprint"]) == (str(own), str(changed))
        assert (row["near_edited"], row["near_next"]) == (likeness(own, changed), likeness(own, other))
        assert str(parse(str(own))) == str(own)
    prints = {r["doc_id"]: r["fingerprint"] for r in text_fingerprints(docs).collect()}
    assert prints == {i: r["fingerprint"] for i, r in got.items()}
    assert compared_with_edits(docs.where("false")).count() == text_fingerprints(docs.where("false")).count() == 0


def test_fingerprints_tell_edited_texts_from_others(docs):
    rows = [r for r in compared_with_edits(docs).collect() if r["n_chars"] > 150]
    alike = [r for r in rows if r["fingerprint"] == r["edited_fingerprint"]]
    rest = [r for r in rows if r not in alike and r["near_next"] < 1]
    assert len(rest) > 80
    assert np.mean([r["near_edited"] > r["near_next"] for r in rest]) > 0.95


def test_rows_without_or_with_repeated_ids_are_compared(spark):
    rows = [(1, "a b c d e"), (1, "a b c d f"), (None, "x y z"), (2, "k l m n o"), (None, None)]
    got = compared_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 9, r["edited"]) for r in got) == [
        (1, "a b ca b "), (1, "a b ck l "), (2, "k l m"), (9, ""), (9, "x ya ")]


def plain_clusters(rows: dict[int, list[int]], k: int, rounds: int):
    order = sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [rows[i] for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))
                for i, v in rows.items()}

    for _ in range(rounds):
        at = assign()
        for n in range(len(centres)):
            own = [rows[i] for i in rows if at[i][1] == n]
            if own:
                centres[n] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return assign(), centres


@pytest.mark.parametrize("spread", [0.2, 0.002])
def test_clusters_match_plain_integers(spark, spread):
    rng = np.random.default_rng(3)
    # Coarse values make many ties.
    x = np.concatenate([rng.standard_normal((9, 64))[rng.integers(0, 9, 300)] * 0.1 + spread * rng.standard_normal((300, 64)),
                        np.repeat(rng.standard_normal((1, 64)), 40, axis=0)])
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(x)]
    odd = [None, [0.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [], [1e300] * 64]
    df = spark.createDataFrame(rows + [(900 + i, v, 1, 2) for i, v in enumerate(odd)],
                               "vec_id long, embedding array<double>, v int, cluster int").repartition(4)
    labels, centres = plain_clusters({i: [math.floor(1024 * c) for c in v] for i, v, *_ in rows}, 8, 4)
    clusters, centroids = centroid_clusters(df, rounds=4)
    got = {r["vec_id"]: r for r in cluster_report(clusters, centroids).collect()}
    assert centroids == centres
    assert {i: (r["distance"], r["cluster"]) for i, r in got.items()} == labels
    for row in got.values():
        assert row["inertia"] == sum(d for d, _ in labels.values())
        assert row["cluster_inertia"] == sum(d for d, n in labels.values() if n == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[row["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (None, [-1.0] * 64)], "vec_id long, embedding array<float>")
    got = cluster_report(*centroid_clusters(df)).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in got) == [(0, 0), (1, 0), (2, 0)]
    assert len({r["cluster"] for r in got if r["vec_id"]}) == 1
    assert cluster_report(*centroid_clusters(df.where("false"))).count() == 0


def plain_ranks(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> list[tuple]:
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = {i: Counter(t) for i, text in texts.items() if (t := terms(text))}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def test_search_matches_a_plain_scan(docs, texts, spark):
    rng = random.Random(2)
    items = {i: prose(rng, rng.choice([1, 3, 12])) for i in range(30)}
    items |= {i + 50: " ".join(texts[i].split()[2:9]) for i in range(0, 60, 3)}
    items |= {90: texts[3], 91: None, 92: "", 93: "zzz", 94: "ÜNï one ONE", 95: texts[3]}
    table = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, doc_id int")
    want = plain_ranks({7 * i: t for i, t in enumerate(texts)}, items, 10)
    assert sorted(map(tuple, ranked_documents(docs, table).collect())) == sorted(want)
    assert sorted(map(tuple, ranked_documents(docs, table, block_items=25).collect())) == sorted(want)
    assert ranked_documents(docs.where("false"), table).count() == ranked_documents(docs, table.where("false")).count() == 0
