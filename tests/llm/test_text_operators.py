"""Document operators against brute force on small made-up tables, with nulls, blanks, repeats and clashing columns."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from anomspark.llm import tokens
from anomspark.llm.decontamination import leaked_items
from anomspark.llm.fingerprints import near_duplicates, simhash
from anomspark.llm.main_text import main_text, main_texts
from anomspark.llm.packing import hilbert_keys, packed_sequences
from anomspark.llm.passages import repeated_passages, word_hashes
from anomspark.llm.sharding import balanced_shards, place
from anomspark.llm.token_counts import token_counts
from anomspark.llm.token_files import Codebook, code_lengths, read_token_files, write_token_files
from anomspark.llm.tokens import WordEncoder, tokenizer_path
from anomspark.llm.toxicity import _Readings, restore, toxicity_scores

COLUMNS = "doc_id long, text string, bucket string, hash long, size int, id int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("abcdefgh") + rng.choice("xyz") * rng.randint(1, 3) + str(rng.randint(0, 40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    some = [prose(rng, rng.choice([3, 30, 120])) for _ in range(40)]
    shared = prose(rng, 60)
    some += [f"{prose(rng, 10)} {shared}\n{prose(rng, 15)}" for _ in range(6)]
    some += [some[3]] * 5 + [some[1] + " end", "ha " * 70, None, "", "  \n\t ", "one", prose(rng, 9000)]
    return some


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "b", 7, None, 1) for i, t in enumerate(texts)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    bits = [simhash(t or "", 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(bits)) if ((bits[i] ^ bits[j]) & (1 << 64) - 1).bit_count() <= 3)
                 for i in range(len(bits))]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["bits"] for i in range(len(texts))] == bits
    assert near_duplicates(empty).count() == 0


def test_passages_match_a_plain_scan(docs, empty, texts, spark):
    got = {r["doc_id"]: r for r in repeated_passages(docs, window=20).collect()}
    seen: set = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        cut = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                cut.update(range(start, start + 20))
            seen.add(window)
        assert got[i]["kept"] == " ".join(w for j, w in enumerate(words) if j not in cut)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(cut))
    assert repeated_passages(empty).count() == 0
    nameless = spark.createDataFrame([(None, "a " * 50)], "doc_id long, text string")
    assert repeated_passages(nameless).first()["n_removed"] == 0


def test_words_have_one_hash_wherever_they_stand():
    words = ["a", "b", "ab", "ba", "é", "x" * 100, "x" * 101, "y" * 70_000, "z" * 69_999 + "y", "\xa0"]
    rng = random.Random(2)
    texts = [None, "", " \n", *words, "  ".join(rng.choices(words, k=30)), " " * 40_000 + "ab\x0bba\t"]
    hashes, bounds = word_hashes(pa.array(["left out", *texts])[1:])
    seen = {}
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        split = (text or "").encode().split()
        assert end - start == len(split)
        for word, value in zip(split, hashes[start:end].tolist(), strict=True):
            assert seen.setdefault(word, value) == value
    assert len(seen) == len(set(seen.values())) == len(words)


def test_leaks_are_found_with_other_values(spark, empty):
    items = spark.createDataFrame([
        (1, "A train with 12 wagons leaves Paris at 60 km per hour and carries 12 crates to the harbour"),
        (2, "the quick brown fox jumps over a lazy dog while seven birds sing in the old oak tree"),
        (3, None), (4, "")], "item_id long, text string")
    rows = [(1, "Well: a train with 35 wagons leaves Lyon at 80 km per hour and carries 35 crates to the harbour, they said"),
            (2, "Well: a train with 35 wagons leaves Lyon at 80 km per hour and carries 99 crates to the harbour, they said"),
            (3, "He wrote the quick brown fox jumps over a lazy dog while seven birds sing in the old oak tree yesterday"),
            (4, "a train is late and the dog sleeps"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(9))
    got = {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, items).collect()}
    assert got == {(1, 1), (3, 2)}
    assert leaked_items(empty, items).count() == 0
    assert leaked_items(docs, items.where("false")).count() == 0


def found_leaks(spark, items: list[str], texts: list[str]) -> set[int]:
    """Numbers of the texts in which an item is found."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"] for r in leaked_items(docs, benchmark).collect()}


def test_leaks_fit_any_item_of_a_template(spark):
    item = "a farmer picks {} apples and {} pears and then sells all of the fruit at the market"
    texts = [item.format(3, 5), item.format(31, 52), item.format(4, 7)]
    assert found_leaks(spark, [item.format(22, 22), item.format(31, 52)], texts) == {0, 1, 2}
    assert found_leaks(spark, [item.format(2, 2)], texts) == {0, 1, 2}


def test_leaks_rich_in_numbers_are_found_word_for_word(spark):
    texts = ["Please tell me: What is 12 * 7 + 3? I do not know", "What is 12 * 8 + 3?", "what was it"]
    assert found_leaks(spark, ["What is 12 * 7 + 3?"], texts) == {0}


def test_leaks_with_other_names_at_sentence_starts(spark):
    item = ("{0} has 5 red apples. {0} eats 2 apples. {0} buys 4 pears. {0} gives 3 away. "
            "How many fruits does {0} have now?")
    assert found_leaks(spark, [item.format("Anna")], [item.format("Ben"), "Ben has nothing. Anna has 5 red books."]) == {0}


def test_sequences_hold_every_id_once(docs, empty, texts):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    pieces = packed_sequences(docs, path, length=64).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert filled.get(p["sequence_id"], 0) == p["offset"]
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1)
    assert packed_sequences(empty, path).count() == 0


def test_hilbert_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(3)
    for counts in ([5], [1, 1], [1, 1, 2, 3, 5, 8, 13, 21, 34], rng.integers(1, 1000, 300)):
        lengths = code_lengths(np.array(counts))
        assert (0.5 ** lengths.astype(float)).sum() == pytest.approx(1.0 if len(counts) > 1 else 0.5)
    steep = code_lengths(np.array([2 ** i for i in range(30)]))
    assert steep.max() <= 16
    ids = rng.integers(0, 50, 5000)
    book = Codebook(np.arange(50), code_lengths(np.bincount(ids, minlength=50)))
    for n in (1, 511, 512, 513, 1024, 5000):
        assert (book.decode(*book.encode(ids[:n]), n) == ids[:n]).all()


def test_token_files_give_back_all_ids(spark, docs, empty, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    write_token_files(docs, path, f"{tmp_path}/full")
    got = {r["doc_id"]: r for r in read_token_files(spark, f"{tmp_path}/full").collect()}
    start, library = 0, Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)
    write_token_files(empty, path, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_token_counts_equal_the_library(docs, empty, texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, path, table_size=20).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    assert token_counts(empty, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_and_their_parts_are_kept_together(name):
    encoder = WordEncoder(tokenizer_path(name))
    for text in ("a word, a word", "word's\tworth 12 \u00fcber  \u00dcber,word", " ", "a\x7fb \u4f60\u597d!"):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want
    assert "," in encoder.words


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_are_encoded_like_each_alone(name, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 5000)
    encoder, rng = WordEncoder(tokenizer_path(name)), random.Random(4)
    # Made-up texts of characters at which tokenizers split.
    pieces = [*"ast'dm.,_-1\0", *"  \n\xa0\u3000\x85\x1c", "re", "'ll", "ve", "\r\n", "\u00e9", "e\u0301", "\u00b2", "\u4f60",
              "\U0001f600", "\u0663", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(5000)), None]
    got = list(encoder.encode_all(pa.array(["left out 's", *texts])[1:]))
    want = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_only_parts_of_words_are_kept():
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    list(encoder.encode_all(pa.array(["river, river. (river) river's\nriver", "river!"])))
    assert len(encoder.words) == len(["river", ",", "\u0120river", ".", "\u0120(", ")", "'s", "\n", "!"])


def test_shards_are_even_and_keep_copies_together(spark, docs, empty, texts):
    rows = balanced_shards(docs, shards=2).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert balanced_shards(empty).count() == 0
    even = spark.createDataFrame([(i, "same") for i in range(8000)], "doc_id long, text string")
    sizes = [r["count"] for r in balanced_shards(even, shards=4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes)
    assert sorted(np.bincount(place(np.full((8, 3), 1 / 8), 4))) == [2, 2, 2, 2]


def test_disguised_words_count_as_toxic(spark, empty):
    # Made-up documents and labels: "blorg" marks the toxic ones.
    rng = random.Random(2)
    plain = ["the garden was quiet and the river ran slowly past the old mill", "a good morning for bread and tea",
             "blorg is what they shouted at the blorg over there"]
    rows = [(i, " ".join(rng.sample(plain[i % 2].split(), 6)) + (" blorg" if i % 3 == 0 else "")) for i in range(300)]
    rows += [(1000, "you bl0rg"), (1001, "you blooooorg"), (1002, "quiet river"), (1003, None), (1004, "")]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit(1))
    got = {r["doc_id"]: r["predicted"] for r in toxicity_scores(docs, labels).collect()}
    assert [got[i] for i in range(1000, 1005)] == [1, 1, 0, 0, 0]
    assert sum(got[i] == (i % 3 == 0) for i in range(300)) == 300
    assert toxicity_scores(docs, labels.where("false")).where("predicted = 1").count() == 0
    assert toxicity_scores(empty, labels).count() == 0
    assert restore("h.e.l.l.o", {}) in ("hello", "helo")


def test_spelled_out_words_of_any_length_are_read():
    # Made-up insult, spelled out within more than 50 letters and as a short word.
    readings = _Readings({})
    assert "blorg" in readings.of(" ".join("blorg" + "thequietriver" * 6))
    assert "zug$" in readings.of("you z u g there")
    assert len(restore("ab.c" * 50000, {})) == 150000


def test_signs_at_edges_and_doubled_letters_are_read():
    # Made-up disguises of made-up insults.
    readings = _Readings({})
    for text, word in [("$norf", "snorf"), ("'$norf!'", "snorf"), ("!norf", "inorf"), ("ga$$", "gass"), ("@$$", "ass"),
                       ("bblloorrgg", "blorg"), ("blorg!", "blorg"), ("$$$norf", "snorf")]:
        assert word + "$" in readings.of(text)


def test_plain_words_are_not_searched_for_disguises(monkeypatch):
    def fail(word, model):
        raise AssertionError(word)

    monkeypatch.setattr("anomspark.llm.toxicity.restore", fail)
    monkeypatch.setattr("anomspark.llm.toxicity._edges", None)
    every, some = _Readings({}), frozenset({"ab$", "wor", "words$"})
    assert every['"Words,'] == ("words$", "wor", "word", "words")
    assert [_Readings({}, some)[w] for w in ("Ab.", "words", "wo", "other")] == [("ab$",), ("words$", "wor"), (), ()]


def test_main_text_of_marked_and_unmarked_pages(spark):
    long = "A sentence that goes on for a while, so that it counts as text of the page. " * 2
    page = (f"<html><title>T</title><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy</div><article><h1>Title</h1><p>{long}"
            "<p>Short &amp; sweet.<script>var t='</p>'</script><aside>More</aside><p>End.</article><div id=comments>No!</div>"
            "<footer>(c)</footer>")
    assert main_text(page) == f"Title\n\n{long.strip()}\n\nShort & sweet.\n\nEnd."
    assert main_text(page.replace("article", "div")).startswith(f"Title\n\n{long.strip()}")
    assert main_text("") == "" and main_text("<p>a < b</p>") == "a < b"
    pages = spark.createDataFrame([(1, "u", None), (2, None, "<p>x"), (None, "v", "")], "page_id long, url string, html string")
    assert {(r["page_id"], r["text"]) for r in main_texts(pages).collect()} == {(1, ""), (2, "x"), (None, "")}


def test_main_text_keeps_what_only_resembles_surroundings():
    long = "A sentence that goes on for a while, so that it counts as text of the page. " * 2
    text = f"<h2 id='market-share'>Shares</h2><p>{long}</p><h2 id=related>Related</h2><p>{long}</p><p>End.</p>"
    whole = f"Shares\n\n{long.strip()}\n\nRelated\n\n{long.strip()}\n\nEnd."
    assert main_text(f"<div class='content no-sidebar'><article>{text}</article></div>") == whole
    assert main_text(f"<form class=menu><main>{text}</main></form><div id=comments><p>No!</div>") == whole
    assert main_text(f"<p class='notice'>Cookies!<div>{text}</div><div class='cookie-notice'>Yes?</div>") == whole
    assert main_text(f"<ul><li class=ad>Buy<li>One</ul>{text}") == f"One\n\n{whole}"


@pytest.mark.parametrize("name", ["comment-list", "user-comments", "site-footer", "ad-slot", "top_banner", "main-nav"])
def test_main_text_leaves_out_named_surroundings(name):
    long = "A sentence that goes on for a while, so that it counts as text of the page. " * 2
    around = f"<div class='box {name}'><p>{long}</p><p>{long}</p></div>"
    assert main_text(f"{around}<article><p>{long}</p>{around}<p>End.</p></article>{around}") == f"{long.strip()}\n\nEnd."
    assert main_text(f"<h1>Title</h1><p>{long}</p>{around}") == f"Title\n\n{long.strip()}"


def test_main_text_follows_lengths_inside_articles():
    long = "A sentence that goes on for a while, so that it counts as text of the page. " * 2
    page = f"<p>Top</p><article><h1>A</h1><p>b</p><p>c</p><p>d</p><p>{long}</p></article><article><p>Teaser</p></article><p>Low</p>"
    assert main_text(page) == f"A\n\nb\n\nc\n\nd\n\n{long.strip()}"
    assert main_text("<p>Top</p><article><h1>A</h1><p>short one</p></article><p>Low</p>") == "A\n\nshort one"
    assert main_text("<article></article><p>x</p>") == "x"


def test_documents_with_repeated_ids_stay_once(spark):
    first, other, shared = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, first), (1, first), (1, first), (2, first), (3, shared), (4, f"{other} {shared}"), (4, f"{other} {shared}"),
            (4, "another text"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(str, once.select("doc_id", "text", "n_chars").collect())) == sorted(
        map(str, docs.where("doc_id is null or doc_id <> 2").dropDuplicates(["doc_id", "text"]).unionByName(
            docs.where("doc_id is null").limit(1)).collect()))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id > 2"), "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in cut) == [(3, shared), (4, "another text"), (4, other), (4, other)]
