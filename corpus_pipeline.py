"""The corpus pipeline: toxic texts, near-duplicates, repeated passages and benchmark leaks go; the rest is packed.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``.  Each result is written as
Parquet and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomspark.llm.common import cut
from anomspark.llm.decontamination import leaked_items
from anomspark.llm.fingerprints import near_duplicates
from anomspark.llm.packing import packed_sequences
from anomspark.llm.passages import repeated_passages
from anomspark.llm.tokens import tokenizer_path
from anomspark.llm.toxicity import toxicity_scores
from anomspark.session import run_dir
from anomspark.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose ``doc_id`` is in ``rejected``; rows without an id stay."""
    ids = rejected.select(F.col("doc_id").alias("_rejected_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are likelier toxic than not, as learned from the labels."""
    return without(docs, toxicity_scores(docs, read_table(spark, data_dir, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document with the smallest id of each group of near-duplicates, also where ids repeat."""
    # The hash tells apart different texts under one id.
    row = F.when(F.col("doc_id").isNotNull(), F.array("doc_id", F.xxhash64("text")))
    near = near_duplicates(docs.select(row.alias("row"), "text"), id_col="row", shingle_words=3, max_bits=3)
    marks = cut(near.where("doc_id is not null").groupBy(F.col("doc_id").alias("_row")).agg(
        F.first("component_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_row <> _first or _n > 1"))
    kept = docs.join(marks, row == marks["_row"], "left_anti")
    repeated = marks.where("_row = _first")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, row == repeated["_row"], "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document holds; untouched texts keep their white space.

    Documents with no word left go.
    """
    changed = repeated_passages(docs, window=20).where("n_removed > 0").select(
        F.col("doc_id").alias("_changed_id"), F.col("n_words").cast("long").alias("_n_words"), F.col("kept").alias("_kept"))
    # The number of words tells apart different texts under one id.
    n_words = F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long")
    joined = docs.join(changed.dropDuplicates(["_changed_id", "_n_words"]), (docs["doc_id"] == F.col("_changed_id")) & (
        n_words == F.col("_n_words")), "left").where("_kept is null or _kept <> ''")
    text = F.coalesce("_kept", "text")
    new = {"text": text, "n_chars": F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(
        F.length("_kept").cast(docs.schema["n_chars"].dataType))}
    return joined.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold half or more of a benchmark item."""
    return without(docs, leaked_items(docs, read_table(spark, data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens along a Hilbert curve."""
    return packed_sequences(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result lies in its own folder of the shared folder."""
    docs, base = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
