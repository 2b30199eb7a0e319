"""The training-data jobs with production settings; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomspark.llm import fingerprints, passages
from anomspark.llm.decontamination import leaked_items
from anomspark.llm.exact_clusters import centroid_clusters, cluster_report
from anomspark.llm.lexical_search import ranked_documents
from anomspark.llm.main_text import main_texts
from anomspark.llm.packing import packed_sequences
from anomspark.llm.sharding import balanced_shards
from anomspark.llm.term_fingerprints import compared_with_edits
from anomspark.llm.token_counts import token_counts
from anomspark.llm.token_files import read_token_files, write_token_files
from anomspark.llm.tokens import tokenizer_path
from anomspark.llm.toxicity import toxicity_scores
from anomspark.llm.vector_links import linked_vectors
from anomspark.session import run_dir
from anomspark.tables import read_table


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates (3-word shingles, at most 3 differing bits)."""
    groups = fingerprints.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without windows of 20 words that an earlier one holds."""
    kept = passages.repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest are held out by their id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item, also with other numbers, names or units."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, neighbours along a Hilbert curve together."""
    pieces = packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, tokens and rows; the law that holds is that of bytes."""
    shards = balanced_shards(read_table(spark, data_dir, "documents"), shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it has more than 4096 tokens."""
    counts = token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as Huffman-coded files and list what the files hold."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and the one to keep of each linked group."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.95)


def term_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of a half rewritten copy and of the next document are."""
    compared = compared_with_edits(read_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings after ten rounds, in whole numbers."""
    return cluster_report(*centroid_clusters(read_table(spark, data_dir, "embeddings"), k=8, rounds=10, length=64))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
