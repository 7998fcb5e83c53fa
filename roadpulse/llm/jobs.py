"""Corpus jobs over a folder of tables: each takes (spark, tables_root) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.decontamination import find_benchmark_passages
from roadpulse.llm.hilbert_shards import shard_by_rows
from roadpulse.llm.jaccard_join import similar_documents
from roadpulse.llm.line_dedup import find_repeated_lines
from roadpulse.llm.main_text import extract_main_text
from roadpulse.llm.pieces import decode_texts, encode_texts
from roadpulse.llm.pitman_yor import score_texts
from roadpulse.llm.quality_rules import judge_quality
from roadpulse.llm.repeated_passages import remove_repeated_passages
from roadpulse.llm.secret_scan import describe_secrets


def read_table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items found."""
    found = find_benchmark_passages(read_table(spark, tables_root, "documents"), read_table(spark, tables_root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "item_ids", "spans")


def near_copies(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, tables_root, "documents"), shingle_words=3, percent=90)


def piece_ids(spark: SparkSession, tables_root: str) -> DataFrame:
    """All documents as piece ids, and a digest of what the ids decode to."""
    encoded = encode_texts(read_table(spark, tables_root, "documents"), piece_model())
    return decode_texts(encoded, piece_model()).withColumn("text", F.sha2("text", 256)).withColumnRenamed("text", "decoded_sha256")


def page_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_root, "pages"))


def repeated_lines(spark: SparkSession, tables_root: str) -> DataFrame:
    """For each document, its lines that repeat an earlier line of the corpus."""
    docs = read_table(spark, tables_root, "documents")
    found = find_repeated_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set("number")).alias("lines"), F.count_if("exact").alias("exact"))
    n = F.coalesce(F.size("lines"), F.lit(0)).cast("long")
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", n.alias("n_repeated"), F.coalesce("exact", F.lit(0)).alias("n_equal"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("repeated_lines"))


def document_shards(spark: SparkSession, tables_root: str) -> DataFrame:
    """All documents in 24 shards of equal row counts along a Hilbert curve."""
    shards = shard_by_rows(read_table(spark, tables_root, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def passages_removed(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of each document an earlier one has too, and a digest of those left."""
    return remove_repeated_passages(read_table(spark, tables_root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    docs = read_table(spark, tables_root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(docs, docs.where(~F.coalesce(held_out, F.lit(False))))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def quality_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quality measures and the verdict for each document."""
    return judge_quality(read_table(spark, tables_root, "documents"))


def secret_places(spark: SparkSession, tables_root: str) -> DataFrame:
    """Where each document has keys and hard-to-guess credentials."""
    return describe_secrets(read_table(spark, tables_root, "documents"))
