"""The corpus operators over a folder of tables, each as a function of (spark, tables_dir).

Every function reads the whole ``documents`` (or ``embeddings``) table, applies one
operator with production parameters, and returns a compact result row per input row:
counts, decisions and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficprep.llm.decontamination import find_benchmark_passages
from trafficprep.llm.line_dedup import drop_repeated_lines
from trafficprep.llm.near_dedup import near_duplicates
from trafficprep.llm.order_packing import pack_in_order
from trafficprep.llm.packing import pack_documents
from trafficprep.llm.quality import score_quality
from trafficprep.llm.substring_dedup import remove_repeated_strings
from trafficprep.llm.toxicity import score_toxicity
from trafficprep.llm.vector_dedup import link_similar_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The JSON of a tokenizer in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_tokenizer() -> str:
    """The JSON of the lower-case word tokenizer."""
    return _tokenizer("word_bpe_49k.json")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many repeated ones it loses, and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items they are from."""
    found = find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its tokens' checksum, and its place in a sequence of 2,048."""
    packed = pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer(), capacity=2048)
    return packed.withColumnRenamed("id", "doc_id")


def order_preserving_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its tokens' checksum, and its place in a sequence of up to 2,048;
    documents keep their order."""
    packed = pack_in_order(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=2048, end_id=1)
    return packed.withColumnRenamed("id", "doc_id")


def minhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of three-word shingles, its group of near copies, and
    whether it is the one kept of that group."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the bytes it loses to repeated 400-byte strings, and a digest of the rest."""
    kept = remove_repeated_strings(_table(spark, tables_dir, "documents"), length=400, keep_first=False)
    return kept.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def _training_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """The labels a model may learn from: all but those of the held-out fold of ids."""
    return labels.where(_fold(folds) != held_out).select("doc_id", label)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality labels to learn from; those of every fifth id, by checksum, are held out."""
    return _training_labels(_table(spark, tables_dir, "labels"), "quality", 5, 0)


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of good quality, learned on four folds of five."""
    scores = score_quality(_table(spark, tables_dir, "documents"), quality_labels(spark, tables_dir), "quality").withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of toxic text, learned on two folds of three."""
    labels = _training_labels(_table(spark, tables_dir, "labels"), "toxic", 3, 1)
    scores = score_toxicity(_table(spark, tables_dir, "documents"), labels, "toxic").withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def embedding_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: how many others of its label it nearly equals, its group, and whether it stays."""
    linked = link_similar_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)
    return linked.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
